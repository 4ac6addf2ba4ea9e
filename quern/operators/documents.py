"""Strict JSON parsing into variants, which preserve JSON types and exact decimals.

Spark's parsers stop after the first value and ignore trailing content. To accept exactly one value,
the text is parsed as the first element of an array whose second element holds a checksum of the text: the
checksum is parsed as the second element only if the text is one complete value.
"""

from collections import defaultdict
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from quern.operators.relational import with_column_evaluated_once

_DOCUMENT, _SEAL = "_document", "_seal"
_DECIMAL, _LARGEST = "decimal(38,18)", 10**20 - 1
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _build_json_schema(paths: Iterable[str]) -> str:
    """Build a DDL struct schema with a variant field at each dotted path."""
    fields = defaultdict(list)
    for name, _, rest in (path.partition(".") for path in paths):
        fields[name] += [rest] if rest else []
    return f"struct<{','.join(f'`{name}`:{_build_json_schema(rest) if rest else "variant"}' for name, rest in fields.items())}>"


def with_parsed_json(
    df: DataFrame, text: Column, paths: Iterable[str] = ()
) -> DataFrame:
    """Parse each row's text once, so the accessors below can read ``paths`` such as 'Event.Option'.

    All values are null unless the text is exactly one JSON value. Variants cannot hold duplicate keys, so text that
    has them is reparsed for the given paths only; if one of those keys is duplicated, its last value is used.
    """
    checksum = xxhash64("_text")
    wrapped_json = concat(
        lit("["), "_text", lit(f',{{"{_SEAL}":'), checksum.cast("string"), lit("}]")
    )
    projected_json = to_json(
        from_json(
            wrapped_json,
            f"array<{_build_json_schema([*paths, _SEAL])}>",
            _STRICT_JSON_OPTIONS,
        )
    )
    document = coalesce(try_parse_json(wrapped_json), try_parse_json(projected_json))
    parsed_df = with_column_evaluated_once(
        with_column_evaluated_once(df, "_text", text), _DOCUMENT, document
    )
    checksum_matches = try_variant_get(_DOCUMENT, f"$[1].{_SEAL}", "bigint") == checksum
    return with_column_evaluated_once(
        parsed_df, _DOCUMENT, when(checksum_matches, col(_DOCUMENT))
    ).drop("_text")


def get_json_value(path: str, spark_type: str = "string") -> Column:
    """Return the value at ``path`` cast to ``spark_type``, or null if it is missing or the cast fails."""
    return try_variant_get(_DOCUMENT, f"$[0].{path}" if path else "$[0]", spark_type)


def is_json_object(path: str = "") -> Column:
    """Return whether the value at ``path`` (the document root by default) is a JSON object."""
    return get_json_value(path, "struct<>").isNotNull()


def get_json_string(path: str) -> Column:
    """Return the string at ``path``, or null if the value is not a JSON string."""
    # Any value can be cast to string, but only strings can be cast to binary.
    return get_json_value(path, "binary").cast("string")


def _get_json_literal(path: str) -> Column:
    return when(get_json_string(path).isNull(), get_json_value(path))


def get_json_number_text(path: str) -> Column:
    """Return the number at ``path`` as text, or null if it is not a JSON number within the range of a double.

    Numbers of up to 38 digits without an exponent are preserved exactly. Others are rounded to the nearest double.
    """
    return get(regexp_extract_all(_get_json_literal(path), lit("^-?[0-9].*"), 0), 0)


def get_json_decimal(path: str) -> Column:
    """Return `get_json_number_text` as a decimal for range checks, clamping magnitudes of 1e20 or more to 1e20 - 1."""
    number_text = get_json_number_text(path)
    clamped = when(number_text.startswith("-"), Decimal(-_LARGEST)).when(
        number_text.isNotNull(), Decimal(_LARGEST)
    )
    return coalesce(number_text.try_cast(_DECIMAL), clamped.cast(_DECIMAL))


def get_json_boolean(path: str) -> Column:
    """Return the boolean at ``path``, or null if the value is not a JSON boolean."""
    literal = _get_json_literal(path)
    return when(literal.isin("true", "false"), get_json_value(path, "boolean"))
