"""Reader for dense ARFF datasets. Only the header is read eagerly; rows are parsed with Spark SQL functions."""

import re
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from quern.operators.relational import with_column_evaluated_once
from quern.sources import files

# Names and values may be single- or double-quoted. Inside quotes, a backslash escapes the next character.
_QUOTED_PATTERN = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_CONTROL_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_ATTRIBUTE_PATTERN = re.compile(
    rf"@attribute\s+({_QUOTED_PATTERN}|[^\s{{]+)\s*(.+)", re.IGNORECASE
)
_VALUE_PATTERN = rf"""(?s)\G\s*+({_QUOTED_PATTERN}|(?!["'])(?:\s*+[^,\s]++)*+)\s*+,"""
_INTEGER_NOMINAL_PATTERN = re.compile(r"\{\s*-?\d{1,9}\s*(,\s*-?\d{1,9}\s*)*\}")
_NUMBER_TYPES = {"integer": LongType(), "numeric": DoubleType(), "real": DoubleType()}


def _parse_column_type(declaration: str) -> DataType:
    if _INTEGER_NOMINAL_PATTERN.match(declaration):
        return IntegerType()
    return _NUMBER_TYPES.get(declaration.split()[0].lower(), StringType())


def _parse_name(written: str) -> str:
    if not re.fullmatch(_QUOTED_PATTERN, written):
        return written
    return re.sub(
        r"\\(.)", lambda match: _CONTROL_ESCAPES.get(match[1], match[1]), written[1:-1]
    )


def _parse_value(written: Column) -> Column:
    def unescape(part: Column) -> Column:
        for escape_letter, control_char in _CONTROL_ESCAPES.items():
            part = replace(part, lit(f"\\{escape_letter}"), lit(control_char))
        return replace(part, lit("\\"))

    unquoted = substr(written, lit(2), length(written) - 2)
    unescaped = array_join(transform(split(unquoted, r"\\\\"), unescape), "\\")
    return when(written.startswith('"') | written.startswith("'"), unescaped).when(
        ~written.isin("?", ""), written
    )


def read_arff_schema(spark: SparkSession, path: str) -> StructType:
    """Build a schema with one column per ARFF attribute. Integer-valued nominal attributes become integers."""
    schema = StructType()
    with closing(
        files.iter_lines(spark, files.require_path(spark, path, "ARFF input"))
    ) as lines:
        for line in map(str.strip, lines):
            if match := _ATTRIBUTE_PATTERN.match(line):
                schema.add(_parse_name(match[1]), _parse_column_type(match[2]))
            elif line.lower().startswith("@data") and schema.fields:
                return schema
            elif line and not line.startswith(("@", "%")):
                break
    raise ValueError(
        f"Not an ARFF data set, expected attribute lines and then a data line: {path}"
    )


def read_arff(spark: SparkSession, path: str) -> DataFrame:
    """Read an ARFF file, or a directory of part files that starts with the header.

    An unquoted ``?`` is null, and quoted strings keep every character. A line that violates the schema fails the job.
    """
    schema = read_arff_schema(spark, path)
    lines = spark.read.text(path).where(col("value").rlike(r"^\s*[^\s@%]"))
    # The second comma appends an empty sentinel value, which matches only if all preceding values are well formed.
    raw_values = regexp_extract_all(concat("value", lit(",,")), lit(_VALUE_PATTERN), 1)
    parse_error = raise_error(concat(lit("Malformed ARFF line: "), "value"))
    parsed = with_column_evaluated_once(
        lines, "values", transform(raw_values, _parse_value)
    )
    values = col("values")
    parsed = with_column_evaluated_once(
        parsed,
        "values",
        when(size(values) == len(schema) + 1, values).otherwise(parse_error),
    )

    def cast_or_fail(value: Column, data_type: DataType) -> Column:
        return when(value.isNotNull(), coalesce(value.try_cast(data_type), parse_error))

    return parsed.select(
        *[
            cast_or_fail(values[i], field.dataType).alias(field.name)
            for i, field in enumerate(schema)
        ]
    )


def unpivot_text_attributes(df: DataFrame) -> DataFrame:
    """Unpivot string columns into ``attribute`` and ``value``, keeping the other columns as identifiers."""
    quoted_names = {
        field.name: f"`{field.name.replace('`', '``')}`" for field in df.schema
    }
    string_cols = [quoted_names[name] for name, dtype in df.dtypes if dtype == "string"]
    return df.unpivot(
        [name for name in quoted_names.values() if name not in string_cols],
        string_cols,
        "attribute",
        "value",
    )
