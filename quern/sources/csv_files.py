"""Read and write RFC 4180 CSV files with a header row, preserving string values exactly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quern.sources import files

ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# By default Spark escapes with a backslash, which splits a quoted field at a doubled quote, and
# trims strings on write.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": ISO_TIMESTAMP_FORMAT,
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, separator: str = ","
) -> DataFrame:
    """Read CSV columns by position using ``schema``, ignoring header names. A malformed row fails the job."""
    # With a null marker that never occurs in the data, an empty field is still null but a quoted one stays empty.
    reader = spark.read.options(
        **CSV_OPTIONS, sep=separator, nullValue="\0", mode="FAILFAST"
    ).schema(schema)
    return reader.csv(files.require_path(spark, path, "CSV input"))


def _normalise_name(name: str) -> str:
    return name.replace("_", "").casefold()


def require_header(
    spark: SparkSession, path: str, expected_cols: Sequence[str], separator: str = ","
) -> str:
    """Validate the header, ignoring case and underscores, and return ``path``. 'a|b' accepts either column name."""
    header = (
        spark.read.options(**CSV_OPTIONS, sep=separator)
        .csv(files.require_path(spark, path, "CSV input"))
        .columns
    )
    allowed = [_normalise_name(column).split("|") for column in expected_cols]
    if len(header) != len(allowed) or any(
        _normalise_name(name) not in aliases for name, aliases in zip(header, allowed)
    ):
        raise ValueError(
            f"Expected the columns {separator.join(expected_cols)} in {path}, but found {header}."
        )
    return path


def read_named_csv(
    spark: SparkSession,
    path: str,
    required: Mapping[str, str],
    optional: Mapping[str, str] | None = None,
    others: str = "string",
) -> DataFrame:
    """Read CSV columns by header name, without a schema inference pass.

    ``required`` and ``optional`` map column names to types. Name matching ignores case and underscores
    ('SibSp' matches sib_sp), and unlisted columns get the type ``others``. A value that cannot be parsed
    as its type fails the job instead of becoming null.
    """
    column_types = {**required, **(optional or {})}
    canonical_names = {_normalise_name(name): name for name in column_types}
    header = (
        spark.read.options(**CSV_OPTIONS)
        .csv(files.require_path(spark, path, "CSV input"))
        .columns
    )
    column_names = [canonical_names.get(_normalise_name(name), name) for name in header]
    if missing_cols := [name for name in required if name not in column_names]:
        raise ValueError(f"Column(s) {', '.join(missing_cols)} not present in {path}")
    schema = ", ".join(
        f"`{name}` {column_types.get(name, others)}" for name in column_names
    )
    return spark.read.options(**CSV_OPTIONS, mode="FAILFAST").schema(schema).csv(path)


def write_csv(rows: DataFrame, path: str, separator: str = ",") -> None:
    """Overwrite the CSV dataset at ``path``, writing a header in every part file."""
    rows.write.mode("overwrite").options(**CSV_OPTIONS, sep=separator).csv(
        files.require_safe_to_overwrite(rows.sparkSession, path)
    )
