"""Helpers for keying documents and joining results back to them, regardless of their other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from quern.operators.relational import unique_column_name, with_column_evaluated_once

MAX_DOC_ID = 2**63 - 1


def sanitized_text(column: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def row_key() -> Column:
    """Build a document's join and sort key: id (nulls last), then text hash. Only duplicate rows share a key."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID))
    return struct(doc_id.alias("id"), xxhash64("text").alias("digest"))


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per row, and add or replace one column for each of its fields."""
    temp_col = unique_column_name(df, "_outputs")
    df = with_column_evaluated_once(df, temp_col, struct_expr)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_on_row_key(docs: DataFrame, results: DataFrame, column: str) -> DataFrame:
    """Left join ``column`` from ``results``, which must have at most one row per `row_key` in its ``key`` column."""
    key_col = unique_column_name(docs, "_key")
    results = results.select(col("key").alias(key_col), column)
    return (
        docs.drop(column).join(results, row_key() == col(key_col), "left").drop(key_col)
    )
