"""Transfer small datasets between the driver and executors, with size checks wherever the size is data-dependent."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Hint a broadcast join if the narrow table ``lookup`` has at most ``max_rows`` rows.

    Larger tables fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return (
        broadcast(lookup) if lookup.limit(max_rows + 1).count() <= max_rows else lookup
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows needed to build a plan, such as class labels. Raise rather than truncate if over ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}.")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model coefficients, without needing a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def array_literal(value: list, spark_type: str) -> Column:
    """Encode a long or nested list as a single literal, as ``F.lit`` would build an expression per element."""
    return from_json(lit(json.dumps(value)), spark_type)
