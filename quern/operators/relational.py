"""Relational DataFrame helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, max_by, struct


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union batch or streaming DataFrames by column name, keeping duplicates."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("At least one source is required.")
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions so that expensive per-row work uses all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as parsed JSON, so that it is evaluated once per row.

    The optimizer inlines a plain projection into every downstream filter on it, but does not inline a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` per key, using partial aggregation before the shuffle.

    Versions must be unique within each key.
    """
    latest_values = [
        max_by(name, version_col).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)


def unpivot_values(values: dict[str, Column], label_col: str, value_col: str) -> Column:
    """Return a generator expression that unpivots computed columns into one (label, value) row each."""
    entries = [
        struct(lit(name).alias(label_col), column.alias(value_col))
        for name, column in values.items()
    ]
    return inline(array(*entries))
