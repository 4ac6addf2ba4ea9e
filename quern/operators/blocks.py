"""Range partitioning of a sort order into blocks of roughly equal size.

Order-dependent computations, such as running totals, are evaluated per block and then merged.
Block boundaries are quantiles of the data, so blocks stay balanced when the data is skewed towards
one key, one hour or one repeated timestamp. The choice of boundaries never affects results.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros, when
from pyspark.sql.types import TimestampType

BLOCK_COLUMN = "_block"
MIN_BLOCKS = 32


def block_count(spark: SparkSession) -> int:
    """Return the shuffle partition count (at least ``MIN_BLOCKS``), so no block is larger than an average task."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        MIN_BLOCKS,
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _as_number(df: DataFrame, column: str) -> Column:
    is_timestamp = isinstance(df.schema[column].dataType, TimestampType)
    # Adding zero normalizes -0.0 to 0.0; the two compare equal in SQL but not in a binary search.
    return (unix_micros(column) if is_timestamp else col(column)).cast("double") + 0.0


@dataclass(frozen=True)
class Cuts:
    """Bucket boundaries for a non-null numeric or timestamp column.

    ``crowded`` lists the hot values, which are frequent enough to fill a block; each gets its own bucket.
    """

    column: str
    points: list[float]
    crowded: list[float]

    @classmethod
    def measure(cls, df: DataFrame, column: str) -> "Cuts":
        """Compute boundaries from the column's approximate quantiles in one pass."""
        num_blocks = block_count(df.sparkSession)
        probabilities = [i / num_blocks for i in range(1, num_blocks)]
        numeric_df = df.select(_as_number(df, column).alias("number"))
        quantiles = Counter(
            filter(
                math.isfinite,
                numeric_df.approxQuantile("number", probabilities, 0.2 / num_blocks),
            )
        )
        hot_values = [value for value, count in quantiles.items() if count > 1]
        boundaries = {
            0.0,
            *quantiles,
            *(math.nextafter(value, math.inf) for value in hot_values),
        }
        return cls(column, sorted(boundaries), hot_values)

    def assign(self, df: DataFrame, output_col: str = BLOCK_COLUMN) -> DataFrame:
        """Add each row's bucket id, which is non-decreasing in the column's value."""
        splits = [-math.inf, *self.points, math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol="_number", outputCol="_bucket")
        bucketed_df = bucketizer.transform(
            df.withColumn("_number", _as_number(df, self.column))
        )
        return bucketed_df.withColumn(output_col, col("_bucket").cast("bigint")).drop(
            "_number", "_bucket"
        )


def with_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a block id based on one sort column and an optional tie-breaker."""
    primary_cuts = Cuts.measure(df, order_by[0])
    bucketed_df = primary_cuts.assign(df)
    if not primary_cuts.crowded or len(order_by) == 1:
        return bucketed_df
    is_hot_value = _as_number(df, order_by[0]).isin(primary_cuts.crowded)
    tie_cuts = Cuts.measure(df.where(is_hot_value), order_by[1])
    block_id = col(BLOCK_COLUMN) * (len(tie_cuts.points) + 1) + when(
        is_hot_value, col("_tie")
    ).otherwise(0)
    return (
        tie_cuts.assign(bucketed_df, "_tie")
        .withColumn(BLOCK_COLUMN, block_id)
        .drop("_tie")
    )
