"""Trailing time-window statistics, computed in time linear in the row count.

Spark recomputes a sliding window frame for every row, which is quadratic for dense series. Here time is
split into tiles of the window's length, so a row's window covers a prefix of its own tile and a suffix of
the previous one. Each row is replicated into the next tile; the result combines a forward running
aggregate over the tile's own rows with a backward running aggregate over the replicas.
"""

from collections.abc import Sequence
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from quern.functions.numbers import floor_divide
from quern.functions.times import to_micros
from quern.operators.blocks import Cuts
from quern.operators.running import RunningAggregate, with_running_aggregates
from quern.operators.skew import salted_left_join

_PARTIAL_AGGREGATES = {"_count": F.sum, "_sum": F.sum, "_min": F.min, "_max": F.max}
# Replicas compress well in a shuffle but not in a sort, so size tasks by row count rather than shuffle bytes.
TASK_ROWS = 150_000


def _with_history(
    blocked_df: DataFrame,
    keys: Sequence[str],
    tile: Column,
    passthrough_cols: Sequence[str],
    output_col: str,
    num_partitions: int,
) -> DataFrame:
    is_replica = col("_shift") == 1
    replicated_df = blocked_df.withColumn("_shift", explode(lit([0, 1]))).withColumn(
        "_tile", tile + col("_shift")
    )
    aggregates = {}
    for partial_col, agg_func in _PARTIAL_AGGREGATES.items():
        aggregates[f"_own{partial_col}"] = RunningAggregate(
            when(~is_replica, col(partial_col)), agg_func
        )
        aggregates[f"_echo{partial_col}"] = RunningAggregate(
            when(is_replica, col(partial_col)), agg_func, backward=True
        )
    count = col("_own_count") + zeroifnull("_echo_count")
    window_stats = struct(
        count.alias("count"),
        ((col("_own_sum") + zeroifnull("_echo_sum")) / count).alias("mean"),
        least("_own_min", "_echo_min").alias("min"),
        greatest("_own_max", "_echo_max").alias("max"),
    )
    cumulative_df = with_running_aggregates(
        replicated_df, [*keys, "_tile"], ["_phase"], aggregates, num_partitions
    )
    return cumulative_df.where(~is_replica).select(
        *passthrough_cols, window_stats.alias(output_col)
    )


def with_trailing_stats(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    duration: timedelta,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, a struct of per-key (count, mean, min, max) over the ``duration`` ending at each row.

    Both window bounds are inclusive. Keys, timestamps and values must not be null.
    """
    tile = floor_divide(unix_micros(time_col), to_micros(duration))
    value = col(value_col)
    partials_df = df.withColumns(
        {
            "_phase": pmod(unix_micros(time_col), lit(to_micros(duration))),
            "_count": lit(1),
            "_sum": value,
            "_min": value,
            "_max": value,
        }
    )
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, ceil(df.count() / TASK_ROWS)
    )
    boundaries = Cuts.measure(partials_df, "_phase")
    if not boundaries.crowded:
        return _with_history(
            boundaries.assign(partials_df),
            keys,
            tile,
            df.columns,
            output_col,
            num_partitions,
        )

    # Rows with the same timestamp cannot be split across blocks, so pre-aggregate skewed data
    # to one row per key and timestamp.
    join_keys = [*keys, time_col]
    per_timestamp_df = partials_df.groupBy(*join_keys, "_phase").agg(
        *[
            agg_func(partial_col).alias(partial_col)
            for partial_col, agg_func in _PARTIAL_AGGREGATES.items()
        ]
    )
    stats_df = _with_history(
        boundaries.assign(per_timestamp_df),
        keys,
        tile,
        join_keys,
        output_col,
        num_partitions,
    )
    return salted_left_join(df, stats_df, join_keys, spread_by=struct(*df.columns))
