"""Skew-resistant running aggregates that split each key across tasks.

A plain window sorts all rows of a key in one task. Here the window is partitioned by key and block, and
each block gets an extra seed row with the aggregate of the preceding blocks. Block summaries are partially
aggregated before their shuffle and have at most one row per key and block; the data rows are shuffled once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from quern.operators.blocks import BLOCK_COLUMN, with_blocks

_BLOCK_START_COLUMN = "_opens_block"


def nearest(column: str) -> Column:
    """Return the last non-null value in the window frame, which is the one closest to the current row."""
    return last(column, ignorenulls=True)


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of ``value`` from a key's first row to the current row.

    ``combine`` is ``F.sum``, ``F.min``, ``F.max`` or `nearest`. Set ``backward`` to start from the last
    row instead, and ``exclusive`` to exclude the current row.
    """

    value: Column
    combine: Callable[[str], Column] = F.sum
    backward: bool = False
    exclusive: bool = False

    def summary(self, name: str, order_by: Sequence[str]) -> Column:
        """Aggregate a whole block without requiring its rows to be sorted."""
        if self.combine is not nearest:
            return self.combine(name)
        agg_func = min_by if self.backward else max_by
        return agg_func(name, when(isnotnull(name), struct(*order_by)))

    def directed(self, order_by: Sequence[str]) -> list[Column]:
        return [desc(name) if self.backward else asc(name) for name in order_by]


def previous_non_null(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null value before the current row."""
    return RunningAggregate(value, nearest, exclusive=True)


def next_non_null(value: Column) -> RunningAggregate:
    """Build an aggregate for the first non-null value after the current row."""
    return RunningAggregate(value, nearest, backward=True, exclusive=True)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add or replace one column per aggregate. Rows that tie on ``order_by`` enter the window frame together.

    An existing block column is reused and preserved, and must be consistent with ``order_by``. Otherwise
    blocks are computed here. ``num_partitions`` overrides the session's partition count for the sort.
    """
    if BLOCK_COLUMN not in df.columns:
        return with_running_aggregates(
            with_blocks(df, order_by), keys, order_by, aggregates, num_partitions
        ).drop(BLOCK_COLUMN)

    def aggregate_preceding_blocks(name: str, aggregate: RunningAggregate) -> Column:
        window = Window.partitionBy(*keys).orderBy(*aggregate.directed([BLOCK_COLUMN]))
        return aggregate.combine(name).over(_preceding_rows_frame(window))

    def aggregate_within_block(name: str, aggregate: RunningAggregate) -> Column:
        window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(
            desc(_BLOCK_START_COLUMN), *aggregate.directed(order_by)
        )
        return aggregate.combine(name).over(
            _preceding_rows_frame(window) if aggregate.exclusive else window
        )

    input_df = df.withColumns(
        {name: aggregate.value for name, aggregate in aggregates.items()}
    )
    seed_df = (
        input_df.groupBy(*keys, BLOCK_COLUMN)
        .agg(
            *[
                aggregate.summary(name, order_by).alias(name)
                for name, aggregate in aggregates.items()
            ]
        )
        .withColumns(
            {
                name: aggregate_preceding_blocks(name, aggregate)
                for name, aggregate in aggregates.items()
            }
        )
        .withColumn(_BLOCK_START_COLUMN, lit(True))
    )
    combined_df = input_df.withColumn(_BLOCK_START_COLUMN, lit(False)).unionByName(
        seed_df, allowMissingColumns=True
    )
    return (
        (
            combined_df.repartition(num_partitions, *keys, BLOCK_COLUMN)
            if num_partitions
            else combined_df
        )
        .withColumns(
            {
                name: aggregate_within_block(name, aggregate)
                for name, aggregate in aggregates.items()
            }
        )
        .where(~col(_BLOCK_START_COLUMN))
        .drop(_BLOCK_START_COLUMN)
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in each column with the key's last non-null value, with no lookback limit."""
    return with_running_aggregates(
        df,
        keys,
        order_by,
        {name: RunningAggregate(col(name), nearest) for name in columns},
    )
