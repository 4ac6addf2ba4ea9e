"""Distributed exact quantiles. Spark's built-in ``percentile`` collects a group's distinct values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from quern.operators.running import RunningAggregate, with_running_aggregates
from quern.workspace import materialize


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles per key, with one output column per entry in ``probabilities``.

    Quantile q is the linearly interpolated value at position q*(n-1). Values must not be null or NaN.
    """
    if not all(0 <= probability <= 1 for probability in probabilities.values()):
        raise ValueError("Quantile fractions must lie within 0 to 1.")
    frequency = col("_copies")
    histogram_df = materialize(
        df.groupBy(*keys, value_col).agg(count("*").alias("_copies"))
    )
    cumulative_counts = {
        "_up_to": RunningAggregate(frequency),
        "_from": RunningAggregate(frequency, backward=True),
    }
    first_position = col("_up_to") - frequency
    last_position = col("_up_to") - 1
    max_position = first_position + col("_from") - 1

    def get_value_at(position: Column) -> Column:
        return F.max(
            when(position.between(first_position, last_position), col(value_col))
        )

    def compute_quantile(probability: float) -> Column:
        position = max_position * float(probability)
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return when(lower == upper, lower).otherwise(
            lower + (upper - lower) * F.max(position % 1)
        )

    cumulative_df = with_running_aggregates(
        histogram_df, keys, [value_col], cumulative_counts
    )
    return cumulative_df.groupBy(*keys).agg(
        *[compute_quantile(q).alias(name) for name, q in probabilities.items()]
    )
