"""Chart scaling helpers. They use unpartitioned windows, so apply them to aggregated reports with one row per bar."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, try_divide

# Minimum range of the rating axis, so that nearly equal averages are not stretched across the whole chart.
MIN_RATING_SPREAD = 0.1


def over_chart(aggregate: Column) -> Column:
    """Evaluate an aggregate over all rows of the chart."""
    return aggregate.over(Window.partitionBy())


def min_max_scale(value: Column, min_spread: float) -> Column:
    """Min-max scale values to [0, 1], dividing by a range of at least ``min_spread``."""
    min_value = over_chart(F.min(value))
    max_value = over_chart(F.max(value))
    return (value - min_value) / greatest(max_value - min_value, lit(min_spread))


def scale_by_max(value: Column) -> Column:
    """Return each value as a fraction of the maximum."""
    return try_divide(value, over_chart(F.max(value)))
