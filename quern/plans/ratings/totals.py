"""Additive rating totals, the common input of every ratings report.

Totals store a sum and two counts instead of an average, so they can be rolled up to any coarser
grain. Reports pre-aggregate them by movie before joining, which avoids skew from popular movies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, try_divide

from quern.functions.times import utc_year

MEASURES = ("rating_sum", "n_scored", "n_ratings")


def to_rating_totals(ratings: DataFrame) -> DataFrame:
    """Map each rating to additive measures keyed by movie and UTC year. Null ratings count only in ``n_ratings``."""
    return ratings.select(
        "movie_id",
        utc_year(col("rated_epoch")).alias("rating_year"),
        col("rating").alias("rating_sum"),
        isnotnull("rating").cast("bigint").alias("n_scored"),
        lit(1).cast("bigint").alias("n_ratings"),
    )


def aggregate_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Sum the totals by ``keys`` and add ``avg_rating``."""
    aggregated = totals.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in MEASURES]
    )
    return aggregated.withColumn("avg_rating", try_divide("rating_sum", "n_scored"))
