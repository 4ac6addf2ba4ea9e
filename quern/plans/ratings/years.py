"""Rating statistics by calendar year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_number,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from quern.functions.numbers import rounded_quotient
from quern.operators.bounded import broadcast_if_small
from quern.plans.ratings.charts import (
    MIN_RATING_SPREAD,
    over_chart,
    min_max_scale,
    scale_by_max,
)
from quern.plans.ratings.totals import MEASURES, aggregate_totals

DECADE = 10

# Plot area of the timeline chart: width, top margin and height.
TIMELINE_WIDTH = 100
TIMELINE_TOP = 5
TIMELINE_HEIGHT = 30


def yearly_stats(totals: DataFrame) -> DataFrame:
    """Aggregate by year, flagging the most-, highest- and lowest-rated years. Undated ratings get a null year."""
    year = col("rating_year")
    average = col("avg_rating")
    count = col("n_ratings")

    def is_first_by(measure: Column) -> Column:
        sort_key = when(year.isNotNull() & measure.isNotNull(), struct(measure, year))
        return coalesce(year == over_chart(min_by(year, sort_key)), lit(False))

    return aggregate_totals(totals, "rating_year").select(
        year,
        average,
        count,
        scale_by_max(when(year.isNotNull(), count)).alias("volume_ratio"),
        is_first_by(-count).alias("is_peak"),
        is_first_by(-average).alias("is_best"),
        is_first_by(average).alias("is_worst"),
        format_number(count, 0).alias("n_text"),
        rounded_quotient(col("rating_sum"), col("n_scored"), 2)
        .cast("string")
        .alias("avg_text"),
    )


def first_years_stats(totals: DataFrame, key: str, n_years: int = DECADE) -> DataFrame:
    """Return yearly statistics per ``key`` for ``n_years`` calendar years, starting at its first dated rating."""
    yearly_totals = aggregate_totals(
        totals.where(isnotnull("rating_year")), key, "rating_year"
    )
    return (
        yearly_totals.withColumn(
            "start_year", F.min("rating_year").over(Window.partitionBy(key))
        )
        .where(col("rating_year") < col("start_year") + n_years)
        .select(key, "rating_year", "start_year", "avg_rating", "n_ratings")
    )


def title_timeline(
    totals: DataFrame, movies: DataFrame, title: str, n_years: int = DECADE
) -> DataFrame:
    """Return statistics and chart coordinates for a title's first ``n_years``, across all movie rows with that title."""
    listing_counts = (
        movies.where(col("title") == title)
        .groupBy("movie_id")
        .agg(F.count("*").alias("listings"))
    )
    title_totals = (
        totals.join(broadcast_if_small(listing_counts), "movie_id")
        .withColumns({name: col(name) * col("listings") for name in MEASURES})
        .withColumn("title", lit(title))
    )
    scaled_rating = min_max_scale(col("avg_rating"), MIN_RATING_SPREAD)
    return first_years_stats(title_totals, "title", n_years).select(
        "rating_year",
        "title",
        "start_year",
        (col("start_year") + (n_years - 1)).alias("end_year"),
        "avg_rating",
        "n_ratings",
        (TIMELINE_WIDTH * min_max_scale(col("rating_year"), 1)).alias("chart_x"),
        (TIMELINE_TOP + TIMELINE_HEIGHT * (1 - scaled_rating)).alias("chart_y"),
    )
