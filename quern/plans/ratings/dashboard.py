"""Dashboard summary metrics, computed from a saved ratings report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    struct,
    upper,
    when,
    zeroifnull,
)

from quern.functions.numbers import ratio_or_zero
from quern.plans.ratings.report import read_output


def compute_summary_metrics(
    stats_df: DataFrame, movie_genres_df: DataFrame
) -> DataFrame:
    """Aggregate per-movie stats and movie-genre pairs into one row of metrics. Empty input yields zeros."""
    avg_rating = col("avg_rating")
    n_ratings = col("n_ratings")
    rating_metrics_df = stats_df.agg(
        struct(
            count("*").alias("movie_rows"),
            zeroifnull(F.sum(n_ratings)).alias("total_ratings"),
            ratio_or_zero(
                F.sum(avg_rating * n_ratings),
                F.sum(when(avg_rating.isNotNull(), n_ratings)),
            ).alias("weighted_avg"),
        )
    )
    genre_metrics_df = movie_genres_df.agg(
        count("*").alias("total_pairs"),
        count_distinct("movie_id").alias("paired_movies"),
        count_distinct(upper("genre")).alias("n_genres"),
    )
    combined_df = genre_metrics_df.withColumn("ratings", rating_metrics_df.scalar())
    return combined_df.select("ratings.*", *genre_metrics_df.columns)


def run_ratings_dashboard(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read a saved ratings report and compute the dashboard's summary metrics."""
    return compute_summary_metrics(
        read_output(spark, report_dir, "movie"), read_output(spark, report_dir, "pairs")
    )
