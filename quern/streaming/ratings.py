"""Streaming rating statistics per movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from quern.streaming.job import StreamJob, require_stream


def run_movie_stats(ratings: DataFrame, job: StreamJob) -> DataFrame:
    """Incrementally update each movie's average rating, rating count and latest rating time."""
    stats_df = (
        require_stream(ratings, ["movie_id", "rating", "rated_epoch"])
        .groupBy("movie_id")
        .agg(
            avg("rating").alias("avg_rating"),
            count("*").alias("n_ratings"),
            F.max("rated_epoch").alias("last_epoch"),
        )
    )
    return job.upsert(stats_df, "movie_stats", ["movie_id"])
