"""Per-movie rating stats and top-N lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, coalesce, col, desc, lit

from quern.operators.relational import top_k, union_all
from quern.plans.ratings.totals import aggregate_totals

LIST_LENGTH = 10
# Minimum number of ratings for a movie to count as popular.
POPULAR_MIN_RATINGS = 1000


def movie_stats(totals_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Compute the average rating and rating count of every rated movie.

    Returns one row per match in ``movies_df``. Unmatched movies are kept with a null title.
    """
    joined_df = aggregate_totals(totals_df, "movie_id").join(
        movies_df.select("movie_id", "title"), "movie_id", "left"
    )
    return joined_df.select("movie_id", "title", "avg_rating", "n_ratings")


def _rank_movies_by(
    stats_df: DataFrame, limit: int, *metrics: Column | str
) -> DataFrame:
    order_by = [*map(desc, metrics), asc("movie_id"), asc_nulls_last("title")]
    return top_k(stats_df, order_by, limit, "list_rank")


def top_rated_movies(stats_df: DataFrame, limit: int = LIST_LENGTH) -> DataFrame:
    """Return the movies with the highest average rating, breaking ties by the higher rating count."""
    return _rank_movies_by(stats_df, limit, "avg_rating", "n_ratings")


def build_top_lists(
    stats_df: DataFrame,
    limit: int = LIST_LENGTH,
    min_ratings: int = POPULAR_MIN_RATINGS,
) -> DataFrame:
    """Union the 'average', 'strict' (top-rated with at least ``min_ratings`` ratings) and 'most_rated' lists."""
    # Filter after the limit so the three plans stay identical below it and share one scan of the ratings.
    is_popular = col("n_ratings") >= min_ratings
    top_lists = {
        "average": top_rated_movies(stats_df, limit),
        "strict": _rank_movies_by(
            stats_df, limit, is_popular, "avg_rating", "n_ratings"
        ).where(is_popular),
        "most_rated": _rank_movies_by(stats_df, limit, "n_ratings", "avg_rating"),
    }
    return union_all(
        ranked_df.select(lit(name).alias("list_name"), "list_rank", *stats_df.columns)
        for name, ranked_df in top_lists.items()
    )


def choose_focus_title(
    totals_df: DataFrame, movies_df: DataFrame, preferred: str | None = None
) -> str:
    """Return ``preferred`` if it is in ``movies_df``, falling back to the most-rated movie's title, then 'Unknown'."""
    if (
        preferred is not None
        and not movies_df.where(col("title") == preferred).isEmpty()
    ):
        return preferred
    most_rated_df = (
        aggregate_totals(totals_df, "movie_id")
        .orderBy(desc("n_ratings"), "movie_id")
        .limit(1)
    )
    matched_df = movies_df.where(
        col("movie_id") == most_rated_df.select("movie_id").scalar()
    )
    return matched_df.agg(coalesce(F.min("title"), lit("Unknown"))).first()[0]
