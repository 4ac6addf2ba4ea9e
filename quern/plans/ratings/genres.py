"""Reports by genre. Ratings are pre-aggregated per movie before the join fans them out to genres."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    row_number,
    size,
    sort_array,
    split,
    upper,
    when,
)

from quern.operators.relational import top_k_per_group, top_k
from quern.plans.ratings.charts import MIN_RATING_SPREAD, min_max_scale, scale_by_max
from quern.plans.ratings.movies import LIST_LENGTH, POPULAR_MIN_RATINGS
from quern.plans.ratings.totals import aggregate_totals

# Placeholder used in the movies table when a movie has no genres.
NO_GENRES = "(no genres listed)"
COVERAGE_LENGTH = 15
# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def explode_genres(movies_df: DataFrame) -> DataFrame:
    """Explode the pipe-separated genre list into (movie_id, title, genre) rows, without normalizing the values."""
    exploded_df = movies_df.select(
        "movie_id", "title", explode(split("genres", r"\|")).alias("genre")
    )
    return exploded_df.where(col("genre") != NO_GENRES)


def _distinct_movie_genres(movie_genres_df: DataFrame) -> DataFrame:
    return movie_genres_df.select("movie_id", upper("genre").alias("genre")).distinct()


def _aggregate_by_genre(
    totals_df: DataFrame, movie_genres_df: DataFrame, *keys: str
) -> DataFrame:
    joined_df = aggregate_totals(totals_df, "movie_id", *keys).join(
        movie_genres_df.select("movie_id", "genre"), "movie_id"
    )
    return aggregate_totals(joined_df, *keys, "genre").select(
        *keys, "genre", "avg_rating", "n_ratings"
    )


def genre_stats(totals_df: DataFrame, movie_genres_df: DataFrame) -> DataFrame:
    """Compute the average rating and rating count per genre, ranked and scaled for charts.

    Each rating counts once per movie-genre pair.
    """
    avg_rank = row_number().over(Window.orderBy(desc("avg_rating"), "genre"))
    volume_rank = row_number().over(Window.orderBy(desc("n_ratings"), "genre"))
    return _aggregate_by_genre(totals_df, movie_genres_df).withColumns(
        {
            "rank_by_avg": avg_rank,
            "is_top": avg_rank == 1,
            "volume_rank": when(volume_rank <= LIST_LENGTH, volume_rank),
            "rating_ratio": min_max_scale(col("avg_rating"), MIN_RATING_SPREAD),
            "volume_ratio": scale_by_max(col("n_ratings")),
        }
    )


def yearly_genre_ranking(totals_df: DataFrame, movie_genres_df: DataFrame) -> DataFrame:
    """Compute rating stats per genre and year, and rank the genres within each year."""
    window = Window.partitionBy("rating_year").orderBy(
        desc("avg_rating"), desc("n_ratings"), "genre"
    )
    return (
        _aggregate_by_genre(
            totals_df.where(isnotnull("rating_year")), movie_genres_df, "rating_year"
        )
        .withColumn("rank_in_year", row_number().over(window))
        .withColumn("is_top", col("rank_in_year") == 1)
    )


def top_genres_by_movie_count(
    movie_genres_df: DataFrame, limit: int = COVERAGE_LENGTH
) -> DataFrame:
    """Return the genres (case-insensitive) with the most distinct movies."""
    coverage_df = movie_genres_df.groupBy(upper("genre").alias("genre")).agg(
        count_distinct("movie_id").alias("n_movies"), count("*").alias("n_pairs")
    )
    ranked_df = top_k(coverage_df, [desc("n_movies"), "genre"], limit, "genre_rank")
    return ranked_df.select("genre", "genre_rank", "n_movies", "n_pairs")


def top_movies_by_genre_count(
    movie_genres_df: DataFrame, titles_df: DataFrame, limit: int = LIST_LENGTH
) -> DataFrame:
    """Return the movies with the most distinct genres (case-insensitive), using the title that sorts first for each."""
    genre_sets_df = movie_genres_df.groupBy("movie_id").agg(
        sort_array(collect_set(upper("genre"))).alias("genres")
    )
    joined_df = genre_sets_df.join(
        titles_df.groupBy("movie_id").agg(F.min("title").alias("title")), "movie_id"
    )
    order_by = [desc("n_genres"), upper("title").asc_nulls_last(), "movie_id"]
    ranked_df = top_k(
        joined_df.withColumn("n_genres", size("genres")), order_by, limit, "list_rank"
    )
    return ranked_df.select("list_rank", "movie_id", "title", "n_genres", "genres")


def top_rated_per_genre(
    totals_df: DataFrame,
    movie_genres_df: DataFrame,
    limit: int = LIST_LENGTH,
    min_ratings: int = POPULAR_MIN_RATINGS,
) -> DataFrame:
    """Return each genre's top-rated movies among those with at least ``min_ratings`` ratings."""
    eligible_df = aggregate_totals(totals_df, "movie_id").where(
        isnotnull("avg_rating") & (col("n_ratings") >= min_ratings)
    )
    candidates_df = eligible_df.join(
        _distinct_movie_genres(movie_genres_df), "movie_id"
    )
    order_by = [desc("avg_rating"), desc("n_ratings"), "movie_id"]
    ranked_df = top_k_per_group(candidates_df, ["genre"], order_by, limit, "genre_rank")
    return ranked_df.select(
        "genre", "genre_rank", "movie_id", "avg_rating", "n_ratings"
    )


def estimate_distinct_raters(
    ratings_df: DataFrame, movie_genres_df: DataFrame
) -> DataFrame:
    """Estimate the number of distinct users who rated each genre by merging per-movie HyperLogLog sketches."""
    sketches_df = ratings_df.groupBy("movie_id").agg(
        hll_sketch_agg("user_id", SKETCH_BITS).alias("raters")
    )
    return (
        sketches_df.join(_distinct_movie_genres(movie_genres_df), "movie_id")
        .groupBy("genre")
        .agg(
            count("*").alias("n_rated_movies"),
            hll_sketch_estimate(hll_union_agg("raters")).alias("approx_raters"),
        )
    )
