"""Entry points that run the ratings reports on the ``ratings`` and ``movies`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quern.plans.ratings import genres, movies, years
from quern.plans.ratings.totals import to_rating_totals
from quern.sources.tables import read_table


def _read_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_rating_totals(read_table(spark, data_dir, "ratings"))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, average rating and rating count of every rated movie."""
    return movies.movie_stats(
        _read_rating_totals(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def movie_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by average rating, by average rating among popular movies, and by rating count."""
    return movies.build_top_lists(movie_rating_stats(spark, data_dir))


def yearly_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating stats per year, flagging the most-rated, highest-rated and lowest-rated years."""
    return years.yearly_stats(_read_rating_totals(spark, data_dir))


def focus_title_decade(
    spark: SparkSession, data_dir: str, title: str | None = None
) -> DataFrame:
    """Return the first ten years of rating stats for a title, defaulting to the most-rated one."""
    totals_df = _read_rating_totals(spark, data_dir)
    movies_df = read_table(spark, data_dir, "movies")
    if title is None:
        title = movies.choose_focus_title(totals_df, movies_df)
    return years.title_timeline(totals_df, movies_df, title)


def movie_first_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's yearly rating stats for the ten years starting with its first rating."""
    return years.first_years_stats(_read_rating_totals(spark, data_dir), "movie_id")


def movie_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per movie and listed genre."""
    return genres.explode_genres(read_table(spark, data_dir, "movies"))


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating and rating count per genre, ranked and scaled for charts."""
    return genres.genre_stats(
        _read_rating_totals(spark, data_dir), movie_genre_pairs(spark, data_dir)
    )


def genre_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen genres with the most movies."""
    return genres.top_genres_by_movie_count(movie_genre_pairs(spark, data_dir))


def top_hybrid_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies with the most genres."""
    movies_df = read_table(spark, data_dir, "movies")
    return genres.top_movies_by_genre_count(genres.explode_genres(movies_df), movies_df)


def genre_year_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating stats per genre and year, flagging each year's top-rated genre."""
    return genres.yearly_genre_ranking(
        _read_rating_totals(spark, data_dir), movie_genre_pairs(spark, data_dir)
    )


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated popular movies in each genre."""
    return genres.top_rated_per_genre(
        _read_rating_totals(spark, data_dir), movie_genre_pairs(spark, data_dir)
    )


def genre_raters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each genre."""
    return genres.estimate_distinct_raters(
        read_table(spark, data_dir, "ratings"), movie_genre_pairs(spark, data_dir)
    )
