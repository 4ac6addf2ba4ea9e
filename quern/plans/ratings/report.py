"""Batch ratings report: reads the two CSV files of a ratings export and writes one JSON output per result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, lit
from pyspark.sql.types import StructType

from quern.operators.relational import union_all
from quern.plans.ratings.genres import explode_genres, genre_stats
from quern.plans.ratings.movies import top_rated_movies, choose_focus_title, movie_stats
from quern.plans.ratings.totals import to_rating_totals, aggregate_totals
from quern.plans.ratings.years import title_timeline
from quern.session import run_concurrently
from quern.sources import files
from quern.sources.csv_files import read_csv, require_header
from quern.sources.json_files import (
    read_json_arrays,
    write_json_arrays,
    write_json_object,
)
from quern.sources.tables import SCHEMAS
from quern.workspace import materialize

RATINGS_FILE = "ratings.csv"
MOVIES_FILE = "movies.csv"
SEPARATORS = (",", ";")
CSV_HEADERS = {
    "ratings": ("userId", "movieId", "rating", "timestamp|rated_epoch"),
    "movies": ("movieId", "title", "genres"),
}

# Directory names of the standard export archives once extracted, in order of preference.
EXPORT_FOLDERS = ("ml-latest", "ml-latest-small", "ml-25m")

# Schemas of the JSON array outputs, keyed by directory name. 'unique' and 'focus_period' are single objects.
ARRAY_OUTPUT_SCHEMAS = {
    "movie": "movie_id bigint, title string, avg_rating double, n_ratings bigint",
    "top": "movie_id bigint, title string, avg_rating double, n_ratings bigint",
    "year": "rating_year int, avg_rating double, n_ratings bigint",
    "focus": "title string, rating_year int, avg_rating double, n_ratings bigint",
    "pairs": "movie_id bigint, title string, genre string",
    "genre": "genre string, avg_rating double, n_ratings bigint, is_top boolean",
}


def find_export(spark: SparkSession, data_dir: str) -> str:
    """Return the first directory containing both CSV files, checking ``data_dir`` and then its known subdirectories."""
    for folder in [data_dir, *(f"{data_dir}/{name}" for name in EXPORT_FOLDERS)]:
        if all(
            files.exists(spark, f"{folder}/{name}")
            for name in (RATINGS_FILE, MOVIES_FILE)
        ):
            return folder
    raise FileNotFoundError(
        f"No folder with both {RATINGS_FILE} and {MOVIES_FILE} in {data_dir}"
    )


def run_ratings_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    separator: str = ",",
    focus_title: str | None = None,
    preferred_title: str | None = None,
) -> None:
    """Write the ratings report for a CSV export, overwriting any previous outputs.

    The focus output uses ``focus_title`` if given, then ``preferred_title`` if it is in the movies table,
    and otherwise the most-rated movie. The ratings file is parsed once and aggregated by movie and year.
    An invalid header or malformed row fails the job before any output is modified.
    """
    if separator not in SEPARATORS:
        raise ValueError(
            f"The separator must be one of {SEPARATORS}, not {separator!r}."
        )
    export_dir = find_export(spark, data_dir)

    def read_table(name: str) -> DataFrame:
        path = require_header(
            spark, f"{export_dir}/{name}.csv", CSV_HEADERS[name], separator
        )
        return read_csv(spark, path, SCHEMAS[name], separator)

    totals, movies = run_concurrently(
        spark,
        lambda: materialize(
            aggregate_totals(
                to_rating_totals(read_table("ratings")), "movie_id", "rating_year"
            )
        ),
        lambda: materialize(read_table("movies")),
    )
    if focus_title is None:
        focus_title = choose_focus_title(totals, movies, preferred_title)
    stats = movie_stats(totals, movies)
    movie_genres = explode_genres(movies)
    timeline = title_timeline(totals, movies, focus_title)

    array_outputs = {
        "movie": stats.orderBy("movie_id", "title"),
        "top": top_rated_movies(stats).orderBy("list_rank"),
        "year": aggregate_totals(totals, "rating_year").orderBy("rating_year"),
        "focus": timeline.orderBy("rating_year"),
        "pairs": movie_genres.orderBy("movie_id", "genre", "title"),
        "genre": genre_stats(totals, movie_genres).orderBy("rank_by_avg"),
    }
    object_outputs = {
        "unique": movies.agg(count_distinct("movie_id").alias("unique_movies")),
        "focus_period": timeline.agg(
            lit(focus_title).alias("title"),
            F.min("start_year").alias("start_year"),
            F.min("end_year").alias("end_year"),
        ),
    }
    run_concurrently(
        spark,
        *[
            partial(write_output, df, output_dir, name)
            for name, df in array_outputs.items()
        ],
        *[
            partial(write_json_object, df, f"{output_dir}/{name}")
            for name, df in object_outputs.items()
        ],
    )


def write_output(rows: DataFrame, output_dir: str, name: str) -> None:
    """Overwrite one of the report's JSON array outputs."""
    write_json_arrays(
        rows.select(*StructType.fromDDL(ARRAY_OUTPUT_SCHEMAS[name]).names),
        f"{output_dir}/{name}",
    )


def read_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read one of the report's JSON array outputs."""
    return read_json_arrays(spark, f"{output_dir}/{name}", ARRAY_OUTPUT_SCHEMAS[name])


def read_ratings_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a report into one DataFrame. ``report`` identifies each row's source output; unused columns are null."""
    outputs = {
        name: read_output(spark, output_dir, name) for name in ARRAY_OUTPUT_SCHEMAS
    }
    outputs["unique"] = spark.read.json(f"{output_dir}/unique", "unique_movies bigint")
    labelled_dfs = [df.withColumn("report", lit(name)) for name, df in outputs.items()]
    count = coalesce("n_ratings", "unique_movies").alias("n")
    return union_all(labelled_dfs, fill_missing=True).select(
        "report", "movie_id", "title", "genre", "rating_year", "avg_rating", count
    )
