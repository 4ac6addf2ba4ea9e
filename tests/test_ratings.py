import json

import pytest
from py4j.protocol import Py4JJavaError

from quern.cli import main
from quern.plans.ratings import queries, sql
from quern.plans.ratings.dashboard import run_ratings_dashboard
from quern.plans.ratings.movies import choose_focus_title
from quern.plans.ratings.report import run_ratings_report
from quern.plans.ratings.totals import to_rating_totals
from quern.plans.ratings.years import title_timeline, yearly_stats
from quern.sources.tables import SCHEMAS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    rows_of,
    run_sql,
)

RATINGS = SCHEMAS["ratings"]
MOVIES = SCHEMAS["movies"]
NEW_YEAR_2001, YEAR = 978_307_200, 366 * 86_400

SQL_BY_QUERY = {
    queries.movie_rating_stats: sql.MOVIE_RATING_STATS,
    queries.movie_top_lists: sql.MOVIE_TOP_LISTS,
    queries.yearly_rating_stats: sql.YEARLY_RATING_STATS,
    queries.focus_title_decade: sql.FOCUS_TITLE_DECADE,
    queries.movie_first_decade: sql.MOVIE_FIRST_DECADE,
    queries.movie_genre_pairs: sql.MOVIE_GENRE_PAIRS,
    queries.genre_rating_stats: sql.GENRE_RATING_STATS,
    queries.genre_coverage: sql.GENRE_COVERAGE,
    queries.top_hybrid_movies: sql.TOP_HYBRID_MOVIES,
    queries.genre_year_leaders: sql.GENRE_YEAR_LEADERS,
    queries.top_movies_per_genre: sql.TOP_MOVIES_PER_GENRE,
}


@pytest.mark.parametrize("report", SQL_BY_QUERY)
def test_report_matches_sql(spark, data_dir, report):
    assert_matches_sql(report(spark, data_dir), data_dir, SQL_BY_QUERY[report])


def test_approx_rater_counts_are_within_tolerance(spark, data_dir):
    actual = sorted(rows_of(queries.genre_raters_approx(spark, data_dir)))
    exact = sorted(rows_of(run_sql(data_dir, sql.EXACT_GENRE_RATERS)))
    assert actual == [
        (genre, movie_count, pytest.approx(rater_count, rel=0.05, abs=2))
        for genre, movie_count, rater_count in exact
    ]


def test_ratings_are_column_pruned_and_aggregated_before_join(spark, data_dir):
    plan = get_physical_plan(queries.movie_rating_stats(spark, data_dir))
    assert "struct<movie_id:bigint,rating:double>" in plan
    assert plan.index("Join") < plan.index("HashAggregate")


def test_yearly_stats_handle_ties_nulls_and_half_up_rounding(table):
    midpoint_rows = [(1, 1, 3.5 if n < 138 else 3.0, NEW_YEAR_2001) for n in range(200)]
    previous_year_rows = [(*row[:3], NEW_YEAR_2001 - 1) for row in midpoint_rows]
    undated_rows = [(1, 1, None, None)] * 1000
    assert_rows(
        yearly_stats(
            to_rating_totals(
                table(RATINGS, *midpoint_rows, *previous_year_rows, *undated_rows)
            )
        ),
        [
            (2000, 3.345, 200, 1.0, True, True, True, "200", "3.35"),
            (2001, 3.345, 200, 1.0, False, False, False, "200", "3.35"),
            (None, None, 1000, None, False, False, False, "1,000", None),
        ],
    )


def test_title_timeline_aggregates_across_movie_ids_for_first_decade(table):
    ratings = [(1, 1, 4.0, 0), (1, 2, 1.0, 0), (1, 2, None, 9), (1, 1, 5.0, 10)]
    totals_df = to_rating_totals(
        table(RATINGS, *[(*row[:3], NEW_YEAR_2001 + row[3] * YEAR) for row in ratings])
    )
    movies_df = table(MOVIES, (1, "Twin", None), (1, "Twin", None), (2, "Twin", None))
    assert_rows(
        title_timeline(totals_df, movies_df, "Twin"),
        [
            (2001, "Twin", 2001, 2010, 3.0, 3, 0.0, 35.0),
            (2010, "Twin", 2001, 2010, None, 1, 100.0, None),
        ],
    )


def test_focus_title_fallbacks(table):
    totals_df = to_rating_totals(table(RATINGS, (1, 2, 3.0, 0), (1, 1, 3.0, 0)))
    movies_df = table(MOVIES, (1, "B", None), (1, "A", None), (2, "Liked", None))
    assert choose_focus_title(totals_df, movies_df, preferred="Liked") == "Liked"
    assert choose_focus_title(totals_df, movies_df, preferred="Unlisted") == "A"
    assert choose_focus_title(totals_df, movies_df.where("movie_id = 2")) == "Unknown"


@pytest.fixture
def export(tmp_path):
    """Create a data folder with only ratings.csv at its root and a complete export in a subfolder."""
    (tmp_path / "ratings.csv").write_text(
        "userId;movieId;rating;timestamp\n9;9;1.0;0\n"
    )
    (tmp_path / "ml-25m").mkdir()
    (tmp_path / "ml-25m/ratings.csv").write_text(
        "userId;movieId;rating;timestamp\n1;1;4.0;0\n2;1;3.0;0\n1;2;5.0;0\n"
    )
    (tmp_path / "ml-25m/movies.csv").write_text(
        'movieId;title;genres\n1;"A ""B""; C";Farce|Saga\n2;D;Saga\n3;E;\n'
    )
    return tmp_path


def output(folder):
    parts = [json.loads(part.read_text()) for part in sorted(folder.glob("part-*"))]
    return parts[0] if isinstance(parts[0], dict) else sum(parts, [])


def test_report_is_overwritten_on_rerun_and_read_by_dashboard(spark, export):
    output_dir = export / "report"
    main(
        [
            "ratings-report",
            "--data-dir",
            str(export),
            "--output-dir",
            str(output_dir),
            "--separator",
            ";",
        ]
    )
    assert output(output_dir / "unique") == {"unique_movies": 3}
    assert output(output_dir / "focus_period") == {
        "title": 'A "B"; C',
        "start_year": 1970,
        "end_year": 1979,
    }
    assert [row["title"] for row in output(output_dir / "top")] == ["D", 'A "B"; C']
    assert [(row["genre"], row["is_top"]) for row in output(output_dir / "genre")] == [
        ("Saga", True),
        ("Farce", False),
    ]

    run_ratings_report(spark, str(export), str(output_dir), ";", focus_title="E")
    assert output(output_dir / "focus") == []
    assert output(output_dir / "focus_period") == {
        "title": "E",
        "start_year": None,
        "end_year": None,
    }
    assert_rows(run_ratings_dashboard(spark, str(output_dir)), [(2, 3, 4.0, 3, 2, 2)])


def test_report_validates_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ratings.csv"):
        run_ratings_report(spark, str(tmp_path), str(tmp_path / "out"))
    with pytest.raises(ValueError, match="separator"):
        run_ratings_report(spark, str(tmp_path), str(tmp_path / "out"), separator="|")


def test_dashboard_returns_zeros_for_empty_report(spark, tmp_path):
    (tmp_path / "movie").write_text("[null]")
    (tmp_path / "pairs").write_text("[]")
    assert_rows(run_ratings_dashboard(spark, str(tmp_path)), [(0, 0, 0.0, 0, 0, 0)])


def test_top_lists_scan_ratings_once(spark, small_dir):
    top_lists_df = queries.movie_top_lists(spark, small_dir)
    top_lists_df.collect()
    final_plan = get_physical_plan(top_lists_df).partition("Initial Plan")[0]
    assert (
        len(
            [
                line
                for line in final_plan.splitlines()
                if "FileScan" in line and "rating#" in line
            ]
        )
        == 1
    )


# These CSV exports are intentionally malformed.
@pytest.mark.parametrize(
    ("ratings", "complaint"),
    [
        ("userId;movieId;rating;timestamp\n1;1;4.0;0\n", "Expected the columns"),
        ("movieId,userId,rating,timestamp\n1,1,4.0,0\n", "Expected the columns"),
        ("userId,movieId,rating,timestamp\n1,1,good,0\n", "MALFORMED_RECORD"),
    ],
)
def test_report_fails_on_malformed_export_before_writing(
    spark, tmp_path, ratings, complaint
):
    (tmp_path / "ratings.csv").write_text(ratings)
    (tmp_path / "movies.csv").write_text("movieId,title,genres\n1,A,Saga\n")
    with pytest.raises((ValueError, Py4JJavaError), match=complaint):
        run_ratings_report(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
