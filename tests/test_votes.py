import json

import pytest

from quern.plans.votes import board, queries, requests, sql, tally, updates
from quern.plans.votes.catalog import Catalog
from tests.support import CATALOG_SCHEMA, assert_rows, timestamp_at, make_vote_frame

UPDATES_SCHEMA = (
    "log_offset bigint, topic string, vote_option string, vote_count int, "
    "city string, zip_code int, updated_at timestamp"
)


@pytest.fixture(scope="module")
def catalog(table):
    cities = [
        (1, "city", "Næs", "Naes", 1000, None),
        (2, "city", "Næs", "Naes", 2000, None),
    ]
    parties = [
        (3, "party", "One", None, None, "æ"),
        (4, "party", "Two", None, None, "B"),
    ]
    return Catalog.from_entries(table(CATALOG_SCHEMA, *cities, *parties))


def test_requests_explode_to_one_vote_per_city(table, catalog):
    schema = "request_id bigint, received_at timestamp, vote_option string, target_topics array<string>"
    vote_requests = table(
        schema,
        (1, timestamp_at(0), " æ", [" næs ", "2000", "1000-NAES", None, "nowhere"]),
        (2, timestamp_at(0), "b", ["", "01000"]),
        (3, timestamp_at(0), "B", None),
        (4, timestamp_at(0), "Two", ["1000"]),
    )
    votes = requests.explode_to_votes(
        requests.validate_requests(vote_requests, catalog).where(
            requests.is_accepted()
        ),
        catalog,
    )
    assert_rows(
        votes.select("request_id", "record_key", "city_topic"),
        [
            (1, "1000|Æ", "1000-naes"),
            (1, "2000|Æ", "2000-naes"),
            (2, "GLOBAL|B", None),
            (3, "GLOBAL|B", None),
        ],
    )


def test_malformed_text_keys_are_dropped(table):
    keys = [
        "G|A|B",
        "C|x|A|B",
        "C|x:y|A",
        "C| |A",
        "C|:x|A",
        "C|x",
        "C|x|",
        "G|",
        "X|A",
        "G",
        "",
    ]
    parsed = tally.parse_text_keys(
        table("tally_key string, vote_count bigint", *[(key, 1) for key in keys])
    )
    assert_rows(
        parsed.select("tally_key", "city_topic", "vote_option"),
        [("G|A|B", None, "A|B"), ("C|x|A|B", "x", "A|B"), ("C|x:y|A", "x", "y:A")],
    )


def test_party_results_have_no_leader_without_votes(table, catalog):
    update_log = table(
        UPDATES_SCHEMA,
        (1, "vote-totals", "B", 5, None, None, timestamp_at(9)),
        (2, "vote-totals", "b", 0, None, None, timestamp_at(0)),
    )
    overall_totals = updates.get_latest_overall_totals(
        updates.get_overall_updates(update_log)
    )
    city_updates = updates.get_city_updates(update_log)
    assert_rows(
        board.party_results(overall_totals, city_updates, catalog),
        [(letter, 0, 0.0, "0% of votes", False, 0, 0, None) for letter in "æB"],
    )


def test_sync_snapshot_applies_inserts_updates_and_deletes(table, tmp_path):
    def sync_and_verify(**counts):
        rows = [("t", key, count) for key, count in counts.items()]
        result = updates.sync_snapshot(
            table("topic string, sync_key string, vote_count int", *rows), str(tmp_path)
        )
        assert_rows(result.stored, rows)
        return result.changed, {
            row.sync_key: row.action for row in result.actions.collect()
        }

    assert sync_and_verify(A=1, B=2, C=3) == (True, dict.fromkeys("ABC", "insert"))
    assert sync_and_verify(A=1, B=0) == (
        True,
        {"A": "same", "B": "update", "C": "delete"},
    )
    assert sync_and_verify(A=1, B=0) == (False, dict.fromkeys("AB", "same"))
    assert sync_and_verify(C=3) == (True, {"A": "delete", "B": "delete", "C": "insert"})


SAMPLE_CITY = {"realcityname": "Næs", "ASCIICITYNAME": "Naes", "ZipCode": 1000}


def load_catalog(spark, catalog_dir, cities, letters):
    (catalog_dir / "cities.json").write_text(json.dumps(cities))
    (catalog_dir / "parties.json").write_text(
        json.dumps([{"partyLetter": letter} for letter in letters])
    )
    return Catalog.load(
        spark, str(catalog_dir / "cities.json"), str(catalog_dir / "parties.json")
    )


def test_catalog_field_names_are_case_insensitive(spark, tmp_path):
    assert_rows(
        load_catalog(spark, tmp_path, [SAMPLE_CITY], ["Ø", " ", "y"]).listing(),
        [
            (1, "city", "1000-naes", "1000 - Næs", 1),
            (3, "party", "y", None, 1),
            (1, "party", "Ø", None, 2),
        ],
    )


@pytest.mark.parametrize(
    ("cities", "letters", "problem"),
    [
        ([], "A", "city catalog is empty"),
        ([SAMPLE_CITY], " ", "party catalog is empty"),
        ([SAMPLE_CITY, SAMPLE_CITY], "A", "'1000-NAES' more than once"),
        ([SAMPLE_CITY], "øØ", "'Ø' more than once"),
    ],
)
def test_invalid_catalogs_are_rejected(spark, tmp_path, cities, letters, problem):
    with pytest.raises(ValueError, match=problem):
        load_catalog(spark, tmp_path, cities, letters)


def test_missing_catalog_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Catalog.load(
            spark, str(tmp_path / "cities.json"), str(tmp_path / "parties.json")
        )


def test_lead_timeline_tracks_leader_changes_and_breaks_ties_alphabetically(
    table, catalog
):
    vote_events = [(0, "Z"), (60, "Æ"), (119, "Æ"), (120, "B"), (180, "B"), (300, "Z")]
    votes = table(
        "logged_at timestamp, vote_option string",
        *[(timestamp_at(seconds), option) for seconds, option in vote_events]
    )
    minute_rows = [
        (0, 1, None, 0, False),
        (1, 3, "Æ", 2, True),
        (2, 4, "Æ", 2, False),
        (3, 5, "B", 2, True),
    ]
    expected = [
        (timestamp_at(60 * minute), *rest)
        for minute, *rest in [*minute_rows, (5, 6, "B", 2, False)]
    ]
    assert_rows(tally.lead_timeline(votes, catalog), expected)
