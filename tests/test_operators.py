"""Test block-wise operators against row-by-row implementations, using skewed keys and duplicate timestamps."""

import random
from datetime import timedelta
from decimal import Decimal
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    lit,
    spark_partition_id,
    timestamp_seconds,
)

from quern.operators import documents
from quern.operators.blocks import BLOCK_COLUMN, with_blocks
from quern.operators.bounded import broadcast_if_small, collect_bounded
from quern.operators.quantiles import exact_quantiles
from quern.operators.relational import latest_per_key, top_k_per_group, union_all
from quern.operators.running import (
    RunningAggregate,
    next_non_null,
    nearest,
    previous_non_null,
    with_running_aggregates,
)
from quern.operators.throttle import throttle_per_key
from quern.operators.trailing import with_trailing_stats
from tests.support import assert_rows, timestamp_at, get_physical_plan, rows_of

SERIES_SCHEMA = "key string, ts timestamp, id bigint, value double"
TIME_GENERATORS = {
    "dense": lambda rng: rng.randrange(20_000) / 1000,
    "on a grid": lambda rng: rng.randrange(2000) / 4,
    "stuck": lambda rng: 7 if rng.random() < 0.6 else rng.randrange(600) / 10,
}


def generate_series(time_distribution: str, size: int = 1500) -> list[tuple]:
    rng = random.Random(time_distribution)
    keys = rng.choices(["hot", "warm", "cold"], [30, 10, 1], k=size)
    return [
        (
            key,
            timestamp_at(TIME_GENERATORS[time_distribution](rng)),
            2**60 + n,
            float(rng.randrange(-50, 50)),
        )
        for n, key in enumerate(keys)
    ]


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), *row[1:3]))
    return [list(group) for _, group in groupby(sorted_rows, lambda row: row[0])]


@pytest.mark.parametrize("clock", TIME_GENERATORS)
def test_running_aggregates(table, clock):
    rows = [
        (None if key == "warm" else key, ts, n, None if n % 40 else v)
        for key, ts, n, v in generate_series(clock)
    ]
    expected = []
    for group in group_by_key(rows):
        for index, row in enumerate(group):
            preceding, following = (
                [r[3] for r in frame if r[3] is not None]
                for frame in (group[:index], group[index + 1 :])
            )
            previous = preceding[-1] if preceding else None
            current = previous if row[3] is None else row[3]
            expected.append(
                (
                    *row,
                    index + 1,
                    len(group) - index,
                    current,
                    previous,
                    following[0] if following else None,
                )
            )
    value_col = col("value")
    aggregates = {
        "place": RunningAggregate(lit(1)),
        "remaining": RunningAggregate(lit(1), backward=True),
        "current": RunningAggregate(value_col, nearest),
        "before": previous_non_null(value_col),
        "after": next_non_null(value_col),
    }
    assert_rows(
        with_running_aggregates(
            table(SERIES_SCHEMA, *rows), ["key"], ["ts", "id"], aggregates
        ),
        expected,
    )


def test_blocks_stay_balanced_with_skewed_timestamps(spark):
    df = spark.range(60_000).withColumn(
        "ts", timestamp_seconds(expr("if(id % 3 = 0, 500, id % 1000)"))
    )
    block_sizes = [
        size
        for _, size in rows_of(
            with_blocks(df, ["ts", "id"]).groupBy(BLOCK_COLUMN).count()
        )
    ]
    assert max(block_sizes) < 60_000 / 16


@pytest.mark.parametrize("gap", [0.25, 1, 13])
@pytest.mark.parametrize("clock", TIME_GENERATORS)
def test_throttle(table, clock, gap):
    rows, expected = generate_series(clock), []
    for group in group_by_key(rows):
        expected.append(group[0])
        expected.extend(
            row for row in group if row[1] - expected[-1][1] >= timedelta(seconds=gap)
        )
    assert_rows(
        throttle_per_key(
            table(SERIES_SCHEMA, *rows), ["key"], ["ts", "id"], timedelta(seconds=gap)
        ),
        expected,
    )


@pytest.mark.parametrize("clock", TIME_GENERATORS)
def test_trailing_stats_include_window_bounds_and_tied_timestamps(table, clock):
    rows = generate_series(clock)
    window_duration = timedelta(seconds=5)
    expected = []
    for group in group_by_key(rows):
        for row in group:
            values = [
                other[3]
                for other in group
                if row[1] - window_duration <= other[1] <= row[1]
            ]
            expected.append(
                (
                    row[2],
                    len(values),
                    sum(values) / len(values),
                    min(values),
                    max(values),
                )
            )
    result_df = with_trailing_stats(
        table(SERIES_SCHEMA, *rows), ["key"], "ts", "value", window_duration, "span"
    )
    assert_rows(result_df.select("id", "span.*"), expected)


def test_ordered_operators_handle_empty_input(table):
    empty_df = table(SERIES_SCHEMA)
    one_second = timedelta(seconds=1)
    assert with_running_aggregates(
        empty_df, ["key"], ["ts", "id"], {"n": RunningAggregate(lit(1))}
    ).isEmpty()
    assert throttle_per_key(empty_df, ["key"], ["ts", "id"], one_second).isEmpty()
    assert with_trailing_stats(
        empty_df, ["key"], "ts", "value", one_second, "span"
    ).isEmpty()


def test_exact_quantiles_interpolate_like_numpy(table):
    rng = random.Random(1)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "zeros": [0.0, -0.0, 0.0, -1.0],
        "mostly equal": [5.0] * 400 + [rng.gauss(5, 3) for _ in range(601)],
    }
    probabilities = {"low": 0, "p10": 0.1, "p50": 0.5, "p75": 0.75, "high": 1}
    df = table(
        "key string, v double",
        *[(key, v) for key, values in groups.items() for v in values],
    )
    expected = [
        (key, *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in groups.items()
    ]
    assert_rows(exact_quantiles(df, ["key"], "v", probabilities), expected)


def test_is_json_object_requires_single_valid_object(table):
    # The malformed JSON strings are synthetic test data.
    cases = {
        ' {"a": 1}\n': True,
        "{}": True,
        "{} x": False,
        "{}{}": False,
        "{},1]": False,
        "{}]": False,
    }
    cases |= {
        "[{}]": False,
        "{'a': 1}": False,
        '{"a": NaN}': False,
        '{"a": 1': False,
        "null": False,
        "": False,
    }
    parsed_df = documents.with_parsed_json(
        table("text string", *[(text,) for text in cases]), col("text")
    )
    assert dict(rows_of(parsed_df.select("text", documents.is_json_object()))) == cases


def test_json_with_duplicate_keys_is_accepted_unless_malformed(table):
    duplicate_keys = '"x":{"k":1,"k":2}'
    cases = {
        f'{{"a":{{"b":1.50}},{duplicate_keys}}}': (True, Decimal("1.5")),
        '{"a":{"b":1,"b":2}}': (True, Decimal(2)),
    }
    cases |= {
        f"{{{duplicate_keys}}}": (True, None),
        f"{{{duplicate_keys}}} x": (False, None),
        f"[{{{duplicate_keys}}}]": (False, None),
    }
    cases |= {
        f"{{{duplicate_keys}}},{{}}": (False, None),
        f"{{{duplicate_keys},'q':1}}": (False, None),
        f"{{{duplicate_keys}": (False, None),
    }
    parsed_df = documents.with_parsed_json(
        table("text string", *zip(cases)), col("text"), ["a.b"]
    )
    actual = rows_of(
        parsed_df.select(
            "text", documents.is_json_object(), documents.get_json_decimal("a.b")
        )
    )
    assert {row[0]: row[1:] for row in actual} == cases


def test_document_fields_keep_their_json_type(table):
    cases = {
        "1.10": (Decimal("1.1"), None, None),
        "-2e2": (Decimal(-200), None, None),
        '"1"': (None, None, "1"),
        "true": (None, True, None),
        '"true"': (None, None, "true"),
        "[1]": (None, None, None),
        "null": (None, None, None),
    }
    parsed_df = documents.with_parsed_json(
        table("v string", *[(v,) for v in cases]), format_string('{"a":%s}', "v")
    )
    fields_df = parsed_df.select(
        "v",
        documents.get_json_decimal("a"),
        documents.get_json_boolean("a"),
        documents.get_json_string("a"),
    )
    assert {row[0]: row[1:] for row in rows_of(fields_df)} == cases


def test_lookup_is_broadcast_only_within_row_limit(spark):
    facts_df = spark.range(10**9)
    lookup_df = spark.range(2 * 10**6).where("id < 100")
    assert "BroadcastHashJoin" in get_physical_plan(
        facts_df.join(broadcast_if_small(lookup_df, 100), "id")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        facts_df.join(broadcast_if_small(lookup_df, 99), "id")
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_latest_per_key_preserves_nulls(table):
    df = table(
        "key string, version int, value int", ("a", 1, 5), ("a", 2, None), (None, 1, 7)
    )
    assert_rows(latest_per_key(df, ["key"], "version"), [("a", 2, None), (None, 1, 7)])


def test_group_limits_apply_before_the_shuffle(spark):
    plan = get_physical_plan(
        top_k_per_group(
            spark.range(100).withColumn("key", col("id") % 3),
            ["key"],
            ["id"],
            2,
            "rank",
        )
    )
    assert plan.index("Exchange") < plan.index("Partial")


def test_union_all_requires_at_least_one_source():
    with pytest.raises(ValueError, match="At least one source"):
        union_all([])


def test_trailing_stats_sort_a_bounded_number_of_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr("quern.operators.trailing.TASK_ROWS", 200)
    df = spark.range(4000).selectExpr(
        "id % 50 AS key", "timestamp_seconds(id) AS ts", "double(id) AS value"
    )
    result_df = with_trailing_stats(
        df, ["key"], "ts", "value", timedelta(hours=1), "span"
    )
    partition_ids, counts = zip(
        *rows_of(result_df.select(spark_partition_id(), "span.count"))
    )
    assert np.bincount(partition_ids).max() < 400 and (len(counts), max(counts)) == (
        4000,
        73,
    )
