import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement, pairwise

from hypothesis import given
from hypothesis import strategies as st

from quern.llm.queries import balanced_shards
from quern.llm.sharding import (
    assign_shards,
    greedy_boundaries,
    minimax_boundaries,
    find_min_capacity,
)
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, stored
from tests.support import assert_rows, rows_of


def sizes_to_ranges(sizes) -> list[tuple[int, int]]:
    return list(pairwise(accumulate(sizes, initial=0)))


@given(st.lists(st.integers(1, 40), min_size=1, max_size=8), st.integers(1, 4))
def test_max_shard_size_and_capacity_match_brute_force_minimum(sizes, num_shards):
    groups, total = sizes_to_ranges(sizes), sum(sizes)

    def max_shard_size(boundaries: list[int], exclude=()) -> int:
        return max(
            (b - a for a, b in pairwise([0, *boundaries]) if (a, b) not in exclude),
            default=0,
        )

    candidates = [
        [*boundaries, total]
        for boundaries in combinations_with_replacement(
            accumulate(sizes), num_shards - 1
        )
    ]
    capacity = find_min_capacity(groups, total, num_shards)
    actual = greedy_boundaries(groups, total, capacity, num_shards)
    assert actual in candidates and max_shard_size(actual) == min(
        map(max_shard_size, candidates)
    )
    assert capacity == min(
        max_shard_size(boundaries, exclude=groups) for boundaries in candidates
    )


def test_partial_group_lookup_matches_full_scan_boundaries(table):
    rng = random.Random(5)
    ranges = sizes_to_ranges(int(50 * rng.paretovariate(1.3)) for _ in range(3000))
    total = ranges[-1][1]
    rows = [(start, end, end - start) for start, end in ranges]
    expected = greedy_boundaries(ranges, total, find_min_capacity(ranges, total, 7), 7)
    for search_radius in (1, 64):
        assert (
            minimax_boundaries(
                table("start bigint, end bigint, size bigint", *rows), 7, search_radius
            )
            == expected
        )


def test_corpus_shards_are_contiguous_and_balanced(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in stored(data_dir, "documents")
    }
    shard_sizes = Counter()
    group_sizes = Counter()
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for doc_id, size, crc, size_model, shard, slot, growth in sorted(
        rows_of(balanced_shards(spark, data_dir))
    ):
        text = texts.pop(doc_id)
        assert (size, crc, size_model, growth) == (
            len(text) + 1,
            zlib.crc32(text),
            "bytes",
            None,
        )
        shard_sizes[shard] += size
        group_sizes[text] += size
        shards_by_text[text].add(shard)
        slots_by_shard[shard].append(slot)
    shard_order = [shard for (shard,) in shards_by_text.values()]
    assert (
        not texts
        and shard_order == sorted(shard_order)
        and set(shard_order) == set(range(16))
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert max(shard_sizes.values()) == find_min_capacity(
        sizes_to_ranges(group_sizes.values()), group_sizes.total(), 16
    )


def test_oversized_group_is_not_split_and_duplicates_get_distinct_slots(table):
    docs = table(
        DOCS_SCHEMA,
        (1, None),
        (2, "x" * 99),
        (3, "ab"),
        (4, "x" * 99),
        (4, "x" * 99),
        (5, ""),
    )
    sharded_df = assign_shards(docs, 4).drop("text_crc32")
    assert_rows(
        sharded_df,
        [
            (1, 1, 0, 0),
            (5, 1, 0, 1),
            (2, 100, 1, 0),
            (4, 100, 1, 1),
            (4, 100, 1, 2),
            (3, 3, 2, 0),
        ],
    )


def test_skewed_duplicate_group_leaves_other_shards_balanced(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id",
        "lpad(if(id BETWEEN 2400 AND 8399 AND id % 2 = 0, -1, id), 9, '.') AS text",
    )
    shard_sizes = sorted(
        size
        for _, size in rows_of(assign_shards(docs, 16).groupBy("shard").sum("size"))
    )
    assert len(shard_sizes) == 16 and shard_sizes[-1] == 30_000
    assert shard_sizes[-2] <= 1.1 * 60_000 / 15


def test_rows_with_null_ids_are_assigned_slots(table):
    rows = rows_of(
        assign_shards(
            table(DOCS_SCHEMA, *((None, text) for text in EDGE_CASE_TEXTS)), 1
        )
    )
    assert sorted(slot for *_, slot in rows) == list(range(len(EDGE_CASE_TEXTS)))
