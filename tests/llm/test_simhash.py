import random
import re
from itertools import combinations

import pytest
import xxhash

from quern.llm.components import find_component_roots
from quern.llm.queries import simhash_classes
from quern.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    near_duplicate_classes,
    find_near_duplicate_links,
)
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text, stored
from tests.support import assert_rows, rows_of


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def reference_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    roots = find_connected_components(fingerprints, edges)
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id]) for doc_id, _ in rows
    ]


def test_every_four_bit_combination_is_excluded_by_some_mask():
    masks = covering_masks(4)
    excluded_by = [
        sum(1 << n for n, mask in enumerate(masks) if not mask >> bit & 1)
        for bit in range(64)
    ]
    assert all(a & b & c & d for a, b, c, d in combinations(excluded_by, 4))
    assert (
        max(
            (~refined_mask % 2**64).bit_count()
            for mask in masks
            for refined_mask in covering_masks(4, mask)
        )
        <= 16
    )


@pytest.mark.parametrize("crowded_bucket", [3, 10_000])
def test_near_duplicate_links_match_brute_force_components(table, crowded_bucket):
    rng, fingerprints = random.Random(1), set()
    for centre in [0, -1, *(rng.getrandbits(63) for _ in range(4))]:
        for _ in range(70):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))
            )
            fingerprints.add(((centre ^ flip_mask) + 2**63) % 2**64 - 2**63)
    pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]
    edges = rows_of(
        find_near_duplicate_links(
            table("fingerprint bigint", *zip(fingerprints)), 4, crowded_bucket
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )


def test_connected_components_of_chain_and_star_graphs(table):
    chain = [(n, n + 1) for n in range(12)]
    star = [(500, n) for n in range(100, 300)]
    roots = find_component_roots(
        table("a bigint, b bigint", *chain, *star, *star, (900, 900), (None, 5))
    )
    assert_rows(
        roots,
        [(n, 0) for n in range(1, 13)] + [(n, 100) for n in [*range(101, 300), 500]],
    )


def test_corpus_clusters_match_reference(spark, data_dir):
    expected = reference_clusters(
        [(doc["doc_id"], doc["text"]) for doc in stored(data_dir, "documents")]
    )
    assert_rows(simhash_classes(spark, data_dir), expected)


def test_clustering_handles_edge_cases_long_texts_and_duplicates(table):
    long_text = generate_text(1, 70_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, long_text.upper() + " more"], -3),
        (0, "one"),
    ]
    assert_rows(
        near_duplicate_classes(table(DOCS_SCHEMA, *rows)), reference_clusters(rows)
    )


def test_deduplication_keeps_one_row_per_cluster(table):
    first = generate_text(1, 50)
    second = generate_text(2, 50)
    third = generate_text(3, 50)
    docs = table(
        DOCS_SCHEMA,
        (7, first),
        (7, first),
        (9, first.upper()),
        (None, first),
        (7, second),
        (None, third),
        (3, None),
    )
    assert_rows(
        drop_near_duplicates(docs), [(7, first), (7, second), (None, third), (3, None)]
    )
