import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from quern.llm.cgk import WalkHashes, embed, infix_distance
from quern.llm.decontamination import (
    BenchmarkIndex,
    MatchRule,
    drop_contaminated,
    find_contamination,
)
from quern.llm.queries import contamination_report
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text, stored
from tests.support import assert_rows, rows_of

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=80),
)
def test_infix_distance_matches_reference(pattern, text):
    assert infix_distance(pattern, text) == reference_edit_distance(pattern, text)


def test_cgk_embedding_preserves_symbol_order():
    window = np.random.default_rng(0).integers(1, 2**32, (1, 20), dtype=np.uint32)
    for embedding in embed(window, WalkHashes.draw(20, range(10)).coins)[:, :, 0].T:
        visited = list(dict.fromkeys(embedding.tolist()))
        assert len(visited) > 8 and visited == [*window[0].tolist(), 0][: len(visited)]


def test_recall_with_max_allowed_edits():
    rng = random.Random(7)
    items = [
        generate_text(n, rng.choice([rng.randint(5, 70)] * 9 + [300]))
        for n in range(300)
    ]
    texts = []
    for n, item in enumerate(items):
        words = item.split()
        for _ in range(len(words) // 5):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], ["other"], ["other", words[pos]]])
        texts.append(
            " ".join(
                [
                    generate_text(-n - 500, rng.randrange(9)),
                    *words,
                    generate_text(-n - 900, rng.randrange(9)),
                ]
            )
        )
    results = (
        BenchmarkIndex(list(enumerate(items)), MatchRule())
        .search(pa.array(texts))
        .to_pylist()
    )
    for n, matches in enumerate(results):
        assert matches in (
            [],
            [
                {
                    "item_id": n,
                    "edits": reference_edit_distance(
                        items[n].split(), texts[n].split()
                    ),
                }
            ],
        )
    assert sum(map(bool, results)) >= 0.99 * len(items)


def test_contamination_report_matches_brute_force_search(spark, data_dir):
    def load_words_by_id(table_name: str, id_column: str) -> dict[int, list[str]]:
        return {
            row[id_column]: re.findall(r"[^\W_]+", row["text"].casefold())
            for row in stored(data_dir, table_name)
        }

    items = load_words_by_id("benchmark", "item_id")
    expected = []
    for doc_id, words in load_words_by_id("documents", "doc_id").items():
        doc_vocab = set(words)
        candidate_ids = [
            n
            for n in sorted(items)
            if len(set(items[n]) - doc_vocab) <= len(items[n]) // 5
        ]
        distances = {n: reference_edit_distance(items[n], words) for n in candidate_ids}
        matches = [
            {"item_id": n, "edits": edits}
            for n, edits in distances.items()
            if edits <= len(items[n]) // 5
        ]
        expected.append((doc_id, bool(matches), len(matches), matches))
    assert any(row[1] for row in expected)
    assert_rows(contamination_report(spark, data_dir), expected)


def test_blockwise_search_handles_edge_case_rows(table):
    first = generate_text(1, 20)
    second = generate_text(2, 40)
    benchmark = table(
        ITEMS_SCHEMA,
        (1, first),
        (1, first),
        (None, second),
        (3, None),
        (4, "?!"),
        (5, "straße i̇stanbul"),
    )
    halves = first.split()[:10], first.split()[10:]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, halves),
        f"{generate_text(3, 80_000)} {first.upper().replace(' ', '!! ')}\n{second}",
    ]
    result = find_contamination(
        table(DOCS_SCHEMA, *enumerate(texts)).coalesce(1), benchmark, block_chars=400
    )
    matches = {
        doc_id: [match["item_id"] for match in doc_matches]
        for doc_id, _, doc_matches in rows_of(result)
        if doc_matches
    }
    assert matches == {5: [5], len(texts) - 1: [None, 1]}


def test_blockwise_search_matches_single_block_without_materializing_corpus(
    spark, table, tmp_path
):
    items = [generate_text(seed, 20) for seed in range(8)]
    benchmark = table(ITEMS_SCHEMA, *enumerate(items))
    all_items_text = " ".join(items)
    rows = [
        (1, all_items_text),
        (1, all_items_text),
        (1, items[2]),
        (None, items[5]),
        (2, None),
        (3, generate_text(99, 40)),
    ]
    table(DOCS_SCHEMA, *rows).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs").selectExpr(
        "*", "7 AS key", "8 AS _matches"
    )
    single_block = find_contamination(docs, benchmark)
    multi_block = find_contamination(docs, benchmark, block_chars=500)
    assert sorted(map(repr, multi_block.collect())) == sorted(
        map(repr, single_block.collect())
    )
    assert sorted(len(row.matches) for row in multi_block.collect()) == [
        0,
        0,
        1,
        1,
        8,
        8,
    ]
    assert sorted(multi_block.inputFiles()) == sorted(docs.inputFiles())


def test_drops_only_contaminated_rows(table):
    clean_rows = [(1, None), (None, generate_text(2, 30)), (2, ""), (2, "")]
    docs = table(DOCS_SCHEMA, *clean_rows, (3, generate_text(1, 30)))
    assert_rows(
        drop_contaminated(docs, table(ITEMS_SCHEMA, (1, generate_text(1, 20)))),
        clean_rows,
    )
    assert drop_contaminated(docs, table(ITEMS_SCHEMA)).count() == 5
