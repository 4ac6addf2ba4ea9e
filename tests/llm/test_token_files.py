import random
import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from quern.llm.batches import lengths_to_offsets
from quern.llm.grammar import _lookup_ranks, compress
from quern.llm.queries import BYTE_TOKENIZER, stored_token_checksums
from quern.llm.segments import SegmentEncoder, tokenizer_file
from quern.llm.token_files import read_token_files, read_token_range, write_token_files
from quern.llm.token_ids import load_encoder
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text, stored
from tests.support import assert_rows, get_physical_plan, rows_of


def reference_token_ids(
    texts: list[str | None], tokenizer_name: str = BYTE_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.sampled_from([0, 1, 2, 70_000])), st.integers(1, 30))
    ),
    st.data(),
)
def test_grammar_compression_round_trips_any_range(runs, data):
    ids = np.array([n for phrase, repeats in runs for n in phrase * repeats], np.int32)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    grammar = compress(ids)
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_rank_lookup_rejects_prefilter_false_positives():
    pairs = np.array([5, 5 + 2**32, 9, 5 + 2**33, 7], np.uint64)
    assert _lookup_ranks(pairs, pairs[[2, 1]]).tolist() == [-1, 1, 0, -1, -1]
    assert _lookup_ranks(pairs, pairs[:0]).tolist() == [-1] * 5


def test_grammar_compresses_repeats_and_supports_symbols_over_16_bits():
    assert len(compress(np.zeros(100_000, np.int32)).rules) < 20
    ids = np.tile(np.random.default_rng(1).integers(0, 10**5, 80_000), 8)
    grammar = compress(ids)
    assert (
        len(grammar.alphabet) + len(grammar.rules) > 2**16
        and len(grammar.sequence) < 100
    )
    assert np.array_equal(grammar.expand(0, len(ids)), ids)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_segment_encoding_matches_full_text_tokenization(name):
    rng = random.Random(4)
    encoder = load_encoder(Path(tokenizer_file(name)).read_text("utf-8"))
    fragments = [
        *"  \n\n\t'''srtevlmd.,!-019éàñ日本🙂\u00a0\u2003\u0085\x1c’",
        "the",
        " and",
        "<|endoftext|>",
        "<|",
        "Привет",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(8000)),
    ]
    ids, offsets = encoder(pa.array(texts))
    assert [
        tokens.tolist() for tokens in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts, name)


def test_full_segment_cache_does_not_change_results():
    def encode_as_bytes(segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return np.array(list("".join(segments).encode()), np.int32), lengths_to_offsets(
            list(map(len, segments))
        )

    encoder = SegmentEncoder(
        lambda data: np.append(data == 32, True), encode_as_bytes, capacity=50
    )
    for text in [generate_text(seed % 4, 10 * seed) for seed in range(12)]:
        assert bytes(encoder(pa.array([text]))[0].tolist()).decode() == text


def test_corpus_round_trips_through_token_files(spark, data_dir):
    docs = sorted((doc["doc_id"], doc["text"]) for doc in stored(data_dir, "documents"))
    ids = [
        np.array([*tokens, 0], "<u4")
        for tokens in reference_token_ids([text for _, text in docs])
    ]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, start, len(tokens), zlib.crc32(tokens))
        for (doc_id, _), start, tokens in zip(docs, starts, ids)
    ]
    assert_rows(stored_token_checksums(spark, data_dir), expected)


def test_edge_case_rows_are_written_in_order_and_support_random_access(
    spark, table, tmp_path
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 60_000)], -4),
        (2**40, "again"),
        (2**40, "again"),
        (None, "last"),
    ]
    docs = table(DOCS_SCHEMA, *rows[::-1])
    path = str(tmp_path)
    write_token_files(
        docs, path, tokenizer_file(BYTE_TOKENIZER), end_id=7, shard_tokens=16
    )
    ids = [[*tokens, 7] for tokens in reference_token_ids([text for _, text in rows])]
    actual = rows_of(read_token_files(spark, path).orderBy("start").select("ids"))
    assert [
        np.frombuffer(token_bytes, "<u4").tolist() for (token_bytes,) in actual
    ] == ids
    stored_doc_ids = [
        pq.read_table(part)["doc_ids"].to_pylist()
        for part in sorted(tmp_path.glob("shards/*.parquet"))
    ]
    assert list(chain(*chain(*stored_doc_ids))) == [doc_id for doc_id, _ in rows]
    chunks = sorted(rows_of(read_token_range(spark, path, 5, 5000)))
    assert (
        chunks[0][0] == 5
        and list(chain(*(tokens for _, tokens in chunks))) == list(chain(*ids))[5:5000]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, path, tokenizer_file(BYTE_TOKENIZER), end_id=7)


def test_range_read_prunes_files_outside_the_range(spark, table, tmp_path):
    texts = [generate_text(seed, 5) for seed in range(40)]
    path = str(tmp_path)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(
            table(DOCS_SCHEMA, *enumerate(texts)),
            path,
            tokenizer_file(BYTE_TOKENIZER),
            end_id=0,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ids = [token for tokens in reference_token_ids(texts) for token in (*tokens, 0)]
    _, _, third_start, fourth_start, *_ = sorted(
        pq.read_table(tmp_path / "parts")["part_start"].to_pylist()
    )
    for start, stop in [
        (third_start, fourth_start),
        (third_start - 1, fourth_start + 1),
        (0, 0),
        (len(ids) - 1, len(ids) + 9),
    ]:
        chunks = sorted(rows_of(read_token_range(spark, path, start, stop)))
        assert [token for _, tokens in chunks for token in tokens] == ids[start:stop]
    plan = get_physical_plan(read_token_range(spark, path, third_start, fourth_start))
    assert "GreaterThanOrEqual(part,2), LessThanOrEqual(part,2)" in plan
