import gc
import random
import tracemalloc
import weakref
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from quern.llm.batches import broadcast_lazy
from quern.llm.piece_model import PieceModel
from quern.llm.pieces import Transducer, decode_pieces, encode_pieces
from quern.llm.queries import PIECE_MODEL, piece_ids
from quern.llm.segments import tokenizer_file
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text, stored
from tests.support import assert_rows

TRAINING, NORMALISING = 2, 3


def encode_model_override(field_number: int, message: bytes) -> bytes:
    """Encode a protobuf field that overrides settings when appended to a serialized model."""
    length_varint = bytes(
        [len(message) & 127 | 128, len(message) >> 7 & 127 | 128, len(message) >> 14]
    )
    return bytes([field_number << 3 | 2]) + length_varint + message


def make_model_variant(name: str) -> bytes:
    model_proto = Path(tokenizer_file(PIECE_MODEL)).read_bytes()
    if name == "no bytes":
        return model_proto.replace(
            b"\x15\0\0\0\0\x18\x06", b"\x15\0\0\0\0\x18\x03"
        ) + encode_model_override(TRAINING, b"\x98\x02\0")
    nfkc = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    overrides = {
        "as it is": b"",
        "unigram": encode_model_override(TRAINING, b"\x18\x01"),
        "no prefix": encode_model_override(NORMALISING, b"\x18\0"),
        "nfkc": encode_model_override(NORMALISING, nfkc + b"\x18\x01\x20\x01\x28\x01"),
    }
    # Unigram scores are log-probabilities, so replace -1e9: the library's float32 sums would round away all other scores.
    return (
        model_proto.replace(b"\x15(kn\xce", b"\x15\0\0\xc8\xc2")
        if name == "unigram"
        else model_proto
    ) + overrides[name]


@pytest.mark.parametrize(
    "name", ["as it is", "unigram", "no prefix", "nfkc", "no bytes"]
)
def test_encode_and_decode_match_sentencepiece(name):
    reference = SentencePieceProcessor(model_proto=make_model_variant(name))
    model = PieceModel.parse(make_model_variant(name))
    rng = random.Random(2)
    transducer = Transducer(model)
    fragments = [text.replace("▁", " ") for text, _, _ in model.pieces] + [
        *" " * 3000,
        *"a=\n🙂𝒳ﬁ" * 900,
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        " " * 70,
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)),
    ]
    actual, expected = transducer.encode(pa.array(texts)).to_pylist(), reference.encode(
        texts
    )
    if name == "unigram":
        assert reference.decode(actual) == reference.decode(expected)
        actual, expected = (
            [sum(map(reference.get_score, ids)) for ids in encodings]
            for encodings in (actual, expected)
        )
    assert actual == expected
    random_ids = [
        [
            rng.randrange(259, 32000),
            *rng.choices([0, 300, 28705, *range(131, 259)], k=8),
        ]
        for _ in range(300)
    ]
    id_lists = reference.encode(texts) + random_ids
    assert transducer.decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    ).to_pylist() == list(map(reference.decode, id_lists))


def test_rejects_word_model():
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceModel.parse(
            make_model_variant("as it is")
            + encode_model_override(TRAINING, b"\x18\x03")
        )


def test_corpus_encoding_matches_sentencepiece_and_round_trips(spark, data_dir):
    reference = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    expected = []
    for doc in stored(data_dir, "documents"):
        ids = reference.encode(doc["text"])
        expected.append((doc["doc_id"], ids, len(ids), doc["text"], True))
    assert_rows(piece_ids(spark, data_dir), expected)


def test_edge_case_long_and_duplicate_rows_round_trip(table):
    texts = [*EDGE_CASE_TEXTS, "one", generate_text(1, 100_000), "ab" * 50_000]
    path = tokenizer_file(PIECE_MODEL)
    decoded = decode_pieces(
        encode_pieces(table(DOCS_SCHEMA, *((None, text) for text in texts)), path), path
    )
    assert_rows(
        decoded.select("text", "decoded"),
        [(text, (text or "").replace("▁", " ")) for text in texts],
    )


def test_decodes_null_empty_control_and_invalid_ids(table):
    ids_df = table("ids array<int>", (None,), ([],), ([1, 2],), ([None, 10**6],))
    assert_rows(
        decode_pieces(ids_df, tokenizer_file(PIECE_MODEL)).select("decoded"),
        [("",)] * 3 + [(" ⁇  ⁇ ",)],
    )


def test_encodes_large_batch_in_bounded_memory(table, monkeypatch):
    captured_funcs, arrow_udf = [], F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: captured_funcs.append(func)
        or arrow_udf(func, return_type),
    )
    encode_pieces(table(DOCS_SCHEMA), tokenizer_file(PIECE_MODEL), decode_again=True)
    [encode], texts = captured_funcs, pa.array(["the quick brown fox " * 50] * 6000)
    list(encode([texts[:1]]))
    tracemalloc.start()
    try:
        assert sum(map(len, encode([texts]))) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 16 << 20
    finally:
        tracemalloc.stop()


def test_unreferenced_transducer_is_freed_before_next_build(spark):
    build = broadcast_lazy(spark, dict)
    gc.disable()
    try:
        transducer_ref = weakref.ref(
            Transducer(PieceModel.parse(make_model_variant("as it is")))
        )
        build()
        assert transducer_ref() is None
    finally:
        gc.enable()
