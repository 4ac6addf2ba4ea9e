"""Encode text using a ``tokenizers`` definition. Byte-level BPE models are only called for uncached segments."""

import os
from collections.abc import Callable
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from quern.llm.batches import to_binary_array, lengths_to_offsets, utf8_bytes
from quern.llm.segments import Encoded, SegmentEncoder, pair_cuts, splittable_byte_pairs
from quern.operators.arrays import pickle_module_by_value

# English contraction suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_SEGMENTS_PER_RUN, _RUNS_PER_CALL = 32, 64


def _supports_segmentation(tokenizer: Tokenizer) -> bool:
    """Return whether every token represents exactly its own bytes, regardless of context."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout
            or model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            t.lstrip or t.rstrip or t.single_word
            for t in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> dict[int, bytes]:
    """Map each token id to its bytes. The vocabulary stores printable bytes as is and remaps the rest from U+0100 up."""
    unprintable = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
    codepoint_to_byte = dict(enumerate(unprintable, 256))
    vocab_bytes = {
        i: token.translate(codepoint_to_byte).encode("latin-1")
        for token, i in tokenizer.get_vocab(False).items()
    }
    return vocab_bytes | {
        i: token.content.encode()
        for i, token in tokenizer.get_added_tokens_decoder().items()
    }


def _safe_split_points(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Mark the splits ``table`` allows, except after a character whose lead byte could start Unicode whitespace."""
    can_split = pair_cuts(table, data)
    can_split[np.flatnonzero(data == 0xC2) + 2] = False
    can_split[np.flatnonzero((data >= 0xE1) & (data <= 0xE3)) + 3] = False
    return can_split


def load_encoder(definition: str) -> Callable[[pa.Array], Encoded]:
    """Return a batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str | tuple[str, ...]) -> list[int]:
        return tokenizer.encode_batch_fast(
            [text], isinstance(text, tuple), add_special_tokens=False
        )[0].ids

    def encode_texts(texts: pa.Array) -> Encoded:
        ids = pa.array(
            [encode(text) for text in texts.to_pylist()], pa.list_(pa.int32())
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    if not _supports_segmentation(tokenizer):
        return encode_texts
    tokens = _token_bytes(tokenizer)
    token_lengths = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)])

    def encode_segments(segments: list[str]) -> Encoded:
        # The tokenizer has per-string overhead, so concatenate segments wherever no token can span the boundary.
        data, offsets = utf8_bytes(pa.array(segments, pa.large_string()))
        is_run_boundary = ~_safe_split_points(table, data)[offsets]
        is_run_boundary[::_SEGMENTS_PER_RUN] = is_run_boundary[-1] = True
        runs = (
            to_binary_array(data, offsets[is_run_boundary])
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
        )
        ids = np.fromiter(
            chain.from_iterable(map(encode, batched(runs, _RUNS_PER_CALL))), np.int32
        )
        return ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)

    # The pre-tokenizer uses lookahead after whitespace, and its handling of an apostrophe depends on the preceding text.
    table = splittable_byte_pairs([*tokens.values(), *_CONTRACTIONS])
    table[: ord(" ") + 1, :] = table[:, ord("'")] = False
    return SegmentEncoder(partial(_safe_split_points, table), encode_segments)


pickle_module_by_value(__name__)
