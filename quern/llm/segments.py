"""Segment-based tokenisation: split texts at boundaries no token can span, and encode each distinct segment once."""

import os
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quern.llm.batches import to_binary_array, utf8_bytes
from quern.operators.arrays import pickle_module_by_value

MAX_CACHED_SEGMENTS = 1_200_000

# The concatenated token ids of several texts, and the offset of each text.
Encoded = tuple[np.ndarray, np.ndarray]


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def splittable_byte_pairs(tokens: Iterable[bytes]) -> np.ndarray:
    """Build a byte-pair lookup table: True where the second byte starts a character and no token contains the pair."""
    table = np.ones((256, 256), bool)
    table[:, 0x80:0xC0] = False
    for pair in {pair for token in tokens for pair in zip(token, token[1:])}:
        table[pair] = False
    return table


def pair_cuts(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets, including the end offset, at which ``table`` allows a split."""
    split_mask = np.ones(len(data) + 1, bool)
    split_mask[1:-1] = table.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    return split_mask


class SegmentEncoder:
    """Encodes texts using a bounded segment cache. The cache contents never affect the result."""

    def __init__(
        self,
        find_splits: Callable[[np.ndarray], np.ndarray],
        encode_segments: Callable[[list[str]], Encoded],
        capacity: int = MAX_CACHED_SEGMENTS,
    ) -> None:
        self._find_cuts = find_splits
        self._encode_segments = encode_segments
        self._capacity = capacity
        self._segments = self._codes = pa.array([], pa.large_binary())

    def _codes_of(self, distinct_segments: pa.Array) -> pa.Array:
        matches = (
            pc.index_in(self._segments, distinct_segments)
            .fill_null(len(distinct_segments))
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_segments) + 1, -1)
        cache_indices[matches] = np.arange(len(matches))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(matches) + np.arange(len(misses))
        uncached = distinct_segments.take(misses)
        encoded = self._encode_segments(
            uncached.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        segments = pa.concat_arrays([self._segments, uncached])
        codes = pa.concat_arrays([self._codes, to_binary_array(*encoded)])
        # The earliest segments tend to be the most frequent, so a full cache evicts its newer half.
        cache_size = (
            len(segments) if len(segments) <= self._capacity else self._capacity // 2
        )
        cache_size = min(
            cache_size,
            np.searchsorted(utf8_bytes(segments)[1], 16 * self._capacity, "right") - 1,
        )
        self._segments, self._codes = segments[:cache_size], codes[:cache_size]
        return codes.take(cache_indices[:-1])

    def __call__(self, texts: pa.Array) -> Encoded:
        data, text_offsets = utf8_bytes(texts)
        split_mask = self._find_cuts(data)
        split_mask[text_offsets] = True
        segment_offsets = np.flatnonzero(split_mask)
        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        codes, code_offsets = utf8_bytes(
            self._codes_of(segments.dictionary).take(segments.indices)
        )
        return (
            codes.view(np.int32),
            code_offsets[np.searchsorted(segment_offsets, text_offsets)] // 4,
        )


pickle_module_by_value(__name__)
