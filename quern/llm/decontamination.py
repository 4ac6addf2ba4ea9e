"""Benchmark decontamination: find exact and fuzzy matches of benchmark items with a map-side scan of the corpus.

An item-sized window slides over each document one word at a time. Windows and items are hashed with repeated CGK
walks (see `quern.llm.cgk`), and each item that shares a key with a window is verified by exact edit distance.
Items are bucketed by length in 25% increments and indexed from both ends. One edit changes at most two word
bigrams, so a window with too few benchmark bigrams cannot match any item and is pruned before hashing.
"""

import math
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from quern.llm.batches import (
    code_points,
    to_binary_array,
    map_texts,
    lengths_to_offsets,
    broadcast_lazy,
)
from quern.llm.cgk import PADDING, WalkHashes, infix_distance
from quern.llm.rows import row_key, sanitized_text, join_on_row_key
from quern.operators.arrays import pickle_module_by_value
from quern.operators.bounded import MAX_BROADCAST_ROWS
from quern.operators.relational import (
    union_all,
    unique_column_name,
    with_column_evaluated_once,
)
from quern.workspace import materialize

BLOCK_CHARS = 2_000_000
# Longer items are indexed as n equal segments, at least one of which has no more than 1/n of the edits.
MAX_WINDOW_WORDS = 128
MATCHES_TYPE = "array<struct<item_id:bigint,edits:int>>"
_UNKNOWN_WORD_ID = PADDING + 1
_FILTER_BITS = 22
_SYMBOLS_PER_BATCH = 1 << 21
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class MatchRule:
    """Fuzzy match criteria: an item matches if editing at most ``edit_share`` of its words yields a document span.

    Exact matches are always found. Enough walks are used to reach ``recall`` at the maximum allowed edit distance.
    """

    edit_share: float = 0.2
    recall: float = 0.99

    def __post_init__(self) -> None:
        if not (0 <= self.edit_share < 0.5 and 0 < self.recall < 1):
            raise ValueError(
                "The edit share must be from 0 to below 0.5, and the recall between 0 and 1."
            )

    def edits(self, num_words: int) -> int:
        return math.floor(self.edit_share * num_words + 1e-9)


class WordSplitter:
    """Splits texts into case-folded words of letters, digits and marks. The character lookup table grows lazily."""

    def __init__(self) -> None:
        self._in_word = np.zeros(0, bool)

    def __call__(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all words and each text's offset into it."""
        chars, offsets = code_points([f"{text.casefold()} " for text in texts])
        if chars.max(initial=0) >= len(self._in_word):
            code_range = range(min(2 * int(chars.max(initial=0)), sys.maxunicode) + 1)
            self._in_word = np.array(
                [
                    unicodedata.category(chr(code_point))[0] in "LNM"
                    for code_point in code_range
                ]
            )
        separators = np.flatnonzero(~(is_word_char := self._in_word[chars]))
        lengths = np.diff(separators, prepend=-1) - 1
        return to_binary_array(
            chars[is_word_char], lengths_to_offsets(lengths[lengths > 0])
        ), np.searchsorted(separators[lengths > 0], offsets)


def _filter_slots(keys: np.ndarray) -> np.ndarray:
    return keys >> 32 - _FILTER_BITS


def _pair_slots(word_ids: np.ndarray) -> np.ndarray:
    return _filter_slots(
        word_ids[:-1] * np.uint32(0x9E3779B1) + word_ids[1:] * np.uint32(0x85EBCA6B)
    )


def _window_size(num_words: int) -> int:
    size = 1
    while (next_size := math.ceil(1.25 * size)) <= num_words:
        size = next_size
    return size


class WindowIndex:
    """An LSH index over benchmark item windows of a single size."""

    def __init__(
        self, windows: np.ndarray, item_indices: np.ndarray, edits: int, recall: float
    ) -> None:
        self.size = windows.shape[1]
        self.pairs_needed = self.size - 1 - 2 * edits
        self.hashes = WalkHashes.for_recall(self.size, edits, recall)
        keys = np.concatenate(
            [self.hashes.keys(windows[batch]) for batch in self.parts(len(windows))],
            axis=2,
        ).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = item_indices[order % len(windows)]

    def parts(self, num_windows: int) -> Iterator[slice]:
        """Return slices that split the windows into batches small enough to embed at once."""
        batch_size = max(_SYMBOLS_PER_BATCH // self.hashes.coins.size, 1)
        return (
            slice(start, start + batch_size)
            for start in range(0, num_windows, batch_size)
        )

    def collisions(
        self, windows: np.ndarray, key_filter: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (window, item) index pairs that share a hash key."""
        keys = self.hashes.keys(windows).ravel()
        candidates = np.flatnonzero(key_filter[_filter_slots(keys)])
        starts, stops = (
            np.searchsorted(self.keys, keys[candidates], side)
            for side in ("left", "right")
        )
        for window_idx, start, stop in np.column_stack(
            [candidates % len(windows), starts, stops]
        )[starts < stops].tolist():
            for item_idx in self.items[start:stop].tolist():
                yield window_idx, item_idx


class BenchmarkIndex:
    """A search index over a size-bounded block of (item_id, text) benchmark rows."""

    def __init__(self, items: list[tuple[int | None, str]], rule: MatchRule) -> None:
        self._rule = rule
        self._ids = [item_id for item_id, _ in items]
        self._split = WordSplitter()
        words, offsets = self._split([text for _, text in items])
        self._vocabulary = words.unique()
        self._items = np.split(self._symbols(words), offsets[1:-1])
        self._pair_filter, self._key_filter = np.zeros((2, 2**_FILTER_BITS), bool)
        entries_by_size = defaultdict(list)
        for item_idx, word_ids in enumerate(self._items):
            if num_segments := math.ceil(len(word_ids) / MAX_WINDOW_WORDS):
                self._pair_filter[_pair_slots(word_ids)] = True
                stride = len(word_ids) // num_segments
                window_size, edits = (
                    _window_size(stride),
                    rule.edits(len(word_ids)) // num_segments,
                )
                for start in {
                    *range(0, num_segments * stride, stride),
                    len(word_ids) - window_size,
                }:
                    entries_by_size[window_size].append(
                        (word_ids[start : start + window_size], item_idx, edits)
                    )
        self._indexes = [
            WindowIndex(
                np.array(windows),
                np.array(item_indices, np.int32),
                max(edits),
                rule.recall,
            )
            for windows, item_indices, edits in (
                zip(*entries) for entries in entries_by_size.values()
            )
        ]
        for index in self._indexes:
            self._key_filter[_filter_slots(index.keys)] = True

    def _symbols(self, words: pa.Array) -> np.ndarray:
        """Encode words as ids. Out-of-vocabulary words share one id, which does not affect distances to items."""
        return (
            pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
            + _UNKNOWN_WORD_ID
            + 1
        ).astype(np.uint32)

    def _suspects(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], list[int]]:
        """Map each candidate (document, item) pair to the start offsets of its first and last colliding windows."""
        bigram_cumsum = lengths_to_offsets(
            self._pair_filter[_pair_slots(np.pad(word_ids, (0, MAX_WINDOW_WORDS)))]
        )
        candidates: dict[tuple[int, int], list[int]] = {}
        for index in self._indexes:
            bigram_counts = (
                bigram_cumsum[index.size - 1 :][: len(word_ids)]
                - bigram_cumsum[: len(word_ids)]
            )
            starts = np.flatnonzero(bigram_counts >= index.pairs_needed)
            stops = np.minimum(
                starts + index.size, offsets[np.searchsorted(offsets, starts, "right")]
            )
            has_enough_bigrams = (
                bigram_cumsum[stops - 1] - bigram_cumsum[starts] >= index.pairs_needed
            )
            starts = starts[has_enough_bigrams]
            stops = stops[has_enough_bigrams]
            for batch in index.parts(len(starts)):
                positions = starts[batch, None] + np.arange(index.size)
                windows = np.where(
                    positions < stops[batch, None],
                    word_ids.take(positions, mode="clip"),
                    PADDING,
                )
                window_starts = starts[batch].tolist()
                doc_indices = (
                    np.searchsorted(offsets, starts[batch], "right") - 1
                ).tolist()
                for window_idx, item_idx in index.collisions(windows, self._key_filter):
                    start_range = candidates.setdefault(
                        (doc_indices[window_idx], item_idx),
                        [window_starts[window_idx]] * 2,
                    )
                    start_range[:] = min(
                        start_range[0], window_starts[window_idx]
                    ), max(start_range[1], window_starts[window_idx])
        return candidates

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the (item_id, edits) matches for each text."""
        words, offsets = self._split(texts.to_pylist())
        word_ids = self._symbols(words)
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (doc_idx, item_idx), (first_start, last_start) in self._suspects(
            word_ids, offsets
        ).items():
            pattern = self._items[item_idx].tolist()
            max_edits = self._rule.edits(len(pattern))
            margin = len(pattern) + max_edits
            span = word_ids[
                max(first_start - margin, offsets[doc_idx]) : min(
                    last_start + 2 * margin, offsets[doc_idx + 1]
                )
            ].tolist()
            if (
                len(set(pattern).difference(span))
                <= max_edits
                >= (edits := infix_distance(pattern, span))
            ):
                matches[doc_idx].append((self._ids[item_idx], edits))
        return pa.array(
            matches, pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))
        )


def _build_searches(
    benchmark_df: DataFrame, rule: MatchRule, block_chars: int
) -> Iterator[Column]:
    """Yield one search expression per block of about ``block_chars`` characters. Each item counts as at least 200."""
    items_df = benchmark_df.select(
        col("item_id").cast("bigint"), sanitized_text().alias("text")
    ).distinct()
    num_blocks = math.ceil(
        (items_df.agg(F.sum(greatest(length("text"), lit(200)))).first()[0] or 0)
        / block_chars
    )
    for block_id in range(num_blocks):
        rows = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).collect()
        index = BenchmarkIndex(sorted(map(tuple, rows), key=lambda row: row[1]), rule)
        get_search_fn = broadcast_lazy(
            benchmark_df.sparkSession, partial(getattr, index, "search")
        )
        yield map_texts(sanitized_text(), MATCHES_TYPE, get_search_fn, _CHUNK_BYTES)


def _matches_by_key(docs_df: DataFrame, searches: list[Column], name: str) -> DataFrame:
    """Aggregate all matches by document ``key``. Each search scans the documents once and materializes only its hits."""
    hit_dfs = (
        docs_df.select(row_key().alias("key"), explode(search).alias("match"))
        for search in searches
    )
    hits_df = union_all(map(materialize, hit_dfs))
    matches_df = hits_df.groupBy("key").agg(collect_set("match").alias(name))
    return (
        broadcast(matches_df) if hits_df.count() <= MAX_BROADCAST_ROWS else matches_df
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
    name: str = "matches",
) -> DataFrame:
    """Add ``matches``: the sorted (item_id, edits) of the ``benchmark_df`` rows (item_id, text) found in each text.

    Matching ignores case, punctuation and whitespace. Null texts and items with no words never match. Duplicate
    items are reported once, and a missing item id is reported as null. A benchmark of any size is processed in
    size-bounded blocks, with one scan of the documents per block. The last scan joins in the earlier hits,
    and shuffles the texts only if there are too many hits to broadcast.
    """
    temp_column = unique_column_name(docs_df, "_matches")
    empty_matches = array().cast(MATCHES_TYPE)
    *earlier_searches, last_search = list(
        _build_searches(benchmark_df, rule, block_chars)
    ) or [empty_matches]
    df = (
        join_on_row_key(
            docs_df,
            _matches_by_key(docs_df, earlier_searches, temp_column),
            temp_column,
        )
        if earlier_searches
        else docs_df.withColumn(temp_column, empty_matches)
    )
    df = with_column_evaluated_once(
        df, temp_column, concat(coalesce(temp_column, empty_matches), last_search)
    )
    return df.drop(name).withColumn(name, sort_array(temp_column)).drop(temp_column)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop documents in which `find_contamination` finds a match, leaving the rest unchanged."""
    name = unique_column_name(docs_df, "_found")
    return (
        find_contamination(docs_df, benchmark_df, rule, name=name)
        .where(F.size(name) == 0)
        .drop(name)
    )


pickle_module_by_value(__name__)
