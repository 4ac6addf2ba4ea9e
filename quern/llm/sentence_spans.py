"""Deduplicate passages using a sliding window of sentences.

Each span of a few consecutive sentences is hashed, one corpus-wide shuffle groups equal hashes, and every
sentence in any occurrence after the first is removed. Unpunctuated text, such as a transcript, is first
split into pseudo-sentences by winnowing (Schleimer, Wilkerson and Aiken, 2003).
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    lit,
    rank,
    struct,
    when,
    xxhash64,
)

from quern.llm.batches import lengths_to_offsets, text_slices
from quern.llm.expressions import merge_ranges, replace_ranges
from quern.llm.rows import row_key, sanitized_text, join_on_row_key
from quern.operators.arrays import pickle_module_by_value

# A sentence ends at a newline, a full-width terminator, or a terminator plus any closing punctuation before whitespace.
_SENTENCE_END = re.compile(r"""[.!?…。！？\n](?:(?<=[。！？\n])\s*|["')\]”’»]*+\s+)""")
_WORD = re.compile(r"\S+")
# Longer sentences are treated as run-on text and split into parts of at most PART_WORDS words.
MAX_SENTENCE_WORDS = 50
PART_WORDS = 13
_CHUNK_BYTES = 16 << 20
_OCCURRENCES_SCHEMA = "high bigint, low bigint, id bigint, digest bigint, start int, end int, known_repeat boolean"


@dataclass(frozen=True)
class SpanRule:
    """Defines a span as ``sentences`` consecutive sentences, with two adjustments for word count.

    A span is extended until it has ``min_words`` words, since a few very short sentences can repeat by
    chance. It ends early once it has ``ample_words``, so that a passage of long sentences is not missed.
    """

    sentences: int = 3
    min_words: int = 15
    ample_words: int = 25

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.ample_words:
            raise ValueError(
                "A span needs a sentence or more, and 1 <= min_words <= ample_words."
            )

    def stops(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the exclusive end index of the shortest span starting at each sentence."""
        word_offsets = lengths_to_offsets(word_counts)
        min_stops, max_stops = (
            np.searchsorted(word_offsets, word_offsets[:-1] + n)
            for n in (self.min_words, self.ample_words)
        )
        return np.clip(
            np.arange(len(word_counts)) + self.sentences, min_stops, max_stops
        )

    def spans(
        self, word_counts: np.ndarray, doc_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return first and last indices of the shortest spans starting or ending at each sentence, within its document."""
        num_sentences = len(word_counts)
        indices = np.arange(len(word_counts))
        first_indices = np.concatenate(
            [indices, num_sentences - self.stops(word_counts[::-1])[::-1]]
        )
        last_indices = np.concatenate([self.stops(word_counts) - 1, indices])
        in_bounds = (first_indices >= 0) & (last_indices < num_sentences)
        packed_pairs = np.sort(
            first_indices[in_bounds] * num_sentences + last_indices[in_bounds]
        )
        first_indices, last_indices = np.divmod(
            packed_pairs[np.diff(packed_pairs, prepend=-1) > 0], max(num_sentences, 1)
        )
        same_doc = doc_indices[first_indices] == doc_indices[last_indices]
        return first_indices[same_doc], last_indices[same_doc]


def sentence_bounds(text: str) -> list[int]:
    """Return each sentence's start offset, then the final end offset. Sentences include trailing whitespace."""
    start = len(text) - len(text.lstrip())
    bounds = [start, *(match.end() for match in _SENTENCE_END.finditer(text, start))]
    return bounds if bounds[-1] == len(text) else [*bounds, len(text)]


def part_bounds(words: list[str]) -> list[int]:
    """Return the word index at which each part of run-on text starts, followed by the total word count.

    In each window of `PART_WORDS` words, the word with the lowest hash starts a part. A passage is therefore split
    the same way wherever it appears, except for at most that many words at either end.
    """
    hashes = np.fromiter(
        (xxhash.xxh32_intdigest(word.encode()) for word in words), np.uint32, len(words)
    )
    min_positions = sliding_window_view(hashes, PART_WORDS).argmin(axis=1)
    return np.union1d(
        min_positions + np.arange(len(min_positions)), [0, len(words)]
    ).tolist()


def iter_sentences(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """Yield (start, end, words) for each sentence, or for each part of a run-on sentence."""
    for start, end in pairwise(sentence_bounds(text)):
        words = text[start:end].split()
        if len(words) <= MAX_SENTENCE_WORDS:
            yield start, end, words
        else:
            char_offsets = [
                *(word.start() for word in _WORD.finditer(text, start, end)),
                end,
            ]
            for first, stop in pairwise(part_bounds(words)):
                yield char_offsets[first], char_offsets[stop], words[first:stop]


def _find_span_occurrences(docs: pa.RecordBatch, rule: SpanRule) -> pa.RecordBatch:
    starts, ends, word_counts, doc_offsets, sentence_hashes = (
        [],
        [],
        [],
        [0],
        bytearray(),
    )
    for text in docs["text"].to_pylist():
        for start, end, words in iter_sentences(text):
            starts.append(start)
            ends.append(end)
            word_counts.append(len(words))
            sentence_hashes += xxhash.xxh3_128_digest(" ".join(words).encode())
        doc_offsets.append(len(word_counts))
    doc_indices = np.repeat(np.arange(len(docs)), np.diff(doc_offsets))
    first_indices, last_indices = rule.spans(
        np.array(word_counts, np.int64), doc_indices
    )
    byte_ranges = zip((16 * first_indices).tolist(), (16 * last_indices + 16).tolist())
    span_hashes = np.frombuffer(
        b"".join(
            [
                xxhash.xxh3_128_digest(sentence_hashes[start:end])
                for start, end in byte_ranges
            ]
        ),
        "<i8",
    )
    occurrences = {
        "high": span_hashes[::2],
        "low": span_hashes[1::2],
        "id": docs["id"].to_numpy()[doc_indices[first_indices]],
        "digest": docs["digest"].to_numpy()[doc_indices[first_indices]],
        "start": np.array(starts, np.int32)[first_indices],
        "end": np.array(ends, np.int32)[last_indices],
    }
    return _mark_known_repeats(pa.record_batch(occurrences))


def _sorted_by(batch: pa.RecordBatch, columns: list[str]) -> pa.RecordBatch:
    return batch.sort_by([(column, "ascending") for column in columns])


def _is_group_start(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of ``columns``."""
    is_start = np.ones(len(batch), bool)
    is_start[1:] = np.any(
        [
            values[1:] != values[:-1]
            for values in map(np.asarray, batch.select(columns).columns)
        ],
        axis=0,
    )
    return is_start


def _merge_repeats(repeats: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping or adjacent repeats within each document into one row per range."""
    repeats = _sorted_by(repeats, ["id", "digest", "start"])
    # Offset each document into a disjoint range so that one running maximum works across all documents.
    base_offsets = np.cumsum(_is_group_start(repeats, ["id", "digest"])) << 32
    running_max_end = np.maximum.accumulate(base_offsets + repeats["end"].to_numpy())
    is_range_start = (
        base_offsets + repeats["start"].to_numpy() > np.append(0, running_max_end)[:-1]
    )
    ends = pa.array(
        (running_max_end - base_offsets)[np.roll(is_range_start, -1)], pa.int32()
    )
    return repeats.filter(is_range_start).drop_columns("end").append_column("end", ends)


def _mark_known_repeats(occurrences: pa.RecordBatch) -> pa.RecordBatch:
    """Keep each span's first occurrence in this chunk, and merge the rest into ranges flagged ``known_repeat``."""
    occurrences = _sorted_by(occurrences, occurrences.schema.names)
    is_first = _is_group_start(occurrences, ["high", "low"])
    repeats = _merge_repeats(
        occurrences.filter(
            ~is_first & _is_group_start(occurrences, occurrences.schema.names)
        )
    )
    combined = pa.concat_batches([occurrences.filter(is_first), repeats])
    return combined.append_column(
        "known_repeat", pa.array(np.arange(len(combined)) >= is_first.sum())
    )


def _hash_spans(
    rule: SpanRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["text"], _CHUNK_BYTES):
            yield _find_span_occurrences(batch[chunk], rule)


def find_repeated_ranges(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return the code-point ranges that repeat an earlier span, as ``removed`` per affected document ``key``.

    Only one occurrence per input chunk can be the global first. The rest are known repeats, which are merged and
    salted by document to avoid skew: a passage that makes up a third of the corpus does not overload one task.
    """
    keyed_docs = docs.select(
        row_key().alias("key"), sanitized_text().alias("text")
    ).select("key.*", "text")
    occurrences = keyed_docs.mapInArrow(partial(_hash_spans, rule), _OCCURRENCES_SCHEMA)
    salted_low = when(col("known_repeat"), xxhash64("id", "digest", "start")).otherwise(
        col("low")
    )
    occurrence_rank = rank().over(
        Window.partitionBy("high", "low").orderBy("id", "digest", "start")
    )
    return (
        occurrences.withColumn("low", salted_low)
        .withColumn("place", occurrence_rank)
        .where(col("known_repeat") | (col("place") > 1))
        .groupBy(struct("id", "digest").alias("key"))
        .agg(collect_list(struct("start", "end")).alias("ranges"))
        .select("key", merge_ranges(col("ranges")).alias("removed"))
    )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove repeated passages from ``text``; add ``removed`` (start, end in the original text) and ``removed_chars``.

    The first occurrence by id (nulls last), then offset, is kept, so repeats within a document are also removed.
    Matching ignores whitespace differences. All other text is preserved: null stays null, text too short for a span
    is unchanged, and a full duplicate becomes empty. Rows with the same id and text count as one document and get
    the same result. Sentences are only removed whole, unless they exceed `MAX_SENTENCE_WORDS` words.
    """
    removed = coalesce("removed", array().cast("array<struct<start:int,end:int>>"))
    annotated = join_on_row_key(
        docs, find_repeated_ranges(docs, rule), "removed"
    ).withColumn("removed", removed)
    return annotated.withColumns(
        {
            "text": replace_ranges(col("text"), col("removed"), lambda _: lit("")),
            "removed_chars": aggregate(
                "removed",
                lit(0).cast("bigint"),
                lambda acc, span: acc + span["end"] - span["start"],
            ),
        }
    )


pickle_module_by_value(__name__)
