import re
from itertools import pairwise

import xxhash

from quern.llm.queries import texts_without_repeats
from quern.llm.sentence_spans import SpanRule, remove_repeated_spans, sentence_bounds
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    sentences,
    stored,
)
from tests.support import assert_rows


def reference_split_sentence(sentence: str) -> list[str]:
    words = re.findall(r"\S+\s*", sentence)
    if len(words) <= 50:
        return [sentence]
    hashes = [xxhash.xxh32_intdigest(word.strip().encode()) for word in words]
    split_points = {
        min(range(n, n + 13), key=hashes.__getitem__) for n in range(len(words) - 12)
    }
    return [
        "".join(words[a:b]) for a, b in pairwise(sorted({0, *split_points, len(words)}))
    ]


def reference_remove_spans(rows: list[tuple]) -> list[tuple]:
    def meets_min_length(window: list[str]) -> bool:
        word_count = len(" ".join(window).split())
        return word_count >= 25 or (word_count >= 15 and len(window) >= 3)

    seen, results = set(), []
    for doc_id, text in sorted(rows):
        bounds = sentence_bounds(text)
        chunks = [
            chunk
            for a, b in pairwise(bounds)
            for chunk in reference_split_sentence(text[a:b])
        ]
        spans, duplicate_indices = set(), set()
        for i in range(len(chunks)):
            spans.add(
                next(
                    (
                        (i, j)
                        for j in range(i + 1, len(chunks) + 1)
                        if meets_min_length(chunks[i:j])
                    ),
                    None,
                )
            )
            spans.add(
                next(
                    (
                        (j, i + 1)
                        for j in range(i, -1, -1)
                        if meets_min_length(chunks[j : i + 1])
                    ),
                    None,
                )
            )
        for start, stop in sorted(spans - {None}):
            span_key = tuple(tuple(chunk.split()) for chunk in chunks[start:stop])
            duplicate_indices.update(range(start, stop) if span_key in seen else ())
            seen.add(span_key)
        results.append(
            (
                doc_id,
                text[: bounds[0]]
                + "".join(
                    chunk
                    for i, chunk in enumerate(chunks)
                    if i not in duplicate_indices
                ),
            )
        )
    return results


def test_splits_sentences_on_punctuation_and_line_breaks():
    text = ' Pi is 3.14, "right?" Yes!  Next\n\nline。終 end'
    result = [text[a:b] for a, b in pairwise(sentence_bounds(text))]
    assert result == ['Pi is 3.14, "right?" ', "Yes!  ", "Next\n\n", "line。", "終 end"]


def test_corpus_deduplication_matches_sequential_reference(spark, data_dir):
    expected = reference_remove_spans(
        [(doc["doc_id"], doc["text"]) for doc in stored(data_dir, "documents")]
    )
    assert_rows(
        texts_without_repeats(spark, data_dir).select("doc_id", "text"), expected
    )


def test_removes_only_later_occurrences(table):
    passage = " ".join(sentences(1, 4))
    two_sentences = " ".join(sentences(1, 2))
    docs = table(
        DOCS_SCHEMA,
        (2, f"🙂 Before. {passage.replace(' ', '  ')} \ufeffAfter."),
        (1, f"{passage}\n{passage}"),
        (1, f"{passage}\n{passage}"),
        (3, f"Too short to count. {two_sentences}"),
        (None, passage),
    )
    result = remove_repeated_spans(docs.repartition(3)).select(
        "doc_id", "text", "removed_chars"
    )
    first_row = (1, f"{passage}\n", len(passage))
    double_spaced_row = (
        2,
        "🙂 Before. \ufeffAfter.",
        len(passage) + passage.count(" ") + 1,
    )
    assert_rows(
        result,
        [
            first_row,
            first_row,
            double_spaced_row,
            (3, f"Too short to count. {two_sentences}", 0),
            (None, "", len(passage)),
        ],
    )


def test_span_rule_controls_min_length(table):
    long_sentence = sentences(2, 1, words=30)[0]
    short_text = "Yes. No. Well."
    docs = table(
        DOCS_SCHEMA,
        (1, long_sentence),
        (2, long_sentence),
        (3, short_text),
        (4, short_text),
    )
    assert_rows(
        remove_repeated_spans(docs).select("text"),
        [(long_sentence,), ("",), (short_text,), (short_text,)],
    )
    three_sentence_rule = SpanRule(sentences=3, min_words=1, ample_words=10**9)
    assert_rows(
        remove_repeated_spans(docs, three_sentence_rule).select("text"),
        [(long_sentence,), (long_sentence,), (short_text,), ("",)],
    )


def test_preserves_edge_case_texts_and_deduplicates_repeated_line(table):
    line = sentences(3, 1)[0] + "\n"
    result = remove_repeated_spans(
        table(DOCS_SCHEMA, *enumerate([*EDGE_CASE_TEXTS, line * 30_000]))
    ).select("doc_id", "text")
    assert_rows(result, enumerate([*EDGE_CASE_TEXTS, line]))


def test_detects_unpunctuated_duplicate_at_any_offset(table):
    passages = [generate_text(n, 51) for n in range(100)]
    originals = [
        f"{generate_text(1000 + n, n)} {passage} {generate_text(2000 + n, n % 7)}"
        for n, passage in enumerate(passages)
    ]
    prefixes = [generate_text(3000 + n, n % 17) + " " for n in range(100)]
    partial_duplicates = [
        f"{prefixes[n]}{passage} {generate_text(4000 + n, 20)}"
        for n, passage in enumerate(passages)
    ]
    rows = (
        remove_repeated_spans(
            table(DOCS_SCHEMA, *enumerate(originals + partial_duplicates)).repartition(
                3
            )
        )
        .sort("doc_id")
        .collect()
    )
    assert [row.text for row in rows[:100]] == originals
    for row, prefix, passage in zip(rows[100:], prefixes, passages, strict=True):
        [(start, end)] = row.removed
        assert len(prefix) <= start and end <= len(prefix) + len(passage) + 1
        assert len((prefix + passage)[start:end].split()) >= 25


def test_repeated_word_keeps_only_first_and_last_chunks(table):
    expected = [(1, "again " * 14), (2, "")]
    assert reference_remove_spans([(1, "again " * 100), (2, "again " * 60)]) == expected
    result = remove_repeated_spans(
        table(DOCS_SCHEMA, (1, "again " * 100_000), (2, "again " * 60)).repartition(2)
    )
    assert_rows(result.select("doc_id", "text"), expected)
