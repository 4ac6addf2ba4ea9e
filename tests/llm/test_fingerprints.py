import random

import xxhash

from quern.llm.fingerprints import compare_versions, with_fingerprint
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS
from tests.support import rows_of


def hash_lines(text: str | None) -> set[int]:
    lines = filter(None, (line.strip(" \t\r") for line in (text or "").split("\n")))
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), 42), signed=True)
        for line in lines
    }


def make_paragraphs(numbers) -> str:
    return "\n".join(f"Paragraph {number}" for number in numbers)


def test_compare_versions_recovers_exact_paragraph_diff(table):
    rng = random.Random(6)
    pairs = [
        tuple(make_paragraphs(rng.choices(range(size), k=size)) for _ in range(2))
        for size in range(0, 200, 2)
    ]
    pairs += [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS[:5]]
    pairs += [
        (make_paragraphs(range(20_000)), make_paragraphs(range(1, 20_001))),
        (make_paragraphs(range(3000)), make_paragraphs(range(3000, 6000))),
    ]
    diff_df = compare_versions(table("text string, new string", *pairs), "new")
    rows = rows_of(diff_df.select("text", "new", "new_changes"))
    assert len(rows) == len(pairs)
    for old_text, new_text, changes in rows:
        old, new = hash_lines(old_text), hash_lines(new_text)
        assert (changes["removed"], changes["added"]) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert changes["likeness"] == (
            len(old & new) / len(old | new) if old | new else 1
        )
    assert [changes["cells"] for *_, changes in rows[-2:]] == [24, 24 * 4**5]


def test_fingerprint_depends_only_on_paragraph_set(table):
    texts = ["a\nb", "a\nb", " b \r\n\n\na\na", "a\nB", None, "\n "]
    fingerprints = [
        row[-1]
        for row in rows_of(with_fingerprint(table(DOCS_SCHEMA, *enumerate(texts))))
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        4,
    ]
