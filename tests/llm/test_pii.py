"""Tests for PII detection and masking. All addresses and numbers in this file are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from quern.llm.pii import find_personal_data, mask_pii
from quern.llm.pii_mentions import find_mentions
from quern.llm.queries import personal_data_report
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, stored
from tests.support import assert_rows, rows_of


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_mentions_match_reference_patterns(table):
    fragments = [
        "a@b.c",
        "_d@e.f",
        "10.0.0.255",
        "000000000001.",
        "256",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
    ]
    fragments += [*"@.+- ()17x", "🙂", "é", "\n", " and "]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    for text, mentions in rows_of(
        table("text string", *zip(texts)).select("text", find_mentions(col("text")))
    ):
        assert sorted(
            (m["kind"], m["start"], m["end"]) for m in mentions if m["kind"]
        ) == sorted(reference_spans(text))
        assert all(text[m["start"] : m["end"]] == m["value"] for m in mentions)


def test_pii_report_matches_reference(spark, data_dir):
    expected = []
    for doc in stored(data_dir, "documents"):
        spans = reference_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_FORMATS]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        )
    assert_rows(personal_data_report(spark, data_dir), expected)


def test_bootstraps_identifiers_from_contexts(table):
    local_numbers = [f"555-01{n:02}" for n in range(12)]
    second_round_number = "555-0177"
    cases = [
        (f"Please ring +45 2000 00{n:02}.", "Please ring <PHONE>.") for n in range(40)
    ]
    cases += [
        (f"Please ring {number}.", "Please ring <PHONE>.") for number in local_numbers
    ]
    cases += [
        (f"Fax: {number}", "Fax: <PHONE>")
        for number in [*local_numbers, second_round_number]
    ]
    cases += [(f"({second_round_number}) stands alone", "(<PHONE>) stands alone")]
    cases += [(f"Mailto user{n}@example.com", "Mailto <EMAIL>") for n in range(6)]
    cases += [("Mailto kim (at) example (dot) com", "Mailto <EMAIL>")]
    cases += [(f"Customer KX-70{n}", "Customer <CUSTOMER>") for n in range(7)]
    # Duplicate values count once toward a context's support, and contexts with mostly non-PII values are ignored.
    cases += [("Host 10.0.0.1", "Host <IP>")] * 20 + [("Host build-4711",) * 2]
    cases += [(f"See 10.0.1.{n}", "See <IP>") for n in range(6)] + [
        (f"See figure{n}",) * 2 for n in range(9)
    ]
    docs = table(DOCS_SCHEMA, *((n, text) for n, (text, _) in enumerate(cases)))
    customers = table(
        "value string, kind string", *((f"KX-70{n}", "customer") for n in range(6))
    )
    assert_rows(
        mask_pii(docs, customers), [(n, masked) for n, (_, masked) in enumerate(cases)]
    )


def test_masking_handles_edge_case_long_and_duplicate_rows(table):
    long_text = (
        "a" * 300_000
        + " @ "
        + "7" * 300_000
        + " "
        + "1 " * 100_000
        + "x"
        + ".y" * 100_000
    )
    rows = [*enumerate([*EDGE_CASE_TEXTS, long_text])]
    overlapping = [(None, "🙂 10.0.0.1@example.com\ufeff!")] * 2
    masked = mask_pii(
        table(DOCS_SCHEMA, *rows, *overlapping, (99, "é a@example.org, " * 20_000))
    )
    assert_rows(
        masked, [*rows, *[(None, "🙂 <IP>\ufeff!")] * 2, (99, "é <EMAIL>, " * 20_000)]
    )


def test_spans_of_different_kinds_may_overlap(table):
    (spans,) = (
        find_personal_data(table(DOCS_SCHEMA, (1, "🙂 10.0.0.1@example.com")))
        .select("spans")
        .first()
    )
    assert list(map(tuple, spans)) == [(2, 10, "ip", False), (2, 22, "email", False)]
