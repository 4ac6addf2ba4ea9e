"""Locating personal data and other identifier-like strings in a text, with SQL functions only."""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    forall,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from quern.llm.expressions import let, prefix_scan

CONTEXT_CHARS = 48
MIN_CANDIDATE_CHARS = 6


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 1, translate(digit, "123456789", "246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return when(length(_extract_digits(value)).between(13, 19), passes_luhn).otherwise(
        False
    )


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


class PiiFormat(NamedTuple):
    """A kind of personal data that its form gives away: a character it needs, its pattern and its check."""

    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]


# Possessive repeats and the look-behinds change no match. They keep the time linear and the stack flat.
PII_FORMATS = {
    "email": PiiFormat(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    "ip": PiiFormat(
        ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    "card": PiiFormat("", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": PiiFormat("+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
}

# Strings that could be an identifier, though only their context can tell.
_CANDIDATE_PATTERNS = (
    r"[\w.%+-]++(?:@| ?[\[(]at[\])] ?)[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+",
    r"\p{XDigit}{1,4}+(?:::?+\p{XDigit}{1,4}+){2,7}+",
    r"\+?(?:\([0-9]++\)|[0-9])(?:[ .-]?+(?:\([0-9]++\)|[0-9])){5,}+",
    r"(?=[A-Za-z_./-]*+[0-9])\w++(?:[./-]\w++)*+",
)
CANDIDATE_REGEX = (
    rf"(?<![\p{{L}}\w.%+/-])(?:{'|'.join(_CANDIDATE_PATTERNS)})(?![\p{{L}}\w])"
)


def may_have_mentions(text: Column) -> Column:
    """A cheap test. Texts that fail it, having no digit and no at-sign in any spelling, are not searched."""
    return text.rlike("[0-9@]") | text.contains("at]") | text.contains("at)")


def _matches(text: Column, pattern: str, kind: str | None) -> Column:
    """The leftmost, non-overlapping matches, with their code-point offsets and the text on both sides."""

    def locate(values: Column, gaps: Column) -> Column:
        def describe(end: Column, i: Column) -> Column:
            return struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                lit(kind).cast("string").alias("kind"),
                values[i].alias("value"),
                substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            )

        advances = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(prefix_scan(advances, operator.add), describe)

    def with_gaps(values: Column) -> Column:
        return let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: locate(values, gaps),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), with_gaps)


def _find_valid_matches(text: Column, kind: str) -> Column:
    hint, pattern, is_valid = PII_FORMATS[kind]
    searched = when(text.contains(hint), text).otherwise("")
    return F.filter(
        _matches(searched, pattern, kind), lambda match: is_valid(match["value"])
    )


def find_mentions(text: Column) -> Column:
    """(start, end, kind, value, before, after) of each valid match of `FORMATS`, and of each candidate.

    A candidate has no kind and overlaps no valid match. Valid matches of different kinds may overlap.
    """
    candidates = F.filter(
        _matches(text, CANDIDATE_REGEX, None),
        lambda match: length(match["value"]) >= MIN_CANDIDATE_CHARS,
    )

    def without_covered(found: Column, reach: Column) -> Column:
        def stays(mention: Column, i: Column) -> Column:
            overlaps = (get(reach, i - 1) > mention["start"]) | (
                get(found, i + 1)["start"] < mention["end"]
            )
            return mention["kind"].isNotNull() | ~overlaps.eqNullSafe(True)

        return F.filter(found, stays)

    def with_reach(found: Column) -> Column:
        return let(
            prefix_scan(found["end"], greatest),
            lambda reach: without_covered(found, reach),
        )

    return let(
        sort_array(
            concat(
                *(_find_valid_matches(text, kind) for kind in PII_FORMATS), candidates
            )
        ),
        with_reach,
    )
