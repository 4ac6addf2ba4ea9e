"""Unicode-aware trimming, case normalization and slug generation."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    create_map,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    try_element_at,
    upper,
    when,
)

# Characters with the Unicode White_Space property. Spark's built-in trim strips only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def has_text(text: Column | str) -> Column:
    """Return false for null, empty or whitespace-only text, and true otherwise. Never returns null."""
    return regexp_like(text, lit(r"(?U)\S")).eqNullSafe(True)


def normalized(text: Column | str) -> Column:
    """Trim and uppercase free text for comparison."""
    return upper(trim_whitespace(text))


def slugify(text: Column | str, fallback: str) -> Column:
    """Return a lowercase alphanumeric slug with single hyphens between words, or ``fallback`` if it is empty."""
    cleaned = regexp_replace(lower(text), r"[^\p{L}\p{Nd}_ -]", "")
    slug = btrim(regexp_replace(cleaned, "[_ -]+", "-"), lit("-"))
    return when(slug == "", fallback).otherwise(slug)


def recode_values(text: Column | str, mapping: Mapping[str, object]) -> Column:
    """Look up the text in ``mapping`` by exact match, returning null for unmapped values."""
    return try_element_at(create_map(*map(lit, chain(*mapping.items()))), text)
