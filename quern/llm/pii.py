"""Finding and masking personal data by bootstrapping from its context, with SQL functions only.

Well-formed e-mail addresses, IP addresses, card and phone numbers are the seeds. The words around every seed and
every other identifier-like string are lexical patterns, which link to the distinct strings seen in them. Scores
then flow back and forth over that graph, as in Snowball (Agichtein and Gravano, 2000): a pattern is trusted if
mostly one kind of personal data fills it, and a string in a trusted pattern is taken to be of that kind, wherever
it occurs. That finds local phone numbers, disguised addresses and mistyped cards, which vouch for more patterns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    try_divide,
    try_element_at,
)

from quern.llm.expressions import merge_ranges, replace_ranges
from quern.llm.pii_mentions import may_have_mentions, find_mentions
from quern.llm.rows import row_key, sanitized_text, join_on_row_key
from quern.operators.relational import unique_column_name
from quern.operators.skew import salted_left_join
from quern.workspace import materialize

SPANS_TYPE = "array<struct<start:int,end:int,kind:string,discovered:boolean>>"


@dataclass(frozen=True)
class BootstrapSettings:
    """How patterns earn trust.

    A pattern's confidence is the summed confidence of its strings of one kind, divided by the number of all its
    strings plus ``prior``. An unexplained string counts only ``unknown_weight`` there, as it may well be of that
    kind. With the defaults, it takes five different seeds to vouch for a first unknown string.
    """

    min_confidence: float = 0.8
    unknown_weight: float = 0.25
    prior: float = 1.0
    iterations: int = 4


def _context_patterns() -> Column:
    """The lexical patterns of a mention: its neighbouring words, lower-cased, around a gap."""
    before, after = (
        regexp_extract_all(lower(side), lit(r"\p{L}+"), 0)
        for side in ("before", "after")
    )
    left = [try_element_at(before, lit(n)) for n in (-2, -1)]
    right = [get(after, n) for n in (0, 1)]
    space, gap = lit(" "), lit(" _ ")
    shapes = [
        (left[1], gap),
        (left[0], space, left[1], gap),
        (left[1], gap, right[0]),
        (gap, right[0], space, right[1]),
    ]
    return array_compact(array(*(concat(*shape) for shape in shapes)))


def find_trusted_patterns(
    edges: DataFrame, known: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """(pattern, kind, confidence) for the patterns of ``edges`` that the ``known`` strings vouch for."""
    # Exact sums keep a pattern on the threshold from depending on the order of its rows.
    support = F.sum(col("confidence").cast("decimal(7,6)")).cast("double")
    weight = count("kind") + settings.unknown_weight * count_if(isnull("kind"))
    by_kind = salted_left_join(edges, known, "value", "pattern").groupBy(
        "pattern", "kind"
    )
    by_pattern = by_kind.agg(support.alias("support"), weight.alias("weight")).groupBy(
        "pattern"
    )
    return by_pattern.agg(
        F.max(struct("support", "kind"))["kind"].alias("kind"),
        try_divide(F.max("support"), F.sum("weight") + settings.prior).alias(
            "confidence"
        ),
    ).where(col("confidence") >= settings.min_confidence)


def _most_likely_kind(claims: DataFrame) -> DataFrame:
    best = F.max(struct("confidence", "kind")).alias("best")
    return (
        claims.where(isnotnull("kind"))
        .groupBy("value")
        .agg(best)
        .select("value", "best.kind", "best.confidence")
    )


def bootstrap_pii_values(
    found: DataFrame, seeds: DataFrame | None, settings: BootstrapSettings
) -> DataFrame:
    """(value, kind, confidence) for the seeds and for all that the patterns of the mentions ``found`` lead to."""
    certain = found.select("value", "kind")
    certain = certain if seeds is None else certain.union(seeds.select("value", "kind"))
    certain = materialize(_most_likely_kind(certain.withColumn("confidence", lit(1.0))))
    edges = materialize(
        found.select(explode(_context_patterns()).alias("pattern"), "value").distinct()
    )
    known, discoveries = certain, 0
    for _ in range(settings.iterations):
        patterns = materialize(find_trusted_patterns(edges, known, settings))
        claims = _most_likely_kind(
            salted_left_join(edges, patterns, "pattern", "value")
        )
        discovered = materialize(claims.join(certain, "value", "left_anti"))
        known = certain.union(discovered)
        before = discoveries
        discoveries = discovered.count()
        if discoveries == before:
            break
    return known


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
    name: str = "spans",
) -> DataFrame:
    """Add ``spans``: (start, end, kind, discovered) in code points, by start. A null or empty text has none.

    Well-formed data is always reported; ``discovered`` marks what its form alone did not give away. ``seeds``
    may list further (value, kind), such as some known customer numbers. Copies and repeated rows are each
    reported, but vouch for a pattern only once. Only texts with a digit or an at-sign are shuffled.
    """
    searchable = may_have_mentions(sanitized_text())
    nothing = array().cast(SPANS_TYPE)
    texts = docs.where(searchable).select(
        row_key().alias("key"), sanitized_text().alias("text")
    )
    found = materialize(texts.select("key", inline(find_mentions(col("text")))))
    candidates = found.where(isnull("kind")).select("key", "start", "end", "value")
    judged = salted_left_join(
        candidates, bootstrap_pii_values(found, seeds, settings), "value", "key"
    )

    def spans_of(rows: DataFrame, discovered: bool) -> DataFrame:
        span = struct("start", "end", "kind", lit(discovered).alias("discovered"))
        return rows.where(isnotnull("kind")).select("key", span.alias("span"))

    spans = spans_of(found, False).union(spans_of(judged, True))
    per_document = spans.groupBy("key").agg(sort_array(collect_set("span")).alias(name))
    marked = join_on_row_key(docs.where(searchable), per_document, name).withColumn(
        name, coalesce(name, nothing)
    )
    return marked.union(docs.where(~searchable).drop(name).withColumn(name, nothing))


def mask_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Replace each span of `find_personal_data` in ``text`` by its kind, such as <EMAIL>. A null text stays null.

    Spans that overlap or touch become one, named after the first.
    """
    spans = unique_column_name(docs, "_spans")
    marked = find_personal_data(docs, seeds, settings, spans).withColumn(
        spans, merge_ranges(col(spans))
    )
    masked = replace_ranges(
        col("text"), col(spans), lambda span: format_string("<%S>", span["kind"])
    )
    return marked.withColumn("text", masked).drop(spans)
