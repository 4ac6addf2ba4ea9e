"""Main-text extraction using per-host voting on content paths.

Scoring a page in isolation is unreliable: comments or a notice can be longer than a short article. However, a site
usually puts its articles at the same DOM path. Each page therefore votes for the normalised tag-class path of its
top-scoring container. Votes are aggregated by host, and a second pass extracts each page's text using its host's
top-ranked paths.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count_distinct,
    desc,
    isnotnull,
    lower,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quern.llm.batches import map_texts
from quern.llm.html_page import Page
from quern.llm.rows import sanitized_text, with_struct_fields
from quern.operators.arrays import pickle_module_by_value
from quern.operators.bounded import MAX_BROADCAST_ROWS
from quern.operators.relational import top_k_per_group, unique_column_name
from quern.operators.skew import salted_left_join
from quern.workspace import materialize

# A host may use several templates. A page that matches none of its host's top paths falls back to its own scores.
PATHS_PER_HOST = 8
MIN_VOTES = 2


def _host() -> Column:
    """Return a case-insensitive hash of the URL's host, or null if it has no host."""
    host = lower(
        regexp_extract(
            "url", r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
        )
    )
    return when(host != "", xxhash64(host))


def _collect_path_votes(sources: pa.Array) -> pa.Array:
    votes = []
    for page in map(Page, sources.to_pylist()):
        text = page.text(best := page.best())
        votes.append(
            (best.path, xxhash.xxh64_intdigest(text.encode()) >> 1 if text else None)
        )
    return pa.array(votes, pa.struct({"path": pa.int64(), "content": pa.int64()}))


def _extract_texts(sources: pa.Array, winners: pa.Array) -> pa.Array:
    results = []
    for source, paths in zip(sources, winners.to_pylist()):
        page = Page(source.as_py())
        results.append(
            (page.text(main := page.best(paths or ())), main.readable_path())
        )
    return pa.array(results, pa.struct({"text": pa.string(), "path": pa.string()}))


def rank_content_paths(pages: DataFrame) -> DataFrame:
    """Return the top content ``paths`` for each ``host``, ordered by vote count descending, then by path hash.

    Votes are deduplicated by text, so neither duplicate pages nor a site-wide notice can dominate the ranking.
    """
    vote = map_texts(
        sanitized_text("html"),
        "struct<path:bigint,content:bigint>",
        lambda: _collect_path_votes,
    )
    votes_df = (
        pages.select(_host().alias("host"), vote.alias("vote"))
        .where(isnotnull("host"))
        .select("host", "vote.*")
    )
    vote_counts_df = votes_df.groupBy("host", "path").agg(
        count_distinct("content").alias("votes")
    )
    eligible_df = vote_counts_df.where(col("votes") >= MIN_VOTES)
    ranked_df = top_k_per_group(
        eligible_df, ["host"], [desc("votes"), "path"], PATHS_PER_HOST, "place"
    )
    return ranked_df.groupBy("host").agg(
        sort_array(collect_list(struct("place", "path")))["path"].alias("paths")
    )


def extract_main_text(
    pages: DataFrame, max_broadcast_hosts: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add the main ``text`` extracted from ``html`` and the ``path`` where it was found. Hosts come from ``url``.

    Character references are decoded, and whitespace and block boundaries collapse to single spaces. Menus, headers,
    footers, sidebars, notices, adverts, forms, scripts and comments are removed; article headings are kept.
    Null or empty markup yields empty text. A page without a host falls back to its own scores, with ties going to
    the earlier container. Duplicate rows are preserved. Pages are shuffled, in a salted join, only if more than
    ``max_broadcast_hosts`` hosts have ranked paths.
    """
    host_col = unique_column_name(pages, "_host")
    paths_col = unique_column_name(pages, "_paths")
    host_paths_df = materialize(rank_content_paths(pages).toDF(host_col, paths_col))
    keyed_df = pages.withColumn(host_col, _host())
    if host_paths_df.count() <= max_broadcast_hosts:
        joined_df = keyed_df.join(broadcast(host_paths_df), host_col, "left")
    else:
        joined_df = salted_left_join(keyed_df, host_paths_df, host_col, "url")
    extract_udf = arrow_udf(_extract_texts, "struct<text:string,path:string>")
    return with_struct_fields(
        joined_df, extract_udf(sanitized_text("html"), paths_col)
    ).drop(host_col, paths_col)


pickle_module_by_value(__name__)
