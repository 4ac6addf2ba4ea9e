"""Streaming aggregations over the vote log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    upper,
)

from quern.functions.text import has_text, normalized
from quern.functions.times import period_start
from quern.operators.relational import union_all
from quern.plans.votes.catalog import Catalog
from quern.plans.votes.envelopes import total_records, votes_in
from quern.plans.votes.tally import (
    MINUTE,
    TALLY_KEY,
    count_votes,
    enrich_totals,
    explode_scopes,
)
from quern.plans.votes.updates import CITY_TOPIC, OVERALL_TOPIC
from quern.session import map_concurrently
from quern.sources.folder_topic import FolderTopic
from quern.sources.kafka import KafkaTopic
from quern.sources.stored import MergeRule
from quern.streaming.job import (
    BATCH_ID_COLUMN,
    StreamJob,
    require_stream,
    with_batch_id,
)
from quern.workspace import cached

OUTPUT_TOPIC_BY_SCOPE = {"global": OVERALL_TOPIC, "city": CITY_TOPIC}
# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def run_vote_tally(
    records: DataFrame,
    catalog: Catalog,
    job: StreamJob,
    topics: Mapping[str, KafkaTopic | FolderTopic] | None = None,
) -> DataFrame:
    """Count each vote exactly once, upsert the totals into one sink per scope, and return the union of the sinks.

    ``topics`` optionally maps a scope to a topic that also receives each updated total as a framed record.
    The state holds one counter per city and option and has no watermark, since totals must never be evicted.
    """
    source, topics = (
        require_stream(records, ["frame"], optional=["log_offset"]),
        topics or {},
    )
    if not set(topics) <= set(OUTPUT_TOPIC_BY_SCOPE) or len(
        {topic.name for topic in topics.values()}
    ) < len(topics):
        raise ValueError(
            f"Give each of the scopes {list(OUTPUT_TOPIC_BY_SCOPE)} at most one topic of its own."
        )
    max_offset = (
        F.max("log_offset" if "log_offset" in source.columns else lit(0))
        .cast("bigint")
        .alias("log_offset")
    )
    counts = count_votes(votes_in(source), max_offset)
    totals = enrich_totals(counts, catalog).withColumn(
        "updated_at", current_timestamp()
    )
    output_df = totals.drop("log_offset")
    sinks = {
        scope: job.latest_values(output_df, name, TALLY_KEY)
        for scope, name in OUTPUT_TOPIC_BY_SCOPE.items()
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_scope(scope: str) -> None:
            scope_df = batch_df.where(col("scope") == scope)
            sinks[scope].upsert(with_batch_id(scope_df, batch_id), batch_id)
            if scope in topics:
                topics[scope].publish(total_records(scope_df))

        with cached(batch_df):
            map_concurrently(batch_df.sparkSession, write_scope, sinks)

    job.for_each_batch(totals, write_batch, few_keys=True)
    return union_all(sink.read() for sink in sinks.values()).drop(BATCH_ID_COLUMN)


def run_merged_tally(sources: Mapping[str, DataFrame], job: StreamJob) -> DataFrame:
    """Union the named streams and count votes by ``vote_option``, both in total and per source."""
    merged = union_all(
        require_stream(stream, ["vote_option"]).withColumn("source", lit(name))
        for name, stream in sources.items()
    )
    source_counts = [
        count_if(col("source") == name).alias(f"from_{name}") for name in sources
    ]
    tally = (
        merged.where(has_text("vote_option"))
        .groupBy(normalized("vote_option").alias("vote_option"))
        .agg(*source_counts, count("*").alias("vote_count"))
    )
    return job.upsert(tally, "merged_tally", ["vote_option"], few_keys=True)


def run_vote_rate(records: DataFrame, job: StreamJob) -> DataFrame:
    """Count votes per city and event-time minute, without dropping late data."""
    votes = votes_in(require_stream(records, ["frame"])).where(
        has_text("city_topic") & isnotnull("event_ts")
    )
    increments = votes.select(
        "city_topic",
        period_start("event_ts", MINUTE).alias("minute_start"),
        lit(1).cast("bigint").alias("n_votes"),
    )
    return job.merge(
        increments,
        "votes_per_minute",
        MergeRule(["city_topic", "minute_start"], sums=["n_votes"]),
    )


def run_voter_estimate(records: DataFrame, job: StreamJob) -> DataFrame:
    """Estimate distinct voters overall and per city, using one fixed-size HyperLogLog sketch per group."""
    turnout = (
        explode_scopes(votes_in(require_stream(records, ["frame"])))
        .groupBy("scope", "city_topic")
        .agg(
            count("*").alias("n_votes"),
            hll_sketch_estimate(hll_sketch_agg(upper("user_id"), SKETCH_BITS)).alias(
                "approx_voters"
            ),
        )
    )
    return job.upsert(turnout, "turnout", ["scope", "city_topic"], few_keys=True)
