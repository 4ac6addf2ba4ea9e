"""Vote ingestion: validate requests and publish keyed vote envelopes."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quern.plans.votes.catalog import Catalog
from quern.plans.votes.envelopes import (
    DEFAULT_SCHEMA_ID,
    envelope_frame,
    open_envelopes,
)
from quern.plans.votes.requests import explode_to_votes, is_accepted, validate_requests
from quern.sources.kafka import KafkaTopic
from quern.sources.stored import AppendTable
from quern.streaming.job import StreamJob, require_stream

PUBLISHED_SCHEMA = "request_id bigint, record_key string, frame binary"
REJECTED_SCHEMA = "request_id bigint, received_at timestamp, vote_option string, status string, message string"


def run_vote_intake(
    requests: DataFrame,
    catalog: Catalog,
    job: StreamJob,
    topic: KafkaTopic | None = None,
    schema_id: int = DEFAULT_SCHEMA_ID,
) -> DataFrame:
    """Publish one framed envelope per accepted request and city, and return all votes published so far.

    Envelopes are written to the ``published`` output exactly once and, if given, to ``topic`` at least once.
    Other requests are written to ``rejected`` with the rejection reason.
    """
    source = require_stream(
        requests, ["request_id", "received_at", "vote_option", "target_topics"]
    )
    spark = source.sparkSession
    published = AppendTable(
        spark, job.output("published"), StructType.fromDDL(PUBLISHED_SCHEMA)
    )
    rejected = AppendTable(
        spark, job.output("rejected"), StructType.fromDDL(REJECTED_SCHEMA)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        votes = explode_to_votes(batch_df.where(is_accepted()), catalog)
        published.append(votes.withColumn("frame", envelope_frame(schema_id)), batch_id)
        rejected.append(batch_df.where(~is_accepted()), batch_id)
        if topic:
            topic.publish(published.read([batch_id]))

    job.for_each_batch(validate_requests(source, catalog.checked()), write_batch)
    return open_envelopes(published.read()).select(
        "request_id",
        "city_topic",
        "record_key",
        "user_id",
        "vote_option",
        "event_ts",
        "city",
        "zip_code",
    )
