"""The ballot streaming pipeline, with stages connected through folders instead of a message broker."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit

from quern.plans.votes.board import city_snapshots, party_results
from quern.plans.votes.catalog import Catalog
from quern.plans.votes.envelopes import open_total_records
from quern.session import run_concurrently
from quern.sources.folder_topic import FolderTopic
from quern.sources.tables import stream_files
from quern.streaming.job import StreamJob, require_stream
from quern.streaming.vote_counts import OUTPUT_TOPIC_BY_SCOPE, run_vote_tally
from quern.streaming.vote_intake import PUBLISHED_SCHEMA, run_vote_intake
from quern.streaming.vote_views import keep_city_totals, keep_overall_totals


def _tally_into_views(
    records: DataFrame, catalog: Catalog, job: StreamJob
) -> list[DataFrame]:
    """Run the tally and the views that consume its output topics, and return the overall and city totals."""
    spark = require_stream(records, ["log_offset", "frame"]).sparkSession
    topics = {
        scope: FolderTopic(job.output(f"topics/{name}"))
        for scope, name in OUTPUT_TOPIC_BY_SCOPE.items()
    }
    run_tally = partial(run_vote_tally, records, catalog, job.part("tally"), topics)
    view_tasks = [
        partial(
            run_view,
            open_total_records(
                topics[scope].stream(spark), OUTPUT_TOPIC_BY_SCOPE[scope]
            ),
            job.part(scope),
        )
        for scope, run_view in {
            "global": keep_overall_totals,
            "city": keep_city_totals,
        }.items()
    ]
    if not job.every:
        run_tally()
        return run_concurrently(spark, *view_tasks)
    with ThreadPoolExecutor(1) as pool:
        views_future = pool.submit(run_concurrently, spark, *view_tasks)
        try:
            run_tally()
        finally:
            job.stop()
    return views_future.result()


def run_live_count(records: DataFrame, catalog: Catalog, job: StreamJob) -> DataFrame:
    """Tally the vote log and update the totals view and the ranked city view from the tally's two outputs.

    Returns the union of both views, with one row per option and, in the city view, per city.
    """
    overall_df, city_totals_df = _tally_into_views(records, catalog, job)
    city_view_df = city_snapshots(city_totals_df).select(
        lit("city").alias("view_name"),
        "zip_code",
        "city",
        inline("option_totals"),
        col("total_votes").alias("city_total"),
        "city_rank",
    )
    return city_view_df.unionByName(
        overall_df.select(
            lit("totals").alias("view_name"), "vote_option", "vote_count"
        ),
        True,
    )


def run_ballot(requests: DataFrame, catalog: Catalog, job: StreamJob) -> DataFrame:
    """Ingest new vote requests, tally the published envelopes, and return the election dashboard."""
    if job.every:
        raise ValueError(
            "The stages take turns here; to run without end, start intake and live count separately."
        )
    intake_job = job.part("intake")
    run_vote_intake(requests, catalog, intake_job)
    published_df = stream_files(
        requests.sparkSession, intake_job.output("published/batch-*"), PUBLISHED_SCHEMA
    )
    records = published_df.withColumnRenamed("request_id", "log_offset")
    return party_results(*_tally_into_views(records, catalog, job), catalog)
