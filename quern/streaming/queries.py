"""Queries that replay a table from a data folder through a streaming job, writing to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from quern.learning.line import save_line
from quern.plans.studies.queries import tip_line
from quern.plans.votes.catalog import read_catalog
from quern.sources.tables import stream_table
from quern.streaming import (
    ballot,
    scoring,
    sensors,
    vote_counts,
    vote_intake,
    vote_views,
)
from quern.streaming.job import StreamJob
from quern.workspace import create_scratch_folder


def _create_replay_job(spark: SparkSession) -> StreamJob:
    return StreamJob(create_scratch_folder(spark, "replay"))


def vote_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the vote requests and return the published envelopes."""
    requests = stream_table(spark, data_dir, "vote_requests")
    return vote_intake.run_vote_intake(
        requests, read_catalog(spark, data_dir), _create_replay_job(spark)
    )


def ballot_end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the vote requests through intake, tally and views, and return the election dashboard."""
    requests = stream_table(spark, data_dir, "vote_requests")
    return ballot.run_ballot(
        requests, read_catalog(spark, data_dir), _create_replay_job(spark)
    ).drop("latest_update")


def vote_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count votes per city and minute."""
    return vote_counts.run_vote_rate(
        stream_table(spark, data_dir, "vote_records"), _create_replay_job(spark)
    )


def distinct_voters_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct voters, overall and per city."""
    return vote_counts.run_voter_estimate(
        stream_table(spark, data_dir, "vote_records"), _create_replay_job(spark)
    )


def totals_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current overall total for each option."""
    return vote_views.run_totals_view(
        stream_table(spark, data_dir, "total_updates"), _create_replay_job(spark)
    )


def city_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current ranked snapshot for each city."""
    return vote_views.run_city_view(
        stream_table(spark, data_dir, "total_updates"), _create_replay_job(spark)
    )


def cloud_bridge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish cloud envelopes as per-sensor messages."""
    return sensors.run_cloud_bridge(
        stream_table(spark, data_dir, "sensor_messages"), _create_replay_job(spark)
    )


def sensor_downsample_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest reading per five-second window."""
    return sensors.run_downsampling(
        stream_table(spark, data_dir, "sensor_messages"), _create_replay_job(spark)
    )


def sensor_current_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sensor and switch values for each device."""
    return sensors.run_device_board(
        stream_table(spark, data_dir, "sensor_messages"), _create_replay_job(spark)
    )


def dust_concentration_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's dust concentration per 30-second window."""
    return sensors.run_dust_concentration(
        stream_table(spark, data_dir, "device_samples"), _create_replay_job(spark)
    )


def saved_model_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a linear model, then predict the tip for each bill."""
    job = _create_replay_job(spark)
    save_line(tip_line(spark, data_dir), job.output("model"))
    return scoring.run_tip_scoring(
        stream_table(spark, data_dir, "meal_bills"), job.output("model"), job
    )
