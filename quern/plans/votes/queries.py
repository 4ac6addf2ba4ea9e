"""Batch reports over the voting tables in a data directory.

They read the tables ``catalog_entries``, ``vote_requests``, ``vote_records`` and ``total_updates``.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quern.plans.votes import board, requests, tally, updates
from quern.plans.votes.catalog import read_catalog
from quern.sources.tables import read_table
from quern.workspace import create_scratch_folder

log = logging.getLogger(__name__)

DEFAULT_SYNC_TIME = datetime(2024, 9, 17, 18, tzinfo=UTC)


def _current_totals(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    total_updates = read_table(spark, data_dir, "total_updates")
    overall_updates = updates.get_overall_updates(total_updates)
    city_updates = updates.get_city_updates(total_updates)
    return updates.get_latest_overall_totals(
        overall_updates
    ), updates.get_latest_city_totals(city_updates)


def vote_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vote request's validation status and, if rejected, the reason."""
    validated = requests.validate_requests(
        read_table(spark, data_dir, "vote_requests"), read_catalog(spark, data_dir)
    )
    return validated.select("request_id", "vote_option", "status", "message")


def city_identifier_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the city identifiers used in requests, keeping unknown and ambiguous ones in the result."""
    return requests.count_identifier_usage(
        read_table(spark, data_dir, "vote_requests"), read_catalog(spark, data_dir)
    )


def city_selection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that select each city. A null target list selects all cities."""
    return requests.selection_counts(
        read_table(spark, data_dir, "vote_requests"), read_catalog(spark, data_dir)
    )


def request_city_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's leading party and its vote share directly from the requests."""
    return requests.city_leaders(
        read_table(spark, data_dir, "vote_requests"), read_catalog(spark, data_dir)
    )


def totals_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of the totals log, excluding no-op updates."""
    return updates.build_change_feed(read_table(spark, data_dir, "total_updates"))


def totals_full_sync(
    spark: SparkSession, data_dir: str, at: datetime = DEFAULT_SYNC_TIME
) -> DataFrame:
    """Store a snapshot of the totals reported before ``at``, then synchronise it with those reported since."""
    total_updates = read_table(spark, data_dir, "total_updates")
    store_dir = create_scratch_folder(spark, "totals-store")
    updates.sync_snapshot(
        updates.build_snapshot(total_updates.where(col("updated_at") < at)), store_dir
    )
    result = updates.sync_snapshot(
        updates.build_snapshot(total_updates.where(col("updated_at") >= at)), store_dir
    )
    log.info(
        "The synchronisation %s the stored totals.",
        "changed" if result.changed else "did not change",
    )
    return result.actions


def city_party_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote count for every combination of reporting city and party."""
    _, city_totals = _current_totals(spark, data_dir)
    return board.party_grid(city_totals, read_catalog(spark, data_dir))


def vote_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the election dashboard: each party's votes and share, the leader and summary metrics."""
    return board.party_results(
        *_current_totals(spark, data_dir), read_catalog(spark, data_dir)
    )


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each option's current overall total with the sum of its city totals."""
    return board.reconcile_totals(*_current_totals(spark, data_dir))
