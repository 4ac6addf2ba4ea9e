"""Materialized views of current totals, built from the changelog of running totals.

The update with the highest offset is retained for each key. A total that carries its latest vote's offset keeps
that offset when an earlier vote arrives late, so ties are broken by the higher count.
"""

from pyspark.sql import DataFrame

from quern.plans.votes.board import city_snapshots
from quern.plans.votes.updates import (
    CITY_OPTION_KEY,
    get_city_updates,
    get_overall_updates,
)
from quern.sources.stored import MergeRule
from quern.streaming.job import StreamJob, require_stream

UPDATE_COLUMNS = (
    "log_offset",
    "topic",
    "vote_option",
    "vote_count",
    "city",
    "zip_code",
    "updated_at",
)


def keep_overall_totals(updates: DataFrame, job: StreamJob) -> DataFrame:
    """Upsert and return the latest update for each option."""
    overall_updates = get_overall_updates(require_stream(updates, UPDATE_COLUMNS))
    return job.merge(
        overall_updates,
        "overall_totals",
        MergeRule(["vote_option"], "log_offset", tie_breaker="vote_count"),
    )


def keep_city_totals(updates: DataFrame, job: StreamJob) -> DataFrame:
    """Upsert and return the latest update for each city and option."""
    city_updates = get_city_updates(
        require_stream(updates, UPDATE_COLUMNS, optional=["logged_at"])
    )
    return job.merge(
        city_updates,
        "city_totals",
        MergeRule(CITY_OPTION_KEY, "log_offset", tie_breaker="vote_count"),
    )


def run_totals_view(updates: DataFrame, job: StreamJob) -> DataFrame:
    """Materialize and return the current overall total for each option."""
    return keep_overall_totals(updates, job).withColumnRenamed(
        "log_offset", "last_offset"
    )


def run_city_view(updates: DataFrame, job: StreamJob) -> DataFrame:
    """Materialize the current total for each city and option, and return a ranked snapshot per city."""
    return city_snapshots(keep_city_totals(updates, job))
