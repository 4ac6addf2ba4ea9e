"""Latest values, change feed and full snapshot sync for the vote totals update log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, upper, when

from quern.functions.text import has_text, normalized, trim_whitespace
from quern.operators.relational import latest_per_key
from quern.operators.running import previous_non_null, with_running_aggregates
from quern.sources.stored import KeyedTable, MergeRule
from quern.workspace import materialize

OVERALL_TOPIC = "vote-totals"
CITY_TOPIC = "votes-by-city"
NO_ZIP_CODE = -1

CITY_KEY = ("zip_code", "city_key")
CITY_OPTION_KEY = (*CITY_KEY, "vote_option")
SYNC_KEY = ("topic", "sync_key")


def get_valid_updates(updates: DataFrame) -> DataFrame:
    """Filter out invalid updates and normalize the key columns for comparison.

    Overall totals are keyed by the uppercased option. City totals are also trimmed and additionally keyed by zip
    code and ``city_key``; ``city`` keeps its original case. ``logged_at`` is null if the input lacks that column.
    """
    is_city = col("topic") == CITY_TOPIC
    has_valid_scope = (col("topic") == OVERALL_TOPIC) | (is_city & has_text("city"))
    return updates.where(
        has_valid_scope & has_text("vote_option") & isnotnull("vote_count")
    ).select(
        "log_offset",
        "topic",
        when(is_city, coalesce("zip_code", lit(NO_ZIP_CODE))).alias("zip_code"),
        when(is_city, normalized("city")).alias("city_key"),
        when(is_city, trim_whitespace("city")).alias("city"),
        when(is_city, normalized("vote_option"))
        .otherwise(upper("vote_option"))
        .alias("vote_option"),
        "vote_count",
        "updated_at",
        (
            col("logged_at")
            if "logged_at" in updates.columns
            else lit(None).cast("timestamp")
        ).alias("logged_at"),
    )


def get_overall_updates(updates: DataFrame) -> DataFrame:
    """Return the valid updates to the overall totals."""
    overall_updates = get_valid_updates(updates).where(col("topic") == OVERALL_TOPIC)
    return overall_updates.select("vote_option", "vote_count", "log_offset")


def get_city_updates(updates: DataFrame) -> DataFrame:
    """Return the valid updates to the city totals."""
    return get_valid_updates(updates).where(col("topic") == CITY_TOPIC).drop("topic")


def get_latest_overall_totals(overall_updates: DataFrame) -> DataFrame:
    """Return the latest update per option by log offset, even if an earlier one had a higher count."""
    return latest_per_key(overall_updates, ["vote_option"], "log_offset")


def get_latest_city_totals(city_updates: DataFrame) -> DataFrame:
    """Return the latest update per city and option by log offset."""
    # Including the city name in the key keeps strings out of the aggregation buffer, avoiding a sort of the full input.
    latest_per_spelling = latest_per_key(
        city_updates, [*CITY_OPTION_KEY, "city"], "log_offset"
    )
    return latest_per_key(latest_per_spelling, CITY_OPTION_KEY, "log_offset")


def build_change_feed(updates: DataFrame) -> DataFrame:
    """Build the dashboard change feed: the first update per key and every update that changes its count."""
    aggregates = {"old_count": previous_non_null(col("vote_count"))}
    return (
        with_running_aggregates(
            get_valid_updates(updates),
            ["topic", *CITY_OPTION_KEY],
            ["log_offset"],
            aggregates,
        )
        .where(~col("old_count").eqNullSafe(col("vote_count")))
        .select(
            "log_offset", "topic", "old_count", col("vote_count").alias("new_count")
        )
    )


def build_snapshot(updates: DataFrame) -> DataFrame:
    """Return the latest non-null count per topic and case-insensitive record key."""
    return (
        updates.where(isnotnull("vote_count"))
        .groupBy("topic", upper("record_key").alias("sync_key"))
        .agg(max_by("vote_count", "log_offset").alias("vote_count"))
    )


@dataclass(frozen=True)
class SyncResult:
    """Result of a sync: the action per key, whether anything changed, and the resulting table."""

    actions: DataFrame
    changed: bool
    stored: DataFrame


def sync_snapshot(snapshot: DataFrame, store_dir: str) -> SyncResult:
    """Sync the stored totals to a full snapshot, upserting only the changed keys."""
    table = KeyedTable.shaped_like(
        snapshot.withColumn("version", lit(0)),
        store_dir,
        MergeRule(SYNC_KEY, "version"),
    )

    def read_stored_totals() -> DataFrame:
        # A null count is the tombstone for a deleted key.
        return table.read().where(isnotnull("vote_count")).drop("version")

    old, new = col("old_count"), col("new_count")
    action = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old != new, "update")
        .otherwise("same")
    )
    actions = materialize(
        read_stored_totals()
        .withColumnRenamed("vote_count", "old_count")
        .join(
            snapshot.withColumnRenamed("vote_count", "new_count"),
            list(SYNC_KEY),
            "full",
        )
        .withColumn("action", action)
    )
    changes = actions.where(col("action") != "same")
    has_changes = not changes.isEmpty()
    if has_changes:
        version = table.next_batch_id()
        table.upsert(
            changes.withColumns({"vote_count": new, "version": lit(version)}), version
        )
    return SyncResult(actions, has_changes, read_stored_totals())
