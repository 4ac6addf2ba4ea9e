"""Wide-format log of each device's latest values, throttled to at most one row per second."""

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quern.operators.blocks import with_blocks
from quern.operators.running import forward_fill
from quern.operators.throttle import throttle_per_key
from quern.plans.sensors.messages import (
    DEVICE_KEY,
    LOG_COLUMNS,
    LOG_VALUE_COLUMNS,
    has_log_value,
    route_to_log_columns,
)
from quern.plans.sensors.publish import FEED_ORDER, build_logger_feed
from quern.sources.csv_files import CSV_OPTIONS
from quern.sources.stored import AppendTable
from quern.workspace import materialize

log = logging.getLogger(__name__)

LOG_INTERVAL = timedelta(seconds=1)


def log_schema(id_column: str) -> str:
    return ", ".join(
        [
            f"{id_column} bigint",
            "device_id string",
            "ts timestamp",
            *map(" ".join, LOG_COLUMNS.values()),
        ]
    )


def open_csv_log(spark: SparkSession, path: str, id_column: str) -> AppendTable:
    """Open the log as a CSV table with a fixed header and ISO timestamps in UTC."""
    return AppendTable(
        spark,
        path,
        StructType.fromDDL(log_schema(id_column)),
        "csv",
        {**CSV_OPTIONS, "timeZone": "UTC"},
    )


def find_log_triggers(
    blocked_messages: DataFrame, order_by: Sequence[str], interval: timedelta
) -> DataFrame:
    """Return the messages that trigger a log row, dropping the value columns that throttling does not need."""
    return materialize(
        throttle_per_key(
            blocked_messages.drop("sensor", *LOG_VALUE_COLUMNS),
            DEVICE_KEY,
            order_by,
            interval,
        )
    )


def get_values_as_of(
    triggers: DataFrame, blocked_messages: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Attach the device's latest values as of each trigger (inclusive), dropping triggers with no values yet."""
    updates = blocked_messages.where(has_log_value()).select(
        *triggers.columns, *LOG_VALUE_COLUMNS
    )
    events = updates.unionByName(
        triggers.withColumn("is_tick", lit(True)), allowMissingColumns=True
    )
    return forward_fill(events, DEVICE_KEY, order_by, LOG_VALUE_COLUMNS).where(
        col("is_tick") & has_log_value()
    )


def run_device_to_log(
    samples: DataFrame, output_dir: str, interval: timedelta = LOG_INTERVAL
) -> DataFrame:
    """Publish raw samples to ``messages``, write those messages as wide CSV to ``log``, and return this run's rows.

    Each run appends a numbered batch directory to both outputs.
    """
    spark = samples.sparkSession
    feed = build_logger_feed(samples)
    message_table = AppendTable(spark, f"{output_dir}/messages", feed.schema)
    log_table = open_csv_log(spark, f"{output_dir}/log", "sample_id")
    batch_id = max(message_table.batch_ids(), default=-1) + 1
    message_table.append(feed, batch_id)
    # The dust curve is cubic, so device-generated values may have more digits than are accepted from the network.
    blocked_messages = with_blocks(
        route_to_log_columns(
            message_table.read([batch_id]), ids=FEED_ORDER[1:], digits=37
        ),
        FEED_ORDER,
    )
    log_table.append(
        get_values_as_of(
            find_log_triggers(blocked_messages, FEED_ORDER, interval),
            blocked_messages,
            FEED_ORDER,
        ),
        batch_id,
    )
    logged_rows = log_table.read([batch_id])
    log.info("Logged %d rows.", logged_rows.count())
    return logged_rows
