"""Streaming views of the sensor feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when

from quern.functions.times import DAY, period_start
from quern.operators.relational import with_column_evaluated_once
from quern.plans.sensors.calibration import aggregate_dust_pulses, dust_ugm3
from quern.plans.sensors.cloud import unpack_envelopes
from quern.plans.sensors.messages import (
    MESSAGE_ORDER,
    NUMERIC_SENSORS,
    SWITCHES,
    extract_number_text,
    filter_by_sensors,
    parse_readings,
    parse_switch_state,
)
from quern.sources.stored import KeyedTable, MergeRule
from quern.streaming.job import StreamJob, require_stream
from quern.streaming.seen import deduplicate_across_batches

MESSAGE_COLUMNS = ("msg_seq", "device_id", "topic", "payload", "ts")
DOWNSAMPLE_PERIOD = timedelta(seconds=5)


def run_cloud_bridge(messages: DataFrame, job: StreamJob) -> DataFrame:
    """Republish cloud envelopes as per-sensor messages, and return all messages republished so far."""
    return job.append(
        unpack_envelopes(require_stream(messages, MESSAGE_COLUMNS)), "republished"
    )


def run_downsampling(
    messages: DataFrame, job: StreamJob, period: timedelta = DOWNSAMPLE_PERIOD
) -> DataFrame:
    """Keep each sensor's latest reading per period. Late readings are merged into their event-time period."""
    readings_df = parse_readings(require_stream(messages, MESSAGE_COLUMNS)).select(
        "device_id",
        "sensor",
        period_start("ts", period).alias("period_start"),
        struct(*MESSAGE_ORDER, "reading").alias("last"),
        lit(1).cast("bigint").alias("n_readings"),
    )
    merge_keys = ["device_id", "sensor", "period_start"]
    downsampled_df = job.merge(
        readings_df,
        "downsampled",
        MergeRule(merge_keys, version="last", sums=["n_readings"]),
    )
    return downsampled_df.select(
        *merge_keys, "last.reading", col("last.ts").alias("last_ts"), "n_readings"
    )


def run_device_board(messages: DataFrame, job: StreamJob) -> DataFrame:
    """Maintain one row per device with the latest value of every sensor and switch."""
    is_switch = col("sensor").isin(*SWITCHES)
    value = when(is_switch, parse_switch_state().cast("double")).otherwise(
        extract_number_text().cast("double")
    )
    known_sensors_df = filter_by_sensors(
        require_stream(messages, MESSAGE_COLUMNS), NUMERIC_SENSORS + SWITCHES
    )

    def get_latest_value(sensor: str) -> Column:
        latest = max_by("value", when(col("sensor") == sensor, struct(*MESSAGE_ORDER)))
        return (latest.cast("boolean") if sensor in SWITCHES else latest).alias(sensor)

    device_state_df = (
        with_column_evaluated_once(known_sensors_df, "value", value)
        .where(isnotnull("value"))
        .groupBy("device_id")
        .agg(
            *map(get_latest_value, NUMERIC_SENSORS + SWITCHES),
            F.max("ts").alias("updated_at")
        )
    )
    return job.upsert(device_state_df, "device_board", ["device_id"])


def run_dust_concentration(
    samples: DataFrame, job: StreamJob, id_span: timedelta = DAY
) -> DataFrame:
    """Deduplicate samples, sum each device's dust pulses per period, and convert the sums to concentrations.

    The stream is stateless. Sample IDs are partitioned by ``id_span`` of event time; shorten it for frequent batches.
    """
    source_df = require_stream(
        samples, ["sample_id", "device_id", "ts", "low_pulse_us"]
    )
    rule = MergeRule(["device_id", "period_start"], sums=["n_samples", "pulse_us"])
    pulse_table = KeyedTable.shaped_like(
        aggregate_dust_pulses(source_df), job.output("dust_pulses"), rule
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = deduplicate_across_batches(
            batch_df, batch_id, job.output("seen"), "sample_id", "ts", id_span
        )
        pulse_table.upsert(aggregate_dust_pulses(deduped_df), batch_id)

    job.for_each_batch(source_df, process_batch)
    return pulse_table.read().withColumn("dust_ugm3", dust_ugm3(col("pulse_us")))
