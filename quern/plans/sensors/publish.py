"""Build the rate-limited per-sensor and combined messages that a device fleet publishes from its raw samples."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, struct, to_json

from quern.operators.blocks import BLOCK_COLUMN, with_blocks
from quern.operators.throttle import throttle_per_key
from quern.plans.sensors.calibration import (
    SAMPLE_ORDER,
    amplitude,
    co2_ppm,
    deduplicate_samples,
    adc_to_lux,
    forward_fill_probes,
    with_running_dust,
)
from quern.plans.sensors.levels import gas_detected
from quern.plans.sensors.messages import (
    DEVICE_KEY,
    unpivot_to_messages,
    to_switch_payload,
    sensor_name,
)
from quern.session import run_concurrently
from quern.workspace import materialize

PUBLISH_INTERVAL = timedelta(milliseconds=500)
# The logged sensors, in the order a device sends them, and the sort order of the feed's messages.
FEED_SENSORS = ("light", "sound", "temperature", "humidity", "motion", "gas", "dust")
FEED_ORDER = (*SAMPLE_ORDER, "place")

_ONE_DECIMAL = "decimal(38,1)"
_SAMPLE_METADATA_COLUMNS = ("sample_id", "device_id", "ts")


def _materialize_distinct_samples(samples: DataFrame) -> DataFrame:
    raw_columns = [
        "light_raw",
        "co2_raw",
        "gas_raw",
        "low_pulse_us",
        "temperature_c",
        "humidity_pct",
        "motion",
        "clap",
    ]
    return materialize(
        deduplicate_samples(
            samples, "ts", *raw_columns, amplitude(col("sound_burst")).alias("sound")
        )
    )


def select_published_samples(
    distinct_samples: DataFrame, interval: timedelta = PUBLISH_INTERVAL
) -> DataFrame:
    """Throttle each device's samples to at least ``interval`` apart, returning one column per sensor.

    Only timestamps and IDs go through the rate limiter. The full samples are then semi-joined to them within each block.
    """
    samples_with_blocks = with_blocks(distinct_samples, SAMPLE_ORDER)
    join_keys = [*DEVICE_KEY, BLOCK_COLUMN, *SAMPLE_ORDER]
    published_keys = throttle_per_key(
        samples_with_blocks.select(*join_keys), DEVICE_KEY, SAMPLE_ORDER, interval
    )
    return (
        forward_fill_probes(samples_with_blocks)
        .join(published_keys, join_keys, "left_semi")
        .select(
            *_SAMPLE_METADATA_COLUMNS,
            adc_to_lux(col("light_raw")).cast(_ONE_DECIMAL).alias("light"),
            "sound",
            col("temperature").try_cast(_ONE_DECIMAL).alias("temperature"),
            col("humidity").try_cast(_ONE_DECIMAL).alias("humidity"),
            col("gas_raw").alias("gas"),
            to_switch_payload(gas_detected(col("gas_raw"))).alias("gas_detected"),
            to_switch_payload(col("motion")).alias("motion"),
            to_switch_payload(col("clap")).alias("clap"),
            co2_ppm(col("co2_raw")).alias("co2"),
        )
    )


def build_logger_feed(
    samples: DataFrame, interval: timedelta = PUBLISH_INTERVAL
) -> DataFrame:
    """Build the logger's input messages, including dust. ``place`` is each message's position within its sample."""
    distinct_samples = _materialize_distinct_samples(samples)
    readings = with_running_dust(
        select_published_samples(distinct_samples, interval), distinct_samples
    )
    readings = readings.withColumn("dust", col("dust").try_cast(_ONE_DECIMAL))
    messages = unpivot_to_messages(
        readings, "sample_id", {name: col(name).cast("string") for name in FEED_SENSORS}
    )
    return messages.withColumn(
        "place", array_position(lit(list(FEED_SENSORS)), sensor_name())
    )


def run_device_publish(
    samples: DataFrame, output_dir: str, interval: timedelta = PUBLISH_INTERVAL
) -> DataFrame:
    """Write per-sensor ``messages`` and ``combined`` JSON messages to new directories, and return the per-sensor ones."""
    published_samples = materialize(
        select_published_samples(_materialize_distinct_samples(samples), interval)
    )
    sensor_columns = published_samples.drop(*_SAMPLE_METADATA_COLUMNS).columns
    sensor_messages = unpivot_to_messages(
        published_samples,
        "sample_id",
        {name: col(name).cast("string") for name in sensor_columns},
    )
    combined_messages = unpivot_to_messages(
        published_samples, "sample_id", {"all": to_json(struct(*sensor_columns))}
    )
    run_concurrently(
        samples.sparkSession,
        lambda: sensor_messages.write.parquet(f"{output_dir}/messages"),
        lambda: combined_messages.write.parquet(f"{output_dir}/combined"),
    )
    return samples.sparkSession.read.schema(sensor_messages.schema).parquet(
        f"{output_dir}/messages"
    )
