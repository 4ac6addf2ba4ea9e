"""Per-device time series metrics. High-volume devices are split across tasks to avoid skew."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from quern.functions.numbers import bucketize, divide_toward_zero
from quern.functions.times import DAY, period_start, utc_date
from quern.operators.blocks import BLOCK_COLUMN, with_blocks
from quern.operators.running import (
    RunningAggregate,
    forward_fill,
    next_non_null,
    previous_non_null,
    with_running_aggregates,
)
from quern.operators.trailing import with_trailing_stats
from quern.plans.sensors.messages import (
    DEVICE_KEY,
    LOG_COLUMNS,
    LOG_VALUE_COLUMNS,
    MESSAGE_ORDER,
    get_lookback_cutoff,
    extract_number_text,
    filter_by_sensors,
    parse_readings,
    route_to_log_columns,
)
from quern.workspace import materialize

# Lower bound of each air quality grade, in ppm. Values below the first are 'Excellent'.
CO2_GRADES = [(600, "Good"), (1000, "Moderate"), (1500, "Poor"), (2000, "Bad")]

# The sensors that make up the climate index, and the lower bound of each grade.
CLIMATE_SENSORS = ("humidity", "temperature", "co2", "light", "sound")
CLIMATE_GRADES = [
    (0, "Very Poor"),
    (21, "Poor"),
    (41, "Moderate"),
    (61, "Good"),
    (81, "Excellent"),
    (101, "Unknown"),
]

GRAPH_STEP = timedelta(minutes=5)

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 1000


def latest_values(messages: DataFrame) -> DataFrame:
    """Forward-fill all seven log columns per device, returning a row for each message that sets one of them."""
    updates = route_to_log_columns(filter_by_sensors(messages, LOG_COLUMNS)).drop(
        "sensor"
    )
    return forward_fill(updates, DEVICE_KEY, MESSAGE_ORDER, LOG_VALUE_COLUMNS)


def compute_trailing_stats(messages: DataFrame, lookback: timedelta = DAY) -> DataFrame:
    """Add the rolling count, mean, min and max over ``lookback`` to each reading, per device and sensor."""
    readings = parse_readings(messages)
    return with_trailing_stats(
        readings, [*DEVICE_KEY, "sensor"], "ts", "reading", lookback, "day"
    ).select(
        *readings.columns,
        col("day.count").alias("n_day"),
        col("day.mean").alias("avg_day"),
        col("day.min").alias("min_day"),
        col("day.max").alias("max_day"),
    )


def build_history_graph(
    messages: DataFrame, lookback: timedelta = DAY, step: timedelta = GRAPH_STEP
) -> DataFrame:
    """Downsample the feed's last ``lookback`` for dashboard graphs: count, mean, min and max per device, sensor and step."""
    recent_messages = messages.where(
        col("ts") >= get_lookback_cutoff(messages, lookback)
    )
    return (
        parse_readings(recent_messages)
        .groupBy("device_id", "sensor", period_start("ts", step).alias("period_start"))
        .agg(
            count("*").alias("n_readings"),
            avg("reading").alias("avg_reading"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
        )
    )


def air_quality_periods(messages: DataFrame) -> DataFrame:
    """Group each device's consecutive CO2 messages of the same grade into periods. Non-numeric payloads count as 0."""
    quality = bucketize(
        extract_number_text().cast("double"), CO2_GRADES, below="Excellent"
    )
    graded = filter_by_sensors(messages, ["co2"]).select(
        *DEVICE_KEY, *MESSAGE_ORDER, quality.alias("quality")
    )
    running_aggs = {
        "before": previous_non_null(col("quality")),
        "remaining": RunningAggregate(lit(1), backward=True),
    }
    period_starts = materialize(
        with_running_aggregates(
            with_blocks(graded, MESSAGE_ORDER), DEVICE_KEY, MESSAGE_ORDER, running_aggs
        )
        .where(~col("quality").eqNullSafe(col("before")))
        .select(*graded.columns, BLOCK_COLUMN, "remaining")
    )
    next_start = {"next": next_non_null(struct("ts", "remaining"))}
    return with_running_aggregates(
        period_starts, DEVICE_KEY, MESSAGE_ORDER, next_start
    ).select(
        col("msg_seq").alias("first_seq"),
        "device_id",
        "quality",
        col("ts").alias("started_at"),
        col("next.ts").alias("ended_at"),
        (col("remaining") - zeroifnull("next.remaining")).alias("n_messages"),
    )


def climate_index(messages: DataFrame) -> DataFrame:
    """Compute and grade the integer mean of each device's latest climate readings, once all five sensors have reported."""
    int_reading = col("reading").cast("bigint")
    wide_readings = parse_readings(messages, CLIMATE_SENSORS).withColumns(
        {
            sensor: when(col("sensor") == sensor, int_reading)
            for sensor in CLIMATE_SENSORS
        }
    )
    index = divide_toward_zero(sum(map(col, CLIMATE_SENSORS)), len(CLIMATE_SENSORS))
    return (
        forward_fill(wide_readings, DEVICE_KEY, MESSAGE_ORDER, CLIMATE_SENSORS)
        .select("msg_seq", "device_id", "ts", index.alias("climate_index"))
        .where(isnotnull("climate_index"))
        .withColumn(
            "grade", bucketize(col("climate_index"), CLIMATE_GRADES, below="Unknown")
        )
    )


def daily_quartiles(messages: DataFrame) -> DataFrame:
    """Compute the count, min, max and approximate quartiles per sensor and UTC day, using mergeable sketches."""
    daily_stats = (
        parse_readings(messages)
        .groupBy("sensor", utc_date("ts").alias("reading_date"))
        .agg(
            count("*").alias("n_readings"),
            F.min("reading").alias("min_reading"),
            percentile_approx("reading", [0.25, 0.5, 0.75], QUARTILE_ACCURACY).alias(
                "quartiles"
            ),
            F.max("reading").alias("max_reading"),
        )
    )
    quartiles = [
        col("quartiles")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75"])
    ]
    return daily_stats.select(
        "sensor", "reading_date", "n_readings", "min_reading", *quartiles, "max_reading"
    )
