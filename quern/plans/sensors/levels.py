"""Classify individual messages into alarm levels, gauge colours and switch states."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, struct, upper, when

from quern.functions.numbers import bucketize
from quern.plans.sensors.messages import SWITCHES, filter_by_sensors, parse_readings


class Alarm(NamedTuple):
    """A sensor's warning and danger thresholds, and its display text for each of `ALARM_LEVELS`."""

    warning_above: float
    danger_above: float
    display_texts: list[str]


ALARM_LEVELS = ["ok", "warning", "danger"]
ALARMS = {
    "co2": Alarm(1000, 1500, ["GOOD", "VENT", "BAD!"]),
    "dust": Alarm(75, 150, ["GOOD", "MOD", "BAD!"]),
    "gas": Alarm(200, 400, ["Not Detected", "DETECTED", "DETECTED"]),
}

# Lower bound of each colour band on the dashboard gauges.
GAUGES = {
    "temperature": [(18, "green"), (25, "yellow"), (30, "red")],
    "humidity": [(40, "green"), (60, "yellow"), (80, "red")],
    "co2": [(400, "green"), (1000, "yellow"), (2000, "red")],
    "sound": [(0, "green"), (5, "yellow"), (8, "red")],
    "light": [(0, "red"), (300, "yellow"), (800, "green")],
    "dust": [(0, "green"), (75, "yellow"), (150, "red")],
}


def gas_detected(gas_raw: Column) -> Column:
    """Return whether a raw gas value exceeds the warning threshold."""
    return gas_raw > ALARMS["gas"].warning_above


def _case_by_sensor(exprs_by_sensor: dict[str, Column]) -> Column:
    return coalesce(
        *[
            when(col("sensor") == sensor, expr)
            for sensor, expr in exprs_by_sensor.items()
        ]
    )


def classify_alarm_levels(messages: DataFrame) -> DataFrame:
    """Assign an alarm level and display text to each CO2, dust and gas reading. Thresholds must be strictly exceeded."""

    def classify_reading(alarm: Alarm) -> Column:
        reading = col("reading")
        level_index = (
            when(reading > alarm.danger_above, 2)
            .when(reading > alarm.warning_above, 1)
            .otherwise(0)
        )
        return struct(
            get(lit(ALARM_LEVELS), level_index).alias("alarm_level"),
            get(lit(alarm.display_texts), level_index).alias("display_text"),
        )

    classification = _case_by_sensor(
        {sensor: classify_reading(alarm) for sensor, alarm in ALARMS.items()}
    )
    classified = parse_readings(messages, ALARMS).withColumn("outcome", classification)
    return classified.select("msg_seq", "device_id", "sensor", "reading", "outcome.*")


def gauge_colour_counts(messages: DataFrame) -> DataFrame:
    """Compute the count and share of readings in each gauge colour, per device and sensor."""
    severity = _case_by_sensor(
        {
            sensor: bucketize(col("reading"), thresholds, "none")
            for sensor, thresholds in GAUGES.items()
        }
    )
    total_readings = F.sum("n_readings").over(Window.partitionBy("device_id", "sensor"))
    return (
        parse_readings(messages, GAUGES)
        .groupBy("device_id", "sensor", severity.alias("severity"))
        .agg(count("*").alias("n_readings"))
        .withColumn("share", col("n_readings") / total_readings)
    )


def invert_switch_states(messages: DataFrame) -> DataFrame:
    """Invert on/off states and pass others through. ``available`` is false for null, unknown and unavailable states."""
    state = upper("payload")
    return filter_by_sensors(messages, SWITCHES).select(
        "msg_seq",
        "device_id",
        "sensor",
        when(state == "ON", "off")
        .when(state == "OFF", "on")
        .otherwise(col("payload"))
        .alias("inverted"),
        (state.isNotNull() & ~state.isin("UNKNOWN", "UNAVAILABLE")).alias("available"),
    )
