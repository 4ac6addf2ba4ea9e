"""Parse (topic, payload) sensor messages into typed values."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    regexp_extract_all,
    substr,
    timestamp_micros,
    unix_micros,
    when,
)

from quern.functions.times import to_micros
from quern.operators.relational import unpivot_values, with_column_evaluated_once

TOPIC_PREFIX = "sensors/"
NUMERIC_SENSORS = ("light", "temperature", "humidity", "dust", "sound", "gas", "co2")
SWITCHES = ("motion", "clap", "gas_detected")

DEVICE_KEY = ("device_id",)
# Sort order of a device's messages: gateway arrival time, then storage sequence number.
MESSAGE_ORDER = ("ts", "msg_seq")

# The value columns of the wide sensor log: sensor -> (column, type).
LOG_COLUMNS = {
    "light": ("light_lux", "double"),
    "sound": ("sound_raw", "int"),
    "temperature": ("temperature_c", "double"),
    "humidity": ("humidity_percent", "double"),
    "gas": ("gas_raw", "int"),
    "dust": ("dust_ugm3", "double"),
    "motion": ("motion", "int"),
}
LOG_VALUE_COLUMNS = tuple(column for column, _ in LOG_COLUMNS.values())

# Match plain decimal notation only, rejecting values such as 'nan', 'inf', '1e3' and '21,5'.
_NUMBER_PATTERN = r"(?U)\A\s*(-?[0-9]{1,%d}(?:\.[0-9]+)?)\s*\z"
MAX_DIGITS = 9


def to_switch_payload(flag: Column) -> Column:
    """Convert a boolean to an 'ON' or 'OFF' payload, preserving nulls."""
    return when(flag, "ON").when(~flag, "OFF")


def parse_switch_state() -> Column:
    """Parse the payload as true for 'ON', false for 'OFF' and null otherwise."""
    return when(col("payload").isin("ON", "OFF"), col("payload") == "ON")


def extract_number_text(digits: int = MAX_DIGITS) -> Column:
    """Return the trimmed payload if it is a number with at most ``digits`` integer digits, otherwise null."""
    return get(regexp_extract_all("payload", lit(_NUMBER_PATTERN % digits), 1), 0)


def sensor_name() -> Column:
    """Extract the sensor name by stripping the topic prefix."""
    return substr("topic", lit(len(TOPIC_PREFIX) + 1))


def filter_by_sensors(messages: DataFrame, sensors: Iterable[str]) -> DataFrame:
    """Keep messages that exactly match one of the given sensors' topics, and add a ``sensor`` column."""
    topics = [TOPIC_PREFIX + sensor for sensor in sensors]
    return messages.where(col("topic").isin(topics)).withColumn("sensor", sensor_name())


def parse_readings(
    messages: DataFrame, sensors: Iterable[str] = NUMERIC_SENSORS
) -> DataFrame:
    """Parse the given sensors' payloads into a ``reading`` column, dropping messages with non-numeric payloads."""
    parsed = with_column_evaluated_once(
        filter_by_sensors(messages, sensors),
        "reading",
        extract_number_text().cast("double"),
    )
    return parsed.where(isnotnull("reading")).select(
        "msg_seq", "device_id", "sensor", "ts", "reading"
    )


def route_to_log_columns(
    messages: DataFrame, ids: Iterable[str] = ("msg_seq",), digits: int = MAX_DIGITS
) -> DataFrame:
    """Route the value of each message under the topic prefix to its sensor's log column, leaving the others null.

    Messages on unmapped topics are kept with all values null. Mapped messages with an invalid number are dropped.
    """
    sensor, number = col("sensor"), col("number")
    casts_by_type = {
        "double": number.cast("double"),
        "int": when(~number.contains("."), number.cast("int")),
    }
    is_on = col("payload").eqNullSafe("ON").cast("int")
    value_columns = {
        column: when(
            sensor == name, is_on if name in SWITCHES else casts_by_type[data_type]
        )
        for name, (column, data_type) in LOG_COLUMNS.items()
    }
    sensor_messages = messages.where(col("topic").startswith(TOPIC_PREFIX)).withColumn(
        "sensor", sensor_name()
    )
    return (
        with_column_evaluated_once(
            sensor_messages, "number", extract_number_text(digits)
        )
        .withColumns(value_columns)
        .where(~sensor.isin(*LOG_COLUMNS) | has_log_value())
        .select(*ids, "device_id", "sensor", "ts", *LOG_VALUE_COLUMNS)
    )


def has_log_value() -> Column:
    """Return whether any value column of the wide log is non-null."""
    return coalesce(*LOG_VALUE_COLUMNS).isNotNull()


def get_lookback_cutoff(messages: DataFrame, lookback: timedelta) -> Column:
    """Return the latest message timestamp minus ``lookback``, as a constant so that scans can skip files."""
    max_ts_micros = messages.agg(unix_micros(F.max("ts"))).first()[0]
    return timestamp_micros(lit(max_ts_micros).cast("bigint") - to_micros(lookback))


def unpivot_to_messages(
    df: DataFrame, id_column: str, payloads: dict[str, Column]
) -> DataFrame:
    """Unpivot to one (topic, payload) message per row and sensor, dropping null payloads."""
    payloads_by_topic = {
        TOPIC_PREFIX + sensor: payload for sensor, payload in payloads.items()
    }
    messages = df.select(
        id_column,
        unpivot_values(payloads_by_topic, "topic", "payload"),
        "device_id",
        "ts",
    )
    return messages.where(isnotnull("payload"))
