"""Convert between flat local network messages and the cloud service's nested JSON envelopes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    regexp_replace,
    struct,
    to_json,
)

from quern.functions.numbers import round_numeric_string, truncate_numeric_string
from quern.operators.documents import (
    get_json_boolean,
    is_json_object,
    get_json_decimal,
    get_json_number_text,
    get_json_string,
    with_parsed_json,
)
from quern.operators.relational import with_column_evaluated_once
from quern.plans.sensors.calibration import noise_level
from quern.plans.sensors.levels import gas_detected
from quern.plans.sensors.messages import (
    NUMERIC_SENSORS,
    TOPIC_PREFIX,
    unpivot_to_messages,
    to_switch_payload,
)

COMBINED_TOPIC = TOPIC_PREFIX + "all"
CLOUD_TOPIC = "cloud/publish"
DEFAULT_CHANNEL = "campus/air"
# Decimal places to shift when converting between micrograms and milligrams.
_MILLI_PLACES = 3
_MEASUREMENT_FIELDS = ("temperature", "humidity", "light", "noise", "dust", "co2")
_JSON_PATHS_BY_TOPIC = {
    COMBINED_TOPIC: [*NUMERIC_SENSORS, "motion", "clap"],
    CLOUD_TOPIC: [
        *(f"message.{name}.value" for name in _MEASUREMENT_FIELDS),
        *(f"message.{name}.detected" for name in ("gas", "motion", "clap")),
    ],
}


def _parse_topic_payloads(messages: DataFrame, topic: str) -> DataFrame:
    return with_parsed_json(
        messages.where(col("topic") == topic),
        col("payload"),
        _JSON_PATHS_BY_TOPIC[topic],
    )


def _build_json_object(**fields: Column) -> Column:
    """Build a JSON object from pre-serialized fields to preserve numeric precision. Return null if any field is null."""
    entries = (
        concat(lit(f'{"," if n else "{"}"{name}":'), text)
        for n, (name, text) in enumerate(fields.items())
    )
    return concat(*entries, lit("}"))


def _to_json_value(value: Column) -> Column:
    return regexp_replace(to_json(array(value)), r"\A\[|\]\z", "")


def build_envelopes(messages: DataFrame, channel: str = DEFAULT_CHANNEL) -> DataFrame:
    """Build a cloud envelope for each combined message that has all required fields."""

    def build_measurement(value: Column, unit: str) -> Column:
        return _build_json_object(value=value.cast("string"), unit=lit(f'"{unit}"'))

    def build_detection(flag: Column) -> Column:
        return _build_json_object(detected=flag.cast("string"))

    fields = struct(
        *[
            get_json_number_text(name).alias(name)
            for name in ("temperature", "humidity", "light", "dust", "co2")
        ],
        *[get_json_decimal(name).alias(name) for name in ("sound", "gas")],
        *[get_json_string(name).alias(name) for name in ("motion", "clap")],
    )
    complete_messages = (
        _parse_topic_payloads(messages, COMBINED_TOPIC)
        .select("msg_seq", "device_id", inline(array(fields)))
        .dropna()
    )
    message = _build_json_object(
        temperature=build_measurement(round_numeric_string(col("temperature"), 1), "C"),
        humidity=build_measurement(round_numeric_string(col("humidity"), 0), "%"),
        light=build_measurement(truncate_numeric_string(col("light")), "lux"),
        noise=build_measurement(noise_level(col("sound")), "level"),
        dust=build_measurement(
            round_numeric_string(col("dust"), 2, -_MILLI_PLACES), "mg/m3"
        ),
        gas=build_detection(gas_detected(col("gas"))),
        motion=build_detection(col("motion") == "ON"),
        clap=build_detection(col("clap") == "ON"),
        co2=build_measurement(round_numeric_string(col("co2"), 0), "ppm"),
        device_id=_to_json_value(col("device_id")),
    )
    envelope = _build_json_object(topic=_to_json_value(lit(channel)), message=message)
    return complete_messages.select("msg_seq", envelope.alias("envelope"))


def unpack_envelopes(messages: DataFrame) -> DataFrame:
    """Flatten cloud envelopes into per-sensor messages. A missing or mistyped value drops only that sensor's message."""
    numeric_strings = struct(
        *(
            get_json_number_text(f"message.{name}.value").alias(name)
            for name in _MEASUREMENT_FIELDS
        )
    )
    envelopes = with_column_evaluated_once(
        _parse_topic_payloads(messages, CLOUD_TOPIC).where(is_json_object("message")),
        "_numerals",
        numeric_strings,
    )

    def format_measurement(name: str, decimals: int, shift: int = 0) -> Column:
        return round_numeric_string(col("_numerals")[name], decimals, shift)

    def format_detection(name: str) -> Column:
        return to_switch_payload(get_json_boolean(f"message.{name}.detected"))

    payloads = {
        "temperature": format_measurement("temperature", 1),
        "humidity": format_measurement("humidity", 1),
        "light": format_measurement("light", 1),
        "sound": format_measurement("noise", 0),
        "dust": format_measurement("dust", 1, _MILLI_PLACES),
        "co2": format_measurement("co2", 0),
        # Envelopes contain only a gas detection flag, so the raw value is a placeholder.
        "gas": lit("0"),
        "gas_detected": format_detection("gas"),
        "motion": format_detection("motion"),
        "clap": format_detection("clap"),
    }
    return unpivot_to_messages(envelopes, "msg_seq", payloads)
