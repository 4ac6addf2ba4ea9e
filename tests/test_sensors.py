import json
from bisect import bisect_left, bisect_right
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal, localcontext

import pytest

from quern.plans.sensors import (
    calibration,
    cloud,
    history,
    levels,
    messages,
    queries,
    sql,
)
from quern.plans.sensors.publish import run_device_publish
from quern.plans.sensors.recorder import SensorHistory
from quern.plans.sensors.wide_log import run_device_to_log
from quern.sources.tables import SCHEMAS, read_table
from tests.support import (
    MESSAGES_SCHEMA,
    assert_matches_sql,
    assert_rows,
    timestamp_at,
    rows_of,
    run_sql,
)

SECONDS_PER_DAY = 86_400

SQL_BY_QUERY = {
    queries.sensor_carry_forward: sql.SENSOR_CARRY_FORWARD,
    queries.sensor_trailing_day: sql.SENSOR_TRAILING_DAY,
    queries.sensor_day_graph: sql.SENSOR_DAY_GRAPH,
    queries.co2_quality_periods: sql.CO2_QUALITY_PERIODS,
    queries.indoor_climate_index: sql.INDOOR_CLIMATE_INDEX,
    queries.sensor_alarm_bands: sql.SENSOR_ALARM_BANDS,
    queries.gauge_severity_counts: sql.GAUGE_SEVERITY_COUNTS,
    queries.binary_state_invert: sql.BINARY_STATE_INVERT,
    queries.cloud_envelope_build: sql.CLOUD_ENVELOPE_BUILD,
    queries.adc_calibration: sql.ADC_CALIBRATION,
    queries.sound_burst_levels: sql.SOUND_BURST_LEVELS,
    queries.probe_dropout_hold: sql.PROBE_DROPOUT_HOLD,
    queries.divider_resolution: sql.DIVIDER_RESOLUTION,
    queries.device_publish_job: sql.DEVICE_PUBLISH,
    queries.device_to_log_job: sql.DEVICE_LOG,
}


@pytest.fixture
def feed(table):
    """Return a factory that builds one device's messages from (topic, payload) pairs, numbered from 0, one second apart."""
    return lambda *records: table(
        MESSAGES_SCHEMA,
        *[
            (n, 'room "1"', *record, timestamp_at(n))
            for n, record in enumerate(records)
        ],
    )


@pytest.mark.parametrize("report", SQL_BY_QUERY)
def test_report_matches_sql(spark, data_dir, report):
    assert_matches_sql(report(spark, data_dir), data_dir, SQL_BY_QUERY[report])


def test_approx_quartiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    daily_readings = {
        row[:2]: row[2] for row in rows_of(run_sql(data_dir, sql.SORTED_DAILY_READINGS))
    }
    for sensor, day, count, min_value, *quartiles, max_value in rows_of(
        queries.sensor_percentiles_approx(spark, data_dir)
    ):
        values = daily_readings.pop((sensor, day))
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for probability, value in zip((0.25, 0.5, 0.75), quartiles):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )
    assert not daily_readings


def test_parse_readings_accepts_only_plain_decimals(feed):
    invalid_payloads = [
        "nan",
        "inf",
        "1e3",
        "21,5",
        "+1",
        "1.",
        ".5",
        "1234567890",
        "٣",
        "1 2",
        "",
        None,
    ]
    messages_df = feed(
        *[
            ("sensors/co2", payload)
            for payload in ["\N{EM SPACE}-1.50\r\n", "000000007", *invalid_payloads]
        ]
    )
    assert_rows(
        messages.parse_readings(messages_df).select("msg_seq", "reading"),
        [(0, -1.5), (1, 7.0)],
    )


def test_integer_columns_ignore_decimals_and_motion_accepts_any_payload(feed):
    messages_df = feed(
        ("sensors/gas", "7"),
        ("sensors/gas", "8.0"),
        ("sensors/motion", None),
        ("sensors/GAS", "9"),
    )
    assert_rows(
        history.latest_values(messages_df).select("msg_seq", "gas_raw", "motion"),
        [(0, 7, None), (2, 7, 0)],
    )


def test_envelopes_round_halves_away_from_zero(feed):
    values = {
        "light": -1.9,
        "sound": 22.3,
        "temperature": -0.04,
        "humidity": 40.5,
        "gas": 200.5,
        "dust": 1005,
    }
    valid_payload = values | {"co2": 4e2, "motion": "on", "clap": "ON"}
    invalid_payloads = [
        valid_payload | {"co2": "400"},
        valid_payload | {"clap": True},
        values,
    ]
    expected_envelope = (
        '{"topic":"campus/air","message":{"temperature":{"value":0.0,"unit":"C"},"humidity":{"value":41,"unit":"%"},'
        '"light":{"value":-1,"unit":"lux"},"noise":{"value":2,"unit":"level"},"dust":{"value":1.01,"unit":"mg/m3"},'
        '"gas":{"detected":true},"motion":{"detected":false},"clap":{"detected":true},'
        '"co2":{"value":400,"unit":"ppm"},"device_id":"room \\"1\\""}}'
    )
    messages_df = feed(
        *[
            ("sensors/all", json.dumps(payload))
            for payload in [valid_payload, *invalid_payloads]
        ]
    )
    assert_rows(cloud.build_envelopes(messages_df), [(0, expected_envelope)])


def test_unpack_envelopes_skips_only_fields_with_invalid_types(feed):
    valid_fields = {
        "dust": {"value": 0.03545},
        "noise": {"value": 2.5},
        "gas": {"detected": False},
    }
    invalid_fields = {
        "temperature": {"value": "21.5"},
        "humidity": 40,
        "motion": {"detected": 1},
        "co2": {"value": True},
    }
    messages_df = feed(
        ("cloud/publish", json.dumps({"message": valid_fields | invalid_fields})),
        ("cloud/publish", '{"message": []}'),
    )
    expected = {"dust": "35.5", "sound": "3", "gas_detected": "OFF", "gas": "0"}
    assert_rows(
        cloud.unpack_envelopes(messages_df).select("msg_seq", "topic", "payload"),
        [(0, f"sensors/{sensor}", payload) for sensor, payload in expected.items()],
    )


def test_envelopes_support_arbitrary_precision_numbers(feed):
    def format_decimal(
        literal: str, scale: int, exponent: int = 0, rounding: str = ROUND_HALF_UP
    ) -> str:
        with localcontext(prec=400, rounding=rounding):
            return f"{Decimal(literal).scaleb(exponent):z.{scale}f}"

    literals = [
        "1e20",
        "-2.5E+37",
        "1.25e300",
        "9" * 38,
        "-" + "7" * 30 + ".65",
        "0.04" + "9" * 20,
        "-1e-300",
        "19e-1",
    ]
    sensor_names = ("temperature", "humidity", "light", "sound", "gas", "dust", "co2")
    payloads = [
        "{"
        + "".join(f'"{name}":{n},' for name in sensor_names)
        + '"motion":"ON","clap":"ON"}'
        for n in literals
    ]
    envelopes = sorted(
        rows_of(
            cloud.build_envelopes(
                feed(*[("sensors/all", payload) for payload in payloads])
            )
        )
    )
    for n, (_, envelope) in zip(literals, envelopes, strict=True):
        message = json.loads(envelope, parse_float=str, parse_int=str)["message"]
        values = [
            message[name]["value"] for name in ("temperature", "co2", "dust", "light")
        ]
        assert values == [
            format_decimal(n, 1),
            format_decimal(n, 0),
            format_decimal(n, 2, -3),
            format_decimal(n, 0, rounding=ROUND_DOWN),
        ]
        is_large = float(n) > 1000
        assert (message["gas"]["detected"], message["noise"]["value"]) == (
            is_large,
            "10" if is_large else "1",
        )

    messages_df = feed(
        *[
            ("cloud/publish", '{"message":{"dust":{"value":' + n + "}}}")
            for n in literals
        ]
    )
    dust_df = (
        cloud.unpack_envelopes(messages_df)
        .where("topic = 'sensors/dust'")
        .select("msg_seq", "payload")
    )
    assert_rows(dust_df, enumerate(format_decimal(n, 1, 3) for n in literals))


def test_combined_messages_match_per_sensor_messages(spark, small_dir, tmp_path):
    per_sensor_df = run_device_publish(
        read_table(spark, small_dir, "device_samples"), str(tmp_path)
    )
    combined_rows = rows_of(spark.read.parquet(str(tmp_path / "combined")))
    unpacked_rows = [
        (sample_id, f"sensors/{sensor}", value, device, ts)
        for sample_id, _, payload, device, ts in combined_rows
        for sensor, value in json.loads(payload, parse_float=str, parse_int=str).items()
    ]
    assert_rows(per_sensor_df, unpacked_rows)


def test_history_retention_uses_event_time(spark, table, tmp_path):
    def load_batch(*records):
        recorder = SensorHistory(spark, str(tmp_path))
        recorder.record(
            table(
                MESSAGES_SCHEMA,
                *[
                    (n, "d", topic, None, timestamp_at(seconds))
                    for n, topic, seconds in records
                ],
            )
        )
        return dict(rows_of(recorder.read().select("msg_seq", "in_last_day")))

    first_batch = [
        (1, "sensors/co2", 0),
        (2, "sensors/clap", SECONDS_PER_DAY + 9),
        (3, "sensors/co2", SECONDS_PER_DAY + 10),
    ]
    assert load_batch() == {}
    assert (
        load_batch(*first_batch)
        == load_batch(*first_batch)
        == {1: False, 2: True, 3: True}
    )
    assert load_batch((4, "status/uptime", 8 * SECONDS_PER_DAY + 10)) == {3: False}
    assert load_batch(*first_batch, (5, "sensors/gas", 7 * SECONDS_PER_DAY + 10)) == {
        3: False,
        5: True,
    }

    recorder = SensorHistory(spark, str(tmp_path))
    active_partitions = {str(path) for path in tmp_path.glob("load-*/day=*")} - set(
        recorder.retired_folders()
    )
    assert_rows(spark.read.parquet(*active_partitions).select("msg_seq"), [(3,), (5,)])
    assert_rows(recorder.last_day().select("msg_seq"), [(5,)])


def make_sequential_messages(table, readings):
    """Build a DataFrame of one device's messages from (sensor, value) pairs, one second apart."""
    rows = [
        (n, "d", f"sensors/{name}", str(value), timestamp_at(n))
        for n, (name, value) in enumerate(readings)
    ]
    return table(MESSAGES_SCHEMA, *rows)


def test_alarm_thresholds_are_exclusive(table):
    cases = {
        "co2": {
            1000: "ok GOOD",
            1000.1: "warning VENT",
            1500: "warning VENT",
            1501: "danger BAD!",
        },
        "dust": {
            75: "ok GOOD",
            75.1: "warning MOD",
            150: "warning MOD",
            150.1: "danger BAD!",
        },
        "gas": {
            200: "ok Not Detected",
            201: "warning DETECTED",
            400: "warning DETECTED",
            401: "danger DETECTED",
        },
    }
    expected = [
        (name, float(value), *labels.split(" ", 1))
        for name in cases
        for value, labels in cases[name].items()
    ]
    alarms_df = levels.classify_alarm_levels(
        make_sequential_messages(table, [row[:2] for row in expected])
    )
    assert_rows(alarms_df.drop("msg_seq", "device_id"), expected)


def test_gauge_colour_thresholds_are_inclusive(table):
    readings = [("temperature", v) for v in (17.9, 18, 24.9, 25, 30)] + [
        ("light", v) for v in (0, 299.9, 300, 800)
    ]
    counts_df = levels.gauge_colour_counts(
        make_sequential_messages(table, readings)
    ).drop("device_id")
    expected_temperature = [
        ("none", 1, 0.2),
        ("green", 2, 0.4),
        ("yellow", 1, 0.2),
        ("red", 1, 0.2),
    ]
    expected_light = [("red", 2, 0.5), ("yellow", 1, 0.25), ("green", 1, 0.25)]
    assert_rows(
        counts_df,
        [("temperature", *row) for row in expected_temperature]
        + [("light", *row) for row in expected_light],
    )


def test_air_quality_changes_at_band_boundaries(table):
    values = ["unknown", 599.9, 600, 999, 1000, 1499, 1500, 1999.9, 2000]
    periods_df = history.air_quality_periods(
        make_sequential_messages(table, [("co2", value) for value in values])
    )
    expected = [
        (0, "Excellent", 2),
        (2, "Good", 2),
        (4, "Moderate", 2),
        (6, "Poor", 2),
        (8, "Bad", 1),
    ]
    assert_rows(periods_df.select("first_seq", "quality", "n_messages"), expected)


def test_climate_index_is_truncated_before_grading(table):
    grades = {
        -5: "Unknown",
        -4: "Very Poor",
        104.9: "Very Poor",
        105: "Poor",
        404: "Good",
        405: "Excellent",
    }
    grades |= {504: "Excellent", 505: "Unknown"}
    other_readings = [
        (sensor, 0.9) for sensor in ("temperature", "humidity", "light", "sound")
    ]
    climate_df = history.climate_index(
        make_sequential_messages(
            table, other_readings + [("co2", value) for value in grades]
        )
    )
    assert_rows(
        climate_df.select("climate_index", "grade"),
        [(int(int(v) / 5), grade) for v, grade in grades.items()],
    )


def test_calibrates_min_intermediate_and_max_adc_values(table):
    schema = "sample_id bigint, device_id string, light_raw int, co2_raw int"
    calibrated_df = calibration.calibrate_light_and_co2(
        table(schema, *[(n, "d", n, n) for n in (0, 341, 1023)])
    )
    result_df = calibrated_df.selectExpr(
        "light_volts", "round(light_lux, 2)", "light_leds", "co2_ppm"
    )
    assert_rows(
        result_df,
        [(0.0, 15000.0, 8, 3822), (5 / 3, 65.15, 0, 2158), (5.0, 0.0, 0, 400)],
    )


def test_log_reports_previous_period_dust_and_appends_on_rerun(table, tmp_path):
    def make_sample(sample_id, seconds, pulse):
        return (
            sample_id,
            "d",
            timestamp_at(seconds),
            1023,
            None,
            sample_id,
            None,
            pulse,
            None,
            None,
            None,
            None,
            None,
        )

    rows = [
        make_sample(1, 29, 100),
        make_sample(2, 29.1, 200),
        make_sample(3, 90, 7),
        make_sample(4, 91, 7),
    ]
    samples_df = table(SCHEMAS["device_samples"], *rows)
    for _ in range(2):
        log_df = run_device_to_log(samples_df, str(tmp_path)).select(
            "sample_id", "gas_raw", "dust_ugm3"
        )
        assert_rows(log_df, [(1, None, None), (3, 1, 0.0), (4, 3, 517.9)])
    assert len(list(tmp_path.glob("log/batch-*"))) == 2
