"""DuckDB reference queries for the sensor reports, used by the tests to verify the Spark plans."""

from quern.plans.votes.sql import trim_sql

SENSOR_MESSAGES = rf"""
SELECT *, topic[9:] AS sensor, regexp_full_match(bare, '-?[0-9]{{1,9}}') AS is_whole,
       CASE WHEN regexp_full_match(bare, '-?[0-9]{{1,9}}(\.[0-9]+)?') THEN try_cast(bare AS DOUBLE) END AS reading
FROM (SELECT *, {trim_sql("payload")} AS bare FROM sensor_messages WHERE starts_with(topic, 'sensors/'))
"""

READINGS = f"""
SELECT msg_seq, device_id, sensor, ts, reading FROM ({SENSOR_MESSAGES})
WHERE sensor IN ('light', 'temperature', 'humidity', 'dust', 'sound', 'gas', 'co2') AND reading IS NOT NULL
"""


def _latest_value_sql(sensor: str, value_expr: str = "reading") -> str:
    return f"""last_value(CASE WHEN sensor = '{sensor}' THEN {value_expr} END IGNORE NULLS)
               OVER (PARTITION BY device_id ORDER BY ts, msg_seq)"""


VALUES_AT_EVERY_MESSAGE = f"""
SELECT sensor, msg_seq, device_id, ts, {_latest_value_sql("light")} AS light_lux, {_latest_value_sql("sound")}::INT AS sound_raw,
       {_latest_value_sql("temperature")} AS temperature_c, {_latest_value_sql("humidity")} AS humidity_percent,
       {_latest_value_sql("gas")}::INT AS gas_raw, {_latest_value_sql("dust")} AS dust_ugm3,
       {_latest_value_sql("motion", "payload IS NOT DISTINCT FROM 'ON'")}::INT AS motion
FROM ({SENSOR_MESSAGES})
WHERE CASE WHEN sensor IN ('light', 'temperature', 'humidity', 'dust') THEN reading IS NOT NULL
           WHEN sensor IN ('sound', 'gas') THEN is_whole ELSE true END
"""

SENSOR_CARRY_FORWARD = f"""
SELECT * EXCLUDE (sensor) FROM ({VALUES_AT_EVERY_MESSAGE})
WHERE sensor IN ('light', 'temperature', 'humidity', 'dust', 'sound', 'gas', 'motion')
"""

SENSOR_TRAILING_DAY = f"""
SELECT *, count(*) OVER earlier AS n_day, avg(reading) OVER earlier AS avg_day,
       min(reading) OVER earlier AS min_day, max(reading) OVER earlier AS max_day
FROM ({READINGS})
WINDOW earlier AS (PARTITION BY device_id, sensor ORDER BY epoch_us(ts) RANGE 86400000000 PRECEDING)
"""

SENSOR_DAY_GRAPH = f"""
SELECT device_id, sensor, time_bucket(INTERVAL 5 MINUTE, ts) AS period_start, count(*) AS n_readings,
       avg(reading) AS avg_reading, min(reading) AS min_reading, max(reading) AS max_reading
FROM ({READINGS}) WHERE ts >= (SELECT max(ts) FROM sensor_messages) - INTERVAL 24 HOUR GROUP BY 1, 2, 3
"""

CO2_QUALITY_PERIODS = f"""
WITH graded AS (
    SELECT *, CASE WHEN coalesce(reading, 0) < 600 THEN 'Excellent' WHEN reading < 1000 THEN 'Good'
                   WHEN reading < 1500 THEN 'Moderate' WHEN reading < 2000 THEN 'Poor' ELSE 'Bad' END AS quality
    FROM ({SENSOR_MESSAGES}) WHERE sensor = 'co2'
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, msg_seq)
              - row_number() OVER (PARTITION BY device_id, quality ORDER BY ts, msg_seq) AS run
    FROM graded
)
SELECT first_seq, device_id, quality, started_at,
       lead(started_at) OVER (PARTITION BY device_id ORDER BY started_at, first_seq) AS ended_at, n_messages
FROM (
    SELECT first(msg_seq ORDER BY ts, msg_seq) AS first_seq, device_id, quality,
           min(ts) AS started_at, count(*) AS n_messages
    FROM runs GROUP BY device_id, quality, run
)
"""

INDOOR_CLIMATE_INDEX = f"""
SELECT *, CASE WHEN climate_index NOT BETWEEN 0 AND 100 THEN 'Unknown' WHEN climate_index <= 20 THEN 'Very Poor'
               WHEN climate_index <= 40 THEN 'Poor' WHEN climate_index <= 60 THEN 'Moderate'
               WHEN climate_index <= 80 THEN 'Good' ELSE 'Excellent' END AS grade
FROM (
    SELECT msg_seq, device_id, ts,
           trunc((trunc({_latest_value_sql("humidity")}) + trunc({_latest_value_sql("temperature")}) + trunc({_latest_value_sql("co2")})
                  + trunc({_latest_value_sql("light")}) + trunc({_latest_value_sql("sound")})) / 5)::BIGINT AS climate_index
    FROM ({READINGS}) WHERE sensor NOT IN ('gas', 'dust')
) WHERE climate_index IS NOT NULL
"""

SORTED_DAILY_READINGS = f"""
SELECT sensor, make_timestamp(epoch_us(ts))::DATE AS reading_date, list(reading ORDER BY reading) AS readings
FROM ({READINGS}) GROUP BY 1, 2
"""

SENSOR_ALARM_BANDS = f"""
SELECT msg_seq, device_id, sensor, reading,
       ['ok', 'warning', 'danger'][1 + (reading > low)::INT + (reading > high)::INT] AS alarm_level,
       texts[1 + (reading > low)::INT + (reading > high)::INT] AS display_text
FROM ({READINGS}) JOIN (
    VALUES ('co2', 1000, 1500, ['GOOD', 'VENT', 'BAD!']), ('dust', 75, 150, ['GOOD', 'MOD', 'BAD!']),
           ('gas', 200, 400, ['Not Detected', 'DETECTED', 'DETECTED'])
) limits(sensor, low, high, texts) USING (sensor)
"""

GAUGE_SEVERITY_COUNTS = f"""
SELECT *, n_readings / sum(n_readings) OVER (PARTITION BY device_id, sensor) AS share
FROM (
    SELECT device_id, sensor,
           CASE WHEN reading >= high THEN if(sensor = 'light', 'green', 'red') WHEN reading >= middle THEN 'yellow'
                WHEN reading >= low THEN if(sensor = 'light', 'red', 'green') ELSE 'none' END AS severity,
           count(*) AS n_readings
    FROM ({READINGS}) JOIN (
        VALUES ('temperature', 18, 25, 30), ('humidity', 40, 60, 80), ('co2', 400, 1000, 2000),
               ('sound', 0, 5, 8), ('light', 0, 300, 800), ('dust', 0, 75, 150)
    ) gauges(sensor, low, middle, high) USING (sensor) GROUP BY 1, 2, 3
)
"""

BINARY_STATE_INVERT = f"""
SELECT msg_seq, device_id, sensor,
       CASE upper(payload) WHEN 'ON' THEN 'off' WHEN 'OFF' THEN 'on' ELSE payload END AS inverted,
       coalesce(upper(payload) NOT IN ('UNKNOWN', 'UNAVAILABLE'), false) AS available
FROM ({SENSOR_MESSAGES}) WHERE sensor IN ('motion', 'clap', 'gas_detected')
"""

JSON_MESSAGES = "SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM sensor_messages"


def json_number_sql(path: str) -> str:
    """Build SQL that extracts ``path`` from ``doc`` as a decimal, or null if it is not a JSON number."""
    return f"""CASE WHEN json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN (doc ->> '$.{path}')::DECIMAL(30, 12) END"""


CLOUD_ENVELOPE_BUILD = f"""
SELECT * FROM (
    SELECT msg_seq,
           '{{"topic":"campus/air","message":{{"temperature":{{"value":' || round({json_number_sql("temperature")}, 1)
           || ',"unit":"C"}},"humidity":{{"value":' || round({json_number_sql("humidity")})
           || ',"unit":"%"}},"light":{{"value":' || trunc({json_number_sql("light")})
           || ',"unit":"lux"}},"noise":{{"value":' || least(greatest(trunc(sound * 0.045) + 1, 1), 10)
           || ',"unit":"level"}},"dust":{{"value":' || round({json_number_sql("dust")} * 0.001, 2)
           || ',"unit":"mg/m3"}},"gas":{{"detected":' || ({json_number_sql("gas")} > 200)
           || '}},"motion":{{"detected":' || ((doc ->> 'motion') = 'ON')
           || '}},"clap":{{"detected":' || ((doc ->> 'clap') = 'ON')
           || '}},"co2":{{"value":' || round({json_number_sql("co2")})
           || ',"unit":"ppm"}},"device_id":' || to_json(device_id) || '}}}}' AS envelope
    FROM (SELECT *, {json_number_sql("sound")} AS sound FROM ({JSON_MESSAGES}) WHERE topic = 'sensors/all')
    WHERE sound IS NOT NULL AND json_type(doc, '$.motion') = 'VARCHAR' AND json_type(doc, '$.clap') = 'VARCHAR'
) WHERE envelope IS NOT NULL
"""

DISTINCT_SAMPLES = "SELECT DISTINCT ON (sample_id) * FROM device_samples"

ADC_CALIBRATION = f"""
SELECT sample_id, device_id, light_volts, light_lux, (floor(light_lux)::INT * 8 // 15000) AS light_leds,
       CASE WHEN low < 2 THEN 400 WHEN low > 1002 THEN 5000 - 1178
            WHEN low IS NOT NULL THEN greatest(floor((low - 2) * 5)::INT - 1178, 400) END AS co2_ppm
FROM (
    SELECT *, light_raw / 1023 * 5 AS light_volts, 1004 * (1 - co2_raw / 1023) AS low,
           CASE WHEN light_raw IS NOT NULL THEN least(25000 * exp(-3.57 * light_volts), 15000) END AS light_lux
    FROM ({DISTINCT_SAMPLES})
)
"""

SOUND_BURST_LEVELS = f"""
SELECT *, CASE WHEN n_codes > 0 THEN least(amplitude * 9 // 200 + 1, 10) END AS noise_level,
       CASE WHEN n_codes > 0 THEN least(amplitude * 8 // 200, 8) END AS sound_leds
FROM (
    SELECT sample_id, device_id, coalesce(list_count(sound_burst), 0)::INT AS n_codes,
           list_max(sound_burst) - list_min(sound_burst) AS amplitude
    FROM ({DISTINCT_SAMPLES})
)
"""

PROBE_DROPOUT_HOLD = f"""
SELECT *, least(greatest(trunc((trunc(temperature * 10) - 150) * 8 / 200), 0), 8)::INT AS temperature_leds,
       least(greatest(trunc((trunc(humidity * 10) - 200) * 8 / 600), 0), 8)::INT AS humidity_leds
FROM (
    SELECT sample_id, device_id, coalesce(last_value(celsius IGNORE NULLS) OVER earlier, 0) AS temperature,
           coalesce(last_value(moisture IGNORE NULLS) OVER earlier, 0) AS humidity,
           celsius IS NULL AS temperature_held, moisture IS NULL AS humidity_held
    FROM (
        SELECT *, if(isnan(temperature_c) OR temperature_c = -127, NULL, temperature_c) AS celsius,
               if(isnan(humidity_pct), NULL, humidity_pct) AS moisture
        FROM ({DISTINCT_SAMPLES})
    ) WINDOW earlier AS (PARTITION BY device_id ORDER BY ts, sample_id)
)
"""

DIVIDER_RESOLUTION = """
SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY n_codes DESC, r2_ohms) = 1 AS is_best
FROM (
    SELECT device_id, r2_ohms, count(DISTINCT 1023 * r2_ohms // (probe_ohms::HUGEINT + r2_ohms)) AS n_codes
    FROM (
        SELECT *, unnest([10, 22, 47, 100, 220, 470, 1000, 2200, 4700, 10000, 22000, 36010, 47000,
                          100000, 220000, 470000, 1000000, 2200000, 4700000, 10000000])::BIGINT AS r2_ohms
        FROM device_samples WHERE probe_ohms > 0
    ) GROUP BY 1, 2
)
"""


def throttle_sql(source_sql: str, id_column: str, gap_ms: int) -> str:
    """Build SQL for the ids retained by sequentially throttling each device's rows to at least ``gap_ms`` apart."""
    return f"""
    WITH RECURSIVE instants AS MATERIALIZED (
        SELECT device_id, epoch_us(ts) AS instant, min({id_column}) AS {id_column} FROM ({source_sql}) GROUP BY 1, 2
    ), steps AS MATERIALIZED (
        SELECT *, min(instant) OVER (
            PARTITION BY device_id ORDER BY instant RANGE BETWEEN {gap_ms * 1000} FOLLOWING AND UNBOUNDED FOLLOWING
        ) AS successor, instant = min(instant) OVER (PARTITION BY device_id) AS is_first
        FROM instants
    ), walk AS (
        SELECT * FROM steps WHERE is_first
        UNION ALL
        SELECT steps.* FROM walk JOIN steps ON steps.device_id = walk.device_id AND steps.instant = walk.successor
    )
    SELECT {id_column} FROM walk"""


DEVICE_PUBLISH = f"""
SELECT sample_id, 'sensors/' || sensor AS topic, payload, device_id, ts FROM (
    SELECT sample_id, s.device_id, ts, (light_lux::VARCHAR::DECIMAL(18, 1))::VARCHAR AS light,
           amplitude::VARCHAR AS sound, co2_ppm::VARCHAR AS co2, gas_raw::VARCHAR AS gas,
           (temperature::VARCHAR::DECIMAL(18, 1))::VARCHAR AS temperature,
           (humidity::VARCHAR::DECIMAL(18, 1))::VARCHAR AS humidity,
           ['OFF', 'ON'][1 + (gas_raw > 200)::INT] AS gas_detected,
           ['OFF', 'ON'][1 + motion::INT] AS motion, ['OFF', 'ON'][1 + clap::INT] AS clap
    FROM ({DISTINCT_SAMPLES}) s JOIN ({throttle_sql(DISTINCT_SAMPLES, "sample_id", 500)}) USING (sample_id)
    JOIN ({ADC_CALIBRATION}) USING (sample_id) JOIN ({SOUND_BURST_LEVELS}) USING (sample_id)
    JOIN ({PROBE_DROPOUT_HOLD}) USING (sample_id)
) UNPIVOT (payload FOR sensor IN (light, sound, co2, gas, temperature, humidity, gas_detected, motion, clap))
"""


def _last_published_sql(sensor: str, frame_end: str = "1 PRECEDING") -> str:
    return f"""last_value(max(payload) FILTER (topic = 'sensors/{sensor}') IGNORE NULLS)
               OVER (PARTITION BY device_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"""


# Only a sample's first message can trigger a log row, so sensors published after it use the previous sample's values.
DEVICE_LOG = f"""
WITH periods AS (
    SELECT device_id, time_bucket(INTERVAL 30 SECOND, ts) + INTERVAL 30 SECOND AS ts,
           coalesce(sum(low_pulse_us), 0) / 300 AS r
    FROM ({DISTINCT_SAMPLES}) GROUP BY 1, 2
), sent AS MATERIALIZED (
    SELECT sample_id, device_id, ts, {_last_published_sql("light", "CURRENT ROW")}::DOUBLE AS light_lux,
           if(bool_or(topic = 'sensors/light'), {_last_published_sql("sound")},
              {_last_published_sql("sound", "CURRENT ROW")})::INT AS sound_raw,
           if(bool_or(topic IN ('sensors/light', 'sensors/sound')), {_last_published_sql("temperature")},
              {_last_published_sql("temperature", "CURRENT ROW")})::DOUBLE AS temperature_c,
           {_last_published_sql("humidity")}::DOUBLE AS humidity_percent, {_last_published_sql("gas")}::INT AS gas_raw,
           lag(coalesce(round(max(1.1 * r * r * r - 3.8 * r * r + 520 * r + 0.62), 1), 0))
               OVER (PARTITION BY device_id ORDER BY ts) AS dust_ugm3,
           ({_last_published_sql("motion")} = 'ON')::INT AS motion
    FROM ({DEVICE_PUBLISH}) ASOF LEFT JOIN periods USING (device_id, ts) GROUP BY 1, 2, 3
)
SELECT * FROM sent WHERE sample_id IN ({throttle_sql("FROM sent", "sample_id", 1000)})
"""
