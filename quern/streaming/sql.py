"""Batch DuckDB reference queries that the tests use to verify the final outputs of the streaming jobs."""

from quern.plans.sensors.sql import (
    DISTINCT_SAMPLES,
    JSON_MESSAGES,
    READINGS,
    SENSOR_MESSAGES,
    VALUES_AT_EVERY_MESSAGE,
    json_number_sql,
    throttle_sql,
)
from quern.plans.studies.sql import TIP_LINE
from quern.plans.votes.sql import (
    CITIES,
    CITY_SNAPSHOTS,
    CURRENT_OVERALL,
    REQUESTED_CITIES,
    SCOPED_VOTES,
    VOTE_DASHBOARD,
    VOTE_DECODE,
    VOTE_REQUEST_VALIDATION,
    VOTES,
    trim_sql,
)

PUBLISHED_VOTES_WITHOUT_VOTER = f"""
SELECT request_id, city_topic, coalesce(zip_code::VARCHAR, 'GLOBAL') || '|' || v.vote_option AS record_key,
       v.vote_option, received_at AS event_ts, city, zip_code
FROM ({VOTE_REQUEST_VALIDATION}) v JOIN vote_requests USING (request_id)
LEFT JOIN ({REQUESTED_CITIES}) USING (request_id) WHERE status = 'accepted'
"""

BALLOT_END_TO_END = f"""
WITH total_updates AS (
    SELECT row_number() OVER () AS log_offset, if(grouping(city) = 1, 'vote-totals', 'votes-by-city') AS topic,
           vote_option, count(*)::INT AS vote_count, city, zip_code, now() AS updated_at
    FROM ({PUBLISHED_VOTES_WITHOUT_VOTER}) GROUP BY GROUPING SETS ((vote_option), (vote_option, city, zip_code))
)
SELECT * EXCLUDE (latest_update) FROM ({VOTE_DASHBOARD})
"""

VOTE_ARCHIVE = f"""
SELECT log_offset, lower(user_id) AS user_id, vote_option,
       event_ts - to_microseconds(microsecond(event_ts) % 1000) AS event_ts, city_topic, city, zip_code
FROM ({VOTE_DECODE})
WHERE event_ts IS NOT NULL
  AND regexp_full_match(user_id, '[[:xdigit:]]{{8}}(-[[:xdigit:]]{{4}}){{3}}-[[:xdigit:]]{{12}}')
  AND length(vote_option) <= 100 AND coalesce(greatest(length(city_topic), length(city)), 0) <= 200
"""

MERGED_TALLY = f"""
SELECT vote_option, count(*) FILTER (is_record) AS from_records, count(*) FILTER (NOT is_record) AS from_requests,
       count(*) AS vote_count
FROM (
    SELECT vote_option, true AS is_record FROM ({VOTES})
    UNION ALL SELECT vote_option, false FROM ({VOTE_REQUEST_VALIDATION}) WHERE vote_option <> ''
) GROUP BY 1
"""

VOTES_PER_MINUTE = f"""
SELECT city_topic, date_trunc('minute', event_ts) AS minute_start, count(*) AS n_votes
FROM ({VOTES}) WHERE {trim_sql("city_topic")} <> '' AND event_ts IS NOT NULL GROUP BY 1, 2
"""

EXACT_VOTERS = f"""
SELECT scope, city_topic, count(*) AS n_votes, count(DISTINCT upper(user_id)) AS voters
FROM ({SCOPED_VOTES}) GROUP BY 1, 2
"""

TOTALS_VIEW = f"SELECT vote_option, vote_count, log_offset AS last_offset FROM ({CURRENT_OVERALL})"

CITY_VIEW = CITY_SNAPSHOTS

LIVE_COUNT = f"""
WITH tally AS (
    SELECT scope, city_topic, vote_option, least(count(*), 2147483647)::INT AS n, max(log_offset) AS last_vote
    FROM ({SCOPED_VOTES}) GROUP BY ALL
), named AS (
    SELECT coalesce(c.zip_code, -1) AS zip_code, {trim_sql("coalesce(c.city, t.city_topic)")} AS name, t.*
    FROM tally t LEFT JOIN ({CITIES}) c ON upper(c.city_topic) = upper(t.city_topic) WHERE scope = 'city'
), shown AS (
    SELECT zip_code, arg_max(arg_max(name, last_vote), max(last_vote)) OVER of_city AS city, vote_option,
           arg_max(n, last_vote) AS vote_count, (sum(arg_max(n, last_vote)) OVER of_city)::BIGINT AS city_total
    FROM named GROUP BY zip_code, upper(name), vote_option WINDOW of_city AS (PARTITION BY zip_code, upper(name))
)
SELECT 'city' AS view_name, *, (dense_rank() OVER (ORDER BY city_total DESC, zip_code, upper(city)))::INT AS city_rank
FROM shown
UNION ALL BY NAME SELECT 'totals' AS view_name, vote_option, n AS vote_count FROM tally WHERE scope = 'global'
"""

SENSOR_LOG = f"""
SELECT * EXCLUDE (sensor) FROM ({VALUES_AT_EVERY_MESSAGE})
WHERE msg_seq IN ({throttle_sql(VALUES_AT_EVERY_MESSAGE, "msg_seq", 1000)})
  AND coalesce(light_lux, sound_raw, temperature_c, humidity_percent, gas_raw, dust_ugm3, motion) IS NOT NULL
"""


def _sensor_value_sql(name: str, decimals: int, factor: int = 1) -> str:
    return f"round({json_number_sql(f'message.{name}.value')} * {factor}, {decimals})::VARCHAR"


def _sensor_flag_sql(name: str) -> str:
    return f"CASE (doc -> '$.message.{name}.detected')::VARCHAR WHEN 'true' THEN 'ON' WHEN 'false' THEN 'OFF' END"


REPUBLISHED_MESSAGES = f"""
SELECT msg_seq, 'sensors/' || sensor AS topic, payload, device_id, ts FROM (
    SELECT msg_seq, device_id, ts, {_sensor_value_sql("temperature", 1)} AS temperature, {_sensor_value_sql("humidity", 1)} AS humidity,
           {_sensor_value_sql("light", 1)} AS light, {_sensor_value_sql("dust", 1, 1000)} AS dust, {_sensor_value_sql("noise", 0)} AS sound,
           {_sensor_value_sql("co2", 0)} AS co2, {_sensor_flag_sql("motion")} AS motion, {_sensor_flag_sql("clap")} AS clap,
           {_sensor_flag_sql("gas")} AS gas_detected, '0' AS gas
    FROM ({JSON_MESSAGES}) WHERE topic = 'cloud/publish' AND json_type(doc, '$.message') = 'OBJECT'
) UNPIVOT (payload FOR sensor IN (temperature, humidity, light, dust, sound, co2, motion, clap, gas_detected, gas))
"""

DOWNSAMPLED_READINGS = f"""
SELECT device_id, sensor, time_bucket(INTERVAL 5 SECOND, ts) AS period_start,
       last(reading ORDER BY ts, msg_seq) AS reading, max(ts) AS last_ts, count(*) AS n_readings
FROM ({READINGS}) GROUP BY 1, 2, 3
"""


def _newest(sensors: str, sql_type: str) -> str:
    return ", ".join(
        f"(last(reading ORDER BY ts, msg_seq) FILTER (sensor = '{name}'))::{sql_type} AS {name}"
        for name in sensors.split()
    )


DEVICE_BOARD = f"""
SELECT device_id, {_newest("light temperature humidity dust sound gas co2", "DOUBLE")},
       {_newest("motion clap gas_detected", "BOOLEAN")}, max(ts) AS updated_at
FROM (
    {READINGS} UNION ALL
    SELECT msg_seq, device_id, sensor, ts, (payload = 'ON')::DOUBLE FROM ({SENSOR_MESSAGES})
    WHERE sensor IN ('motion', 'clap', 'gas_detected') AND payload IN ('ON', 'OFF')
) GROUP BY 1
"""

DUST_CONCENTRATION = f"""
SELECT * EXCLUDE (r), greatest(1.1 * r * r * r - 3.8 * r * r + 520 * r + 0.62, 0) AS dust_ugm3
FROM (
    SELECT device_id, time_bucket(INTERVAL 30 SECOND, ts) AS period_start, count(*) AS n_samples,
           coalesce(sum(low_pulse_us), 0)::BIGINT AS pulse_us, pulse_us / 1000 / 30 * 100 AS r
    FROM ({DISTINCT_SAMPLES}) GROUP BY 1, 2
)
"""

PREDICTED_TIPS = f"""
SELECT bill_id, intercept + slope * total_bill AS predicted_tip, total_bill NOT BETWEEN low AND high AS extrapolated
FROM meal_bills LEFT JOIN ({TIP_LINE}) ON slope IS NOT NULL AND NOT isnan(total_bill)
"""
