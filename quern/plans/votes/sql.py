"""DuckDB SQL reference queries for the vote reports, used by the tests to verify the Spark plans."""


def trim_sql(expr: str) -> str:
    """Return a SQL expression that trims leading and trailing Unicode whitespace."""
    return (
        rf"regexp_replace({expr}, '^[\s\v\x85\p{{Z}}]+|[\s\v\x85\p{{Z}}]+$', '', 'g')"
    )


_SLUG = r"""trim(regexp_replace(regexp_replace(
    translate(lower(ascii_name), '_ ', '--'), '[^\p{L}\p{Nd}-]', '', 'g'), '-+', '-', 'g'), '-')"""

CITIES = f"""
SELECT entry_id, zip_code || '-' || coalesce(nullif({_SLUG}, ''), 'city') AS city_topic,
       zip_code || ' - ' || real_name AS display_name, real_name AS city, ascii_name, zip_code,
       row_number() OVER (ORDER BY zip_code, upper(real_name), entry_id) AS place
FROM catalog_entries
WHERE kind = 'city' AND zip_code IS NOT NULL AND {trim_sql("real_name")} <> '' AND {trim_sql("ascii_name")} <> ''
"""

PARTIES = f"SELECT entry_id, letter, real_name FROM catalog_entries WHERE kind = 'party' AND {trim_sql('letter')} <> ''"

CITY_IDENTIFIERS = f"""
SELECT identifier, count(*) OVER (PARTITION BY identifier)::INT AS n_candidates, city_topic, city, zip_code
FROM (
    SELECT DISTINCT upper(unnest([city_topic, display_name, city, ascii_name, zip_code::VARCHAR])) AS identifier, *
    FROM ({CITIES})
) QUALIFY place = max(place) OVER (PARTITION BY identifier)
"""

DECODED_RECORDS = r"""
SELECT log_offset, logged_at,
       CASE WHEN frame IS NULL THEN 'empty' WHEN NOT framed THEN 'bad_frame' WHEN doc IS NULL THEN 'bad_json'
            WHEN (doc ->> 'Event') IS NULL THEN 'no_event' ELSE 'ok' END AS status,
       doc IS NOT NULL AS readable, doc ->> '$.Event.UserId' AS user_id, doc ->> '$.Event.Option' AS sent_option,
       (doc ->> '$.Event.Timestamp')::TIMESTAMPTZ AS event_ts,
       doc ->> 'CityTopic' AS city_topic, doc ->> 'City' AS city, (doc ->> 'ZipCode')::INT AS zip_code
FROM (
    SELECT *, CASE WHEN framed AND json_valid(body) AND regexp_matches(body, '^\s*[{]') THEN body END AS doc
    FROM (
        SELECT *, octet_length(frame) >= 5 AND hex(frame)[:2] = '00' AS framed,
               try(decode(unhex(hex(frame)[11:]))) AS body
        FROM vote_records
    )
)
"""

VOTE_DECODE = f"""
SELECT log_offset, status,
       CASE WHEN readable THEN coalesce(user_id, '00000000-0000-0000-0000-000000000000') END AS user_id,
       CASE WHEN readable THEN coalesce(sent_option, '') END AS vote_option, event_ts, city_topic, city, zip_code
FROM ({DECODED_RECORDS})
"""

VOTES = f"""
SELECT *, upper({trim_sql("sent_option")}) AS vote_option FROM ({DECODED_RECORDS}) WHERE {trim_sql("sent_option")} <> ''
"""

SCOPED_VOTES = f"""
SELECT 'global' AS scope, * REPLACE (NULL::VARCHAR AS city_topic) FROM ({VOTES})
UNION ALL SELECT 'city', * FROM ({VOTES}) WHERE {trim_sql("city_topic")} <> ''
"""

VOTE_REQUEST_VALIDATION = f"""
SELECT *, CASE status WHEN 'required' THEN 'Option is required.'
                      WHEN 'unknown' THEN 'Unknown option ''' || vote_option || '''.' END AS message
FROM (
    SELECT *, CASE WHEN vote_option = '' THEN 'required'
                   WHEN vote_option IN (SELECT upper(letter) FROM ({PARTIES})) THEN 'accepted'
                   ELSE 'unknown' END AS status
    FROM (SELECT request_id, coalesce(upper({trim_sql("vote_option")}), '') AS vote_option FROM vote_requests)
)
"""

_TARGETS = "SELECT request_id, unnest(target_topics) AS target FROM vote_requests"

REQUESTED_CITIES = f"""
SELECT DISTINCT request_id, city_topic, city, zip_code
FROM ({_TARGETS}) JOIN ({CITY_IDENTIFIERS}) ON identifier = upper({trim_sql("target")})
"""

CITY_IDENTIFIER_RESOLVE = f"""
SELECT identifier, n_mentions, coalesce(n_candidates, 0) AS n_candidates, city_topic, city, zip_code
FROM (SELECT upper({trim_sql("target")}) AS identifier, count(*) AS n_mentions FROM ({_TARGETS}) GROUP BY 1)
LEFT JOIN ({CITY_IDENTIFIERS}) USING (identifier) WHERE identifier <> ''
"""

CITY_SELECTION_COUNTS = f"""
SELECT city_topic, count(DISTINCT request_id) AS n_named,
       count(DISTINCT request_id) + (SELECT count(*) FROM vote_requests WHERE target_topics IS NULL) AS n_selected
FROM ({CITIES}) LEFT JOIN (
    SELECT request_id, city_topic FROM ({_TARGETS}) JOIN ({CITY_IDENTIFIERS}) ON identifier = upper(target)
) USING (city_topic) GROUP BY 1
"""

REQUEST_CITY_LEADERS = f"""
SELECT *, coalesce(((2000 * leader_votes + total_votes) // nullif(2 * total_votes, 0)) / 10, 0) AS share_pct
FROM (
    SELECT city_topic, coalesce(sum(n), 0)::BIGINT AS total_votes,
           first(vote_option ORDER BY n DESC, vote_option) AS leader, coalesce(max(n), 0) AS leader_votes
    FROM ({CITIES}) LEFT JOIN (
        SELECT city_topic, vote_option, count(*) AS n
        FROM ({VOTE_REQUEST_VALIDATION}) JOIN ({REQUESTED_CITIES}) USING (request_id)
        WHERE status = 'accepted' GROUP BY 1, 2
    ) USING (city_topic) GROUP BY 1
)
"""

TALLY_KEY_PARSE = f"""
WITH counted AS (
    SELECT if(scope = 'global', 'G|', 'C|' || city_topic || '|') || vote_option AS tally_key, count(*) AS vote_count
    FROM ({SCOPED_VOTES}) GROUP BY 1
), cities AS (
    SELECT *, topic || ':' || tally_key[length(topic) + 4:] AS output_key
    FROM (SELECT *, split_part(tally_key, '|', 2) AS topic FROM counted WHERE tally_key[1] = 'C')
    WHERE {trim_sql("topic")} <> ''
)
SELECT tally_key, 'global' AS scope, tally_key[3:] AS output_key, NULL AS city_topic,
       tally_key[3:] AS vote_option, vote_count
FROM counted WHERE tally_key[1] = 'G'
UNION ALL
SELECT tally_key, 'city', output_key, split_part(output_key, ':', 1),
       output_key[strpos(output_key, ':') + 1:], vote_count
FROM cities WHERE strpos(output_key, ':') BETWEEN 2 AND length(output_key) - 1
"""

VOTE_RUNNING_TOTALS = f"""
SELECT log_offset, scope, city_topic, vote_option,
       row_number() OVER (PARTITION BY scope, city_topic, vote_option ORDER BY log_offset) AS running_count
FROM ({SCOPED_VOTES})
"""

VOTE_RECOUNT = f"""
SELECT scope, city_topic, vote_option, count(*) AS n_votes, count(DISTINCT upper(user_id)) AS n_voters,
       min(event_ts) AS first_cast, max(event_ts) AS last_cast
FROM ({SCOPED_VOTES}) GROUP BY 1, 2, 3
"""

VOTE_LEAD_TIMELINE = f"""
WITH votes AS (
    SELECT date_trunc('minute', logged_at) AS cast_in, vote_option, count(*) AS n FROM ({VOTES}) GROUP BY 1, 2
), so_far AS (
    SELECT minute_start, vote_option, vote_option IN (SELECT upper(letter) FROM ({PARTIES})) AS is_party, sum(n) AS n
    FROM (SELECT DISTINCT cast_in AS minute_start FROM votes) JOIN votes ON cast_in <= minute_start GROUP BY 1, 2
)
SELECT *, leader IS DISTINCT FROM lag(leader) OVER (ORDER BY minute_start) AS lead_changed
FROM (
    SELECT minute_start, sum(n)::BIGINT AS total_so_far,
           first(vote_option ORDER BY n DESC, vote_option) FILTER (is_party) AS leader,
           coalesce(max(n) FILTER (is_party), 0)::BIGINT AS leader_votes
    FROM so_far GROUP BY 1
)
"""

OVERALL_UPDATES = f"""
SELECT * REPLACE (upper(vote_option) AS vote_option, NULL::VARCHAR AS city, NULL::INT AS zip_code)
FROM total_updates WHERE topic = 'vote-totals' AND {trim_sql("vote_option")} <> '' AND vote_count IS NOT NULL
"""

CITY_UPDATES = f"""
SELECT * REPLACE (
    upper({trim_sql("vote_option")}) AS vote_option, {trim_sql("city")} AS city, coalesce(zip_code, -1) AS zip_code)
FROM total_updates
WHERE topic = 'votes-by-city' AND {trim_sql("vote_option")} <> '' AND {trim_sql("city")} <> '' AND vote_count IS NOT NULL
"""

CURRENT_OVERALL = f"""
SELECT * FROM ({OVERALL_UPDATES}) QUALIFY log_offset = max(log_offset) OVER (PARTITION BY vote_option)
"""

CURRENT_BY_CITY = f"""
SELECT * FROM ({CITY_UPDATES})
QUALIFY log_offset = max(log_offset) OVER (PARTITION BY zip_code, upper(city), vote_option)
"""

CITY_SNAPSHOTS = f"""
SELECT *, row_number() OVER (ORDER BY total_votes DESC, zip_code, upper(city))::INT AS city_rank
FROM (
    SELECT zip_code, last(c.city ORDER BY log_offset) AS city,
           list({{vote_option: vote_option, vote_count: vote_count}} ORDER BY vote_option) AS option_totals,
           sum(vote_count)::BIGINT AS total_votes, last(updated_at ORDER BY log_offset) AS updated_at
    FROM ({CURRENT_BY_CITY}) c GROUP BY zip_code, upper(c.city)
)
"""

TOTALS_CHANGE_FEED = f"""
SELECT log_offset, topic,
       lag(vote_count) OVER (PARTITION BY topic, zip_code, upper(city), vote_option ORDER BY log_offset) AS old_count,
       vote_count AS new_count
FROM ({OVERALL_UPDATES} UNION ALL {CITY_UPDATES}) QUALIFY old_count IS DISTINCT FROM new_count
"""

TOTALS_FULL_SYNC = """
SELECT *, CASE WHEN old_count IS NULL THEN 'insert' WHEN new_count IS NULL THEN 'delete'
               WHEN old_count = new_count THEN 'same' ELSE 'update' END AS action
FROM (
    SELECT topic, upper(record_key) AS sync_key,
           arg_max(vote_count, log_offset) FILTER (updated_at < TIMESTAMPTZ '2024-09-17 18:00:00+00') AS old_count,
           arg_max(vote_count, log_offset) FILTER (updated_at >= TIMESTAMPTZ '2024-09-17 18:00:00+00') AS new_count
    FROM total_updates WHERE vote_count IS NOT NULL AND updated_at IS NOT NULL GROUP BY 1, 2
)
"""

CITY_PARTY_GRID = f"""
SELECT zip_code, upper(city) AS city, letter,
       row_number() OVER (PARTITION BY city_rank ORDER BY upper(letter))::INT AS column_no,
       coalesce([entry.vote_count FOR entry IN option_totals IF entry.vote_option = upper(letter)][1], 0) AS votes,
       total_votes AS city_total
FROM (SELECT *, unnest((SELECT list(letter) FROM ({PARTIES}))) AS letter FROM ({CITY_SNAPSHOTS}))
"""

VOTE_DASHBOARD = f"""
WITH cities AS ({CITY_SNAPSHOTS}), overall AS ({CURRENT_OVERALL}),
results AS (
    SELECT letter, coalesce(vote_count, 0)::BIGINT AS votes,
           (SELECT coalesce(sum(vote_count), 0)::BIGINT FROM overall) AS overall_total
    FROM ({PARTIES}) LEFT JOIN overall ON vote_option = upper(letter)
)
SELECT letter, votes, share_pct, if(share_pct > 0, printf('%.1f', share_pct), '0') || '% of votes' AS share_text,
       votes > 0 AND row_number() OVER (ORDER BY votes DESC, upper(letter)) = 1 AS is_leader, overall_total,
       (SELECT count(*) FROM cities WHERE total_votes > 0) AS active_cities,
       (SELECT max(updated_at) FROM cities) AS latest_update
FROM (
    SELECT *, coalesce(((2000 * votes + overall_total) // nullif(2 * overall_total, 0)) / 10, 0) AS share_pct
    FROM results
)
"""

TOTALS_RECONCILIATION = f"""
SELECT *, city_votes <= overall_votes AS consistent FROM (
    SELECT vote_option, sum(if(city IS NULL, vote_count, 0))::BIGINT AS overall_votes,
           sum(if(city IS NULL, 0, vote_count))::BIGINT AS city_votes, count(city) AS n_cities
    FROM ({CURRENT_OVERALL} UNION ALL {CURRENT_BY_CITY}) GROUP BY 1
)
"""

VOTE_ARCHIVE_AUDIT = f"""
SELECT CASE WHEN user_id IS NULL THEN status WHEN event_ts IS NULL THEN 'no_timestamp'
            WHEN regexp_replace(user_id, '[[:xdigit:]]', '0', 'g') <> '00000000-0000-0000-0000-000000000000'
                THEN 'bad_user_id'
            WHEN length(vote_option) > 100 THEN 'vote_option_too_long'
            WHEN length(city_topic) > 200 THEN 'city_topic_too_long'
            WHEN length(city) > 200 THEN 'city_too_long' ELSE 'stored' END AS outcome,
       count(*) AS n_records, min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM ({VOTE_DECODE}) GROUP BY 1
"""
