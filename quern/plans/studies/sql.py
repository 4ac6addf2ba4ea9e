"""DuckDB reference queries that the tests use to verify the studies' exactly reproducible steps."""

_MEASURES = ("bill_length_mm", "bill_depth_mm", "flipper_length_mm", "body_mass_g")
_NUMERIC_COLUMNS = {
    "penguins": _MEASURES,
    "meal_bills": ("total_bill", "tip", "party_size"),
    "passengers": ("survived", "pclass", "age", "sib_sp", "parch", "fare"),
}


def _not_missing_sql(*columns: str) -> str:
    return " AND ".join(f"NOT isnan({column})" for column in columns)


COLUMN_OVERVIEW = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, name AS column_name, cid + 1 AS column_no,
           CASE type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(type) END AS column_type,
           (SELECT count(*) FROM {table}) AS n_rows, count(*) OVER ()::INT AS n_columns, n_missing
    FROM pragma_table_info('{table}') JOIN (
        UNPIVOT (
            SELECT count(CASE WHEN COLUMNS(*) IS NULL
                              OR (typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(try_cast(COLUMNS(*) AS DOUBLE))) THEN 1 END)
            FROM {table}
        ) ON COLUMNS(*) INTO NAME name VALUE n_missing
    ) USING (name)""" for table in ("websites", *_NUMERIC_COLUMNS))

NUMERIC_DESCRIBE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_values, avg(v) AS mean_value,
           stddev_samp(v) AS std_value, min(v) AS min_value, quantile_cont(v, 0.25) AS p25,
           quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
    FROM (SELECT {column}::DOUBLE AS v FROM {table}) WHERE NOT isnan(v)"""
    for table, columns in _NUMERIC_COLUMNS.items()
    for column in columns
)

SITE_FEATURE_VALUES = """
SELECT * FROM websites UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (COLUMNS(* EXCLUDE (site_id, verdict))))
"""

FEATURE_LABEL_COUNTS = f"""
WITH used AS (SELECT * FROM ({SITE_FEATURE_VALUES}) WHERE verdict IS NOT NULL AND feature_value IS NOT NULL)
SELECT feature, verdict, feature_value, count(site_id) AS n_sites
FROM (SELECT DISTINCT feature, verdict FROM used)
JOIN (SELECT DISTINCT feature, feature_value FROM used) USING (feature)
LEFT JOIN used USING (feature, verdict, feature_value) GROUP BY 1, 2, 3
"""

POLYNOMIAL_FEATURES = """
SELECT site_id, (x || flatten([[x[i] * later FOR later IN x[i + 1:]] FOR i IN range(1, len(x))]))::DOUBLE[] AS terms,
       [v * v FOR v IN x]::DOUBLE[] AS squares
FROM (
    SELECT site_id, list_value(*COLUMNS(* EXCLUDE (site_id, verdict))) AS x FROM websites WHERE COLUMNS(*) IS NOT NULL
)
"""

_RULE_PREDICTIONS = """
WITH used AS (
    SELECT verdict AS actual, sign(ssl_final_state + url_of_anchor + web_traffic)::INT AS predicted
    FROM websites WHERE actual IS NOT NULL AND predicted IS NOT NULL
), classes AS (SELECT actual AS class FROM used UNION SELECT predicted FROM used)
"""

CONFUSION_COUNTS = f"""
{_RULE_PREDICTIONS}
SELECT *, (SELECT count(*) FROM used WHERE used.actual = cell.actual AND used.predicted = cell.predicted) AS n_sites
FROM (SELECT class AS actual, unnest((SELECT list(class) FROM classes)) AS predicted FROM classes) cell
"""

CLASS_METRICS_REPORT = f"""
{_RULE_PREDICTIONS}, counts AS (
    SELECT class, (SELECT count(*) FROM used WHERE actual = class) AS support,
           (SELECT count(*) FROM used WHERE predicted = class) AS flagged,
           (SELECT count(*) FROM used WHERE actual = class AND predicted = class) AS hits
    FROM classes
), scores AS (
    SELECT *, hits / greatest(flagged, 1) AS p, hits / greatest(support, 1) AS r,
           if(hits > 0, 2 * p * r / (p + r), 0) AS f
    FROM counts
)
SELECT class::VARCHAR AS report_line, p AS precision_score, r AS recall_score, f AS f1_score, support FROM scores
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM scores HAVING count(*) > 0
UNION ALL SELECT 'weighted avg', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
                 sum(support)::BIGINT FROM scores HAVING count(*) > 0
UNION ALL SELECT 'accuracy', share, share, share, n
          FROM (SELECT avg((actual = predicted)::INT) AS share, count(*) AS n FROM used) WHERE n > 0
"""

_Z_SCORES = ", ".join(
    f"coalesce(({m} - avg({m}) OVER ()) / nullif(stddev_pop({m}) OVER (), 0), 0) AS {m.rpartition('_')[0]}_z"
    for m in _MEASURES
)

STANDARDIZE_FEATURES = (
    f"SELECT bird_id, {_Z_SCORES} FROM penguins WHERE {_not_missing_sql(*_MEASURES)}"
)

BALANCED_CLASS_WEIGHTS = """
SELECT bird_id, species, class_size, n / (k * class_size) AS weight FROM (
    SELECT *, count(*) OVER (PARTITION BY species) AS class_size, count(*) OVER () AS n,
           count(DISTINCT species) OVER () AS k
    FROM penguins WHERE species IS NOT NULL
)
"""


def _encoded_birds_sql(condition: str) -> str:
    source = f"penguins WHERE {_not_missing_sql(*_MEASURES)} AND {condition}"
    return f"""
    SELECT bird_id, species, {list(_MEASURES)} || ['island_' || name FOR name IN islands] AS feature_names,
           [{", ".join(_MEASURES)}] || [(name = island)::DOUBLE FOR name IN islands] AS features
    FROM (SELECT *, (SELECT list_sort(list(DISTINCT island))[2:] FROM {source}) AS islands FROM {source})"""


SPECIES_DATASET = _encoded_birds_sql(
    "island IS NOT NULL AND species IS NOT NULL AND sex IS NOT NULL"
)

SPECIES_KNN_CLASSIFY = f"""
WITH birds AS MATERIALIZED ({_encoded_birds_sql("island IS NOT NULL")}),
nearest AS (
    SELECT a.bird_id, min_by(
        b.bird_id, round(list_distance(a.features, b.features) ** 2 * 1e6)::HUGEINT * (1::HUGEINT << 64) + b.bird_id, 5
    ) AS neighbour_ids
    FROM birds a JOIN birds b ON a.bird_id <> b.bird_id AND b.species IS NOT NULL GROUP BY 1
), votes AS (
    SELECT voter.bird_id, species AS predicted, count(*) AS n
    FROM (SELECT bird_id, unnest(neighbour_ids) AS neighbour FROM nearest) voter
    JOIN birds ON birds.bird_id = neighbour GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY voter.bird_id ORDER BY n DESC, predicted) = 1
)
SELECT bird_id, species, coalesce(neighbour_ids, []) AS neighbour_ids, predicted
FROM birds LEFT JOIN nearest USING (bird_id) LEFT JOIN votes USING (bird_id)
"""

TIP_FEATURES = f"""
WITH kept AS (
    SELECT *, ['sex_' || sex, 'smoker_' || smoker, 'day_name_' || day_name, 'meal_' || meal] AS own
    FROM meal_bills WHERE {_not_missing_sql("total_bill", "tip", "party_size")}
), flags AS (SELECT DISTINCT unnest([1, 2, 3, 4]) AS place, unnest(own) AS name FROM kept)
SELECT bill_id, (tip > 3)::INT AS big_tip, ['total_bill', 'party_size'] || names AS feature_names,
       [total_bill, party_size] || [list_contains(own, name)::DOUBLE FOR name IN names] AS features
FROM (
    SELECT *, (SELECT coalesce(list(name ORDER BY place, name), []) FROM flags WHERE name IS NOT NULL) AS names
    FROM kept
)
"""

PASSENGER_FEATURES = """
SELECT passenger_id, survived, pclass, CASE sex WHEN 'female' THEN 0 WHEN 'male' THEN 1 END AS sex_code,
       if(NOT isnan(age), age, median(age) FILTER (NOT isnan(age)) OVER ()) AS age, sib_sp, parch, fare
FROM passengers WHERE survived IS NOT NULL
"""

ROC_POINTS = f"""
WITH counts AS (
    SELECT DISTINCT total_bill AS threshold, count(*) FILTER (tip > 3) OVER above AS true_pos,
           count(*) FILTER (tip <= 3) OVER above AS false_pos
    FROM meal_bills WHERE {_not_missing_sql("total_bill", "tip")} WINDOW above AS (ORDER BY total_bill DESC)
), points AS (
    SELECT *, true_pos / nullif(max(true_pos) OVER (), 0) AS tpr, false_pos / nullif(max(false_pos) OVER (), 0) AS fpr
    FROM counts
)
SELECT * EXCLUDE (area), sum(area) OVER () AS auc FROM (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER falling) * (tpr + lag(tpr, 1, 0) OVER falling) / 2 AS area
    FROM points WINDOW falling AS (ORDER BY threshold DESC)
)
"""

PRECISION_RECALL_POINTS = f"""
SELECT *, true_pos / n_flagged AS precision_score, true_pos / nullif(max(true_pos) OVER (), 0) AS recall_score
FROM (
    SELECT DISTINCT fare AS threshold, count(*) OVER above AS n_flagged,
           count(*) FILTER (survived = 1) OVER above AS true_pos
    FROM passengers WHERE {_not_missing_sql("survived", "fare")} WINDOW above AS (ORDER BY fare DESC)
)
"""

_BILLS = f"SELECT total_bill AS x, tip AS y FROM meal_bills WHERE {_not_missing_sql('total_bill', 'tip')}"

TIP_LINE = f"""
SELECT count(*) AS n_rows, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       avg(y) - slope * avg(x) AS intercept, var_pop(y) AS variance, min(x) AS low, max(x) AS high
FROM ({_BILLS})
"""

LINE_FIT_METRICS = f"""
SELECT n_rows, slope, intercept, mse, sqrt(mse) AS rmse, 1 - mse / nullif(variance, 0) AS r2,
       CASE WHEN n_rows > 2 THEN 1 - (1 - r2) * (n_rows - 1) / (n_rows - 2) END AS adjusted_r2
FROM (SELECT *, (SELECT avg((y - intercept - slope * x) ** 2) FROM ({_BILLS})) AS mse FROM ({TIP_LINE}))
"""

FITTED_LINE_POINTS = f"""
WITH line AS (SELECT *, low::DECIMAL(24, 8) AS a, high::DECIMAL(24, 8) AS b FROM ({TIP_LINE}) WHERE slope IS NOT NULL)
SELECT point_kind, point_no::INT AS point_no, x, intercept + slope * x AS predicted,
       point_kind = 'example' AND x NOT BETWEEN low AND high AS extrapolated
FROM (
    SELECT 'line' AS point_kind, *, low + (high - low) * (point_no - 1) / 199 AS x
    FROM (SELECT *, unnest(range(1, 201)) AS point_no FROM line)
    UNION ALL
    SELECT 'example', *, unnest([1, 2, 3]), round(unnest([a, (a + b) * 0.5, b]), 1)::DOUBLE FROM line
)
"""

ROWS_TO_CLASSIFY = """
SELECT unnest(['species_tree', 'species_knn']) AS model, bird_id AS row_id, species AS label,
       island IS NOT NULL AND isnan(bill_length_mm + bill_depth_mm + flipper_length_mm + body_mass_g) IS FALSE
           AS has_inputs, NULL::DOUBLE AS age_used
FROM penguins
UNION ALL
SELECT 'website_logistic', site_id, ['Phishing', 'Legitimate'][1 + (verdict = 1)::INT],
       list_count([*COLUMNS(* EXCLUDE (site_id, verdict))]) = 30, NULL
FROM websites
UNION ALL
SELECT 'survival_forest', passenger_id, ['Did Not Survive', 'Survived'][1 + survived], true,
       if(NOT isnan(age), age, (SELECT median(age) FROM passengers WHERE NOT isnan(age) AND survived IS NOT NULL))
FROM passengers
"""
