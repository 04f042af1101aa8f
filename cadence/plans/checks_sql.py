"""Reference SQL (DuckDB) for the data checks: each statement returns the violations."""

from cadence.plans.loads_sql import LANDED_GOOD_CTE
from cadence.plans.staging_sql import PAYMENT_TS_SQL, STAGED_CTES
from cadence.plans.temporal_sql import WEEKLY_RETENTION_SQL

CHECK_USAGE_EMAIL_NOT_NULL_SQL = "SELECT * FROM model_usage WHERE email IS NULL"

CHECK_EVENT_UUID_UNIQUE_SQL = """
SELECT uuid, count(*) AS n_records FROM event_data WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(*) > 1
"""

CHECK_DEVICE_TS_UNIQUE_SQL = """
SELECT distinct_id, ts, count(*) AS n_records FROM event_data GROUP BY distinct_id, ts HAVING count(*) > 1
"""

CHECK_PAYMENT_COMPOUND_UNIQUE_SQL = """
SELECT anonymous_customer_id, unique_id, count(*) AS n_records FROM payment_data
WHERE anonymous_customer_id IS NOT NULL AND unique_id IS NOT NULL
GROUP BY anonymous_customer_id, unique_id HAVING count(*) > 1
"""

CHECK_TOKENS_NON_NEGATIVE_SQL = """
SELECT uuid, completion_tokens, prompt_token FROM model_usage
WHERE NOT coalesce(completion_tokens >= 0 AND prompt_token >= 0, TRUE)
"""

CHECK_RECEIVED_AFTER_EVENT_SQL = """
SELECT uuid, ts, received_at FROM event_data WHERE NOT coalesce(received_at >= ts, TRUE)
"""

CHECK_SIGNUP_DEVICE_NOT_EMPTY_SQL = """
SELECT unique_id, anonymous_customer_id FROM signed_up_data WHERE trim(anonymous_customer_id) = ''
"""

CHECK_SIGNUP_DEVICE_IS_NULL_SQL = """
SELECT unique_id, anonymous_customer_id FROM signed_up_data WHERE anonymous_customer_id IS NOT NULL
"""

CHECK_PROMPT_TOKEN_RANGE_SQL = """
SELECT uuid, prompt_token FROM model_usage WHERE prompt_token < 0 OR prompt_token > 200000
"""

CHECK_MODEL_IN_SET_SQL = """
SELECT uuid, model FROM model_usage
WHERE model NOT IN ('quill-lite', 'quill-standard', 'quill-pro', 'quill-vision', 'quill-embed-v2')
"""

CHECK_EVENT_NAMES_DENIED_SQL = """
SELECT event, count(*) AS n_rows FROM event_data WHERE event IN ('$Pageview', ' $pageview') GROUP BY event
"""

CHECK_EVENT_NAMES_EQUAL_SET_SQL = """
WITH expected(value) AS (VALUES ('$pageview'), ('$identify'), ('$autocapture'), ('$pageleave'),
                                ('$feature_flag_called'), ('$rageclick'), ('clicked_upgrade')),
present AS (SELECT DISTINCT event AS value FROM event_data WHERE event IS NOT NULL)
SELECT value, 'unexpected' AS kind FROM present WHERE value NOT IN (SELECT value FROM expected)
UNION ALL
SELECT value, 'missing' AS kind FROM expected WHERE value NOT IN (SELECT value FROM present)
"""

CHECK_PATH_LENGTH_SQL = """
SELECT uuid, CAST(length(path) AS INTEGER) AS path_length FROM event_data
WHERE length(path) < 1 OR length(path) > 1024
"""

CHECK_URL_SCHEME_SQL = """
SELECT uuid, current_url FROM event_data
WHERE current_url IS NOT NULL AND NOT (current_url LIKE 'https://%' OR current_url LIKE 'http://%')
"""

CHECK_PAYMENT_FORMATS_SQL = """
SELECT unique_id, 'payment_id_format' AS rule, unique_id AS value FROM payment_data
WHERE unique_id IS NOT NULL AND NOT regexp_full_match(unique_id, '[0-9]{17}')
UNION ALL
SELECT unique_id, 'billing_id_format', anonymous_customer_id FROM payment_data
WHERE anonymous_customer_id IS NOT NULL AND NOT regexp_full_match(anonymous_customer_id, 'bc_[A-Za-z0-9]{14}')
UNION ALL
SELECT unique_id, 'created_at_format', created_at FROM payment_data
WHERE created_at IS NOT NULL
  AND NOT regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3} Z')
"""

CHECK_IDS_DISTINCT_WITHIN_ROW_SQL = """
SELECT uuid, distinct_id, session_id FROM event_data
WHERE NOT (uuid IS NULL AND distinct_id IS NULL AND session_id IS NULL)
  AND (coalesce(uuid = distinct_id, FALSE) OR coalesce(uuid = session_id, FALSE)
       OR coalesce(distinct_id = session_id, FALSE))
"""

CHECK_COMPLETION_TOKENS_PER_MODEL_SQL = """
SELECT model FROM model_usage GROUP BY model HAVING count(completion_tokens) = 0
"""

CHECK_PATH_NOT_CONSTANT_PER_DEVICE_SQL = """
SELECT distinct_id, min(path) AS path FROM event_data GROUP BY distinct_id HAVING count(DISTINCT path) = 1
"""

CHECK_MODEL_CASING_SQL = """
SELECT lower(model) AS model_lower, count(*) AS n_variants, list_sort(list(model)) AS variants
FROM (SELECT DISTINCT model FROM model_usage WHERE model IS NOT NULL)
GROUP BY lower(model) HAVING count(*) > 1
"""

CHECK_IDENTIFIED_SHARE_BY_DAY_SQL = """
SELECT date_day, share FROM (
  SELECT CAST(ts AS DATE) AS date_day, count(hash_email) / count(*) AS share
  FROM event_data WHERE ts IS NOT NULL GROUP BY 1)
WHERE share < 0.05 OR share > 1
"""

CHECK_UUID_UNIQUE_PROPORTION_SQL = """
SELECT n_rows, n_distinct, proportion FROM (
  SELECT count(*) AS n_rows, count(DISTINCT uuid) AS n_distinct, count(DISTINCT uuid) / count(*) AS proportion
  FROM event_data)
WHERE proportion < 0.99 OR proportion > 1
"""

CHECK_USAGE_RECENCY_BY_MODEL_SQL = """
SELECT model, max(ts) AS latest_ts FROM model_usage GROUP BY model
HAVING max(ts) IS NULL OR max(ts) < TIMESTAMP '2025-06-30 00:00:00'
"""

CHECK_ARRIVAL_ORDER_IN_SESSION_SQL = """
SELECT uuid, session_id, ts, received_at, previous_received_at FROM (
  SELECT uuid, session_id, ts, received_at,
         lag(received_at) OVER (PARTITION BY session_id ORDER BY ts, uuid) AS previous_received_at
  FROM (SELECT DISTINCT * FROM event_data) WHERE session_id IS NOT NULL AND ts IS NOT NULL)
WHERE received_at <= previous_received_at
"""

CHECK_TOP_PATHS_IN_SET_SQL = """
SELECT path, CAST(rank AS INTEGER) AS rank, n_rows FROM (
  SELECT path, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, path) AS rank
  FROM event_data WHERE path IS NOT NULL GROUP BY path)
WHERE rank <= 3 AND path NOT IN ('/', '/pricing', '/login', '/docs', '/dashboard')
"""

CHECK_STAGED_EVENT_ROWCOUNT_SQL = """
SELECT n_a, n_b, 1.0 AS factor FROM (
  SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM event_data)) AS n_a,
         (SELECT count(*) FROM event_data) AS n_b)
WHERE n_a <> n_b * 1.0
"""

CHECK_USAGE_ROWCOUNT_VS_DISTINCT_SQL = """
WITH a AS (SELECT CAST(ts AS DATE) AS d, count(*) AS n FROM model_usage GROUP BY 1),
b AS (SELECT CAST(ts AS DATE) AS d, count(*) AS n FROM (SELECT DISTINCT * FROM model_usage) GROUP BY 1)
SELECT date_day, n_a, n_b, diff FROM (
  SELECT coalesce(a.d, b.d) AS date_day, coalesce(a.n, 0) AS n_a, coalesce(b.n, 0) AS n_b,
         abs(coalesce(a.n, 0) - coalesce(b.n, 0)) AS diff
  FROM a FULL JOIN b ON a.d IS NOT DISTINCT FROM b.d)
WHERE diff > 0
"""

CHECK_PAYERS_FEWER_THAN_SIGNUPS_SQL = STAGED_CTES + """
, a AS (SELECT date_trunc('month', ts)::DATE AS m, count(DISTINCT customer) AS n FROM stg_pay
        WHERE ts IS NOT NULL AND customer IS NOT NULL GROUP BY 1),
b AS (SELECT date_trunc('month', ts)::DATE AS m, count(*) AS n FROM stg_signup WHERE ts IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(a.m, b.m) AS month_start, coalesce(a.n, 0) AS n_a, coalesce(b.n, 0) AS n_b
      FROM a FULL JOIN b ON a.m = b.m)
SELECT month_start, n_a, n_b, failures FROM (
  SELECT *, CASE WHEN n_a > n_b THEN n_a - n_b WHEN n_a = n_b THEN 1 ELSE 0 END AS failures FROM j)
WHERE failures > 0
"""

CHECK_PAYMENT_ID_CARDINALITY_SQL = STAGED_CTES + """
, a AS (SELECT unique_id AS value, count(*) AS n FROM payment_data WHERE unique_id IS NOT NULL GROUP BY 1),
b AS (SELECT activity_id AS value, count(*) AS n FROM stg_pay WHERE activity_id IS NOT NULL GROUP BY 1)
SELECT 'a' AS side, value, n FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b' AS side, value, n FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

CHECK_PAYER_HAS_SIGNUP_SQL = """
SELECT unique_id, email FROM payment_data
WHERE webhook_type = 'topup.credited' AND email IS NOT NULL
  AND email NOT IN (SELECT customer FROM signed_up_data WHERE customer IS NOT NULL)
"""

CHECK_DAILY_PAYMENTS_PRESENT_SQL = STAGED_CTES + """
SELECT CAST(d AS DATE) AS date_day FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2025-07-01', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT CAST(ts AS DATE) FROM stg_pay WHERE ts IS NOT NULL)
"""

CHECK_DAILY_REVENUE_RECONCILES_SQL = STAGED_CTES + f"""
, a AS (SELECT CAST(ts AS DATE) AS d, sum(coalesce(total_amount, 0)) AS r
        FROM (SELECT *, {PAYMENT_TS_SQL} AS ts FROM payment_data) WHERE ts IS NOT NULL GROUP BY 1),
b AS (SELECT CAST(ts AS DATE) AS d, sum(coalesce(feature_total_amount, 0)) AS r FROM stg_pay
      WHERE ts IS NOT NULL GROUP BY 1)
SELECT date_day, revenue_a, revenue_b FROM (
  SELECT coalesce(a.d, b.d) AS date_day, CAST(coalesce(a.r, 0) AS DECIMAL(28,2)) AS revenue_a,
         CAST(coalesce(b.r, 0) AS DECIMAL(28,2)) AS revenue_b
  FROM a FULL JOIN b ON a.d = b.d)
WHERE abs(revenue_a - revenue_b) > 0.01 * abs(revenue_b)
"""

CHECK_CUSTOMER_SPEND_WITHIN_3_SD_SQL = """
WITH t AS (SELECT email, CAST(sum(coalesce(total_amount, 0)) AS DECIMAL(28,2)) AS total
           FROM (SELECT DISTINCT * FROM payment_data) WHERE email IS NOT NULL GROUP BY email),
s AS (SELECT avg(CAST(total AS DOUBLE)) AS m, stddev_samp(CAST(total AS DOUBLE)) AS sd FROM t)
SELECT email, total, z FROM (
  SELECT t.email, t.total, CASE WHEN s.sd IS NOT NULL AND s.sd <> 0 THEN (CAST(t.total AS DOUBLE) - s.m) / s.sd END AS z
  FROM t, s)
WHERE abs(z) > 3
"""

CHECK_PROMPT_TOKEN_STATS_SQL = """
WITH g AS (
  SELECT model, avg(prompt_token) AS mean, median(prompt_token)::DOUBLE AS median,
         stddev_samp(prompt_token) AS stdev, min(prompt_token)::DOUBLE AS mn, max(prompt_token)::DOUBLE AS mx,
         sum(prompt_token)::DOUBLE AS sm
  FROM (SELECT DISTINCT * FROM model_usage) WHERE prompt_token IS NOT NULL GROUP BY model)
SELECT model, 'mean' AS statistic, mean AS value FROM g WHERE mean < 300 OR mean > 3000
UNION ALL SELECT model, 'median', median FROM g WHERE median < 200 OR median > 2000
UNION ALL SELECT model, 'stdev', stdev FROM g WHERE stdev > 20000
UNION ALL SELECT model, 'min', mn FROM g WHERE mn < 0
UNION ALL SELECT model, 'max', mx FROM g WHERE mx > 1000000
UNION ALL SELECT model, 'sum', sm FROM g WHERE sm < 0
"""

USAGE_ANOMALIES_MOVING_STDEV_SQL = """
WITH models(model) AS (VALUES ('quill-lite'), ('quill-standard'), ('quill-pro'), ('quill-vision'),
                              ('quill-embed-v2')),
days AS (SELECT CAST(d AS DATE) AS date_day
         FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2025-07-01', INTERVAL 1 DAY) t(d)),
daily AS (SELECT model, CAST(ts AS DATE) AS date_day, sum(coalesce(prompt_token, 0)) AS m
          FROM (SELECT DISTINCT * FROM model_usage) WHERE ts IS NOT NULL GROUP BY 1, 2),
metric AS (SELECT models.model, days.date_day, CAST(coalesce(daily.m, 0) AS BIGINT) AS metric
           FROM models CROSS JOIN days
           LEFT JOIN daily ON daily.model = models.model AND daily.date_day = days.date_day),
logged AS (SELECT *, CASE WHEN metric > 0 THEN ln(metric) END AS v FROM metric),
diffs AS (SELECT *, v - lag(v) OVER (PARTITION BY model ORDER BY date_day) AS diff FROM logged),
stats AS (SELECT *, avg(diff) OVER w AS mean, stddev_samp(diff) OVER w AS sd FROM diffs
          WINDOW w AS (PARTITION BY model ORDER BY date_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT model, date_day, metric, diff, z FROM (
  SELECT *, CASE WHEN sd IS NOT NULL AND sd <> 0 THEN (diff - mean) / sd END AS z FROM stats)
WHERE date_day >= DATE '2025-06-17' AND abs(z) > 3
"""

CHECK_DISTINCT_COUNTS_SQL = """
WITH n AS (
  SELECT 'models' AS rule, count(DISTINCT model) AS distinct_count, 5 AS compared_with FROM model_usage
  UNION ALL SELECT 'webhook_types', count(DISTINCT webhook_type), 5 FROM payment_data
  UNION ALL SELECT 'event_names', count(DISTINCT event), 6 FROM event_data
  UNION ALL SELECT 'customers', count(DISTINCT email), (SELECT count(DISTINCT customer) FROM signed_up_data) FROM model_usage)
SELECT * FROM n WHERE NOT CASE rule WHEN 'webhook_types' THEN distinct_count < compared_with
  WHEN 'event_names' THEN distinct_count > compared_with ELSE distinct_count = compared_with END
"""

CHECK_RETENTION_NEVER_RISES_SQL = f"""
WITH w AS ({WEEKLY_RETENTION_SQL}),
p AS (SELECT cohort_week, week_offset, active_customers,
             lag(active_customers) OVER (PARTITION BY cohort_week ORDER BY week_offset) AS previous_active_customers FROM w)
SELECT * FROM p WHERE active_customers > previous_active_customers
"""

CHECK_EVENT_COLLECTION_GAPS_SQL = """
SELECT g AS period_start
FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-06-30 22:00:00', INTERVAL 2 HOUR) AS t(g)
WHERE NOT (dayofweek(g) = 0 AND hour(g) = 2)
  AND g NOT IN (SELECT time_bucket(INTERVAL 2 HOUR, received_at, TIMESTAMP '2025-01-01') FROM event_data WHERE received_at IS NOT NULL)
"""

CHECK_ARRIVAL_LAG_QUANTILE_SQL = """
WITH e AS (SELECT DISTINCT uuid, ts, received_at FROM event_data WHERE ts IS NOT NULL)
SELECT CAST(ts AS DATE) AS date_day, count(*) AS n_events,
       quantile_cont((epoch_us(received_at) - epoch_us(ts)) / 1e6, 0.95) AS lag_p95
FROM e GROUP BY 1 HAVING lag_p95 > 60
"""

LANDED_FILE_SCHEMA_GATE_SQL = r"""
WITH firsts AS (SELECT source_file, min(landed_at) AS landed_at FROM landing_lines GROUP BY 1),
l AS (SELECT source_file, line_number, string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM landing_lines JOIN firsts USING (source_file, landed_at)),
h AS (SELECT source_file, max(CASE WHEN line_number = 1 AND f <> [''] THEN f END) AS h,
        count(*) FILTER (line_number > 1 AND (
          (f[2] IS NOT NULL AND NOT (regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL))
          OR (f[3] IS NOT NULL AND NOT (regexp_full_match(f[3], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}') AND TRY_CAST(f[3] AS TIMESTAMP) IS NOT NULL))))
          AS mistyped_lines FROM l GROUP BY 1),
d AS (SELECT *, ['app_id', 'domain_sessionidx', 'etl_tstamp', 'contexts'] AS want, coalesce(h, []) AS got FROM h)
SELECT source_file, len(got) AS column_count, len(list_filter(want, lambda c: NOT list_contains(got, c))) AS missing_columns,
       len(list_filter(got, lambda c: NOT list_contains(want, c))) AS unexpected_columns, got = want AS schema_matches, mistyped_lines
FROM d
"""

CHECK_CONTACT_DATA_IN_URLS_SQL = """
WITH m AS (
  SELECT DISTINCT uuid, current_url,
         CAST(regexp_matches(current_url, '[A-Za-z0-9._%+-]+(@|%40)[A-Za-z0-9.-]+[.][A-Za-z]{2,}') AS INTEGER)
         + CAST(regexp_matches(current_url, '(^|[^0-9a-f])[0-9a-f]{32}([^0-9a-f]|$)') AS INTEGER)
         + CAST(regexp_matches(current_url, '[?&]uid=[^&#]') AS INTEGER) AS patterns_matched
  FROM event_data)
SELECT * FROM m WHERE patterns_matched > 0
"""

CHECK_LANDING_DAYS_CONSECUTIVE_SQL = LANDED_GOOD_CTE + """
, days AS (SELECT DISTINCT TRY_CAST(year || '-' || month || '-' || day AS DATE) AS d FROM good)
, o AS (SELECT d, lag(d) OVER (ORDER BY d) AS before FROM days WHERE d IS NOT NULL)
SELECT d AS date_day, before AS previous_date_day FROM o WHERE d <> before + 1
"""
