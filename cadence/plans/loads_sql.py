"""Reference SQL (DuckDB) for typed loads, landed files and table reshaping."""

from cadence.plans.staging_sql import PAYMENT_TS_SQL, SIGNUP_TS_SQL

# Good records of the landed app-event files: earliest landing of each file,
# header skipped, trailing CR removed, four '|'-separated fields that type-check.
LANDED_GOOD_CTE = r"""
WITH first_landing AS (SELECT source_file, min(landed_at) AS first_at FROM landing_lines GROUP BY 1),
body AS (
  SELECT l.source_file, l.line_number, l.landed_at, regexp_replace(l.line, '\r$', '') AS text
  FROM landing_lines l JOIN first_landing f ON l.source_file = f.source_file AND l.landed_at = f.first_at
  WHERE l.line_number > 1),
fields AS (
  SELECT *, regexp_extract(text, '^([^|]*)[|]([^|]*)[|]([^|]*)[|](.*)$', ['a', 'b', 'c', 'd']) AS f,
         regexp_full_match(text, '[^|]*[|][^|]*[|][^|]*[|].*') AS four
  FROM body),
typed AS (
  SELECT source_file, line_number, landed_at, four, f.a AS app_id,
         CASE WHEN regexp_full_match(f.b, '[+-]?[0-9]+') THEN TRY_CAST(f.b AS INTEGER) END AS domain_sessionidx,
         CASE WHEN regexp_full_match(f.c, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{6}')
              THEN TRY_CAST(f.c AS TIMESTAMP) END AS etl_tstamp,
         f.d AS contexts
  FROM fields),
good AS (
  SELECT app_id, domain_sessionidx, etl_tstamp, contexts, source_file, line_number,
         CAST(regexp_extract(source_file, 'year=([0-9]+)', 1) AS INTEGER) AS year,
         CAST(regexp_extract(source_file, 'month=([0-9]+)', 1) AS INTEGER) AS month,
         CAST(regexp_extract(source_file, 'day=([0-9]+)', 1) AS INTEGER) AS day,
         landed_at
  FROM typed WHERE four AND domain_sessionidx IS NOT NULL AND etl_tstamp IS NOT NULL)
"""

STAGE_EXTERNAL_APP_EVENTS_SQL = LANDED_GOOD_CTE + """
SELECT app_id, domain_sessionidx, etl_tstamp, contexts, source_file, line_number, year, month, day FROM good
"""

DEVICE_CLOCK_SKEW_SQL = LANDED_GOOD_CTE + """
, j AS (
  SELECT source_file, line_number, etl_tstamp,
         CASE WHEN json_type(contexts, '$.data[0].dvce_created_tstamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract(contexts, '$.data[0].dvce_created_tstamp') AS DOUBLE) END AS ms
  FROM good),
t AS (SELECT *, TIMESTAMP '1970-01-01' + to_microseconds(CAST(ms * 1000 AS BIGINT)) AS dvce FROM j)
SELECT source_file, line_number, dvce AS dvce_created_ts,
       CAST(floor(epoch_us(etl_tstamp) / 1000000) AS BIGINT) AS etl_epoch_seconds,
       (epoch_us(etl_tstamp) - epoch_us(dvce)) / 1000000.0 AS skew_seconds
FROM t
"""

CHECK_RECENT_DATA_PER_APP_SQL = LANDED_GOOD_CTE + """
SELECT app_id, max(etl_tstamp) AS latest_etl_tstamp FROM good GROUP BY app_id
HAVING max(etl_tstamp) IS NULL OR max(etl_tstamp) < TIMESTAMP '2025-06-28 00:00:00'
"""

CHECK_LINE_NUMBERS_SEQUENTIAL_SQL = LANDED_GOOD_CTE + """
SELECT source_file, line_number, previous_line_number FROM (
  SELECT source_file, line_number, lag(line_number) OVER (PARTITION BY source_file ORDER BY line_number)
         AS previous_line_number
  FROM good)
WHERE previous_line_number IS NOT NULL AND line_number <> previous_line_number + 1
"""

CHECK_LINES_PER_FILE_SQL = """
WITH first_landing AS (SELECT source_file, min(landed_at) AS first_at FROM landing_lines GROUP BY 1)
SELECT l.source_file, count(*) AS n_lines
FROM landing_lines l JOIN first_landing f ON l.source_file = f.source_file AND l.landed_at = f.first_at
GROUP BY l.source_file HAVING count(*) < 10 OR count(*) > 5000
"""

NUMBER_SERIES_SQL = """
SELECT range AS generated_number FROM range(1, (SELECT max(line_number) FROM landing_lines) + 1)
"""

LOAD_PAYMENT_WEBHOOKS_SQL = f"""
SELECT nullif(anonymous_customer_id, '') AS anonymous_customer_id, nullif(unique_id, '') AS unique_id,
       nullif(webhook_type, '') AS webhook_type, created_ts, nullif(payment_status, '') AS payment_status,
       total_amount, nullif(email, '') AS email
FROM (SELECT *, {PAYMENT_TS_SQL} AS created_ts FROM payment_data) WHERE created_ts IS NOT NULL
"""

LOAD_SIGNUPS_SQL = f"""
SELECT nullif(unique_id, '') AS unique_id, nullif(anonymous_customer_id, '') AS anonymous_customer_id,
       nullif(customer, '') AS customer, {SIGNUP_TS_SQL} AS signedup_ts, nullif(hash_email, '') AS hash_email
FROM signed_up_data
"""

PAYMENTS_EMPTY_TO_NULL_SQL = """
SELECT nullif(anonymous_customer_id, '') AS anonymous_customer_id, nullif(unique_id, '') AS unique_id,
       nullif(webhook_type, '') AS webhook_type, nullif(created_at, '') AS created_at,
       nullif(payment_status, '') AS payment_status, total_amount, nullif(email, '') AS email
FROM payment_data
"""

FIRST_SIGNUP_PER_CUSTOMER_SQL = f"""
SELECT unique_id, anonymous_customer_id, customer, signedup_at, hash_email, signedup_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY customer ORDER BY signedup_ts NULLS LAST, unique_id) AS rn
  FROM (SELECT *, {SIGNUP_TS_SQL} AS signedup_ts FROM signed_up_data))
WHERE rn = 1
"""

REFRESH_EXTERNAL_EVENTS_SQL = LANDED_GOOD_CTE + """
SELECT CAST(date_trunc('month', landed_at) AS DATE) AS run_month, year, month, day,
       count(DISTINCT source_file) AS files_added, count(*) AS rows_added,
       row_number() OVER (PARTITION BY year, month, day ORDER BY CAST(date_trunc('month', landed_at) AS DATE)) = 1 AS new_partition
FROM good GROUP BY 1, 2, 3, 4
"""
