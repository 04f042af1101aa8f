"""Reference SQL (DuckDB) for sessions, billing accounts and identity coverage."""

from cadence.plans.identity_sql import ACTIVITY_ROWS_CTE, IDENTITY_EVENTS_CTE
from cadence.plans.staging_sql import STAGED_CTES

IDENTITY_COVERAGE_SQL = ACTIVITY_ROWS_CTE + """
, known AS (SELECT activity, CAST(date_trunc('month', ts) AS DATE) AS m, count(customer) AS n FROM act WHERE ts IS NOT NULL GROUP BY 1, 2)
, total AS (SELECT activity, CAST(date_trunc('month', ts) AS DATE) AS m, count(*) AS n, count(customer) AS named FROM resolved_rows GROUP BY 1, 2)
SELECT activity, m AS month_start, t.n AS total_rows, k.n AS known_rows, t.named - k.n AS attributed_rows,
       t.n - t.named AS anonymous_rows, t.named / t.n AS coverage
FROM total t JOIN known k USING (activity, m)
"""

STARTED_SESSION_STREAM_SQL = IDENTITY_EVENTS_CTE + """
, firsts AS (
  SELECT * FROM event_data WHERE session_id IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ts, uuid) = 1)
, named AS (
  SELECT session_id AS activity_id, distinct_id AS anonymous_customer_id, coalesce(hash_email, w.customer) AS customer,
         'started_session' AS activity, ts, CAST(NULL AS DECIMAL(18,2)) AS revenue_impact, current_url AS link,
         '{' || concat_ws(',', '"path":' || to_json(path)) || '}' AS feature_json
  FROM firsts f LEFT JOIN windows w ON f.hash_email IS NULL AND w.anonymous_customer_id = f.distinct_id
       AND f.ts > w.window_start AND f.ts <= w.window_end)
SELECT *, CASE WHEN coalesce(customer, anonymous_customer_id) IS NOT NULL THEN row_number() OVER o END AS activity_occurrence,
       CASE WHEN coalesce(customer, anonymous_customer_id) IS NOT NULL THEN lead(ts) OVER o END AS activity_repeated_at
FROM named WINDOW o AS (PARTITION BY coalesce(customer, anonymous_customer_id) ORDER BY ts, activity_id)
"""

CUSTOMER_BILLING_HISTORY_SQL = STAGED_CTES + """
, p AS (
  SELECT *, CASE WHEN lag(activity_id) OVER o IS NULL OR lag(anonymous_customer_id) OVER o IS DISTINCT FROM anonymous_customer_id
                 THEN 1 ELSE 0 END AS changed
  FROM stg_pay WHERE customer IS NOT NULL AND ts IS NOT NULL
  WINDOW o AS (PARTITION BY customer ORDER BY ts, activity_id))
, v AS (SELECT *, CAST(sum(changed) OVER (PARTITION BY customer ORDER BY ts, activity_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS version FROM p)
, g AS (SELECT customer, version, min(anonymous_customer_id) AS anonymous_customer_id, min(ts) AS valid_from, count(*) AS payments FROM v GROUP BY 1, 2)
SELECT customer, version, anonymous_customer_id, valid_from, lead(valid_from) OVER o AS valid_to,
       lead(version) OVER o IS NULL AS is_current, payments
FROM g WINDOW o AS (PARTITION BY customer ORDER BY version)
"""
