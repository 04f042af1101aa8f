"""Reference SQL (DuckDB) for the growth reports, stated plainly over the raw tables."""

from cadence.plans.staging_sql import STAGED_CTES

_STEPS = STAGED_CTES + """
, s AS (SELECT customer, min(ts) AS t1 FROM stg_signup WHERE customer IS NOT NULL AND ts IS NOT NULL GROUP BY 1)
, u AS (SELECT customer, t1, (SELECT min(ts) FROM stg_usage m WHERE m.customer = s.customer AND m.ts > s.t1) AS t2 FROM s)
, r AS (SELECT *, (SELECT min(ts) FROM stg_pay p WHERE p.customer = u.customer AND p.ts > u.t2) AS t3 FROM u)
"""

FUNNEL_STEPS_SQL = _STEPS + """
, w AS (SELECT CAST(date_trunc('week', t1) AS DATE) AS signup_week, count(t1) AS n1, count(t2) AS n2, count(t3) AS n3
        FROM r GROUP BY 1)
SELECT signup_week, 1 AS step, 'signed_up' AS activity, n1 AS customers, 1.0 AS step_rate, 1.0 AS overall_rate FROM w
UNION ALL SELECT signup_week, 2, 'used_model', n2, n2 / n1, n2 / n1 FROM w
UNION ALL SELECT signup_week, 3, 'purchased_credits', n3, CASE WHEN n2 > 0 THEN n3 / n2 END, n3 / n1 FROM w
"""

MONTHLY_CUSTOMER_CHURN_SQL = STAGED_CTES + """
, a AS (SELECT DISTINCT customer, CAST(date_trunc('month', ts) AS DATE) AS m
        FROM stg_usage WHERE customer IS NOT NULL AND ts IS NOT NULL)
, months AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM a)
, kinds AS (
  SELECT m, customer, EXISTS (FROM a b WHERE b.customer = a.customer AND b.m = a.m - INTERVAL 1 MONTH) AS stayed,
         EXISTS (FROM a b WHERE b.customer = a.customer AND b.m < a.m) AS known
  FROM a)
, n AS (
  SELECT months.m, count(customer) AS active, count(*) FILTER (WHERE NOT known) AS fresh,
         count(*) FILTER (WHERE stayed) AS retained, count(*) FILTER (WHERE known AND NOT stayed) AS returned
  FROM months LEFT JOIN kinds USING (m) GROUP BY 1)
SELECT m AS month_start, active AS active_customers, fresh AS new_customers, retained AS retained_customers,
       returned AS returned_customers, coalesce(lag(active) OVER o, 0) - retained AS churned_customers,
       CASE WHEN lag(active) OVER o > 0 THEN (lag(active) OVER o - retained) / lag(active) OVER o END AS churn_rate
FROM n WINDOW o AS (ORDER BY m)
"""

COHORT_LIFETIME_VALUE_SQL = STAGED_CTES + """
, c AS (SELECT customer, min(ts) AS t1, CAST(date_trunc('month', min(ts)) AS DATE) AS cohort_month
        FROM stg_signup WHERE customer IS NOT NULL AND ts < TIMESTAMP '2025-07-01' GROUP BY 1)
, p AS (SELECT c.customer, cohort_month, date_diff('month', cohort_month, p.ts) AS k, coalesce(feature_total_amount, 0) AS amount
        FROM c JOIN stg_pay p ON p.customer = c.customer AND p.ts > c.t1 AND p.ts < TIMESTAMP '2025-07-01')
, g AS (SELECT cohort_month, count(*) AS size,
               unnest(range(date_diff('month', cohort_month, DATE '2025-06-01') + 1)) AS k FROM c GROUP BY 1)
SELECT cohort_month, CAST(k AS INTEGER) AS month_offset, size AS cohort_size,
       (SELECT count(DISTINCT customer) FROM p WHERE p.cohort_month = g.cohort_month AND p.k <= g.k) AS paying_customers,
       coalesce((SELECT sum(amount) FROM p WHERE p.cohort_month = g.cohort_month AND p.k = g.k), 0) AS revenue,
       coalesce((SELECT sum(amount) FROM p WHERE p.cohort_month = g.cohort_month AND p.k <= g.k), 0) AS cumulative_revenue,
       CAST(coalesce((SELECT sum(amount) FROM p WHERE p.cohort_month = g.cohort_month AND p.k <= g.k), 0) AS DOUBLE) / size
         AS value_per_customer
FROM g
"""

QUARTERLY_BUSINESS_SUMMARY_SQL = STAGED_CTES + """
, q AS (SELECT CAST(unnest(generate_series(DATE '2024-07-01', DATE '2025-04-01', INTERVAL 3 MONTH)) AS DATE) AS a)
, n AS (
  SELECT a, (SELECT count(*) FROM stg_signup WHERE date_trunc('quarter', ts) = a) AS signups,
         (SELECT count(DISTINCT customer) FROM stg_usage WHERE date_trunc('quarter', ts) = a) AS active_customers,
         (SELECT count(*) FROM stg_pay WHERE date_trunc('quarter', ts) = a) AS purchases,
         coalesce((SELECT sum(feature_total_amount) FROM stg_pay WHERE date_trunc('quarter', ts) = a), 0) AS revenue
  FROM q)
SELECT a AS quarter_start, signups, active_customers, purchases, revenue, revenue - lag(revenue) OVER (ORDER BY a) AS revenue_change
FROM n
"""

PAGE_FLOW_SQL = STAGED_CTES + """
, v AS (
  SELECT feature_session_id AS s, feature_path AS path, lag(feature_path) OVER o AS before, lead(activity_id) OVER o IS NULL AS ends
  FROM stg_event
  WHERE activity = 'viewed_page' AND ts IS NOT NULL AND feature_session_id IS NOT NULL AND feature_path IS NOT NULL
  WINDOW o AS (PARTITION BY feature_session_id ORDER BY ts, activity_id))
, m AS (SELECT s, before AS from_path, path AS to_path FROM v UNION ALL SELECT s, path, NULL FROM v WHERE ends)
SELECT from_path, to_path, count(*) AS moves, count(DISTINCT s) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share
FROM m GROUP BY 1, 2
"""
