"""Reference SQL (DuckDB) for the temporal-join questions.

Each statement is an independent, deliberately naive formulation - a range
join of every cohort row with every matching target, then a rank or a group
by - over the raw tables registered as views under their own names.  Tests
compare the Spark plans with them.
"""

# Customer-keyed streams: sign-ups, model calls and purchases with occurrences.
CUSTOMER_STREAMS_SQL = r"""
WITH su AS (
  SELECT unique_id AS activity_id, CAST(NULL AS VARCHAR) AS anonymous_customer_id, customer,
         'signed_up' AS activity,
         CASE WHEN regexp_full_match(signedup_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
              THEN TRY_CAST(replace(signedup_at, 'T', ' ') AS TIMESTAMP) END AS ts,
         CAST(NULL AS DECIMAL(18,2)) AS revenue_impact,
         CASE WHEN hash_email IS NULL THEN '{}' ELSE '{"email":' || to_json(hash_email) || '}' END AS feature_json
  FROM signed_up_data WHERE customer IS NOT NULL
), mu AS (
  SELECT uuid AS activity_id, anonymous_customer_id, email AS customer, 'used_model' AS activity, ts,
         CAST(NULL AS DECIMAL(18,2)) AS revenue_impact,
         '{' || concat_ws(',',
            '"source":' || to_json(CASE WHEN apiinitiated THEN 'API' ELSE 'UI' END),
            '"model":' || to_json(model),
            '"completion_tokens":' || CAST(completion_tokens AS VARCHAR),
            '"prompt_tokens":' || CAST(prompt_token AS VARCHAR)) || '}' AS feature_json
  FROM (SELECT DISTINCT * FROM model_usage) WHERE email IS NOT NULL AND ts IS NOT NULL
), pc AS (
  SELECT unique_id AS activity_id, anonymous_customer_id, email AS customer, 'purchased_credits' AS activity,
         CASE WHEN regexp_full_match(created_at,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3} Z|T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z)')
              THEN TRY_CAST(replace(substr(created_at, 1, 23), 'T', ' ') AS TIMESTAMP) END AS ts,
         total_amount AS revenue_impact,
         '{' || concat_ws(',',
            '"webhook_type":' || to_json(webhook_type),
            '"payment_status":' || to_json(payment_status),
            '"total_amount":' || CAST(total_amount AS VARCHAR),
            '"email":' || to_json(email)) || '}' AS feature_json
  FROM (SELECT DISTINCT * FROM payment_data) WHERE email IS NOT NULL
), st AS (
  SELECT activity_id, anonymous_customer_id, customer, activity, ts, revenue_impact,
         CAST(NULL AS VARCHAR) AS link, feature_json,
         row_number() OVER (PARTITION BY activity, customer ORDER BY ts, activity_id) AS activity_occurrence,
         lead(ts) OVER (PARTITION BY activity, customer ORDER BY ts, activity_id) AS activity_repeated_at
  FROM (SELECT * FROM su UNION ALL SELECT * FROM mu UNION ALL SELECT * FROM pc) x
  WHERE ts IS NOT NULL
)
"""

_C = ("c.activity_id, c.anonymous_customer_id, c.customer, c.activity, c.ts, c.revenue_impact, c.link, "
      "c.feature_json, c.activity_occurrence, c.activity_repeated_at, c.customer AS join_key")
_G = ("c.activity_id, c.anonymous_customer_id, c.customer, c.activity, c.ts, c.revenue_impact, c.link, "
      "c.feature_json, c.activity_occurrence, c.activity_repeated_at")


def _pick(cohort, target, cond, order, days, cohort_filter="", next_col=False):
    nxt = (", lead(ts) OVER (PARTITION BY customer ORDER BY ts, activity_id) AS next_cohort_ts"
           if next_col else "")
    return CUSTOMER_STREAMS_SQL + f"""
, c AS (SELECT *{nxt} FROM st WHERE activity = '{cohort}' {cohort_filter})
, t AS (SELECT * FROM st WHERE activity = '{target}')
, m AS (
  SELECT c.activity_id AS cid, t.activity_id AS tid, t.ts AS tts, t.feature_json AS tf,
         t.activity_occurrence AS tocc,
         row_number() OVER (PARTITION BY c.activity_id ORDER BY t.ts {order}, t.activity_id {order}) AS rn
  FROM c JOIN t ON c.customer = t.customer AND {cond})
SELECT {_C}, m.tid AS target_activity_id, m.tts AS target_timestamp, m.tf AS target_features,
       m.tocc AS target_occurrence{', c.next_cohort_ts' if next_col else ''}{days},
       CASE WHEN m.tid IS NULL THEN 0 ELSE 1 END AS target_occurred
FROM c LEFT JOIN m ON m.cid = c.activity_id AND m.rn = 1
"""


def _agg(cohort, target, cond, cohort_filter="", next_col=False):
    nxt = (", lead(ts) OVER (PARTITION BY customer ORDER BY ts, activity_id) AS next_cohort_ts"
           if next_col else "")
    return CUSTOMER_STREAMS_SQL + f"""
, c AS (SELECT *{nxt} FROM st WHERE activity = '{cohort}' {cohort_filter})
, t AS (SELECT * FROM st WHERE activity = '{target}')
SELECT {_C}{', c.next_cohort_ts' if next_col else ''},
       CAST(count(t.activity_id) AS BIGINT) AS target_count, min(t.ts) AS first_target_timestamp,
       max(t.ts) AS last_target_timestamp, CAST(max(t.activity_occurrence) AS BIGINT) AS max_target_occurrence,
       CAST(coalesce(sum(coalesce(t.revenue_impact, 0)), 0) AS DECIMAL(28,2)) AS total_target_revenue,
       CASE WHEN count(t.activity_id) > 0 THEN 1 ELSE 0 END AS target_occurred
FROM c LEFT JOIN t ON c.customer = t.customer AND {cond}
GROUP BY {_G}{', c.next_cohort_ts' if next_col else ''}
"""


_SINCE = ", CAST(date_diff('day', CAST(m.tts AS DATE), CAST(c.ts AS DATE)) AS INTEGER) AS days_since_target"
_TO = ", CAST(date_diff('day', CAST(c.ts AS DATE), CAST(m.tts AS DATE)) AS INTEGER) AS days_to_target"
_BETWEEN = (", CAST(date_diff('day', CAST(c.ts AS DATE), CAST(m.tts AS DATE)) AS INTEGER) AS days_since_cohort_start"
            ", CAST(date_diff('day', CAST(m.tts AS DATE), CAST(c.next_cohort_ts AS DATE)) AS INTEGER) AS days_to_cohort_end")
_IN_BETWEEN = "t.ts > c.ts AND (c.next_cohort_ts IS NULL OR t.ts < c.next_cohort_ts)"

FIRST_PURCHASE_EVER_SQL = _pick("signed_up", "purchased_credits", "TRUE", "ASC", "")
LAST_MODEL_USE_EVER_SQL = _pick("signed_up", "used_model", "TRUE", "DESC", "")
LIFETIME_REVENUE_SQL = _agg("signed_up", "purchased_credits", "TRUE")
LAST_USE_BEFORE_PURCHASE_SQL = _pick("purchased_credits", "used_model", "t.ts < c.ts", "DESC", _SINCE)
USAGE_BEFORE_PURCHASE_SQL = _agg("purchased_credits", "used_model",
                                 "t.ts >= c.ts - INTERVAL 30 DAY AND t.ts < c.ts")
SIGNUP_TO_FIRST_MODEL_USE_SQL = _pick("signed_up", "used_model", "t.ts > c.ts AND t.ts <= c.ts + INTERVAL 1 DAY",
                                      "ASC", _TO, "AND activity_occurrence = 1")
LAST_USE_WITHIN_30_DAYS_OF_SIGNUP_SQL = _pick("signed_up", "used_model",
                                              "t.ts > c.ts AND t.ts <= c.ts + INTERVAL 30 DAY", "DESC", _TO)
PURCHASES_AFTER_SIGNUP_SQL = _agg("signed_up", "purchased_credits",
                                  "t.ts > c.ts AND t.ts <= c.ts + INTERVAL 30 DAY", "AND activity_occurrence = 1")
FIRST_USE_BETWEEN_PURCHASES_SQL = _pick("purchased_credits", "used_model", _IN_BETWEEN, "ASC", _BETWEEN,
                                        next_col=True)
LAST_USE_BETWEEN_PURCHASES_SQL = _pick("purchased_credits", "used_model", _IN_BETWEEN, "DESC", _BETWEEN,
                                       next_col=True)
USAGE_BETWEEN_PURCHASES_SQL = _agg("purchased_credits", "used_model", _IN_BETWEEN, next_col=True)

# The first-ever target counts only when it lies inside the window before the cohort row.
FIRST_USE_BEFORE_PURCHASE_SQL = CUSTOMER_STREAMS_SQL + f"""
, c AS (SELECT * FROM st WHERE activity = 'purchased_credits')
, f AS (SELECT * FROM st WHERE activity = 'used_model' AND activity_occurrence = 1)
, m AS (SELECT c.activity_id AS cid, f.activity_id AS tid, f.ts AS tts, f.feature_json AS tf,
               f.activity_occurrence AS tocc, 1 AS rn
        FROM c JOIN f ON c.customer = f.customer AND f.ts < c.ts AND f.ts >= c.ts - INTERVAL 7 DAY)
SELECT {_C}, m.tid AS target_activity_id, m.tts AS target_timestamp, m.tf AS target_features,
       m.tocc AS target_occurrence{_SINCE},
       CASE WHEN m.tid IS NULL THEN 0 ELSE 1 END AS target_occurred
FROM c LEFT JOIN m ON m.cid = c.activity_id
"""

NTH_PURCHASE_COHORT_SQL = CUSTOMER_STREAMS_SQL + """
SELECT activity_id, customer, ts, revenue_impact, activity_occurrence, activity_repeated_at,
       activity_repeated_at IS NULL AS is_last
FROM st WHERE activity = 'purchased_credits' AND activity_occurrence = 2
"""

SIGNUP_MULTI_ANALYSIS_SQL = CUSTOMER_STREAMS_SQL + f"""
, c AS (SELECT * FROM st WHERE activity = 'signed_up' AND activity_occurrence = 1)
, p AS (
  SELECT c.activity_id AS cid, t.activity_id AS tid, t.ts AS tts, t.feature_json AS tf, t.activity_occurrence AS tocc,
         row_number() OVER (PARTITION BY c.activity_id ORDER BY t.ts, t.activity_id) AS rn
  FROM c JOIN st t ON t.activity = 'purchased_credits' AND c.customer = t.customer AND t.ts > c.ts)
, u AS (
  SELECT c.activity_id AS cid, count(t.activity_id) AS n, min(t.ts) AS fts, max(t.ts) AS lts,
         sum(coalesce(t.revenue_impact, 0)) AS rev, max(t.activity_occurrence) AS mocc
  FROM c JOIN st t ON t.activity = 'used_model' AND c.customer = t.customer
       AND t.ts > c.ts AND t.ts <= c.ts + INTERVAL 7 DAY
  GROUP BY c.activity_id)
SELECT {_G},
       p.tid AS purchase_activity_id, p.tts AS purchase_timestamp, p.tf AS purchase_features,
       p.tocc AS purchase_occurrence, CASE WHEN p.tid IS NULL THEN 0 ELSE 1 END AS purchase_occurred,
       CAST(date_diff('day', CAST(c.ts AS DATE), CAST(p.tts AS DATE)) AS INTEGER) AS days_to_purchase,
       CAST(coalesce(u.n, 0) AS BIGINT) AS model_use_count, u.fts AS model_use_first_timestamp,
       u.lts AS model_use_last_timestamp,
       CAST(coalesce(u.rev, 0) AS DECIMAL(28,2)) AS model_use_total_revenue,
       CASE WHEN coalesce(u.n, 0) > 0 THEN 1 ELSE 0 END AS model_use_occurred,
       CAST(u.mocc AS BIGINT) AS model_use_max_occurrence
FROM c LEFT JOIN p ON p.cid = c.activity_id AND p.rn = 1 LEFT JOIN u ON u.cid = c.activity_id
"""

WEEKLY_SIGNUP_CONVERSION_SQL = CUSTOMER_STREAMS_SQL + """
, c AS (SELECT * FROM st WHERE activity = 'signed_up' AND activity_occurrence = 1)
, conv AS (
  SELECT DISTINCT c.activity_id FROM c JOIN st t ON t.activity = 'purchased_credits'
   AND t.customer = c.customer AND t.ts > c.ts AND t.ts <= c.ts + INTERVAL 7 DAY)
SELECT CAST(date_trunc('week', c.ts) AS DATE) AS signup_week, CAST(count(*) AS BIGINT) AS signups,
       CAST(count(conv.activity_id) AS BIGINT) AS converted,
       count(conv.activity_id) / count(*) AS conversion_rate
FROM c LEFT JOIN conv ON conv.activity_id = c.activity_id
GROUP BY 1
"""

WEEKLY_RETENTION_SQL = CUSTOMER_STREAMS_SQL + """
, c AS (SELECT customer, ts, CAST(date_trunc('week', ts) AS DATE) AS cohort_week
        FROM st WHERE activity = 'signed_up' AND activity_occurrence = 1)
, k AS (SELECT CAST(range AS INTEGER) AS week_offset FROM range(26))
, sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
, act AS (
  SELECT c.cohort_week, k.week_offset, count(DISTINCT c.customer) AS active
  FROM c CROSS JOIN k JOIN st t ON t.activity = 'used_model' AND t.customer = c.customer
   AND t.ts >= c.ts + INTERVAL (7 * k.week_offset) DAY AND t.ts < c.ts + INTERVAL (7 * (k.week_offset + 1)) DAY
  GROUP BY 1, 2)
SELECT s.cohort_week, k.week_offset, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(a.active, 0) AS BIGINT) AS active_customers,
       coalesce(a.active, 0) / s.cohort_size AS retention
FROM sizes s CROSS JOIN k LEFT JOIN act a ON a.cohort_week = s.cohort_week AND a.week_offset = k.week_offset
"""

REPEAT_PURCHASE_INTERVALS_SQL = CUSTOMER_STREAMS_SQL + """
SELECT activity_id, customer, ts, revenue_impact, activity_occurrence, previous_activity_id, previous_ts,
       CAST(date_diff('day', CAST(previous_ts AS DATE), CAST(ts AS DATE)) AS INTEGER) AS days_since_previous,
       (epoch_us(ts) - epoch_us(previous_ts)) / 3600000000.0 AS hours_since_previous
FROM (
  SELECT *, lag(activity_id) OVER w AS previous_activity_id, lag(ts) OVER w AS previous_ts
  FROM st WHERE activity = 'purchased_credits'
  WINDOW w AS (PARTITION BY customer ORDER BY ts, activity_id))
"""
