"""Reference SQL (DuckDB) for identity events, device summaries, windows and resolution.

Windows are looked up with a plain range join here, independent of the as-of
plan the Spark jobs use.
"""

from cadence.plans.staging_sql import STAGED_CTES

IDENTITY_EVENTS_CTE = STAGED_CTES + """
, ident AS (
  SELECT activity, anonymous_customer_id, customer, activity_id, ts FROM stg_pay
  WHERE anonymous_customer_id IS NOT NULL AND customer IS NOT NULL AND ts IS NOT NULL
  UNION ALL
  SELECT activity, anonymous_customer_id, customer, activity_id, ts FROM stg_event
  WHERE activity = 'identify' AND anonymous_customer_id IS NOT NULL AND customer IS NOT NULL AND ts IS NOT NULL
  UNION ALL
  SELECT activity, anonymous_customer_id, customer, activity_id, ts FROM stg_signup
  WHERE anonymous_customer_id IS NOT NULL AND customer IS NOT NULL AND ts IS NOT NULL
), person_stream AS (
  SELECT *, row_number() OVER (PARTITION BY anonymous_customer_id, customer ORDER BY ts, activity_id)
         AS identity_sequence
  FROM ident
), windows AS (
  SELECT anonymous_customer_id, customer, ts AS identity_timestamp,
         CASE WHEN row_number() OVER w = 1 THEN TIMESTAMP '1970-01-01 00:00:00'
              ELSE ts - INTERVAL 30 MINUTE END AS window_start,
         coalesce(lead(ts) OVER w - INTERVAL 30 MINUTE, TIMESTAMP '2200-01-01 00:00:00') AS window_end
  FROM person_stream WHERE identity_sequence = 1
  WINDOW w AS (PARTITION BY anonymous_customer_id ORDER BY ts, activity_id)
)
"""

IDENTITY_PERSON_STREAM_SQL = IDENTITY_EVENTS_CTE + """
SELECT activity, anonymous_customer_id, customer, activity_id, ts, identity_sequence FROM person_stream
"""

IDENTITY_CHANGE_DETECTOR_SQL = IDENTITY_EVENTS_CTE + """
SELECT anonymous_customer_id, max(ts) AS last_identity_event,
       count(DISTINCT customer) AS customer_count,
       array_to_string(list_sort(list_distinct(list(customer))), ', ') AS customers,
       count(*) AS total_identity_events
FROM person_stream GROUP BY anonymous_customer_id
"""

IDENTITY_TIME_WINDOWS_SQL = IDENTITY_EVENTS_CTE + """
SELECT anonymous_customer_id, customer, identity_timestamp, window_start, window_end FROM windows
"""

CHECK_IDENTITY_WINDOWS_EXCLUSIVE_SQL = IDENTITY_EVENTS_CTE + """
, ordered AS (
  SELECT *, lead(window_start) OVER (PARTITION BY anonymous_customer_id
                                     ORDER BY window_start, window_end, customer) AS next_start
  FROM windows)
SELECT anonymous_customer_id, customer, identity_timestamp, window_start, window_end, 'inverted' AS kind
FROM ordered WHERE window_start > window_end
UNION ALL
SELECT anonymous_customer_id, customer, identity_timestamp, window_start, window_end, 'zero_length'
FROM ordered WHERE window_start = window_end
UNION ALL
SELECT anonymous_customer_id, customer, identity_timestamp, window_start, window_end, 'overlap'
FROM ordered WHERE next_start < window_end
"""

# Staged rows of the five stream activities with their features as JSON text.
ACTIVITY_ROWS_CTE = IDENTITY_EVENTS_CTE + """
, act AS (
  SELECT activity_id, anonymous_customer_id, customer, activity, ts, CAST(NULL AS DECIMAL(18,2)) AS revenue_impact,
         '{' || concat_ws(',', '"path":' || to_json(feature_path), '"session_id":' || to_json(feature_session_id)) || '}'
         AS feature_json
  FROM stg_event WHERE activity IN ('viewed_page', 'identify')
  UNION ALL
  SELECT activity_id, anonymous_customer_id, customer, activity, ts, NULL,
         '{' || concat_ws(',', '"source":' || to_json(feature_source), '"model":' || to_json(feature_model),
                          '"completion_tokens":' || CAST(feature_completion_tokens AS VARCHAR),
                          '"prompt_tokens":' || CAST(feature_prompt_tokens AS VARCHAR)) || '}'
  FROM stg_usage
  UNION ALL
  SELECT activity_id, anonymous_customer_id, customer, activity, ts, feature_total_amount,
         '{' || concat_ws(',', '"webhook_type":' || to_json(feature_webhook_type),
                          '"payment_status":' || to_json(feature_payment_status),
                          '"total_amount":' || CAST(feature_total_amount AS VARCHAR),
                          '"email":' || to_json(feature_email)) || '}'
  FROM stg_pay
  UNION ALL
  SELECT activity_id, anonymous_customer_id, customer, activity, ts, NULL,
         '{' || concat_ws(',', '"email":' || to_json(feature_email)) || '}'
  FROM stg_signup
), resolved_rows AS (
  SELECT a.activity_id, a.anonymous_customer_id, coalesce(a.customer, w.customer) AS customer, a.activity, a.ts,
         a.revenue_impact, CAST(NULL AS VARCHAR) AS link, a.feature_json
  FROM (SELECT * FROM act WHERE ts IS NOT NULL) a
  LEFT JOIN windows w ON a.customer IS NULL AND a.anonymous_customer_id = w.anonymous_customer_id
       AND a.ts > w.window_start AND a.ts <= w.window_end
), resolved AS (
  SELECT *,
         CASE WHEN coalesce(customer, anonymous_customer_id) IS NOT NULL THEN row_number() OVER w END
           AS activity_occurrence,
         CASE WHEN coalesce(customer, anonymous_customer_id) IS NOT NULL THEN lead(ts) OVER w END
           AS activity_repeated_at
  FROM resolved_rows
  WINDOW w AS (PARTITION BY activity, coalesce(customer, anonymous_customer_id) ORDER BY ts, activity_id)
)
"""

RESOLVE_IDENTITY_SQL = ACTIVITY_ROWS_CTE + """
SELECT activity_id, anonymous_customer_id, customer, activity, ts, revenue_impact, link, feature_json,
       activity_occurrence, activity_repeated_at
FROM resolved
"""

CUSTOMER_DIMENSION_SQL = ACTIVITY_ROWS_CTE + """
SELECT customer, min(ts) AS first_seen_ts,
       min(ts) FILTER (WHERE activity = 'signed_up') AS signup_ts,
       min(ts) FILTER (WHERE activity = 'purchased_credits') AS first_purchase_ts,
       CAST(coalesce(sum(coalesce(revenue_impact, 0)) FILTER (WHERE activity = 'purchased_credits'), 0)
            AS DECIMAL(28,2)) AS lifetime_revenue,
       count(*) FILTER (WHERE activity = 'used_model') AS model_calls,
       max(ts) AS last_activity_ts,
       count(DISTINCT anonymous_customer_id) FILTER (WHERE activity IN ('viewed_page', 'identify', 'used_model'))
         AS devices
FROM resolved WHERE customer IS NOT NULL GROUP BY customer
"""

_UTM = ("nullif(regexp_extract(e.current_url, 'utm_source=([^&]*)', 1), '')")

FIRST_TOUCH_ATTRIBUTION_SQL = ACTIVITY_ROWS_CTE + f"""
, ev AS (SELECT DISTINCT uuid, current_url FROM event_data)
, c AS (SELECT * FROM resolved WHERE activity = 'signed_up' AND activity_occurrence = 1)
, t AS (
  SELECT c.activity_id AS cid, v.activity_id AS tid, v.ts AS tts,
         row_number() OVER (PARTITION BY c.activity_id ORDER BY v.ts, v.activity_id) AS rn
  FROM c JOIN resolved v ON v.activity = 'viewed_page' AND v.customer = c.customer AND v.ts < c.ts)
SELECT c.activity_id, c.customer, c.ts AS signup_ts, t.tid AS touch_activity_id, t.tts AS touch_ts,
       {_UTM} AS utm_source
FROM c LEFT JOIN t ON t.cid = c.activity_id AND t.rn = 1 LEFT JOIN ev e ON e.uuid = t.tid
"""

LAST_TOUCH_REVENUE_BY_SOURCE_SQL = ACTIVITY_ROWS_CTE + f"""
, ev AS (SELECT DISTINCT uuid, current_url FROM event_data)
, views AS (
  SELECT v.*, {_UTM} AS utm_source FROM resolved v JOIN ev e ON e.uuid = v.activity_id
  WHERE v.activity = 'viewed_page')
, p AS (SELECT * FROM resolved WHERE activity = 'purchased_credits')
, t AS (
  SELECT p.activity_id AS pid, v.utm_source,
         row_number() OVER (PARTITION BY p.activity_id ORDER BY v.ts DESC, v.activity_id DESC) AS rn
  FROM p JOIN views v ON v.customer = p.customer AND v.utm_source IS NOT NULL
       AND v.ts < p.ts AND v.ts >= p.ts - INTERVAL 30 DAY)
SELECT t.utm_source, count(*) AS purchases,
       CAST(coalesce(sum(coalesce(p.revenue_impact, 0)), 0) AS DECIMAL(28,2)) AS revenue
FROM p LEFT JOIN t ON t.pid = p.activity_id AND t.rn = 1
GROUP BY t.utm_source
"""

DAILY_ACTIVITY_COUNTS_SQL = ACTIVITY_ROWS_CTE + """
SELECT CAST(ts AS DATE) AS date_day, activity, count(*) AS rows,
       count(DISTINCT coalesce(customer, anonymous_customer_id)) AS people, count(DISTINCT customer) AS customers,
       CAST(coalesce(sum(revenue_impact), 0) AS DECIMAL(28,2)) AS revenue
FROM resolved GROUP BY 1, 2
"""

# What was known before April: identity rows and stream rows that had arrived by then.
IDENTITY_STITCHING_AUDIT_SQL = ACTIVITY_ROWS_CTE + """
, late AS (SELECT DISTINCT uuid FROM event_data WHERE received_at >= TIMESTAMP '2025-04-01'),
first_before AS (
  SELECT * FROM ident WHERE (activity = 'identify' OR ts < TIMESTAMP '2025-04-01') AND activity_id NOT IN (SELECT uuid FROM late)
  QUALIFY row_number() OVER (PARTITION BY anonymous_customer_id, customer ORDER BY ts, activity_id) = 1),
old AS (
  SELECT anonymous_customer_id, customer, ts AS identity_timestamp,
         CASE WHEN row_number() OVER w = 1 THEN TIMESTAMP '1970-01-01' ELSE ts - INTERVAL 30 MINUTE END AS window_start,
         coalesce(lead(ts) OVER w - INTERVAL 30 MINUTE, TIMESTAMP '2200-01-01') AS window_end
  FROM first_before WINDOW w AS (PARTITION BY anonymous_customer_id ORDER BY ts, activity_id)),
changed AS (
  SELECT DISTINCT anonymous_customer_id FROM (
    (SELECT * FROM old EXCEPT SELECT * FROM windows) UNION ALL (SELECT * FROM windows EXCEPT SELECT * FROM old))),
moved AS (
  SELECT a.anonymous_customer_id, a.ts FROM act a
  LEFT JOIN old o ON a.anonymous_customer_id = o.anonymous_customer_id AND a.ts > o.window_start AND a.ts <= o.window_end
  LEFT JOIN windows n ON a.anonymous_customer_id = n.anonymous_customer_id AND a.ts > n.window_start AND a.ts <= n.window_end
  WHERE a.customer IS NULL AND (a.activity IN ('viewed_page', 'identify') OR a.ts < TIMESTAMP '2025-04-01')
    AND a.activity_id NOT IN (SELECT uuid FROM late) AND o.customer IS DISTINCT FROM n.customer)
SELECT c.anonymous_customer_id,
       (SELECT count(*) FROM old o WHERE o.anonymous_customer_id = c.anonymous_customer_id) AS windows_before,
       (SELECT count(*) FROM windows w WHERE w.anonymous_customer_id = c.anonymous_customer_id) AS windows_after,
       count(m.ts) AS relabelled_rows, min(m.ts) AS relabelled_from, max(m.ts) AS relabelled_to
FROM changed c LEFT JOIN moved m ON m.anonymous_customer_id = c.anonymous_customer_id
GROUP BY c.anonymous_customer_id
"""
