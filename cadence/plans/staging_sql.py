"""Reference SQL (DuckDB) for staging, over the raw tables registered as views."""

# Payment webhook time: 'yyyy-MM-dd HH:mm:ss.SSS Z' or ISO 'yyyy-MM-ddTHH:mm:ss.SSSZ', both UTC.
PAYMENT_TS_SQL = ("CASE WHEN regexp_full_match(created_at, "
                  "'[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3} Z|"
                  "T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z)') "
                  "THEN TRY_CAST(replace(substr(created_at, 1, 23), 'T', ' ') AS TIMESTAMP) END")
# Sign-up time: ISO local text with an optional fraction of up to six digits.
SIGNUP_TS_SQL = ("CASE WHEN regexp_full_match(signedup_at, "
                 "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') "
                 "THEN TRY_CAST(replace(signedup_at, 'T', ' ') AS TIMESTAMP) END")

STAGE_EVENT_DATA_SQL = """
SELECT uuid AS activity_id, hash_email AS customer, distinct_id AS anonymous_customer_id, ts,
       CASE WHEN event = '$pageview' THEN 'viewed_page' WHEN event = '$identify' THEN 'identify' END AS activity,
       path AS feature_path, session_id AS feature_session_id
FROM (SELECT DISTINCT * FROM event_data)
"""

STAGE_MODEL_USAGE_SQL = """
SELECT uuid AS activity_id, email AS customer, anonymous_customer_id, ts, 'used_model' AS activity,
       CASE WHEN apiinitiated THEN 'API' ELSE 'UI' END AS feature_source, model AS feature_model,
       completion_tokens AS feature_completion_tokens, prompt_token AS feature_prompt_tokens
FROM (SELECT DISTINCT * FROM model_usage)
"""

STAGE_PAYMENT_DATA_SQL = f"""
SELECT unique_id AS activity_id, email AS customer, anonymous_customer_id, 'purchased_credits' AS activity,
       {PAYMENT_TS_SQL} AS ts, webhook_type AS feature_webhook_type, payment_status AS feature_payment_status,
       total_amount AS feature_total_amount, email AS feature_email
FROM (SELECT DISTINCT * FROM payment_data)
"""

STAGE_SIGNED_UP_DATA_SQL = f"""
SELECT unique_id AS activity_id, customer, CAST(NULL AS VARCHAR) AS anonymous_customer_id,
       'signed_up' AS activity, {SIGNUP_TS_SQL} AS ts, hash_email AS feature_email
FROM signed_up_data
"""

# The four staged tables as common table expressions, for statements built on them.
STAGED_CTES = f"""
WITH stg_event AS ({STAGE_EVENT_DATA_SQL}),
stg_usage AS ({STAGE_MODEL_USAGE_SQL}),
stg_pay AS ({STAGE_PAYMENT_DATA_SQL}),
stg_signup AS ({STAGE_SIGNED_UP_DATA_SQL})
"""

STAGING_TABLE_AUDIT_SQL = STAGED_CTES + """
SELECT * FROM (
  SELECT 'stage_event_data' AS table_name, 'activity_id' AS column_name, 'unique' AS rule,
         (SELECT count(*) FROM (SELECT activity_id FROM stg_event WHERE activity_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stage_event_data', 'activity_id', 'not_null', (SELECT count(*) FROM stg_event WHERE activity_id IS NULL)
  UNION ALL SELECT 'stage_event_data', 'ts', 'not_null', (SELECT count(*) FROM stg_event WHERE ts IS NULL)
  UNION ALL SELECT 'stage_model_usage', 'activity_id', 'unique',
         (SELECT count(*) FROM (SELECT activity_id FROM stg_usage WHERE activity_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stage_model_usage', 'activity_id', 'not_null', (SELECT count(*) FROM stg_usage WHERE activity_id IS NULL)
  UNION ALL SELECT 'stage_model_usage', 'ts', 'not_null', (SELECT count(*) FROM stg_usage WHERE ts IS NULL)
  UNION ALL SELECT 'stage_model_usage', 'customer', 'not_null', (SELECT count(*) FROM stg_usage WHERE customer IS NULL)
  UNION ALL SELECT 'stage_payment_data', 'activity_id', 'unique',
         (SELECT count(*) FROM (SELECT activity_id FROM stg_pay WHERE activity_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stage_payment_data', 'activity_id', 'not_null', (SELECT count(*) FROM stg_pay WHERE activity_id IS NULL)
  UNION ALL SELECT 'stage_payment_data', 'ts', 'not_null', (SELECT count(*) FROM stg_pay WHERE ts IS NULL)
  UNION ALL SELECT 'stage_payment_data', 'customer', 'not_null', (SELECT count(*) FROM stg_pay WHERE customer IS NULL)
  UNION ALL SELECT 'stage_signed_up_data', 'activity_id', 'unique',
         (SELECT count(*) FROM (SELECT activity_id FROM stg_signup WHERE activity_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stage_signed_up_data', 'activity_id', 'not_null', (SELECT count(*) FROM stg_signup WHERE activity_id IS NULL)
  UNION ALL SELECT 'stage_signed_up_data', 'ts', 'not_null', (SELECT count(*) FROM stg_signup WHERE ts IS NULL)
  UNION ALL SELECT 'stage_signed_up_data', 'customer', 'not_null', (SELECT count(*) FROM stg_signup WHERE customer IS NULL)
)
"""

UNION_STAGED_SOURCES_SQL = STAGED_CTES + """
SELECT 'stage_event_data' AS _source_relation, activity_id, customer, anonymous_customer_id, ts, activity,
       feature_path, feature_session_id, NULL::VARCHAR AS feature_source, NULL::VARCHAR AS feature_model,
       NULL::BIGINT AS feature_completion_tokens, NULL::BIGINT AS feature_prompt_tokens,
       NULL::VARCHAR AS feature_webhook_type, NULL::VARCHAR AS feature_payment_status,
       NULL::DECIMAL(18,2) AS feature_total_amount, NULL::VARCHAR AS feature_email
FROM stg_event
UNION ALL
SELECT 'stage_model_usage', activity_id, customer, anonymous_customer_id, ts, activity, NULL, NULL,
       feature_source, feature_model, feature_completion_tokens, feature_prompt_tokens, NULL, NULL, NULL, NULL
FROM stg_usage
UNION ALL
SELECT 'stage_payment_data', activity_id, customer, anonymous_customer_id, ts, activity, NULL, NULL,
       NULL, NULL, NULL, NULL, feature_webhook_type, feature_payment_status, feature_total_amount, feature_email
FROM stg_pay
UNION ALL
SELECT 'stage_signed_up_data', activity_id, customer, anonymous_customer_id, ts, activity, NULL, NULL,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, feature_email
FROM stg_signup
"""
