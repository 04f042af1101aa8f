"""Reference SQL (DuckDB) for the model-usage and calendar reports."""

from cadence.plans.staging_sql import STAGED_CTES

_CALLS = "(SELECT DISTINCT * FROM model_usage WHERE ts IS NOT NULL)"

TOKEN_TOTALS_BY_MODEL_SQL = """
SELECT model, CAST(total AS BIGINT) AS total_tokens, CAST(net AS BIGINT) AS net_tokens,
       CASE WHEN p = 0 THEN NULL ELSE c / p END AS completion_ratio,
       CASE WHEN total > 0 THEN ln(total) END AS ln_total_tokens
FROM (
  SELECT model, sum(coalesce(prompt_token, 0) + coalesce(completion_tokens, 0)) AS total,
         sum(coalesce(prompt_token, 0) - coalesce(completion_tokens, 0)) AS net,
         sum(coalesce(completion_tokens, 0)) AS c, sum(coalesce(prompt_token, 0)) AS p
  FROM (SELECT DISTINCT * FROM model_usage) GROUP BY model)
"""

MODEL_FREQUENCIES_SQL = """
SELECT model, count(*) AS n_rows, CAST(row_number() OVER (ORDER BY count(*) DESC, model) AS INTEGER) AS rank
FROM model_usage WHERE model IS NOT NULL GROUP BY model
"""

MODEL_USAGE_PIVOT_SQL = """
SELECT email,
       sum(CASE WHEN model = 'quill-lite' THEN 1 ELSE 0 END) AS quill_lite,
       sum(CASE WHEN model = 'quill-standard' THEN 1 ELSE 0 END) AS quill_standard,
       sum(CASE WHEN model = 'quill-pro' THEN 1 ELSE 0 END) AS quill_pro,
       sum(CASE WHEN model = 'quill-vision' THEN 1 ELSE 0 END) AS quill_vision,
       sum(CASE WHEN model = 'quill-embed-v2' THEN 1 ELSE 0 END) AS quill_embed_v2
FROM (SELECT DISTINCT * FROM model_usage) WHERE email IS NOT NULL GROUP BY email
"""

TOKEN_UNPIVOT_SQL = """
SELECT uuid, email, 'completion_tokens' AS field_name, CAST(completion_tokens AS VARCHAR) AS value
FROM (SELECT DISTINCT * FROM model_usage)
UNION ALL
SELECT uuid, email, 'prompt_token', CAST(prompt_token AS VARCHAR) FROM (SELECT DISTINCT * FROM model_usage)
"""

TOKEN_PERCENTILES_SQL = """
SELECT model, count(*) AS n, quantile_cont(prompt_token, 0.5) AS median_prompt_tokens,
       quantile_cont(prompt_token, 0.9) AS p90_prompt_tokens
FROM (SELECT DISTINCT * FROM model_usage) WHERE prompt_token IS NOT NULL GROUP BY model
"""

PROMPT_TOKEN_HISTOGRAM_SQL = """
SELECT CAST(CASE WHEN prompt_token < 0 THEN 0 WHEN prompt_token >= 10000 THEN 11
                 ELSE floor(prompt_token / 1000) + 1 END AS INTEGER) AS bucket,
       count(*) AS n_calls
FROM (SELECT DISTINCT * FROM model_usage) WHERE prompt_token IS NOT NULL GROUP BY 1
"""

USAGE_WITHOUT_CONTACT_COLUMNS_SQL = """
SELECT uuid AS mu_uuid, ts AS mu_ts, apiinitiated AS mu_apiinitiated, model AS mu_model,
       completion_tokens AS mu_completion_tokens, prompt_token AS mu_prompt_token
FROM model_usage
"""

CUSTOMER_RECENCY_SQL = f"""
SELECT email, last_call_ts,
       CAST(DATE '2025-07-01' - CAST(last_call_ts AS DATE) AS INTEGER) AS days_since_last_call,
       CAST((2025 * 12 + 7) - (year(last_call_ts) * 12 + month(last_call_ts)) AS INTEGER) AS months_since_last_call,
       CAST(CAST(last_call_ts + INTERVAL 12 HOUR AS DATE) AS TIMESTAMP) AS last_call_rounded
FROM (SELECT email, max(ts) AS last_call_ts FROM {_CALLS} WHERE email IS NOT NULL GROUP BY email)
"""

DAILY_ACTIVE_CUSTOMERS_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS date_day
              FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2025-07-01', INTERVAL 1 DAY) t(d)),
daily AS (SELECT CAST(ts AS DATE) AS date_day, count(DISTINCT email) AS a, count(*) AS c FROM {_CALLS} GROUP BY 1)
SELECT days.date_day, coalesce(daily.a, 0) AS active_customers, coalesce(daily.c, 0) AS calls
FROM days LEFT JOIN daily ON days.date_day = daily.date_day
"""

DAILY_USAGE_WEEK_FIELDS_SQL = f"""
SELECT date_day, date_day - CAST(dayofweek(date_day) AS INTEGER) AS week_start,
       date_day - CAST(dayofweek(date_day) AS INTEGER) + 6 AS week_end,
       CAST(weekofyear(date_day) AS INTEGER) AS week_of_year, calls
FROM (SELECT CAST(ts AS DATE) AS date_day, count(*) AS calls FROM {_CALLS} GROUP BY 1)
"""

USAGE_CALENDAR_FIELDS_SQL = f"""
SELECT date_day, CAST(year(date_day) AS INTEGER) AS year, CAST(quarter(date_day) AS INTEGER) AS quarter,
       CAST(month(date_day) AS INTEGER) AS month, CAST(day(date_day) AS INTEGER) AS day_of_month,
       CAST(dayofyear(date_day) AS INTEGER) AS day_of_year, CAST(isodow(date_day) AS INTEGER) AS iso_day_of_week,
       CAST(dayofweek(date_day) + 1 AS INTEGER) AS day_of_week, calls
FROM (SELECT CAST(ts AS DATE) AS date_day, count(*) AS calls FROM {_CALLS} GROUP BY 1)
"""

LOCALIZED_DAY_MONTH_NAMES_SQL = f"""
SELECT date_day, strftime(date_day, '%a') AS day_name_short, strftime(date_day, '%B') AS month_name_long,
       ['Montag', 'Dienstag', 'Mittwoch', 'Donnerstag', 'Freitag', 'Samstag', 'Sonntag'][isodow(date_day)]
         AS day_name_de,
       ['Januar', 'Februar', 'März', 'April', 'Mai', 'Juni', 'Juli', 'August', 'September', 'Oktober',
        'November', 'Dezember'][month(date_day)] AS month_name_de
FROM (SELECT DISTINCT CAST(ts AS DATE) AS date_day FROM {_CALLS})
"""

ISO_WEEKLY_USAGE_SQL = f"""
SELECT strftime(w, '%G-W%V') AS iso_year_week, w AS iso_week_start, w + 6 AS iso_week_end,
       count(*) AS calls, count(DISTINCT email) AS active_customers
FROM (SELECT CAST(date_trunc('week', ts) AS DATE) AS w, email FROM {_CALLS}) GROUP BY w
"""

LOCAL_HOUR_USAGE_SQL = f"""
SELECT CAST(lt AS DATE) AS local_date, CAST(hour(lt) AS INTEGER) AS local_hour, count(*) AS calls,
       avg(CASE WHEN apiinitiated THEN 1.0 ELSE 0.0 END) AS api_share
FROM (SELECT timezone('America/Los_Angeles', timezone('UTC', ts)) AS lt, apiinitiated FROM {_CALLS})
GROUP BY 1, 2
"""

RELATIVE_PERIOD_USAGE_SQL = f"""
WITH periods(period, period_start, period_end) AS (VALUES
  ('yesterday', DATE '2025-06-30', DATE '2025-07-01'),
  ('last_7_days', DATE '2025-06-24', DATE '2025-07-01'),
  ('last_week', DATE '2025-06-23', DATE '2025-06-30'),
  ('last_month', DATE '2025-06-01', DATE '2025-07-01'),
  ('last_3_months', DATE '2025-04-01', DATE '2025-07-01'))
SELECT p.period, p.period_start, p.period_end, count(c.ts) AS calls, count(DISTINCT c.email) AS active_customers
FROM periods p LEFT JOIN {_CALLS} c ON CAST(c.ts AS DATE) >= p.period_start AND CAST(c.ts AS DATE) < p.period_end
GROUP BY 1, 2, 3
"""

RECENT_DAILY_PAYMENTS_SQL = STAGED_CTES + """
, days AS (SELECT d AS date_day FROM range(TIMESTAMP '2025-06-17', TIMESTAMP '2025-07-02', INTERVAL 1 DAY) t(d)),
daily AS (SELECT CAST(CAST(ts AS DATE) AS TIMESTAMP) AS date_day, count(*) AS n,
                 sum(coalesce(feature_total_amount, 0)) AS r
          FROM stg_pay WHERE ts IS NOT NULL GROUP BY 1)
SELECT days.date_day, coalesce(daily.n, 0) AS payments, CAST(coalesce(daily.r, 0) AS DECIMAL(28,2)) AS revenue
FROM days LEFT JOIN daily ON days.date_day = daily.date_day
"""

PROMPT_TOKEN_OUTLIERS_SQL = STAGED_CTES + """
SELECT activity_id, feature_model, feature_prompt_tokens, model_p99, model_median
FROM (SELECT activity_id, feature_model, feature_prompt_tokens,
             quantile_cont(CAST(feature_prompt_tokens AS DOUBLE), 0.99) OVER w AS model_p99,
             quantile_cont(CAST(feature_prompt_tokens AS DOUBLE), 0.5) OVER w AS model_median
      FROM stg_usage WHERE feature_prompt_tokens IS NOT NULL WINDOW w AS (PARTITION BY feature_model))
WHERE feature_prompt_tokens > model_p99
"""
