"""Reference SQL (DuckDB) for the product-event reports."""

from cadence.plans.staging_sql import STAGED_CTES

_EVENTS = "(SELECT DISTINCT * FROM event_data)"


def _num(key: str) -> str:
    path = f"'$.\"{key}\"'"
    return (f"CASE WHEN json_valid(properties) AND json_type(properties, {path}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(properties, {path}) AS DOUBLE) END")


def _text(key: str) -> str:
    path = f"'$.\"{key}\"'"
    return (f"CASE WHEN json_valid(properties) AND json_type(properties, {path}) = 'VARCHAR' "
            f"THEN json_extract_string(properties, {path}) END")


def _int(key: str) -> str:
    path = f"'$.\"{key}\"'"
    return (f"CASE WHEN json_valid(properties) AND json_type(properties, {path}) IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract(properties, {path}) AS INTEGER) END")


DEVICE_PAGE_OCCURRENCE_SQL = STAGED_CTES + """
SELECT activity_id, anonymous_customer_id, ts,
       row_number() OVER w AS page_view_occurrence, lead(ts) OVER w AS next_page_view_at
FROM stg_event WHERE activity = 'viewed_page' AND ts IS NOT NULL AND anonymous_customer_id IS NOT NULL
WINDOW w AS (PARTITION BY anonymous_customer_id ORDER BY ts, activity_id)
"""

SESSION_PAGE_SUMMARY_SQL = STAGED_CTES + """
, pv AS (
  SELECT *, row_number() OVER (PARTITION BY feature_session_id ORDER BY ts, activity_id) AS f,
         row_number() OVER (PARTITION BY feature_session_id ORDER BY ts DESC, activity_id DESC) AS l
  FROM stg_event WHERE activity = 'viewed_page' AND ts IS NOT NULL AND feature_session_id IS NOT NULL)
SELECT feature_session_id AS session_id,
       max(CASE WHEN f = 1 THEN anonymous_customer_id END) AS device,
       min(ts) AS started_at, max(ts) AS ended_at,
       max(CASE WHEN f = 1 THEN feature_path END) AS entry_path,
       max(CASE WHEN l = 1 THEN feature_path END) AS exit_path,
       count(*) AS page_views
FROM pv GROUP BY feature_session_id
"""

DEVICE_TRAVEL_DISTANCE_SQL = f"""
WITH geo AS (
  SELECT uuid, distinct_id, ts, {_num('$geoip_latitude')} AS lat, {_num('$geoip_longitude')} AS lon
  FROM {_EVENTS} WHERE ts IS NOT NULL AND distinct_id IS NOT NULL),
seq AS (
  SELECT *, lag(uuid) OVER w AS prev_uuid, lag(ts) OVER w AS prev_ts, lag(lat) OVER w AS plat,
         lag(lon) OVER w AS plon
  FROM geo WHERE lat IS NOT NULL AND lon IS NOT NULL
  WINDOW w AS (PARTITION BY distinct_id ORDER BY ts, uuid)),
d AS (
  SELECT *, 2 * 3961 * asin(sqrt(pow(sin(radians(lat - plat) / 2), 2)
           + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2))) AS miles
  FROM seq WHERE prev_uuid IS NOT NULL)
SELECT uuid, distinct_id, ts, prev_uuid, miles AS distance_miles, miles * 1.60934 AS distance_km,
       (epoch_us(ts) - epoch_us(prev_ts)) / 3600000000.0 AS hours_since_prev
FROM d
"""

EVENT_PROPERTIES_EXTRACT_SQL = f"""
SELECT uuid, {_text('$browser')} AS browser, {_text('$os')} AS os, {_int('$screen_width')} AS screen_width,
       {_num('$geoip_latitude')} AS geo_lat, {_num('$geoip_longitude')} AS geo_lon
FROM {_EVENTS}
"""

_REST = "regexp_replace(current_url, '^(http://|https://|android-app://)', '')"

TRAFFIC_BY_URL_SQL = f"""
SELECT url_host, url_path, utm_source, count(*) AS events, count(DISTINCT distinct_id) AS devices FROM (
  SELECT regexp_extract({_REST}, '^[^/?]*', 0) AS url_host,
         regexp_extract({_REST}, '^[^/?]*/([^?]*)', 1) AS url_path,
         nullif(regexp_extract(current_url, 'utm_source=([^&]*)', 1), '') AS utm_source, distinct_id
  FROM {_EVENTS})
GROUP BY 1, 2, 3
"""

URL_PATTERN_POSITION_SQL = f"""
SELECT uuid, CAST(CASE WHEN current_url IS NULL THEN NULL
                       WHEN regexp_matches(current_url, '/docs/api/[a-z]+')
                       THEN instr(current_url, regexp_extract(current_url, '/docs/api/[a-z]+', 0))
                       ELSE 0 END AS INTEGER) AS match_position
FROM {_EVENTS}
"""

PAGE_VIEW_SURROGATE_KEYS_SQL = f"""
SELECT uuid, distinct_id, ts,
       md5(coalesce(distinct_id, '') || '-' || coalesce(strftime(ts, '%Y-%m-%d %H:%M:%S.%f'), '')) AS surrogate_key
FROM {_EVENTS} WHERE event = '$pageview'
"""
