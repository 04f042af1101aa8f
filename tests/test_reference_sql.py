"""Every query with a reference statement matches it, row for row, as a multiset."""

import os

import pytest

from cadence.plans import (checks, checks_sql, events, events_sql, identity, identity_sql, incremental, loads,
                           loads_sql, staging, staging_sql, usage, usage_sql)
from tests.support import assert_same, duck

CASES = {
    "stage_event_data": (staging.stage_event_data, staging_sql.STAGE_EVENT_DATA_SQL),
    "stage_model_usage": (staging.stage_model_usage, staging_sql.STAGE_MODEL_USAGE_SQL),
    "stage_payment_data": (staging.stage_payment_data, staging_sql.STAGE_PAYMENT_DATA_SQL),
    "stage_signed_up_data": (staging.stage_signed_up_data, staging_sql.STAGE_SIGNED_UP_DATA_SQL),
    "staging_table_audit": (checks.staging_table_audit, staging_sql.STAGING_TABLE_AUDIT_SQL),
    "union_staged_sources": (loads.union_staged_sources, staging_sql.UNION_STAGED_SOURCES_SQL),
    "identity_person_stream": (identity.identity_person_stream, identity_sql.IDENTITY_PERSON_STREAM_SQL),
    "identity_change_detector": (identity.identity_change_detector, identity_sql.IDENTITY_CHANGE_DETECTOR_SQL),
    "identity_time_windows": (identity.identity_time_windows, identity_sql.IDENTITY_TIME_WINDOWS_SQL),
    "identity_change_detector_incremental": (incremental.identity_change_detector_incremental,
                                             identity_sql.IDENTITY_CHANGE_DETECTOR_SQL),
    "identity_time_windows_incremental": (incremental.identity_time_windows_incremental,
                                          identity_sql.IDENTITY_TIME_WINDOWS_SQL),
    "check_identity_windows_exclusive": (checks.check_identity_windows_exclusive,
                                         identity_sql.CHECK_IDENTITY_WINDOWS_EXCLUSIVE_SQL),
    "resolve_identity": (identity.resolve_identity, identity_sql.RESOLVE_IDENTITY_SQL),
    "customer_dimension": (identity.customer_dimension, identity_sql.CUSTOMER_DIMENSION_SQL),
    "first_touch_attribution": (identity.first_touch_attribution, identity_sql.FIRST_TOUCH_ATTRIBUTION_SQL),
    "last_touch_revenue_by_source": (identity.last_touch_revenue_by_source,
                                     identity_sql.LAST_TOUCH_REVENUE_BY_SOURCE_SQL),
    "stage_external_app_events": (loads.stage_external_app_events, loads_sql.STAGE_EXTERNAL_APP_EVENTS_SQL),
    "device_clock_skew": (loads.device_clock_skew, loads_sql.DEVICE_CLOCK_SKEW_SQL),
    "check_recent_data_per_app": (checks.check_recent_data_per_app, loads_sql.CHECK_RECENT_DATA_PER_APP_SQL),
    "check_line_numbers_sequential": (checks.check_line_numbers_sequential,
                                      loads_sql.CHECK_LINE_NUMBERS_SEQUENTIAL_SQL),
    "check_lines_per_file": (checks.check_lines_per_file, loads_sql.CHECK_LINES_PER_FILE_SQL),
    "number_series": (usage.number_series, loads_sql.NUMBER_SERIES_SQL),
    "load_payment_webhooks": (loads.load_payment_webhooks, loads_sql.LOAD_PAYMENT_WEBHOOKS_SQL),
    "load_signups": (loads.load_signups, loads_sql.LOAD_SIGNUPS_SQL),
    "payments_empty_to_null": (loads.payments_empty_to_null, loads_sql.PAYMENTS_EMPTY_TO_NULL_SQL),
    "first_signup_per_customer": (loads.first_signup_per_customer, loads_sql.FIRST_SIGNUP_PER_CUSTOMER_SQL),
    "token_totals_by_model": (usage.token_totals_by_model, usage_sql.TOKEN_TOTALS_BY_MODEL_SQL),
    "model_frequencies": (usage.model_frequencies, usage_sql.MODEL_FREQUENCIES_SQL),
    "model_usage_pivot": (usage.model_usage_pivot, usage_sql.MODEL_USAGE_PIVOT_SQL),
    "token_unpivot": (usage.token_unpivot, usage_sql.TOKEN_UNPIVOT_SQL),
    "token_percentiles": (usage.token_percentiles, usage_sql.TOKEN_PERCENTILES_SQL),
    "prompt_token_histogram": (usage.prompt_token_histogram, usage_sql.PROMPT_TOKEN_HISTOGRAM_SQL),
    "usage_without_contact_columns": (usage.usage_without_contact_columns,
                                      usage_sql.USAGE_WITHOUT_CONTACT_COLUMNS_SQL),
    "customer_recency": (usage.customer_recency, usage_sql.CUSTOMER_RECENCY_SQL),
    "daily_active_customers": (usage.daily_active_customers, usage_sql.DAILY_ACTIVE_CUSTOMERS_SQL),
    "daily_usage_week_fields": (usage.daily_usage_week_fields, usage_sql.DAILY_USAGE_WEEK_FIELDS_SQL),
    "usage_calendar_fields": (usage.usage_calendar_fields, usage_sql.USAGE_CALENDAR_FIELDS_SQL),
    "localized_day_month_names": (usage.localized_day_month_names, usage_sql.LOCALIZED_DAY_MONTH_NAMES_SQL),
    "iso_weekly_usage": (usage.iso_weekly_usage, usage_sql.ISO_WEEKLY_USAGE_SQL),
    "local_hour_usage": (usage.local_hour_usage, usage_sql.LOCAL_HOUR_USAGE_SQL),
    "relative_period_usage": (usage.relative_period_usage, usage_sql.RELATIVE_PERIOD_USAGE_SQL),
    "recent_daily_payments": (usage.recent_daily_payments, usage_sql.RECENT_DAILY_PAYMENTS_SQL),
    "prompt_token_outliers": (usage.prompt_token_outliers, usage_sql.PROMPT_TOKEN_OUTLIERS_SQL),
    "refresh_external_events": (loads.refresh_external_events, loads_sql.REFRESH_EXTERNAL_EVENTS_SQL),
    "identity_stitching_audit": (incremental.identity_stitching_audit, identity_sql.IDENTITY_STITCHING_AUDIT_SQL),
    "device_page_occurrence": (events.device_page_occurrence, events_sql.DEVICE_PAGE_OCCURRENCE_SQL),
    "session_page_summary": (events.session_page_summary, events_sql.SESSION_PAGE_SUMMARY_SQL),
    "device_travel_distance": (events.device_travel_distance, events_sql.DEVICE_TRAVEL_DISTANCE_SQL),
    "event_properties_extract": (events.event_properties_extract, events_sql.EVENT_PROPERTIES_EXTRACT_SQL),
    "traffic_by_url": (events.traffic_by_url, events_sql.TRAFFIC_BY_URL_SQL),
    "url_pattern_position": (events.url_pattern_position, events_sql.URL_PATTERN_POSITION_SQL),
    "page_view_surrogate_keys": (events.page_view_surrogate_keys, events_sql.PAGE_VIEW_SURROGATE_KEYS_SQL),
    "daily_activity_counts": (identity.daily_activity_counts, identity_sql.DAILY_ACTIVITY_COUNTS_SQL),
}
for _name in dir(checks_sql):
    if _name.endswith("_SQL"):
        _query = _name[: -len("_SQL")].lower()
        _fn = getattr(checks, _query, None)
        if _fn is not None:
            CASES[_query] = (_fn, getattr(checks_sql, _name))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    fn, sql = CASES[name]
    assert_same(fn(spark, root), duck(root), sql)
