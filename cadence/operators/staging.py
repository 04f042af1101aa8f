"""Staging: rename raw source columns into the common activity vocabulary.

Every source becomes rows with ``activity_id``, ``customer``,
``anonymous_customer_id``, ``ts`` and ``activity`` plus flat ``feature_*``
columns.  Staging is 1:1 with its source apart from dropping exact repeated
deliveries (``dedupe``; streams de-duplicate by key with state instead); it
joins and aggregates nothing.  ``keep`` names extra raw columns to carry through,
such as arrival times for incremental loads.  Each preset also declares the
rules its output must satisfy (see ``STAGING_RULES``), which the fused audit
in ``cadence.operators.audit`` checks in one pass per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.timestamps import parse_iso_local, parse_utc_millis

# Activity names produced by staging.
VIEWED_PAGE = "viewed_page"
IDENTIFY = "identify"
USED_MODEL = "used_model"
PURCHASED_CREDITS = "purchased_credits"
SIGNED_UP = "signed_up"

# Raw event names mapped to activities, compared exactly (case and spaces count).
EVENT_ACTIVITY = {"$pageview": VIEWED_PAGE, "$identify": IDENTIFY}


# Raw event columns staging reads; the wide ones (URL, properties) are not needed.
EVENT_COLUMNS_STAGED = ("uuid", "hash_email", "distinct_id", "ts", "event", "path", "session_id")


def stage_event_data(raw: DataFrame, dedupe: bool = True, keep: tuple = ()) -> DataFrame:
    """Product analytics events; unmapped event names keep their row with NULL activity.

    Repeated deliveries are copies with the same ``uuid``, so de-duplicating
    the projected columns is the same as de-duplicating whole rows, and the
    scan never reads the wide URL and properties columns.
    """
    activity = F.lit(None).cast("string")
    for event, name in reversed(list(EVENT_ACTIVITY.items())):
        activity = F.when(F.col("event") == event, F.lit(name)).otherwise(activity)
    src = raw.select(*EVENT_COLUMNS_STAGED, *keep)
    return (src.distinct() if dedupe else src).select(
        F.col("uuid").alias("activity_id"),
        F.col("hash_email").alias("customer"),
        F.col("distinct_id").alias("anonymous_customer_id"),
        F.col("ts"),
        activity.alias("activity"),
        F.col("path").alias("feature_path"),
        F.col("session_id").alias("feature_session_id"),
        *[F.col(k) for k in keep],
    )


def stage_model_usage(raw: DataFrame, dedupe: bool = True, keep: tuple = ()) -> DataFrame:
    """Model calls as ``used_model``; source is 'API' only when the flag is true."""
    return (raw.distinct() if dedupe else raw).select(
        F.col("uuid").alias("activity_id"),
        F.col("email").alias("customer"),
        F.col("anonymous_customer_id"),
        F.col("ts"),
        F.lit(USED_MODEL).alias("activity"),
        F.when(F.col("apiinitiated"), F.lit("API")).otherwise(F.lit("UI")).alias("feature_source"),
        F.col("model").alias("feature_model"),
        F.col("completion_tokens").alias("feature_completion_tokens"),
        F.col("prompt_token").alias("feature_prompt_tokens"),
        *[F.col(k) for k in keep],
    )


def stage_payment_data(raw: DataFrame, dedupe: bool = True, keep: tuple = ()) -> DataFrame:
    """Payment webhooks as ``purchased_credits``; every status stays, refunds too."""
    return (raw.distinct() if dedupe else raw).select(
        F.col("unique_id").alias("activity_id"),
        F.col("email").alias("customer"),
        F.col("anonymous_customer_id"),
        F.lit(PURCHASED_CREDITS).alias("activity"),
        parse_utc_millis(F.col("created_at")).alias("ts"),
        F.col("webhook_type").alias("feature_webhook_type"),
        F.col("payment_status").alias("feature_payment_status"),
        F.col("total_amount").alias("feature_total_amount"),
        F.col("email").alias("feature_email"),
        *[F.col(k) for k in keep],
    )


def stage_signed_up_data(raw: DataFrame, dedupe: bool = True, keep: tuple = ()) -> DataFrame:
    """Sign-ups as ``signed_up``.  The device id is always NULL: sign-ups are
    not used as identity events, whatever the source column holds."""
    return raw.select(
        F.col("unique_id").alias("activity_id"),
        F.col("customer"),
        F.lit(None).cast("string").alias("anonymous_customer_id"),
        F.lit(SIGNED_UP).alias("activity"),
        parse_iso_local(F.col("signedup_at")).alias("ts"),
        F.col("hash_email").alias("feature_email"),
        *[F.col(k) for k in keep],
    )


STAGERS = {
    "stage_event_data": ("event_data", stage_event_data),
    "stage_model_usage": ("model_usage", stage_model_usage),
    "stage_payment_data": ("payment_data", stage_payment_data),
    "stage_signed_up_data": ("signed_up_data", stage_signed_up_data),
}

_COMMON_RULES = [("activity_id", "unique"), ("activity_id", "not_null"), ("ts", "not_null")]
STAGING_RULES = {
    "stage_event_data": list(_COMMON_RULES),
    "stage_model_usage": _COMMON_RULES + [("customer", "not_null")],
    "stage_payment_data": _COMMON_RULES + [("customer", "not_null")],
    "stage_signed_up_data": _COMMON_RULES + [("customer", "not_null")],
}
