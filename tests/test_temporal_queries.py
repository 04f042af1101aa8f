"""Temporal-join questions against naive range-join SQL over the same tables."""

import os

import pytest

from cadence.plans import temporal, temporal_sql
from tests.support import assert_same, duck

CASES = {
    "first_purchase_ever": temporal_sql.FIRST_PURCHASE_EVER_SQL,
    "last_model_use_ever": temporal_sql.LAST_MODEL_USE_EVER_SQL,
    "lifetime_revenue": temporal_sql.LIFETIME_REVENUE_SQL,
    "first_use_before_purchase": temporal_sql.FIRST_USE_BEFORE_PURCHASE_SQL,
    "last_use_before_purchase": temporal_sql.LAST_USE_BEFORE_PURCHASE_SQL,
    "usage_before_purchase": temporal_sql.USAGE_BEFORE_PURCHASE_SQL,
    "signup_to_first_model_use": temporal_sql.SIGNUP_TO_FIRST_MODEL_USE_SQL,
    "last_use_within_30_days_of_signup": temporal_sql.LAST_USE_WITHIN_30_DAYS_OF_SIGNUP_SQL,
    "purchases_after_signup": temporal_sql.PURCHASES_AFTER_SIGNUP_SQL,
    "first_use_between_purchases": temporal_sql.FIRST_USE_BETWEEN_PURCHASES_SQL,
    "last_use_between_purchases": temporal_sql.LAST_USE_BETWEEN_PURCHASES_SQL,
    "usage_between_purchases": temporal_sql.USAGE_BETWEEN_PURCHASES_SQL,
    "signup_multi_analysis": temporal_sql.SIGNUP_MULTI_ANALYSIS_SQL,
    "nth_purchase_cohort": temporal_sql.NTH_PURCHASE_COHORT_SQL,
    "weekly_signup_conversion": temporal_sql.WEEKLY_SIGNUP_CONVERSION_SQL,
    "weekly_retention": temporal_sql.WEEKLY_RETENTION_SQL,
    "repeat_purchase_intervals": temporal_sql.REPEAT_PURCHASE_INTERVALS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    df = getattr(temporal, name)(spark, root)
    assert_same(df, duck(root), CASES[name])
