"""Conversion, attribution and retention questions as temporal joins.

The streams here are keyed by customer: sign-ups (``signed_up``), model calls
(``used_model``) and credit purchases (``purchased_credits``), each staged,
restricted to rows with a customer and a time, and numbered per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import calendar as cal
from cadence.operators.streams import build_stream
from cadence.operators.temporal import multi_temporal_analysis, temporal_join
from cadence.plans.staging import staged
from cadence.runtime import materialize


def _customer():
    return F.col("customer")


def customer_stream(spark: SparkSession, root: str, name: str, revenue: str | None = None) -> DataFrame:
    """A customer-keyed activity stream, persisted once so joins read a table."""
    s = staged(spark, root, name).where(F.col("customer").isNotNull())
    return materialize(build_stream(s, revenue=revenue, person=_customer()), name.replace("stage_", "stream_"))


def signups(spark, root):
    return customer_stream(spark, root, "stage_signed_up_data")


def model_calls(spark, root):
    return customer_stream(spark, root, "stage_model_usage")


def purchases(spark, root):
    return customer_stream(spark, root, "stage_payment_data", revenue="feature_total_amount")


def _tj(cohort, target, join_type, window=None, cohort_filter="all"):
    return temporal_join(cohort, target, join_type, window, cohort_filter, person=_customer())


def first_purchase_ever(spark: SparkSession, root: str) -> DataFrame:
    """For every sign-up, the customer's first credit purchase, whenever it happened."""
    return _tj(signups(spark, root), purchases(spark, root), "first_ever")


def last_model_use_ever(spark: SparkSession, root: str) -> DataFrame:
    """For every sign-up, the customer's latest model call."""
    return _tj(signups(spark, root), model_calls(spark, root), "last_ever")


def lifetime_revenue(spark: SparkSession, root: str) -> DataFrame:
    """For every sign-up, count, revenue, first and last of all the customer's purchases."""
    return _tj(signups(spark, root), purchases(spark, root), "aggregate_all_ever")


def first_use_before_purchase(spark: SparkSession, root: str) -> DataFrame:
    """For every purchase, the first-ever model call if it fell in the 7 days before."""
    return _tj(purchases(spark, root), model_calls(spark, root), "first_before", "7 days")


def last_use_before_purchase(spark: SparkSession, root: str) -> DataFrame:
    """For every purchase, the latest model call strictly before it."""
    return _tj(purchases(spark, root), model_calls(spark, root), "last_before")


def usage_before_purchase(spark: SparkSession, root: str) -> DataFrame:
    """For every purchase, the model calls of the 30 days before it."""
    return _tj(purchases(spark, root), model_calls(spark, root), "aggregate_before", "30 days")


def signup_to_first_model_use(spark: SparkSession, root: str) -> DataFrame:
    """Of first sign-ups, which made a model call within one day after, and when."""
    return _tj(signups(spark, root), model_calls(spark, root), "first_after", "1 day", "first")


def last_use_within_30_days_of_signup(spark: SparkSession, root: str) -> DataFrame:
    """For every sign-up, the latest model call within 30 days after it."""
    return _tj(signups(spark, root), model_calls(spark, root), "last_after", "30 days")


def purchases_after_signup(spark: SparkSession, root: str) -> DataFrame:
    """For each first sign-up, purchases and revenue in the following 30 days."""
    return _tj(signups(spark, root), purchases(spark, root), "aggregate_after", "30 days", "first")


def first_use_between_purchases(spark: SparkSession, root: str) -> DataFrame:
    """For every purchase, the first model call before the customer's next purchase."""
    return _tj(purchases(spark, root), model_calls(spark, root), "first_in_between")


def last_use_between_purchases(spark: SparkSession, root: str) -> DataFrame:
    """For every purchase, the last model call before the customer's next purchase."""
    return _tj(purchases(spark, root), model_calls(spark, root), "last_in_between")


def usage_between_purchases(spark: SparkSession, root: str) -> DataFrame:
    """For every purchase, the model calls made until the customer's next purchase."""
    return _tj(purchases(spark, root), model_calls(spark, root), "aggregate_in_between")


def signup_multi_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Per first sign-up: the first purchase after it and the model calls of its first week."""
    return multi_temporal_analysis(
        signups(spark, root),
        [{"name": "purchase", "target": purchases(spark, root), "join_type": "first_after"},
         {"name": "model_use", "target": model_calls(spark, root), "join_type": "aggregate_after",
          "window": "7 days"}],
        cohort_filter="first", person=_customer())


def nth_purchase_cohort(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Each customer's n-th purchase, with whether it is also their last."""
    from cadence.operators.streams import filter_cohort
    s = purchases(spark, root)
    return filter_cohort(s, "nth", n).select(
        "activity_id", "customer", "ts", "revenue_impact", "activity_occurrence", "activity_repeated_at",
        F.col("activity_repeated_at").isNull().alias("is_last"))


def weekly_signup_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Share of first sign-ups that bought credits within 7 days, per sign-up week."""
    j = _tj(signups(spark, root), purchases(spark, root), "aggregate_after", "7 days", "first")
    return (j.groupBy(cal.iso_week_start(F.to_date("ts")).alias("signup_week"))
            .agg(F.count(F.lit(1)).alias("signups"),
                 F.count_if(F.col("target_count") > 0).alias("converted"))
            .select("signup_week", "signups", "converted",
                    (F.col("converted") / F.col("signups")).alias("conversion_rate")))


RETENTION_WEEKS = 26


def weekly_retention(spark: SparkSession, root: str, weeks: int = RETENTION_WEEKS) -> DataFrame:
    """Model-usage retention of each sign-up week's customers, week by week.

    Each model call of a cohort customer falls into at most one week offset
    ``floor((t.ts - c.ts) / 7 days)``, so the activity table is a join on the
    customer (one first sign-up per customer) plus a group by - never a
    product of customers and weeks.  The (week, offset) grid expands each
    cohort week present into the fixed range of offsets.
    """
    first = signups(spark, root).where(F.col("activity_occurrence") == 1).select(
        "customer", F.col("ts").alias("c_ts"), cal.iso_week_start(F.to_date("ts")).alias("cohort_week"))
    calls = model_calls(spark, root).select("customer", F.col("ts").alias("t_ts"))
    week_us = 7 * 86_400_000_000
    active = (calls.join(first, "customer")
              .withColumn("week_offset", F.floor(F.timestamp_diff("MICROSECOND", "c_ts", "t_ts") / week_us).cast("int"))
              .where((F.col("t_ts") >= F.col("c_ts")) & (F.col("week_offset") < weeks))
              .groupBy("cohort_week", "week_offset").agg(F.count_distinct("customer").alias("active_customers")))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.withColumn("week_offset", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
    return (grid.join(active, ["cohort_week", "week_offset"], "left")
            .select("cohort_week", "week_offset", F.col("cohort_size").cast("bigint"),
                    F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
                    (F.coalesce("active_customers", F.lit(0)) / F.col("cohort_size")).alias("retention")))


def repeat_purchase_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's purchases with the previous purchase and the days and hours since it.

    The first purchase of a customer has no previous one.  Ordered per
    customer by (time, id) with the skew-safe sequence.
    """
    from cadence.functions.timestamps import hours_between
    from cadence.operators.sequence import ordered_sequence
    p = purchases(spark, root).select("activity_id", "customer", "ts", "revenue_impact", "activity_occurrence")
    seq = ordered_sequence(p, ["customer"], "ts", ["activity_id"],
                           previous={"previous_activity_id": "activity_id", "previous_ts": "ts"})
    return seq.select("activity_id", "customer", "ts", "revenue_impact", "activity_occurrence",
                      "previous_activity_id", "previous_ts",
                      F.datediff(F.col("ts"), F.col("previous_ts")).alias("days_since_previous"),
                      hours_between(F.col("previous_ts"), F.col("ts")).alias("hours_since_previous"))
