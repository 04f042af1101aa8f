"""How the customer base grows: funnel, churn, lifetime value, quarters, and ways through the site.

Every report first reduces each customer or session to a few rows, by aggregates
that combine before the shuffle.  Only those small tables are then joined to the
full range of weeks or months, so that periods without data appear as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions import calendar as cal
from cadence.operators.sequence import ordered_sequence
from cadence.operators.staging import PURCHASED_CREDITS, SIGNED_UP, USED_MODEL
from cadence.plans.staging import staged

TODAY = "2025-07-01"
REVENUE = "decimal(28,2)"


def _known(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Staged rows with a customer and a time."""
    return staged(spark, root, name).where("customer IS NOT NULL AND ts IS NOT NULL")


def _midnight(day: str) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def _month(when: str) -> Column:
    return F.trunc(F.to_date(when), "month")


def _months_between(first: str, last: str) -> Column:
    """Whole calendar months from one date's month to another's."""
    return (12 * (F.year(last) - F.year(first)) + F.month(last) - F.month(first)).cast("int")


def _or_zero(column: str, kind: str = "bigint") -> Column:
    return F.coalesce(F.col(column), F.lit(0)).cast(kind).alias(column)


def _ratio(part: str, whole: str) -> Column:
    """A share as a double; NULL where there is no whole."""
    return F.col(part).cast("double") / F.nullif(F.col(whole), F.lit(0))


def funnel_steps(spark: SparkSession, root: str) -> DataFrame:
    """Customers who signed up, then called a model, then bought credits, for each sign-up week.

    A step counts only after the one before it, so a purchase before the first
    model call is none.  Each step is the earliest row after the last step's time.
    """
    signed = _known(spark, root, "stage_signed_up_data").groupBy("customer").agg(F.min("ts").alias("signed_at"))

    def following(reached: DataFrame, after: str, name: str, out: str) -> DataFrame:
        rows = _known(spark, root, name).select("customer", "ts")
        return (rows.join(reached, "customer").where(F.col("ts") > F.col(after))
                .groupBy("customer", "signed_at").agg(F.min("ts").alias(out)))

    used = following(signed, "signed_at", "stage_model_usage", "used_at")
    bought = following(used, "used_at", "stage_payment_data", "bought_at")

    def weekly(reached: DataFrame, out: str) -> DataFrame:
        return reached.groupBy(cal.iso_week_start(F.to_date("signed_at")).alias("signup_week")).agg(F.count("*").alias(out))

    weeks = (weekly(signed, "signed").join(weekly(used, "used"), "signup_week", "left")
             .join(weekly(bought, "bought"), "signup_week", "left")
             .select("signup_week", "signed", _or_zero("used"), _or_zero("bought")))
    steps = [(1, SIGNED_UP, "signed", "signed"), (2, USED_MODEL, "used", "signed"), (3, PURCHASED_CREDITS, "bought", "used")]
    return weeks.select("signup_week", F.inline(F.array(*(
        F.struct(F.lit(step).alias("step"), F.lit(activity).alias("activity"), F.col(own).alias("customers"),
                 _ratio(own, before).alias("step_rate"), _ratio(own, "signed").alias("overall_rate"))
        for step, activity, own, before in steps))))


def monthly_customer_churn(spark: SparkSession, root: str) -> DataFrame:
    """Customers gained, kept, won back and lost in each month, judged by their model calls."""
    active = _known(spark, root, "stage_model_usage").select("customer", _month("ts").alias("month_start")).distinct()
    mine = Window.partitionBy("customer").orderBy("month_start")  # a customer has one row a month
    last, following = F.lag("month_start").over(mine), F.lead("month_start").over(mine)
    counts = (active.withColumn("last", last).withColumn("stays", F.coalesce(following == F.add_months("month_start", 1), F.lit(False)))
              .groupBy("month_start").agg(
                  F.count("*").alias("active_customers"),
                  F.count_if(F.isnull("last")).alias("new_customers"),
                  F.count_if(F.col("last") == F.add_months("month_start", -1)).alias("retained_customers"),
                  F.count_if(F.col("last") < F.add_months("month_start", -1)).alias("returned_customers"),
                  F.count_if(~F.col("stays")).alias("churned_customers")))
    months = counts.agg(F.min("month_start").alias("a"), F.max("month_start").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.expr("sequence(a, b, INTERVAL 1 MONTH)")).alias("month_start"))
    before = counts.select(F.add_months("month_start", 1).alias("month_start"), F.col("active_customers").alias("before"), "churned_customers")
    return months.join(counts.drop("churned_customers"), "month_start", "left").join(before, "month_start", "left").select(
        "month_start", *(_or_zero(c) for c in ("active_customers", "new_customers", "retained_customers", "returned_customers", "churned_customers")),
        _ratio("churned_customers", "before").alias("churn_rate"))


def cohort_lifetime_value(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    """Revenue of each sign-up month's customers, month by month up to the last full month before ``today``.

    Purchases count from the sign-up on, whatever their status, and refunds lower the revenue.
    """
    signed = (_known(spark, root, "stage_signed_up_data").where(F.col("ts") < _midnight(today))
              .groupBy("customer").agg(F.min("ts").alias("signed_at")).withColumn("cohort_month", _month("signed_at")))
    spent = (_known(spark, root, "stage_payment_data").where(F.col("ts") < _midnight(today))
             .select("customer", "ts", "feature_total_amount").join(signed, "customer").where("ts > signed_at")
             .groupBy("customer", "cohort_month", _months_between("cohort_month", "ts").alias("month_offset"))
             .agg(F.sum("feature_total_amount").alias("revenue")))
    revenue = spent.groupBy("cohort_month", "month_offset").agg(F.sum("revenue").alias("revenue"))
    payers = (spent.groupBy("customer", "cohort_month").agg(F.min("month_offset").alias("month_offset"))
              .groupBy("cohort_month", "month_offset").agg(F.count("*").alias("first_payers")))
    last = F.date_sub(F.lit(today).cast("date"), 1)
    grid = signed.groupBy("cohort_month").agg(F.count("*").alias("cohort_size")).withColumn("last", last).select(
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), _months_between("cohort_month", "last"))).alias("month_offset"))
    so_far = Window.partitionBy("cohort_month").orderBy("month_offset")  # a cohort has one row a month
    return (grid.join(revenue, ["cohort_month", "month_offset"], "left").join(payers, ["cohort_month", "month_offset"], "left")
            .select("cohort_month", "month_offset", "cohort_size",
                    F.sum(_or_zero("first_payers")).over(so_far).alias("paying_customers"), _or_zero("revenue", REVENUE))
            .withColumn("cumulative_revenue", F.sum("revenue").over(so_far).cast(REVENUE))
            .withColumn("value_per_customer", _ratio("cumulative_revenue", "cohort_size")))


def quarterly_business_summary(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    """Sign-ups, active customers, purchases and revenue of the four quarters before ``today``, a quarter's first day."""
    end = F.lit(today).cast("date")

    def quarterly(name: str, *totals: Column) -> DataFrame:
        rows = staged(spark, root, name).where((F.col("ts") >= F.add_months(end, -12).cast("timestamp_ntz")) & (F.col("ts") < _midnight(today)))
        return rows.groupBy(F.trunc(F.to_date("ts"), "quarter").alias("quarter_start")).agg(*totals)

    quarters = spark.range(4).select(F.add_months(end, (3 * F.col("id") - 12).cast("int")).alias("quarter_start"))
    paid = quarterly("stage_payment_data", F.count("*").alias("purchases"), F.sum("feature_total_amount").alias("revenue"))
    table = (quarters.join(quarterly("stage_signed_up_data", F.count("*").alias("signups")), "quarter_start", "left")
             .join(quarterly("stage_model_usage", F.count_distinct("customer").alias("active_customers")), "quarter_start", "left")
             .join(paid, "quarter_start", "left")
             .select("quarter_start", _or_zero("signups"), _or_zero("active_customers"), _or_zero("purchases"), _or_zero("revenue", REVENUE)))
    before = F.lag("revenue").over(Window.partitionBy(F.lit(1)).orderBy("quarter_start"))  # four rows
    return table.withColumn("revenue_change", (F.col("revenue") - before).cast(REVENUE))


def page_flow(spark: SparkSession, root: str) -> DataFrame:
    """Which page follows which within a session; entries come from NULL and exits go to NULL.

    Pages of a session are ordered by time and event id.  A very long session is
    split for that, and moves are counted by session before they are by pages.
    """
    views = staged(spark, root, "stage_event_data").where(
        "activity = 'viewed_page' AND ts IS NOT NULL AND feature_session_id IS NOT NULL AND feature_path IS NOT NULL").select(
        "activity_id", "ts", F.col("feature_session_id").alias("session"), F.col("feature_path").alias("path"))
    seen = ordered_sequence(views, ["session"], "ts", ["activity_id"], previous={"before": "path"}, following={"after": "path"})
    move = lambda a, b: F.struct(a.alias("from_path"), b.alias("to_path"))
    nowhere = F.lit(None).cast("string")
    arrived, left = move(F.col("before"), F.col("path")), move(F.col("path"), nowhere)
    moves = seen.select("session", F.inline(F.when(F.isnull("after"), F.array(arrived, left)).otherwise(F.array(arrived))))
    pairs = (moves.groupBy("session", "from_path", "to_path").agg(F.count("*").alias("n"))
             .groupBy("from_path", "to_path").agg(F.sum("n").alias("moves"), F.count("*").alias("sessions")))
    totals = moves.groupBy(F.col("from_path").alias("page")).agg(F.count("*").alias("total"))
    return pairs.join(totals, F.col("from_path").eqNullSafe(F.col("page"))).select(
        "from_path", "to_path", "moves", "sessions", _ratio("moves", "total").alias("share"))
