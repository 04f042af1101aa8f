"""Model-usage reports: totals, frequencies, pivots, quantiles, calendar breakdowns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import calendar as cal
from cadence.functions.numeric import log_natural, safe_add, safe_divide, safe_subtract
from cadence.operators import reshape, series
from cadence.operators.quantiles import with_quantiles
from cadence.plans.staging import staged
from cadence.runtime import materialize
from cadence.sources.raw import read_raw

# Model names the product sells, exactly as they should be written.
KNOWN_MODELS = ("quill-lite", "quill-standard", "quill-pro", "quill-vision", "quill-embed-v2")
AS_OF = dt.date(2025, 7, 1)
PERIOD_START = dt.date(2025, 1, 1)
LOCAL_TZ = "America/Los_Angeles"


def calls(spark: SparkSession, root: str) -> DataFrame:
    """Distinct model calls with a time."""
    return read_raw(spark, root, "model_usage").distinct().where(F.col("ts").isNotNull())


def token_totals_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Null-safe token totals, net tokens, completion ratio and log of totals per model."""
    mu = read_raw(spark, root, "model_usage").distinct()
    p, c = F.col("prompt_token"), F.col("completion_tokens")
    g = mu.groupBy("model").agg(
        F.sum(safe_add(p, c)).alias("total_tokens"),
        F.sum(safe_subtract(p, c)).alias("net_tokens"),
        F.sum(F.coalesce(c, F.lit(0))).alias("_c"), F.sum(F.coalesce(p, F.lit(0))).alias("_p"))
    return g.select("model", F.col("total_tokens").cast("bigint"), F.col("net_tokens").cast("bigint"),
                    safe_divide(F.col("_c").cast("double"), F.col("_p")).alias("completion_ratio"),
                    log_natural(F.col("total_tokens")).alias("ln_total_tokens"))


def model_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Distinct model names by how often they occur, most frequent first."""
    r = reshape.column_values(read_raw(spark, root, "model_usage"), "model")
    return r.select("model", F.col("n_rows").cast("bigint"), F.col("rank").cast("int"))


def model_usage_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, calls of each known model, one column per model (0 when none)."""
    mu = read_raw(spark, root, "model_usage").distinct().where(F.col("email").isNotNull())
    out = reshape.pivot(mu, ["email"], "model", KNOWN_MODELS, agg="sum")
    return out.select("email", *[F.col(reshape.slugify(m)).cast("bigint") for m in KNOWN_MODELS])


def token_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """The two token columns of each call as (field_name, value) rows."""
    mu = read_raw(spark, root, "model_usage").distinct()
    return reshape.unpivot(mu, exclude=["uuid", "email"],
                           remove=["anonymous_customer_id", "ts", "apiinitiated", "model"])


def token_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90th percentile of prompt tokens per model."""
    mu = read_raw(spark, root, "model_usage").distinct().where(F.col("prompt_token").isNotNull())
    return reshape.percentiles(mu, ["model"], "prompt_token",
                               {"median_prompt_tokens": 0.5, "p90_prompt_tokens": 0.9}) \
        .select("model", F.col("n").cast("bigint"), "median_prompt_tokens", "p90_prompt_tokens")


def prompt_token_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Model calls whose prompts are longer than the 99th percentile of their own model."""
    calls = materialize(staged(spark, root, "stage_model_usage").where("feature_prompt_tokens IS NOT NULL").select(
        "activity_id", "feature_model", "feature_prompt_tokens"), "prompts")
    marked = with_quantiles(calls, ["feature_model"], "feature_prompt_tokens", {"model_p99": 0.99, "model_median": 0.5})
    return marked.where(F.col("feature_prompt_tokens") > F.col("model_p99"))


def prompt_token_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width prompt-token buckets over 0..10,000 plus underflow and overflow."""
    mu = read_raw(spark, root, "model_usage").distinct()
    return reshape.histogram(mu, "prompt_token", 0, 10_000, 10, "n_calls") \
        .select("bucket", F.col("n_calls").cast("bigint"))


def usage_without_contact_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every call, all columns except contact ones, prefixed ``mu_``."""
    mu = read_raw(spark, root, "model_usage")
    return mu.select(*reshape.star(mu, except_=["EMAIL", "Anonymous_Customer_Id"], prefix="mu_"))


def customer_recency(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Days and months since each customer's last call, and that call rounded to a day."""
    last = calls(spark, root).where(F.col("email").isNotNull()).groupBy("email").agg(
        F.max("ts").alias("last_call_ts"))
    return last.select(
        "email", "last_call_ts",
        cal.periods_since(F.col("last_call_ts"), "day", as_of).cast("int").alias("days_since_last_call"),
        cal.periods_since(F.col("last_call_ts"), "month", as_of).cast("int").alias("months_since_last_call"),
        cal.round_timestamp(F.col("last_call_ts")).alias("last_call_rounded"))


def _daily(spark, root):
    return calls(spark, root).groupBy(F.to_date("ts").alias("date_day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("email").alias("active_customers"))


def daily_active_customers(spark: SparkSession, root: str, start=PERIOD_START, end=AS_OF) -> DataFrame:
    """Customers and calls per day over a gap-free day spine; empty days are 0."""
    spine = series.date_spine(spark, "day", start, end)
    return (spine.join(_daily(spark, root), "date_day", "left")
            .select("date_day", F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
                    F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls")))


def _calls_per_day(spark, root):
    return calls(spark, root).groupBy(F.to_date("ts").alias("date_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"))


def daily_usage_week_fields(spark: SparkSession, root: str) -> DataFrame:
    """Sunday-to-Saturday week bounds and ISO week number per day with calls."""
    d = F.col("date_day")
    return _calls_per_day(spark, root).select(
        "date_day", cal.week_start(d).alias("week_start"), cal.week_end(d).alias("week_end"),
        cal.week_of_year(d).cast("int").alias("week_of_year"), "calls")


def usage_calendar_fields(spark: SparkSession, root: str) -> DataFrame:
    """Calendar fields of each day with calls."""
    d = F.col("date_day")
    return _calls_per_day(spark, root).select(
        "date_day", F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        cal.day_of_month(d).alias("day_of_month"), cal.day_of_year(d).alias("day_of_year"),
        cal.day_of_week(d, isoweek=True).cast("int").alias("iso_day_of_week"),
        cal.day_of_week(d, isoweek=False).cast("int").alias("day_of_week"), "calls")


def localized_day_month_names(spark: SparkSession, root: str) -> DataFrame:
    """English and German day and month names per day with calls."""
    d = F.col("date_day")
    return _calls_per_day(spark, root).select(
        "date_day",
        cal.day_name(d, short=True, language="en").alias("day_name_short"),
        cal.month_name(d, short=False, language="en").alias("month_name_long"),
        cal.day_name(d, short=False, language="de").alias("day_name_de"),
        cal.month_name(d, short=False, language="de").alias("month_name_de"))


def iso_weekly_usage(spark: SparkSession, root: str) -> DataFrame:
    """Calls and customers per ISO week, labelled 'YYYY-Www'."""
    c = calls(spark, root)
    d = F.to_date("ts")
    return c.groupBy(cal.iso_week_start(d).alias("iso_week_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        F.count_distinct("email").cast("bigint").alias("active_customers")).select(
        cal.iso_year_week(F.col("iso_week_start")).alias("iso_year_week"), "iso_week_start",
        cal.iso_week_end(F.col("iso_week_start")).alias("iso_week_end"), "calls", "active_customers")


def local_hour_usage(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Calls by local date and hour, with the share made through the API."""
    local = cal.convert_timezone(F.col("ts"), tz)
    return calls(spark, root).groupBy(F.to_date(local).alias("local_date"), F.hour(local).alias("local_hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        F.avg(F.when(F.col("apiinitiated"), F.lit(1.0)).otherwise(F.lit(0.0))).alias("api_share"))


def relative_periods(as_of) -> list[tuple[str, dt.date, dt.date]]:
    """Named [start, end) periods relative to ``as_of``."""
    today = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    week_day = today - dt.timedelta(days=7)
    last_week = week_day - dt.timedelta(days=week_day.weekday())
    month_start = today.replace(day=1)
    prev_month = (month_start - dt.timedelta(days=1)).replace(day=1)
    m3 = month_start
    for _ in range(3):
        m3 = (m3 - dt.timedelta(days=1)).replace(day=1)
    return [
        ("yesterday", today - dt.timedelta(days=1), today),
        ("last_7_days", today - dt.timedelta(days=7), today),
        ("last_week", last_week, last_week + dt.timedelta(days=7)),
        ("last_month", prev_month, today),
        ("last_3_months", m3, today),
    ]


def relative_period_usage(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Calls and customers for periods relative to ``as_of``.

    Each call is expanded into the (at most five) periods that contain it and
    then grouped - one scan, no join against a period table.
    """
    periods = relative_periods(as_of)
    d = F.to_date("ts")
    tags = F.array(*[F.when((d >= F.lit(s)) & (d < F.lit(e)), F.lit(n)) for n, s, e in periods])
    agg = (calls(spark, root).select(F.explode(tags).alias("period"), "email").where(F.col("period").isNotNull())
           .groupBy("period").agg(F.count(F.lit(1)).alias("calls"),
                                  F.count_distinct("email").alias("active_customers")))
    frame = spark.createDataFrame([(n, s, e) for n, s, e in periods], "period string, period_start date, period_end date")
    return (frame.join(agg, "period", "left")
            .select("period", "period_start", "period_end",
                    F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"),
                    F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers")))


def recent_daily_payments(spark: SparkSession, root: str, as_of=AS_OF, days: int = 14) -> DataFrame:
    """Payment counts and revenue for each of the last ``days`` days up to ``as_of``."""
    base = series.base_dates(spark, n_dateparts=days, datepart="day", as_of=as_of)
    pay = staged(spark, root, "stage_payment_data").where(F.col("ts").isNotNull())
    daily = pay.groupBy(F.to_date("ts").cast("timestamp_ntz").alias("date_day")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.coalesce("feature_total_amount", F.lit(0))).alias("revenue"))
    return (base.join(daily, "date_day", "left")
            .select("date_day", F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue")))


def _event_year_bounds(spark, root, before: int, after: int):
    ev = read_raw(spark, root, "event_data").where(F.col("ts").isNotNull())
    return ev.agg(F.make_date(F.year(F.min("ts")) - before, F.lit(1), F.lit(1)).alias("s"),
                  F.make_date(F.year(F.max("ts")) + after, F.lit(12), F.lit(31)).alias("e"))


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension for every day of the calendar years the events span."""
    days = series.spine_from_bounds(_event_year_bounds(spark, root, 0, 0), "s", "e", "day", end_inclusive=True)
    return series.date_dimension_from_days(days)


def fiscal_year_dates(spark: SparkSession, root: str) -> DataFrame:
    """52/53-week fiscal calendar (years end near January 31, weeks start Sunday)."""
    days = series.spine_from_bounds(_event_year_bounds(spark, root, 1, 1), "s", "e", "day", end_inclusive=True)
    return series.fiscal_year_dates(days, year_end_month=1, week_start_day=1, shift_year=1)


def fiscal_periods(spark: SparkSession, root: str) -> DataFrame:
    """4-5-4 fiscal periods and quarters with week of period."""
    return series.fiscal_periods(fiscal_year_dates(spark, root))


def number_series(spark: SparkSession, root: str) -> DataFrame:
    """Integers 1..n, n being the largest line number of the landed files."""
    n = read_raw(spark, root, "landing_lines").agg(F.max("line_number")).first()[0]
    return series.generate_series(spark, n)
