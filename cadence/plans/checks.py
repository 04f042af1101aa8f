"""Named data checks over the raw, staged and derived tables.

Every function returns the violations; an empty result means the check
passes.  ``AS_OF`` pins the clock for recency checks so runs are reproducible.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.timestamps import parse_utc_millis, seconds_between, wall_clock
from cadence.operators import checks as ck
from cadence.operators import series
from cadence.operators.audit import audit
from cadence.operators.staging import STAGING_RULES
from cadence.plans.loads import app_events
from cadence.plans.staging import staged
from cadence.plans.temporal import weekly_retention
from cadence.plans.usage import KNOWN_MODELS
from cadence.runtime import materialize
from cadence.sources.landing import file_schema_gate, first_landings
from cadence.sources.raw import read_raw

AS_OF = dt.datetime(2025, 7, 1)
PERIOD = (dt.date(2025, 1, 1), dt.date(2025, 7, 1))
# Raw event names the collector is expected to send.
EXPECTED_EVENTS = ("$pageview", "$identify", "$autocapture", "$pageleave", "$feature_flag_called",
                   "$rageclick", "clicked_upgrade")
# Malformed spellings of the page-view event.
DENIED_EVENTS = ("$Pageview", " $pageview")
# Entry pages expected to dominate page traffic.
MAIN_ENTRY_PATHS = ("/", "/pricing", "/login", "/docs", "/dashboard")
# Text formats of payment fields: 17-digit payment id, billing id, webhook time.
PAYMENT_FORMATS = {
    "payment_id_format": ("unique_id", r"^[0-9]{17}$"),
    "billing_id_format": ("anonymous_customer_id", r"^bc_[A-Za-z0-9]{14}$"),
    "created_at_format": ("created_at", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3} Z$"),
}
PROMPT_TOKEN_RANGES = {"mean": (300, 3000), "median": (200, 2000), "stdev": (None, 20000),
                       "min": (0, None), "max": (None, 1_000_000), "sum": (0, None)}


def _ev(spark, root):
    return read_raw(spark, root, "event_data")


def _mu(spark, root):
    return read_raw(spark, root, "model_usage")


def check_usage_email_not_null(spark: SparkSession, root: str) -> DataFrame:
    return ck.not_null(_mu(spark, root), "email")


def check_event_uuid_unique(spark: SparkSession, root: str) -> DataFrame:
    return ck.unique(_ev(spark, root), "uuid")


def check_device_ts_unique(spark: SparkSession, root: str) -> DataFrame:
    return ck.duplicates(_ev(spark, root), ["distinct_id", "ts"])


def check_payment_compound_unique(spark: SparkSession, root: str) -> DataFrame:
    return ck.duplicates(read_raw(spark, root, "payment_data"), ["anonymous_customer_id", "unique_id"],
                         ignore_row_if="any_value_is_missing")


def check_tokens_non_negative(spark: SparkSession, root: str) -> DataFrame:
    expr = (F.col("completion_tokens") >= 0) & (F.col("prompt_token") >= 0)
    return ck.expression_is_true(_mu(spark, root), expr).select("uuid", "completion_tokens", "prompt_token")


def check_received_after_event(spark: SparkSession, root: str) -> DataFrame:
    return ck.expression_is_true(_ev(spark, root), F.col("received_at") >= F.col("ts")) \
        .select("uuid", "ts", "received_at")


def check_signup_device_not_empty(spark: SparkSession, root: str) -> DataFrame:
    return ck.not_empty_string(read_raw(spark, root, "signed_up_data"), "anonymous_customer_id") \
        .select("unique_id", "anonymous_customer_id")


def check_signup_device_is_null(spark: SparkSession, root: str) -> DataFrame:
    return ck.is_null(read_raw(spark, root, "signed_up_data"), "anonymous_customer_id") \
        .select("unique_id", "anonymous_customer_id")


def check_prompt_token_range(spark: SparkSession, root: str) -> DataFrame:
    return ck.accepted_range(_mu(spark, root), "prompt_token", 0, 200_000).select("uuid", "prompt_token")


def check_model_in_set(spark: SparkSession, root: str) -> DataFrame:
    return ck.accepted_values(_mu(spark, root), "model", KNOWN_MODELS).select("uuid", "model")


def check_event_names_denied(spark: SparkSession, root: str) -> DataFrame:
    return ck.not_accepted_values(_ev(spark, root), "event", DENIED_EVENTS)


def check_event_names_equal_set(spark: SparkSession, root: str) -> DataFrame:
    return ck.distinct_values_equal_set(_ev(spark, root), "event", EXPECTED_EVENTS)


def check_path_length(spark: SparkSession, root: str) -> DataFrame:
    return ck.value_lengths_between(_ev(spark, root), "path", 1, 1024, name="path_length") \
        .select("uuid", F.col("path_length").cast("int"))


def check_url_scheme(spark: SparkSession, root: str) -> DataFrame:
    return ck.match_like_list(_ev(spark, root), "current_url", ["https://%", "http://%"], "any") \
        .select("uuid", "current_url")


def check_payment_formats(spark: SparkSession, root: str) -> DataFrame:
    pay = read_raw(spark, root, "payment_data")
    rows = F.explode(F.array(*[
        F.when(F.col(col).isNotNull() & ~F.col(col).rlike(rx),
               F.struct(F.lit(rule).alias("rule"), F.col(col).alias("value")))
        for rule, (col, rx) in PAYMENT_FORMATS.items()]))
    return pay.select("unique_id", rows.alias("x")).where(F.col("x").isNotNull()) \
        .select("unique_id", "x.rule", "x.value")


def check_ids_distinct_within_row(spark: SparkSession, root: str) -> DataFrame:
    return ck.distinct_within_record(_ev(spark, root), ["uuid", "distinct_id", "session_id"]) \
        .select("uuid", "distinct_id", "session_id")


def check_completion_tokens_per_model(spark: SparkSession, root: str) -> DataFrame:
    return ck.at_least_one(_mu(spark, root), "completion_tokens", ["model"])


def check_path_not_constant_per_device(spark: SparkSession, root: str) -> DataFrame:
    return ck.not_constant(_ev(spark, root), "path", ["distinct_id"])


def check_model_casing(spark: SparkSession, root: str) -> DataFrame:
    return ck.consistent_casing(_mu(spark, root), "model")


def check_identified_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    ev = _ev(spark, root).where(F.col("ts").isNotNull()).withColumn("date_day", F.to_date("ts"))
    return ck.not_null_proportion(ev, "hash_email", 0.05, 1.0, ["date_day"], "share")


def check_uuid_unique_proportion(spark: SparkSession, root: str) -> DataFrame:
    return ck.distinct_proportion(_ev(spark, root), "uuid", 0.99, 1.0)


def check_usage_recency_by_model(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    cutoff = F.timestamp_add("DAY", F.lit(-1), wall_clock(as_of))
    return ck.recency(_mu(spark, root), "ts", cutoff, ["model"], "latest_ts")


def check_recent_data_per_app(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    cutoff = F.timestamp_add("DAY", F.lit(-3), wall_clock(as_of))
    return ck.recency(app_events(spark, root), "etl_tstamp", cutoff, ["app_id"], "latest_etl_tstamp")


def check_lines_per_file(spark: SparkSession, root: str) -> DataFrame:
    lines = first_landings(read_raw(spark, root, "landing_lines"))
    n = lines.groupBy("source_file").agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"))
    return ck.accepted_range(n, "n_lines", 10, 5000)


def check_line_numbers_sequential(spark: SparkSession, root: str) -> DataFrame:
    good = app_events(spark, root).select("source_file", "line_number")
    return ck.sequential_values(good, "line_number", ["source_file"], 1, previous_name="previous_line_number") \
        .select("source_file", "line_number", "previous_line_number")


def check_arrival_order_in_session(spark: SparkSession, root: str) -> DataFrame:
    ev = _ev(spark, root).select("uuid", "session_id", "ts", "received_at").distinct() \
        .where(F.col("session_id").isNotNull() & F.col("ts").isNotNull())
    return ck.strictly_increasing_after(ev, "ts", "received_at", ["session_id"], ["uuid"], "previous_received_at")


def check_top_paths_in_set(spark: SparkSession, root: str) -> DataFrame:
    return ck.top_values_in_set(_ev(spark, root), "path", MAIN_ENTRY_PATHS, 3)


def check_staged_event_rowcount(spark: SparkSession, root: str, factor: float = 1.0) -> DataFrame:
    a = staged(spark, root, "stage_event_data").agg(F.count(F.lit(1)).cast("bigint").alias("n_a"))
    b = _ev(spark, root).agg(F.count(F.lit(1)).cast("bigint").alias("n_b"))
    return (ck.with_global(a, b).withColumn("factor", F.lit(factor).cast("double"))
            .where(F.col("n_a") != F.col("n_b") * F.col("factor")))


def check_usage_rowcount_vs_distinct(spark: SparkSession, root: str) -> DataFrame:
    mu = _mu(spark, root).withColumn("date_day", F.to_date("ts"))
    return ck.equal_rowcount(mu, mu.distinct(), ["date_day"]).select("date_day", "n_a", "n_b", "diff")


def check_payers_fewer_than_signups(spark: SparkSession, root: str) -> DataFrame:
    pay = staged(spark, root, "stage_payment_data").where(F.col("ts").isNotNull() & F.col("customer").isNotNull())
    su = staged(spark, root, "stage_signed_up_data").where(F.col("ts").isNotNull())
    a = pay.select(F.trunc(F.to_date("ts"), "month").alias("month_start"), "customer").distinct()
    b = su.select(F.trunc(F.to_date("ts"), "month").alias("month_start"))
    return ck.fewer_rows_than(ck.grouped_counts(a, b, ["month_start"]))


def check_payment_id_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return ck.cardinality_difference(F.col("unique_id"), read_raw(spark, root, "payment_data"),
                                     F.col("activity_id"), staged(spark, root, "stage_payment_data"))


def check_payer_has_signup(spark: SparkSession, root: str) -> DataFrame:
    pay = read_raw(spark, root, "payment_data")
    su = read_raw(spark, root, "signed_up_data")
    return ck.relationships_where(pay, "email", su, "customer",
                                  from_condition=F.col("webhook_type") == "topup.credited",
                                  to_condition=F.col("customer").isNotNull()).select("unique_id", "email")


def check_daily_payments_present(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    days = series.date_spine(spark, "day", start, end)
    present = staged(spark, root, "stage_payment_data").where(F.col("ts").isNotNull()) \
        .select(F.to_date("ts").alias("date_day")).distinct()
    return days.join(present, "date_day", "left_anti")


def check_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rules on numbers of distinct models, webhook types, event names and customers that fail."""
    usage, pay, signups = _mu(spark, root), read_raw(spark, root, "payment_data"), read_raw(spark, root, "signed_up_data")
    rules = {"models": (usage, "model", "equal", len(KNOWN_MODELS)), "webhook_types": (pay, "webhook_type", "less", 5),
             "event_names": (_ev(spark, root), "event", "greater", 6), "customers": (usage, "email", "equal", (signups, "customer"))}
    failed = [ck.distinct_count(*rule).select(F.lit(name).alias("rule"), "distinct_count", "compared_with") for name, rule in rules.items()]
    return reduce(DataFrame.union, failed)


def check_retention_never_rises(spark: SparkSession, root: str) -> DataFrame:
    """Weeks in which more of a sign-up week's customers were active than the week before: a sign of missing data."""
    weekly = materialize(weekly_retention(spark, root).select("cohort_week", "week_offset", "active_customers"), "retention")
    return ck.monotonic(weekly, "week_offset", "active_customers", ["cohort_week"], decreasing=True, previous_name="previous_active_customers").select(
        "cohort_week", "week_offset", "active_customers", "previous_active_customers")


def check_event_collection_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Two-hour periods in which the collector received nothing, except during maintenance on Sundays from 2 to 4."""
    start, end = (dt.datetime.combine(day, dt.time()) for day in PERIOD)
    upkeep = (F.weekday("period_start") == 6) & (F.hour("period_start") == 2)
    return ck.missing_periods(_ev(spark, root), "received_at", start, end, 7200, upkeep)


def check_arrival_lag_quantile(spark: SparkSession, root: str) -> DataFrame:
    """Days on which more than 5% of events took over a minute to reach the collector."""
    events = _ev(spark, root).where("ts IS NOT NULL").select("uuid", "ts", "received_at").dropDuplicates(["uuid"]).select(
        F.to_date("ts").alias("date_day"), seconds_between(F.col("ts"), F.col("received_at")).alias("lag"))
    return ck.quantile_at_most(events, "lag", 0.95, 60, ["date_day"], "lag_p95").withColumnRenamed("n_rows", "n_events")


def landed_file_schema_gate(spark: SparkSession, root: str) -> DataFrame:
    """How each landed file's header and value types differ from the declared columns."""
    return file_schema_gate(first_landings(read_raw(spark, root, "landing_lines")))


def check_daily_revenue_reconciles(spark: SparkSession, root: str, tolerance: float = 0.01) -> DataFrame:
    raw = read_raw(spark, root, "payment_data").withColumn("ts", parse_utc_millis(F.col("created_at")))
    a = raw.where(F.col("ts").isNotNull()).groupBy(F.to_date("ts").alias("date_day")).agg(
        F.sum(F.coalesce("total_amount", F.lit(0))).alias("revenue_a"))
    b = staged(spark, root, "stage_payment_data").where(F.col("ts").isNotNull()) \
        .groupBy(F.to_date("ts").alias("date_day")).agg(
        F.sum(F.coalesce("feature_total_amount", F.lit(0))).alias("revenue_b"))
    j = a.join(b, "date_day", "full").select(
        "date_day", F.coalesce("revenue_a", F.lit(0)).cast("decimal(28,2)").alias("revenue_a"),
        F.coalesce("revenue_b", F.lit(0)).cast("decimal(28,2)").alias("revenue_b"))
    return j.where(F.abs(F.col("revenue_a") - F.col("revenue_b")) > F.lit(tolerance) * F.abs(F.col("revenue_b")))


def check_customer_spend_within_3_sd(spark: SparkSession, root: str, sigma: float = 3.0) -> DataFrame:
    pay = read_raw(spark, root, "payment_data").distinct().where(F.col("email").isNotNull())
    totals = pay.groupBy("email").agg(F.sum(F.coalesce("total_amount", F.lit(0))).cast("decimal(28,2)").alias("total"))
    return ck.within_n_stdevs(totals, "total", sigma, "z").select("email", "total", "z")


def check_prompt_token_stats(spark: SparkSession, root: str) -> DataFrame:
    mu = _mu(spark, root).distinct().where(F.col("prompt_token").isNotNull())
    return ck.statistics_in_ranges(mu, "prompt_token", ["model"], PROMPT_TOKEN_RANGES)


def usage_anomalies_moving_stdev(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1],
                                 test_days: int = 14, trend_days: int = 7, sigma: float = 3.0) -> DataFrame:
    """Daily prompt-token volume per known model: days in the last ``test_days``
    whose logged day-over-day change is beyond ``sigma`` moving deviations."""
    mu = _mu(spark, root).distinct().where(F.col("ts").isNotNull() & F.col("model").isin(*KNOWN_MODELS))
    daily = mu.groupBy("model", F.to_date("ts").alias("date_day")).agg(
        F.sum(F.coalesce("prompt_token", F.lit(0))).alias("m"))
    days = F.sequence(F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1), F.expr("INTERVAL 1 DAY"))
    grid = spark.createDataFrame([(m,) for m in KNOWN_MODELS], "model string") \
        .select("model", F.explode(days).alias("date_day"))
    metric = grid.join(daily, ["model", "date_day"], "left").withColumn(
        "metric", F.coalesce("m", F.lit(0)).cast("bigint")).drop("m")
    out = ck.moving_stdev_anomalies(metric, ["model"], "date_day", "metric", trend_days, sigma)
    first_test = F.date_sub(F.lit(end).cast("date"), test_days)
    return out.where((F.col("date_day") >= first_test) & (F.abs(F.col("z")) > sigma)) \
        .select("model", "date_day", "metric", "diff", "z")


def check_identity_windows_exclusive(spark: SparkSession, root: str) -> DataFrame:
    from cadence.plans.identity import windows_plan
    return ck.mutually_exclusive_ranges(windows_plan(spark, root), "window_start", "window_end",
                                        ["anonymous_customer_id"], tiebreak=["customer"])


def staging_table_audit(spark: SparkSession, root: str) -> DataFrame:
    """The staging rules of all four staged tables, one failure count per rule."""
    tables = {n: staged(spark, root, n) for n in STAGING_RULES}
    rules = [(t, c, r) for t, rs in STAGING_RULES.items() for c, r in rs]
    return audit(tables, rules)


# E-mail addresses, customer hashes and user ids.
CONTACT_PATTERNS = [
    r"[A-Za-z0-9._%+-](@|%40)[A-Za-z0-9.-]+[.][A-Za-z]{2}",  # one character before the sign tells as much as all of them
    r"(^|[^0-9a-f])[0-9a-f]{32}([^0-9a-f]|$)",
    r"[?&]uid=[^&#]",
]


def check_contact_data_in_urls(spark: SparkSession, root: str) -> DataFrame:
    """Events whose URL carries personal identifiers, which then leak into logs and referrers."""
    matched = sum((F.col("current_url").rlike(p).cast("int") for p in CONTACT_PATTERNS), F.lit(0))
    return _ev(spark, root).select("uuid", "current_url").withColumn("patterns_matched", matched).where("patterns_matched > 0").distinct()


def check_landing_days_consecutive(spark: SparkSession, root: str) -> DataFrame:
    """Landed days that don't follow the day before, each with the last day that has files."""
    day = F.concat_ws("-", "year", "month", "day").try_cast("date")  # NULL where there is no such day
    days = app_events(spark, root).select(F.unix_date(day).alias("day")).where("day IS NOT NULL").distinct()
    return ck.sequential_values(days, "day", previous_name="previous_day").select(
        F.date_from_unix_date("day").alias("date_day"), F.date_from_unix_date("previous_day").alias("previous_date_day"))
