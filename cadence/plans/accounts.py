"""Sessions, billing accounts and known customers: who a row belongs to, and since when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import identity as idt
from cadence.operators.sequence import ordered_sequence
from cadence.operators.streams import STREAM_COLUMNS, number_occurrences, to_activity_rows
from cadence.plans.identity import activity_rows, identity_time_windows
from cadence.plans.staging import staged, staged_all
from cadence.runtime import materialize
from cadence.sources.raw import read_raw


def identity_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much of each month's activity has a customer, by its own id or through an identity window.

    Shows whether identity resolution still finds people: a fall in coverage
    points to a source that stopped sending ids.
    """
    rows = activity_rows(staged_all(spark, root)).select(
        "activity_id", "anonymous_customer_id", "customer", "activity", "ts", F.isnotnull("customer").alias("known"))
    found = idt.attribute(rows, materialize(identity_time_windows(spark, root), "identity_windows"))
    counts = found.groupBy("activity", F.trunc(F.to_date("ts"), "month").alias("month_start")).agg(
        F.count("*").alias("total_rows"), F.count_if("known").alias("known_rows"),
        F.count_if(~F.col("known") & F.isnotnull("customer")).alias("attributed_rows"),
        F.count_if(F.isnull("customer")).alias("anonymous_rows"))
    return counts.withColumn("coverage", (F.col("known_rows") + F.col("attributed_rows")) / F.col("total_rows"))


def started_session_stream(spark: SparkSession, root: str) -> DataFrame:
    """The written stream of web sessions, one row each, attributed to its person and numbered.

    A session is described by its first event.  Its features hold the entry path.
    """
    first = F.min(F.struct("ts", "uuid", "distinct_id", "hash_email", "current_url", "path")).alias("first")
    sessions = read_raw(spark, root, "event_data").where("session_id IS NOT NULL AND ts IS NOT NULL").groupBy("session_id").agg(first).select(
        F.col("session_id").alias("activity_id"), F.col("first.distinct_id").alias("anonymous_customer_id"),
        F.col("first.hash_email").alias("customer"), F.lit("started_session").alias("activity"), "first.ts",
        F.col("first.current_url").alias("url"), F.col("first.path").alias("feature_path"))
    windows = materialize(identity_time_windows(spark, root), "identity_windows")
    rows = idt.attribute(to_activity_rows(sessions, link="url"), windows)
    return materialize(number_occurrences(rows).select(*STREAM_COLUMNS), "started_sessions")


def customer_billing_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated versions of each customer's billing account.

    A version lasts while payments name the same account; a return to an earlier
    account is a new version.  Only the rows that start one are numbered, and
    their places in the customer's history tell how many payments lie between.
    """
    paid = staged(spark, root, "stage_payment_data").where("customer IS NOT NULL AND ts IS NOT NULL").select(
        "customer", "ts", "activity_id", "anonymous_customer_id")
    placed = ordered_sequence(paid, ["customer"], "ts", ["activity_id"], number="place", previous={"before": "anonymous_customer_id"})
    starts = placed.where((F.col("place") == 1) | ~F.col("before").eqNullSafe(F.col("anonymous_customer_id"))).drop("before")
    versions = ordered_sequence(starts, ["customer"], "ts", ["activity_id"], number="version", following={"valid_to": "ts", "next_place": "place"})
    return versions.join(paid.groupBy("customer").agg(F.count("*").alias("total")), "customer").select(
        "customer", "version", "anonymous_customer_id", F.col("ts").alias("valid_from"), "valid_to", F.isnull("next_place").alias("is_current"),
        (F.coalesce("next_place", F.col("total") + 1) - F.col("place")).alias("payments"))
