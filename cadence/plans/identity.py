"""Identity jobs and the resolved activity stream built on them."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.urls import url_parameter
from cadence.operators import identity as idt
from cadence.operators.staging import (IDENTIFY, PURCHASED_CREDITS, SIGNED_UP, USED_MODEL,
                                       VIEWED_PAGE)
from cadence.operators.streams import FEATURE_PREFIX, STREAM_COLUMNS, to_activity_rows
from cadence.operators.incremental import VersionLog
from cadence.operators.temporal import temporal_join
from cadence.plans.staging import run_staging, staged
from cadence.runtime import job_dir, materialize
from cadence.sources.raw import read_raw
from cadence.sources.sinks import write_and_read

STREAM_ACTIVITIES = (VIEWED_PAGE, IDENTIFY, USED_MODEL, PURCHASED_CREDITS, SIGNED_UP)


def identity_person_stream(spark: SparkSession, root: str) -> DataFrame:
    """Identity events from payments, ``identify`` events and sign-ups, numbered per pair."""
    return idt.identity_events(idt.default_identity_sources(
        staged(spark, root, "stage_payment_data"), staged(spark, root, "stage_event_data"),
        staged(spark, root, "stage_signed_up_data")))


def identity_rows_all(spark: SparkSession, root: str) -> DataFrame:
    """All identity rows of the staged sources, without numbering."""
    return idt.identity_union(idt.default_identity_sources(
        staged(spark, root, "stage_payment_data"), staged(spark, root, "stage_event_data"),
        staged(spark, root, "stage_signed_up_data")))


def identity_change_detector(spark: SparkSession, root: str) -> DataFrame:
    """Per-device identity summary, written as a table."""
    summary = idt.change_summary(identity_rows_all(spark, root))
    return write_and_read(spark, summary, job_dir(spark, "identity_change_detector"))


def windows_plan(spark: SparkSession, root: str) -> DataFrame:
    return idt.time_windows(identity_rows_all(spark, root))


def identity_time_windows(spark: SparkSession, root: str) -> DataFrame:
    """Identity windows per (device, customer), written as a table."""
    return write_and_read(spark, windows_plan(spark, root), job_dir(spark, "identity_time_windows"))


def activity_rows(stg: dict[str, DataFrame]) -> DataFrame:
    """Staged rows of the five stream activities in stream column order."""
    parts = [
        to_activity_rows(stg["stage_event_data"]),
        to_activity_rows(stg["stage_model_usage"]),
        to_activity_rows(stg["stage_payment_data"], revenue="feature_total_amount"),
        to_activity_rows(stg["stage_signed_up_data"]),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.where(F.col("ts").isNotNull() & F.col("activity").isin(*STREAM_ACTIVITIES))


def resolve_from_staged(stg: dict[str, DataFrame]) -> DataFrame:
    """Identity windows (materialized: one row per device and customer), then resolution."""
    events = idt.identity_union(idt.default_identity_sources(
        stg["stage_payment_data"], stg["stage_event_data"], stg["stage_signed_up_data"]))
    windows = materialize(idt.time_windows(events), "identity_windows")
    return idt.resolve(activity_rows(stg), windows)


def _staged_all(spark, root):
    return {n: staged(spark, root, n) for n in
            ("stage_event_data", "stage_model_usage", "stage_payment_data", "stage_signed_up_data")}


def resolve_identity(spark: SparkSession, root: str) -> DataFrame:
    """The resolved activity stream: customers attributed, occurrences per person."""
    return resolve_from_staged(_staged_all(spark, root))


def resolved_table(spark: SparkSession, root: str) -> DataFrame:
    """The resolved stream materialized once, for jobs that read it several times.  ``feature_json`` is left NULL."""
    stg = {n: s.drop(*(c for c in s.columns if c.startswith(FEATURE_PREFIX) and c != "feature_total_amount"))
           for n, s in _staged_all(spark, root).items()}
    return materialize(resolve_from_staged(stg).withColumn("feature_json", F.lit(None).cast("string")), "resolved_stream")


def build_person_streams_job(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Raw tables to the written activity stream, end to end.

    Stages and validates the four sources (each written under this run's
    folder), builds identity windows from the written staged tables, resolves
    identity, and publishes the stream as the next version of
    ``out_dir/person_streams``, partitioned by ``ts_date`` and ``activity`` and
    sorted by time within files.  A rerun publishes a new version that
    replaces the previous one for readers; nothing earlier is deleted.
    """
    run = os.path.join(out_dir, f"run={uuid.uuid4().hex[:12]}")
    stg = {n: run_staging(spark, root, n, os.path.join(run, "staging", n)).table
           for n in ("stage_event_data", "stage_model_usage", "stage_payment_data", "stage_signed_up_data")}
    stream = resolve_from_staged(stg).withColumn("ts_date", F.to_date("ts"))
    log = VersionLog(spark, os.path.join(out_dir, "person_streams"))
    published = log.commit(log.latest() + 1, stream, partition_by=("ts_date", "activity"), sort_within=("ts",))
    return published.select(*STREAM_COLUMNS, "ts_date")


def build_person_streams(spark: SparkSession, root: str) -> DataFrame:
    return build_person_streams_job(spark, root, job_dir(spark, "build_person_streams"))


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per known customer from the resolved stream."""
    s = resolved_table(spark, root).where(F.col("customer").isNotNull())
    a = F.col("activity")
    return s.groupBy("customer").agg(
        F.min("ts").alias("first_seen_ts"),
        F.min(F.when(a == SIGNED_UP, F.col("ts"))).alias("signup_ts"),
        F.min(F.when(a == PURCHASED_CREDITS, F.col("ts"))).alias("first_purchase_ts"),
        F.coalesce(F.sum(F.when(a == PURCHASED_CREDITS, F.coalesce("revenue_impact", F.lit(0)))),
                   F.lit(0)).cast("decimal(28,2)").alias("lifetime_revenue"),
        F.count_if(a == USED_MODEL).cast("bigint").alias("model_calls"),
        F.max("ts").alias("last_activity_ts"),
        F.count_distinct(F.when(a.isin(VIEWED_PAGE, IDENTIFY, USED_MODEL),
                                F.col("anonymous_customer_id"))).cast("bigint").alias("devices"),
    )


def _utm_by_event(spark: SparkSession, root: str) -> DataFrame:
    """The campaign source of each event that has one."""
    return read_raw(spark, root, "event_data").select(
        F.col("uuid").alias("activity_id"), url_parameter(F.col("current_url"), "utm_source").alias("utm_source")).where("utm_source IS NOT NULL").distinct()


def first_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Per first sign-up, the person's earliest page view before it and its campaign source."""
    s = resolved_table(spark, root)
    cohort = s.where((F.col("activity") == SIGNED_UP) & (F.col("activity_occurrence") == 1))
    views = s.where(F.col("activity") == VIEWED_PAGE)
    j = temporal_join(cohort, views, "first_before", person=F.col("customer"))
    utm = _utm_by_event(spark, root).withColumnRenamed("activity_id", "target_activity_id")
    return (j.join(utm, "target_activity_id", "left")
            .select("activity_id", "customer", F.col("ts").alias("signup_ts"),
                    F.col("target_activity_id").alias("touch_activity_id"),
                    F.col("target_timestamp").alias("touch_ts"), "utm_source"))


def last_touch_revenue_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Purchase revenue credited to the last tagged page view within 30 days before."""
    s = resolved_table(spark, root)
    purchases = s.where(F.col("activity") == PURCHASED_CREDITS)
    tagged = (s.where(F.col("activity") == VIEWED_PAGE).join(_utm_by_event(spark, root), "activity_id")
              .withColumn("feature_json", F.col("utm_source")))  # the join hands a target's features on
    j = temporal_join(purchases, materialize(tagged.select(*STREAM_COLUMNS), "tagged_views"), "last_before", "30 days",
                      person=F.col("customer"))
    return (j.withColumnRenamed("target_features", "utm_source")
            .groupBy("utm_source")
            .agg(F.count(F.lit(1)).cast("bigint").alias("purchases"),
                 F.coalesce(F.sum(F.coalesce("revenue_impact", F.lit(0))), F.lit(0))
                 .cast("decimal(28,2)").alias("revenue")))


def daily_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per day and activity of the resolved stream: rows, distinct people, known customers, revenue."""
    s = resolve_identity(spark, root)
    person = F.coalesce(F.col("customer"), F.col("anonymous_customer_id"))
    return s.groupBy(F.to_date("ts").alias("date_day"), "activity").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(person).cast("bigint").alias("people"),
        F.count_distinct("customer").cast("bigint").alias("customers"),
        F.coalesce(F.sum("revenue_impact"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
