"""Typed loads, landed files and table-level reshaping of the raw sources."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions import json as fj
from cadence.functions.timestamps import from_unixtimestamp, parse_iso_local, seconds_between, to_unixtimestamp
from cadence.operators import reshape
from cadence.plans.staging import staged
from cadence.runtime import job_dir
from cadence.sources import landing, typed
from cadence.sources.external import AppEventTable
from cadence.sources.raw import RAW_SCHEMAS, read_raw
from cadence.sources.sinks import path_exists, write_and_read, write_table

STAGED_NAMES = ("stage_event_data", "stage_model_usage", "stage_payment_data", "stage_signed_up_data")


def load_payment_webhooks_job(spark: SparkSession, root: str, out_dir: str) -> typed.Loaded:
    loaded = typed.load_payment_webhooks(read_raw(spark, root, "payment_data"))
    table = write_and_read(spark, loaded.table, os.path.join(out_dir, "table"))
    quarantine = write_and_read(spark, loaded.quarantine, os.path.join(out_dir, "quarantine"))
    return typed.Loaded(table, quarantine)


def load_payment_webhooks(spark: SparkSession, root: str) -> DataFrame:
    """Typed payment webhooks (written); unparsable times are quarantined."""
    return load_payment_webhooks_job(spark, root, job_dir(spark, "load_payment_webhooks")).table


def load_signups(spark: SparkSession, root: str) -> DataFrame:
    """Typed sign-ups (written), one row per input row."""
    df = typed.load_signups(read_raw(spark, root, "signed_up_data"))
    return write_and_read(spark, df, job_dir(spark, "load_signups"))


def payments_empty_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Every stored webhook with '' turned into NULL in its text columns."""
    return reshape.empty_to_null(read_raw(spark, root, "payment_data"))


def first_signup_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's earliest sign-up (NULL times last, ties by lower id)."""
    su = read_raw(spark, root, "signed_up_data").withColumn(
        "signedup_ts", parse_iso_local(F.col("signedup_at")))
    return reshape.deduplicate(su, ["customer"], ["signedup_ts", "unique_id"])


def union_staged_sources(spark: SparkSession, root: str) -> DataFrame:
    """The four staged sources unioned by column name with a source column first."""
    return reshape.union_relations([(n, staged(spark, root, n)) for n in STAGED_NAMES])


def register_catalog(spark: SparkSession, root: str) -> None:
    """Register the raw tables and the staged outputs (as ``stg_*``) as views."""
    for name in RAW_SCHEMAS:
        read_raw(spark, root, name).createOrReplaceTempView(name)
    for n in STAGED_NAMES:
        staged(spark, root, n).createOrReplaceTempView(n.replace("stage_", "stg_", 1))


def read_tables_by_pattern(spark: SparkSession, root: str, pattern: str = "STG%",
                           exclude: str = "stg_model_usage") -> DataFrame:
    """Every catalog table matching a LIKE pattern, minus exclusions, unioned by name."""
    register_catalog(spark, root)
    return reshape.union_relations(reshape.relations_by_pattern(spark, pattern, exclude))


def stage_external_app_events_job(spark: SparkSession, root: str, out_dir: str,
                                  table_name: str | None = None) -> landing.Parsed:
    """Parse landed files, write the good records partitioned by year/month/day
    and the bad lines to quarantine, and expose the table in the catalog."""
    lines = landing.first_landings(read_raw(spark, root, "landing_lines"))
    parsed = landing.parse_lines(lines.select("source_file", "line_number", "line"))
    path = os.path.join(out_dir, "app_events")
    write_table(parsed.good, path, partition_by=landing.PARTITION_COLUMNS, sort_within=("source_file", "line_number"))
    quarantine = write_and_read(spark, parsed.quarantine, os.path.join(out_dir, "quarantine"))
    name = table_name or "app_events_" + re.sub(r"[^0-9A-Za-z_]", "_", os.path.basename(out_dir.rstrip("/")))
    table = landing.expose_table(spark, name, path)
    cols = [*landing.APP_EVENT_COLUMNS, "source_file", "line_number", *landing.PARTITION_COLUMNS]
    return landing.Parsed(table.select(*cols), quarantine)


def stage_external_app_events(spark: SparkSession, root: str) -> DataFrame:
    """Landed app-event files as a typed table partitioned by the folder date."""
    return stage_external_app_events_job(spark, root, job_dir(spark, "stage_external_app_events")).good


def refresh_external_events_job(spark: SparkSession, root: str, out_dir: str, full_refresh: bool = False) -> AppEventTable:
    """Bring the external table of landed app events under ``out_dir`` up to date, month by month.

    A full refresh builds the table anew in a folder of its own and points the
    catalog to it; the former files stay.
    """
    lines = read_raw(spark, root, "landing_lines")
    generation = 1
    while path_exists(spark, os.path.join(out_dir, f"generation={generation + 1}")):
        generation += 1
    name = "app_events_" + re.sub(r"[^0-9A-Za-z_]", "_", os.path.basename(out_dir.rstrip("/")))
    if full_refresh:
        generation += 1
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    table = AppEventTable(spark, os.path.join(out_dir, f"generation={generation}"), name)
    first = lines.groupBy("source_file").agg(F.min("landed_at").alias("first"))
    month = lambda t, n: F.date_format(F.add_months(F.trunc(t, "month"), n), "yyyy-MM-dd")
    runs = first.where("first IS NOT NULL").select(month(F.col("first"), 0), month(F.col("first"), 1)).distinct().collect()
    for start, end in sorted(map(tuple, runs)):
        table.refresh(lines, dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end))
    return table


def refresh_external_events(spark: SparkSession, root: str) -> DataFrame:
    """What each monthly run added to the external table of landed app events, by partition."""
    table = refresh_external_events_job(spark, root, job_dir(spark, "refresh_external_events"))
    part = landing.PARTITION_COLUMNS
    added = table.loaded().where("n_lines > 0").groupBy(F.to_date(F.substring("run", 1, 8), "yyyyMMdd").alias("run_month"), *part).agg(
        F.count_distinct("source_file").alias("files_added"), F.sum("n_lines").alias("rows_added"))
    first = F.min("run_month").over(Window.partitionBy(*part))  # one row for each run of a partition
    return added.withColumn("new_partition", F.col("run_month") == first)


def app_events(spark: SparkSession, root: str) -> DataFrame:
    """Good landed records as a lazy plan (nothing written)."""
    lines = landing.first_landings(read_raw(spark, root, "landing_lines"))
    return landing.parse_lines(lines.select("source_file", "line_number", "line")).good


def device_clock_skew(spark: SparkSession, root: str) -> DataFrame:
    """Device clock (epoch ms in the contexts JSON) against collector time."""
    ev = app_events(spark, root)
    ms = fj.path_field(fj.parse(F.col("contexts")), "$.data[0].dvce_created_tstamp", "double")
    dv = from_unixtimestamp(ms, "milliseconds")
    return ev.select("source_file", "line_number", dv.alias("dvce_created_ts"),
                     to_unixtimestamp(F.col("etl_tstamp")).alias("etl_epoch_seconds"),
                     seconds_between(dv, F.col("etl_tstamp")).alias("skew_seconds"))
