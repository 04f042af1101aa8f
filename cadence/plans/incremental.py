"""Incremental jobs: identity summaries and windows, and an upserting event load.

Rows "arrive" by their arrival time: product events by ``received_at``,
payments by their parsed event time.  Each job keeps a persisted, versioned
table and applies batches in arrival order; see ``cadence.operators.incremental``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.timestamps import wall_clock
from cadence.operators import checks as ck
from cadence.operators import identity as idt
from cadence.operators import incremental as inc
from cadence.operators.keyed import KeyedTable
from cadence.operators.staging import IDENTIFY, stage_event_data, stage_payment_data
from cadence.plans.identity import activity_rows, windows_plan
from cadence.plans.staging import staged_all
from cadence.runtime import job_dir, materialize
from cadence.sources.raw import read_raw

CUTOFF = dt.datetime(2025, 4, 1)
AS_OF = dt.datetime(2025, 7, 1)
LOOKBACK_DAYS = 7


def identity_rows_with_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Identity rows (payments and ``identify`` events) with an ``arrived_at`` column."""
    ev = stage_event_data(read_raw(spark, root, "event_data"), keep=("received_at",)) \
        .withColumnRenamed("received_at", "arrived_at")
    pay = stage_payment_data(read_raw(spark, root, "payment_data")).withColumn("arrived_at", F.col("ts"))
    keep = ("arrived_at",)
    rows = idt.identity_rows(pay, keep=keep).unionByName(idt.identity_rows(ev, IDENTIFY, keep)).where("activity_id IS NOT NULL")
    return materialize(rows, "identity_rows")


def _split(rows: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    before = F.col("arrived_at") < wall_clock(cutoff)
    return rows.where(before).drop("arrived_at"), rows.where(~before).drop("arrived_at")


def _history(spark: SparkSession, out_dir: str, batches: list[DataFrame]) -> KeyedTable:
    """Identity history by device: each batch's rows added by activity id as a new version."""
    history = KeyedTable(spark, os.path.join(out_dir, "history"), ["anonymous_customer_id", "activity_id"], ["anonymous_customer_id"])
    for n, batch in enumerate(batches, start=1):
        history.upsert(n, batch)
    return history


def identity_change_detector_incremental_job(spark: SparkSession, root: str, out_dir: str,
                                             cutoff=CUTOFF) -> DataFrame:
    """Run 1: summary of rows arrived before ``cutoff``.  Run 2: the rest as one
    batch; touched devices are recomputed from full history and upserted."""
    b1, b2 = _split(identity_rows_with_arrival(spark, root), cutoff)
    history = _history(spark, out_dir, [b1, b2])
    summary = KeyedTable(spark, os.path.join(out_dir, "summary"), ["anonymous_customer_id"])
    summary.upsert(1, idt.change_summary(history.read(1)))
    return inc.refresh_change_summary(summary, 2, history, inc.touched_devices(b2))


def identity_change_detector_incremental(spark: SparkSession, root: str) -> DataFrame:
    return identity_change_detector_incremental_job(spark, root, job_dir(spark, "identity_change_detector_incremental"))


def maintained_windows(spark: SparkSession, root: str, out_dir: str, cutoff=CUTOFF, as_of=AS_OF,
                       lookback_days: int = LOOKBACK_DAYS) -> KeyedTable:
    """Identity windows in two versions.  Version 1 comes from rows arrived before
    ``cutoff``.  Version 2 rebuilds all windows of devices touched by the rest or
    active in the lookback, from full history, and upserts them by (device, customer)."""
    b1, b2 = _split(identity_rows_with_arrival(spark, root), cutoff)
    history = _history(spark, out_dir, [b1, b2])
    windows = KeyedTable(spark, os.path.join(out_dir, "windows"), ["anonymous_customer_id", "customer"], ["anonymous_customer_id"])
    windows.upsert(1, idt.time_windows(history.read(1)))
    since = F.timestamp_add("DAY", F.lit(-lookback_days), wall_clock(as_of))
    recent = history.read(2).where(F.col("ts") >= since)
    inc.refresh_time_windows(windows, 2, history, inc.touched_devices(b2).unionByName(inc.touched_devices(recent)).distinct())
    return windows


def identity_time_windows_incremental_job(spark: SparkSession, root: str, out_dir: str, cutoff=CUTOFF) -> DataFrame:
    return maintained_windows(spark, root, out_dir, cutoff).read(2)


def identity_time_windows_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Identity windows after a first load and one batch of later rows."""
    return identity_time_windows_incremental_job(spark, root, job_dir(spark, "identity_time_windows_incremental"))


def identity_stitching_audit(spark: SparkSession, root: str) -> DataFrame:
    """Devices whose identity windows the later rows changed, and how much of their earlier activity got another customer."""
    windows = maintained_windows(spark, root, job_dir(spark, "identity_stitching_audit"))
    parts = windows.changed_parts(1, 2)  # all other devices have the same windows
    early = {name: rows.where(F.col("ts") < wall_clock(CUTOFF)) for name, rows in staged_all(spark, root).items()}
    early["stage_event_data"] = stage_event_data(read_raw(spark, root, "event_data"), keep=("received_at",)).where(
        F.coalesce("received_at", "ts") < wall_clock(CUTOFF))
    rows = activity_rows(early)
    return idt.relabelled(rows, windows.read(1, parts), windows.read(2, parts))


def check_incremental_windows_equal_full(spark: SparkSession, root: str) -> DataFrame:
    """Windows maintained incrementally compared with a full rebuild, as sets."""
    return ck.equality(identity_time_windows_incremental(spark, root), windows_plan(spark, root))


def incremental_event_load_job(spark: SparkSession, root: str, out_dir: str, runs=(CUTOFF, None)) -> DataFrame:
    """Load events in daily arrival batches, upserting by ``uuid``.

    A batch is the rows received on one day.  Each run applies every batch
    that has arrived by its end time (``None``: all) and is not yet committed;
    a repeated run finds nothing pending and leaves the table unchanged.
    """
    ev = read_raw(spark, root, "event_data")
    schema = ev.schema
    ev = ev.withColumn("__day", F.to_date("received_at")).where(F.col("__day").isNotNull())
    days = [r[0] for r in ev.select("__day").distinct().collect()]
    table = KeyedTable(spark, out_dir, ["uuid"])
    out = None
    for end in runs:
        arrived = [d for d in days if end is None or d < end.date()]
        out = inc.upsert_pending(table, ev, "__day", arrived)
    return out.select(*schema.names)


def incremental_event_load(spark: SparkSession, root: str) -> DataFrame:
    return incremental_event_load_job(spark, root, job_dir(spark, "incremental_event_load"))
