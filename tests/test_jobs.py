"""Jobs that write tables: reruns, restarts, quarantine and catalog reads."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadence.plans import identity, incremental, loads, staging
from cadence.sources.raw import LANDING_LINES, read_raw
from cadence.sources.sinks import write_table


def _rows(df, cols=None):
    return Counter(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def test_person_streams_rerun_publishes_a_new_version(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-")
    first = identity.build_person_streams_job(spark, root, out)
    second = identity.build_person_streams_job(spark, root, out)
    cols = [c for c in first.columns if c != "ts_date"]
    want = _rows(identity.resolve_identity(spark, root), cols)
    assert _rows(first, cols) == want and _rows(second, cols) == want
    assert os.path.isdir(os.path.join(out, "person_streams", "v=000002"))
    assert first.where(F.col("ts_date") != F.to_date("ts")).count() == 0


def test_event_load_rerun_and_restart(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="run-")
    partial = incremental.incremental_event_load_job(spark, root, out, runs=(incremental.CUTOFF,))
    full = incremental.incremental_event_load_job(spark, root, out)
    again = incremental.incremental_event_load_job(spark, root, out)
    distinct = read_raw(spark, root, "event_data").distinct()
    assert _rows(full) == _rows(distinct) == _rows(again)
    assert partial.count() < full.count()


def test_payment_load_balances_with_quarantine(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    res = loads.load_payment_webhooks_job(spark, root, tempfile.mkdtemp(prefix="run-"))
    assert res.table.count() + res.quarantine.count() == read_raw(spark, root, "payment_data").count()
    assert res.quarantine.where(F.col("reason").isNull()).count() == 0


def test_landed_files_split_into_good_and_quarantine(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    res = loads.stage_external_app_events_job(spark, root, tempfile.mkdtemp(prefix="run-"))
    lines = read_raw(spark, root, "landing_lines")
    first = lines.groupBy("source_file").agg(F.min("landed_at").alias("t"))
    body = lines.join(first, "source_file").where((F.col("landed_at") == F.col("t")) & (F.col("line_number") > 1))
    assert res.good.count() + res.quarantine.count() == body.count()
    assert res.good.select("source_file", "line_number").distinct().count() == res.good.count()


def test_tables_by_pattern_read_the_matching_staged_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = loads.read_tables_by_pattern(spark, root)
    assert {r[0] for r in got.select("_source_relation").distinct().collect()} == \
        {"stg_event_data", "stg_payment_data", "stg_signed_up_data"}
    want = sum(staging.staged(spark, root, n).count()
               for n in ("stage_event_data", "stage_payment_data", "stage_signed_up_data"))
    assert got.count() == want


def test_cluster_session_without_shared_folder_is_refused():
    from types import SimpleNamespace as Fake

    from cadence.runtime import checkpoint_root
    context = Fake(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = Fake(sparkContext=context, conf=Fake(get=lambda key, default=None: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def _landing(spark, folder, rows):
    """One source file with made-up lines."""
    spark.createDataFrame(rows, LANDING_LINES).coalesce(1).write.mode("append").parquet(folder)


def test_a_large_partition_is_written_by_several_tasks(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "table")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        write_table(spark.range(200_000, numPartitions=8).select("id", F.lit("hot").alias("day")), path, partition_by=["day"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len([f for f in os.listdir(os.path.join(path, "day=hot")) if f.endswith(".parquet")]) > 2
    assert spark.read.parquet(path).count() == 200_000
