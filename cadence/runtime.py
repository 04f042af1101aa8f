"""Session-level helpers: where jobs keep the tables they write."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    On a cluster this is ``spark.checkpoint.dir``, a folder every executor can
    reach.  A local run that names none gets a fresh scratch folder; on a
    cluster each executor would write that to its own disk, so it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the checkpoint root."""
    rid = run_id or uuid.uuid4().hex[:12]
    return os.path.join(checkpoint_root(spark), "cadence", job, rid)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` under the checkpoint folder and continue from the written copy.

    Cuts long lineage at a job-stage boundary: later stages plan against a
    short Parquet scan (with column pruning and filter pushdown), and a lost
    executor recomputes from the written files rather than from the raw
    sources.  Unlike ``DataFrame.checkpoint``, the plan runs once.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "cadence", "_materialized", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)  # ids take half the room
    return spark.read.schema(df.schema).parquet(path)
