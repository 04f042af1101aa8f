"""Writing tables: plain, clustered by partition columns, and keyed upserts.

Parquet has no ``MERGE``, so ``upsert`` is the declarative equivalent (anti
join plus union) and callers write its result as a new table version; see
``cadence.operators.incremental`` for the versioned, idempotent commits.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

def write_table(df: DataFrame, path: str, *, partition_by: Sequence[str] = (),
                sort_within: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet, optionally partitioned and sorted within files.

    By default the target must not exist yet: jobs write each result to a
    fresh folder and never delete earlier output.

    Partitioned writes first cluster rows by the partition columns so each task
    writes few files, and a large partition is split over several tasks; ``sort_within`` orders rows inside each file so that
    min/max statistics prune row groups for range filters.
    """
    out = df
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    if partition_by or sort_within:
        out = out.sortWithinPartitions(*partition_by, *sort_within)
    writer = out.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, **kw) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table, cutting lineage."""
    write_table(df, path, **kw)
    return spark.read.schema(df.schema).parquet(path) if not kw.get("partition_by") \
        else spark.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    _, fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _read_text(spark: SparkSession, path: str) -> str | None:
    jvm, fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file atomically; returns False if it already exists.

    The text is written to a temporary name and renamed into place, so a
    reader sees either no file or the whole file.  An existing file is never
    replaced.
    """
    jvm, fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        return False
    tmp = jvm.org.apache.hadoop.fs.Path(path + "." + uuid.uuid4().hex[:8] + ".tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return bool(fs.rename(tmp, hpath))


def upsert(current: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``current`` whose key is not in ``updates``, plus all of ``updates``.

    Keys compare null-safely.  This is the declarative form of MERGE for
    immutable files: a left anti join followed by a union by name.
    """
    if current is None:
        return updates
    cond: Column | None = None
    for k in keys:
        c = current[k].eqNullSafe(updates[k])
        cond = c if cond is None else cond & c
    kept = current.join(updates, cond, "left_anti")
    return kept.unionByName(updates.select(*current.columns))
