"""Continuous staging of product events with de-duplication by event id.

Raw event files landing in ``source_dir`` are read as a stream, staged, and
de-duplicated by ``activity_id`` with Spark's streaming ``dropDuplicates``:
the ids already emitted live in the checkpointed state store, so a repeated
delivery is dropped however late it arrives (no watermark - lateness never
drops a row).  The file sink and the checkpoint together give exactly-once
output across stops and restarts.  For very large id sets configure the
RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) on the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators.staging import stage_event_data
from cadence.sources.raw import EVENT_DATA


def staged_event_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(EVENT_DATA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source_dir)
    return stage_event_data(raw, dedupe=False).dropDuplicates(["activity_id"])


def run_event_dedup(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Process every file available now, then stop; rerun to pick up new files."""
    q = (staged_event_stream(spark, source_dir, max_files_per_trigger).writeStream
         .format("parquet").option("path", target_dir).option("checkpointLocation", checkpoint_dir)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
