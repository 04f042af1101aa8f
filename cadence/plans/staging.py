"""Staging jobs: raw table -> staged table written to storage, with validation.

Each job reads its raw table with the declared schema, stages it, writes the
staged table, and writes a validation summary with one failure count per
declared rule (unique / not-null), computed in one fused scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cadence.operators.audit import audit
from cadence.operators.staging import STAGERS, STAGING_RULES
from cadence.runtime import job_dir
from cadence.sources.raw import read_raw
from cadence.sources.sinks import write_and_read


def staged(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The staged form of a raw table, as a lazy plan (nothing is written)."""
    source, fn = STAGERS[name]
    return fn(read_raw(spark, root, source))


def staged_all(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: staged(spark, root, name) for name in STAGERS}


@dataclass
class StageRun:
    table: DataFrame
    validation: DataFrame


def run_staging(spark: SparkSession, root: str, name: str, out_dir: str) -> StageRun:
    """Stage raw table ``name`` into ``out_dir/table`` and validate it."""
    table = write_and_read(spark, staged(spark, root, name), os.path.join(out_dir, "table"))
    rules = [(name, c, r) for c, r in STAGING_RULES[name]]
    validation = write_and_read(spark, audit({name: table}, rules), os.path.join(out_dir, "validation"))
    return StageRun(table, validation)


def _job(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return run_staging(spark, root, name, job_dir(spark, name)).table
    run.__name__ = name
    run.__doc__ = f"Run the {name} staging job and return the written staged table."
    return run


stage_event_data = _job("stage_event_data")
stage_model_usage = _job("stage_model_usage")
stage_payment_data = _job("stage_payment_data")
stage_signed_up_data = _job("stage_signed_up_data")
