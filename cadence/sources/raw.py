"""Declared schemas of the raw source tables and a reader that enforces them.

Reading with a declared schema (instead of inferring it) keeps types stable
when files are added, and lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()
_L = T.LongType()

EVENT_DATA = T.StructType([
    T.StructField("uuid", _S),
    T.StructField("hash_email", _S),
    T.StructField("distinct_id", _S),
    T.StructField("ts", _TS),
    T.StructField("event", _S),
    T.StructField("path", _S),
    T.StructField("session_id", _S),
    T.StructField("current_url", _S),
    T.StructField("properties", _S),
    T.StructField("received_at", _TS),
])

MODEL_USAGE = T.StructType([
    T.StructField("uuid", _S),
    T.StructField("email", _S),
    T.StructField("anonymous_customer_id", _S),
    T.StructField("ts", _TS),
    T.StructField("apiinitiated", T.BooleanType()),
    T.StructField("model", _S),
    T.StructField("completion_tokens", _L),
    T.StructField("prompt_token", _L),
])

PAYMENT_DATA = T.StructType([
    T.StructField("anonymous_customer_id", _S),
    T.StructField("unique_id", _S),
    T.StructField("webhook_type", _S),
    T.StructField("created_at", _S),
    T.StructField("payment_status", _S),
    T.StructField("total_amount", T.DecimalType(18, 2)),
    T.StructField("email", _S),
])

SIGNED_UP_DATA = T.StructType([
    T.StructField("unique_id", _S),
    T.StructField("anonymous_customer_id", _S),
    T.StructField("customer", _S),
    T.StructField("signedup_at", _S),
    T.StructField("hash_email", _S),
])

LANDING_LINES = T.StructType([
    T.StructField("source_file", _S),
    T.StructField("line_number", _L),
    T.StructField("line", _S),
    T.StructField("landed_at", _TS),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "event_data": EVENT_DATA,
    "model_usage": MODEL_USAGE,
    "payment_data": PAYMENT_DATA,
    "signed_up_data": SIGNED_UP_DATA,
    "landing_lines": LANDING_LINES,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read any Parquet table in ``root``; raw tables get their declared schema."""
    if name in RAW_SCHEMAS:
        return read_raw(spark, root, name)
    return spark.read.parquet(table_path(root, name))
