"""Typed loads of text-typed raw tables, with bad rows set aside, not dropped."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.timestamps import parse_iso_local, parse_utc_millis
from cadence.operators.reshape import empty_to_null
from cadence.operators.sequence import EPOCH_NTZ


@dataclass
class Loaded:
    """Rows that loaded, and the rows set aside with a ``reason``."""
    table: DataFrame
    quarantine: DataFrame


def load_payment_webhooks(raw: DataFrame) -> Loaded:
    """Payment webhooks with ``created_ts`` parsed; rows whose time does not parse
    go to quarantine.  Empty text becomes NULL; quotes and case are kept."""
    clean = empty_to_null(raw).withColumn("created_ts", parse_utc_millis(F.col("created_at")))
    reason = (F.when(F.col("created_at").isNull(), F.lit("missing created_at"))
              .otherwise(F.lit("unparsable created_at")))
    table = clean.where(F.col("created_ts").isNotNull()).select(
        "anonymous_customer_id", "unique_id", "webhook_type", "created_ts", "payment_status",
        "total_amount", "email")
    quarantine = clean.where(F.col("created_ts").isNull()).select(
        *raw.columns, reason.alias("reason"))
    return Loaded(table, quarantine)


def load_signups(raw: DataFrame) -> DataFrame:
    """Sign-ups with ``signedup_ts`` parsed (NULL when it does not parse), '' as NULL."""
    clean = empty_to_null(raw)
    return clean.select("unique_id", "anonymous_customer_id", "customer",
                        parse_iso_local(F.col("signedup_at")).alias("signedup_ts"), "hash_email")


def _utc_instant(text: Column, fmt: str) -> Column:
    """The instant that ``text`` names, in UTC unless the format has a zone; NULL when it does not match."""
    if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", fmt)):
        text, fmt = F.concat(text, F.lit(" +0000")), fmt + " Z"
    return F.try_to_timestamp(text, F.lit(fmt))


def load_seed(spark, path: str, schema, timestamp_formats: dict[str, list[str]] | None = None) -> DataFrame:
    """Typed load of a CSV file with a header: doubled quotes escape quotes and an
    empty field is NULL.  Columns named in ``timestamp_formats`` are read as text
    and parsed with the first of their formats that matches.  They become UTC wall
    clock (``timestamp_ntz``); text without a zone already is."""
    from pyspark.sql import types as T

    formats = timestamp_formats or {}
    text_schema = T.StructType([T.StructField(f.name, T.StringType() if f.name in formats else f.dataType)
                                for f in schema.fields])
    raw = (spark.read.schema(text_schema).option("header", True).option("escape", '"')
           .option("nullValue", "").option("emptyValue", None).option("mode", "PERMISSIVE").csv(path))
    cols = []
    for f in schema.fields:
        if f.name in formats:
            parsed = F.coalesce(*[_utc_instant(F.col(f.name), fmt) for fmt in formats[f.name]])
            cols.append(F.timestamp_add("MICROSECOND", F.unix_micros(parsed), F.expr(EPOCH_NTZ)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return raw.select(*cols)
