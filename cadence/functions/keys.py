"""Surrogate keys for streams whose sources carry no id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.operators.sequence import EPOCH_NTZ


def key_text(col: Column, dtype: T.DataType | None = None) -> Column:
    """Stable text of a value for hashing; no session setting changes it.

    Timestamps read 'yyyy-MM-dd HH:mm:ss.SSSSSS', instants in UTC.
    """
    if isinstance(dtype, T.TimestampType):
        col, dtype = F.timestamp_add("MICROSECOND", F.unix_micros(col), F.expr(EPOCH_NTZ)), T.TimestampNTZType()
    if isinstance(dtype, T.TimestampNTZType):
        text = col.cast("string")  # leaves out trailing zeros of the fraction, and a whole second's point
        return F.rpad(F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0")
    return col.cast("string")


def surrogate_key(cols: list[Column], null_text: str = "", dtypes: list | None = None) -> Column:
    """Lower-case hex MD5 of the fields as text joined by '-'.

    A NULL field is written as ``null_text``.  Field order matters, and as with
    any delimiter join ('a-b', 'c') and ('a', 'b-c') collide.
    """
    dtypes = dtypes or [None] * len(cols)
    parts = [F.coalesce(key_text(c, t), F.lit(null_text)) for c, t in zip(cols, dtypes)]
    return F.md5(F.concat_ws("-", *parts))
