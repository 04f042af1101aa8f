"""Parsing text times and epoch numbers into ``timestamp_ntz`` (UTC wall clock).

A format is checked with a regular expression before casting, because a plain
cast accepts more than the format allows (for example it ignores a trailing
zone).  Invalid calendar values (month 13) still come back NULL from
``try_cast``.  None of these depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.operators.sequence import EPOCH_NTZ, epoch_micros

# 'yyyy-MM-dd HH:mm:ss.SSS Z' or ISO 'yyyy-MM-ddTHH:mm:ss.SSSZ', both in UTC.
UTC_MILLIS_TEXT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                   r"( [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3} Z|T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z)\z")
# ISO local time 'yyyy-MM-ddTHH:mm:ss' with an optional fraction of up to six digits.
ISO_LOCAL_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?\z"
# 'yyyy-MM-dd HH:mm:ss.SSSSSS'.
MICROS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{6}\z"


def _checked_cast(col: Column, pattern: str, body: Column | None = None) -> Column:
    text = col if body is None else body
    return F.when(col.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_utc_millis(col: Column) -> Column:
    """Millisecond UTC text in either webhook format; NULL when it does not parse."""
    return _checked_cast(col, UTC_MILLIS_TEXT, F.substring(col, 1, 23))


def parse_iso_local(col: Column) -> Column:
    """ISO local text with an optional fraction; NULL when it does not parse."""
    return _checked_cast(col, ISO_LOCAL_TEXT)


def parse_micros_text(col: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSSSSS' text; NULL when it does not parse."""
    return _checked_cast(col, MICROS_TEXT)


_EPOCH_FACTORS = {"seconds": 1_000_000, "milliseconds": 1_000, "microseconds": 1}


def from_unixtimestamp(epochs: Column, fmt: str = "seconds") -> Column:
    """Epoch seconds, milliseconds or microseconds to a UTC ``timestamp_ntz``; NULL when out of range."""
    if fmt not in _EPOCH_FACTORS:
        raise ValueError(f"unknown epoch format {fmt!r}; use one of {sorted(_EPOCH_FACTORS)}")
    micros = F.try_multiply(epochs.try_cast("decimal(30,6)"), F.lit(_EPOCH_FACTORS[fmt])).try_cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH_NTZ))


def to_unixtimestamp(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 to a ``timestamp_ntz``, rounded down."""
    return F.floor(epoch_micros(ts) / F.lit(1_000_000)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds with the fraction, as a double."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours with the fraction, as a double (one division of microseconds)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)


def wall_clock(t: dt.datetime) -> Column:
    """A literal ``timestamp_ntz`` that reads like ``t`` whatever the session time zone is."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
