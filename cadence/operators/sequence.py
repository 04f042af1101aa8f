"""Ordered sequences that stay parallel when one key holds a large share of rows.

``Window.partitionBy(person).orderBy(ts)`` sends every row of a person to one
task; a single monitoring device or enterprise customer then becomes one huge
task.  ``ordered_sequence`` leaves keys of ordinary size to such a window.  For
busy keys it computes the same row numbers, previous/next values and running
sums in two levels:

1. rows are split into (key, order bucket) groups - a minute of time, or a range
   of numbers - and the window runs inside each group in parallel;
2. a per-(key, bucket) summary (row count, last row, first row, sums) is
   scanned per key to give each bucket its offset and its neighbours' edge rows;
3. the summary is joined back on (key, bucket) to finish each row.

The summary has at most one row per non-empty (key, bucket), half a million for
a key that is busy every minute of a year, so its per-key scan stays small even
for the hottest key.  Only rows of one busy key within one minute share a task.  Results are exact, not approximate.

The rows are planned three times: to count keys, for the summary and for the
result.  Give it a written table if they come from another sequence.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MINUTE_MICROS = 60_000_000
BUSY_ROWS = 100_000
"""Keys with more rows than this are split into buckets."""
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 to a ``timestamp_ntz`` wall-clock value.

    Independent of the session time zone, unlike ``unix_micros``.
    """
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), ts)


def _bucket(df: DataFrame, order: str, width: int | None, descending: bool = False) -> Column:
    dtype = df.schema[order].dataType
    sign = -1 if descending else 1
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        col = F.col(order)
        if isinstance(dtype, T.TimestampType):
            col = col.cast("timestamp_ntz")
        return F.floor(epoch_micros(col) * sign / F.lit(width or MINUTE_MICROS))
    if isinstance(dtype, T.DateType):
        return F.floor(F.datediff(F.col(order), F.lit("1970-01-01").cast("date")) * sign / F.lit(width or 1))
    return F.floor(F.col(order) * sign / F.lit(width or 1024))


def ordered_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    tiebreak: Sequence[str] = (),
    *,
    number: str | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    running: Mapping[str, str] | None = None,
    carry: Mapping[str, str] | None = None,
    carry_back: Mapping[str, str] | None = None,
    bucket_width: int | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add sequence columns computed per ``keys`` in (``order``, ``tiebreak``) order.

    * ``number``: 1-based row number (bigint).
    * ``previous``: ``{out: src}`` - ``src`` of the previous row (``lag``).
    * ``following``: ``{out: src}`` - ``src`` of the next row (``lead``).
    * ``running``: ``{out: src}`` - running sum of ``src`` up to and including
      the row, NULL counting as 0.
    * ``carry``: ``{out: src}`` - ``src`` of the latest row so far (this one
      included) where it is not NULL: an exact as-of lookup.  Union probe rows
      (``src`` NULL) with reference rows (``src`` set) and each probe carries the
      latest reference row ordered before it.
    * ``carry_back``: ``{out: src}`` - the same towards later rows: ``src`` of the
      earliest row from this one on where it is not NULL.

    With ``descending`` the sequence runs from the latest row to the earliest
    (``order`` and every ``tiebreak`` column descending); "previous" and
    "carry" then look towards later rows.

    ``order`` is a timestamp, date or number; ``bucket_width`` is in its unit
    (microseconds for timestamps, default one minute); if given, all keys are split.  The ordering should be
    total - make ``tiebreak`` end in a unique column.  Rows with a NULL key or
    NULL ``order`` value get NULL in every added column.
    """
    previous = dict(previous or {})
    following = dict(following or {})
    running = dict(running or {})
    carry = dict(carry or {})
    back = dict(carry_back or {})
    keys = list(keys)
    tiebreak = list(tiebreak)
    added = ([number] if number else []) + list(previous) + list(following) + list(running) + list(carry) + list(back)
    df = df.drop(*[c for c in added if c in df.columns])

    B, RN, N, OFF, OK, BUSY = "__sq_b", "__sq_rn", "__sq_n", "__sq_off", "__sq_ok", "__sq_busy"
    ok = F.col(order).isNotNull()
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    # Rows that cannot be sequenced (NULL key or order) get NULL outputs; they
    # are spread over negative buckets by a hash so they never pile into one task.
    spread = F.lit(-1) - F.pmod(F.xxhash64(*[F.col(c) for c in [order, *tiebreak, *keys]]), F.lit(4096))
    bucket, marked = _bucket(df, order, bucket_width, descending), df.withColumn(BUSY, F.lit(True))
    if keys and bucket_width is None:
        names = [f"__sq_k{i}" for i in range(len(keys))]
        busy = df.where(ok).groupBy(*[F.col(k).alias(name) for k, name in zip(keys, names)]).agg(F.count(F.lit(1)).alias(N)).where(
            F.col(N) > BUSY_ROWS).select(*names, F.lit(True).alias(BUSY))
        same = reduce(and_, [F.col(k) == F.col(name) for k, name in zip(keys, names)])
        marked = df.join(F.broadcast(busy), same, "left").drop(*names)  # few keys can have that many rows
        bucket = F.when(F.col(BUSY), bucket).otherwise(F.lit(0))
    base = marked.select("*", ok.alias(OK), F.when(ok, bucket).otherwise(spread).alias(B))
    part = keys + [B]

    direction = (lambda c: F.col(c).desc()) if descending else (lambda c: F.col(c).asc())
    w = Window.partitionBy(*part).orderBy(direction(order), *[direction(c) for c in tiebreak])
    last_by, first_by = (F.min_by, F.max_by) if descending else (F.max_by, F.min_by)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = base.select(
        "*", F.row_number().over(w).alias(RN),
        *[F.lag(src).over(w).alias(f"__sq_lag_{out}") for out, src in previous.items()],
        *[F.lead(src).over(w).alias(f"__sq_lead_{out}") for out, src in following.items()],
        *[F.sum(F.coalesce(F.col(src), F.lit(0))).over(upto).alias(f"__sq_run_{out}")
          for out, src in running.items()],
        *[F.last(src, ignorenulls=True).over(upto).alias(f"__sq_car_{out}") for out, src in carry.items()])
    if back:
        # Read from the last row up: a frame that ends with the group is worked out anew for every row.
        onwards = Window.partitionBy(*part).orderBy(F.col(RN).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        inner = inner.select("*", *[F.last(src, ignorenulls=True).over(onwards).alias(f"__sq_bck_{out}") for out, src in back.items()])

    okey = F.struct(F.col(order), *[F.col(c) for c in tiebreak])
    aggs = [F.count(F.lit(1)).alias(N)]
    if previous:
        aggs.append(last_by(F.struct(*[F.col(s).alias(o) for o, s in previous.items()]), okey).alias("__sq_last"))
    if following:
        aggs.append(first_by(F.struct(*[F.col(s).alias(o) for o, s in following.items()]), okey).alias("__sq_first"))
    for out, src in running.items():
        aggs.append(F.sum(F.coalesce(F.col(src), F.lit(0))).alias(f"__sq_tot_{out}"))
    for out, src in carry.items():
        aggs.append(last_by(F.col(src), F.when(F.col(src).isNotNull(), okey)).alias(f"__sq_cl_{out}"))
    for out, src in back.items():
        aggs.append(first_by(F.col(src), F.when(F.col(src).isNotNull(), okey)).alias(f"__sq_cf_{out}"))
    summary = base.where(F.col(OK) & F.col(BUSY)).groupBy(*part).agg(*aggs)

    ws = Window.partitionBy(*keys).orderBy(B) if keys else Window.orderBy(B)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    after = (Window.partitionBy(*keys) if keys else Window).orderBy(F.col(B).desc()).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        "*", F.coalesce(F.sum(N).over(before), F.lit(0)).alias(OFF),
        *([F.lag("__sq_last").over(ws).alias("__sq_prev")] if previous else []),
        *([F.lead("__sq_first").over(ws).alias("__sq_next")] if following else []),
        *[F.coalesce(F.sum(f"__sq_tot_{out}").over(before), F.lit(0)).alias(f"__sq_roff_{out}")
          for out in running],
        *[F.last(f"__sq_cl_{out}", ignorenulls=True).over(before).alias(f"__sq_cp_{out}") for out in carry],
        *[F.last(f"__sq_cf_{out}", ignorenulls=True).over(after).alias(f"__sq_cn_{out}") for out in back])
    summary = summary.select(*part, N, OFF,
                             *(["__sq_prev"] if previous else []),
                             *(["__sq_next"] if following else []),
                             *[f"__sq_roff_{o}" for o in running],
                             *[f"__sq_cp_{o}" for o in carry], *[f"__sq_cn_{o}" for o in back])

    res = inner.join(summary, part, "left")
    valid = F.col(OK)
    outs = []
    if number:
        outs.append(F.when(valid, F.coalesce(F.col(OFF), F.lit(0)) + F.col(RN)).cast("bigint").alias(number))
    for out in previous:
        outs.append(F.when(valid, F.when(F.col(RN) == 1, F.col("__sq_prev")[out])
                           .otherwise(F.col(f"__sq_lag_{out}"))).alias(out))
    for out in following:
        outs.append(F.when(valid, F.when(F.col(RN) == F.col(N), F.col("__sq_next")[out])
                           .otherwise(F.col(f"__sq_lead_{out}"))).alias(out))
    for out in running:
        outs.append(F.when(valid, F.coalesce(F.col(f"__sq_roff_{out}"), F.lit(0)) + F.col(f"__sq_run_{out}")).alias(out))
    for out in carry:
        outs.append(F.when(valid, F.coalesce(F.col(f"__sq_car_{out}"), F.col(f"__sq_cp_{out}"))).alias(out))
    for out in back:
        outs.append(F.when(valid, F.coalesce(F.col(f"__sq_bck_{out}"), F.col(f"__sq_cn_{out}"))).alias(out))
    return res.select(*df.columns, *outs)
