"""Identity resolution: which customer a device belonged to, and when.

1. ``identity_events`` - staged rows that carry both a device (or billing) id
   and a customer, numbered per (device, customer) pair.
2. ``change_summary`` - per device: last identity event, distinct customers.
3. ``time_windows`` - per device, the first sighting of each customer opens a
   window ``(start, end]``; the next customer's sighting (minus a grace
   period) closes it.  The first window starts at 1970-01-01 and the last ends
   at 2200-01-01.  A device seen as A, then B, then A again keeps only the
   first sightings, so it ends with B.
4. ``resolve`` - rows without a customer take the customer of the device's
   window that contains their time; then occurrences are numbered per person.

Step 4 is an as-of lookup, not a range join: windows are ranked per device by
start, each row counts the windows that started before it (the skew-safe
ordered sequence), and the window with that rank is fetched by an equi-join.
No device's rows are ever paired with all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.sequence import ordered_sequence
from cadence.operators.staging import IDENTIFY
from cadence.operators.streams import STREAM_COLUMNS, number_occurrences
from cadence.runtime import materialize

WINDOW_OPEN = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
WINDOW_CLOSE = "TIMESTAMP_NTZ'2200-01-01 00:00:00'"
IDENTITY_COLUMNS = ["activity", "anonymous_customer_id", "customer", "activity_id", "ts"]
WINDOW_COLUMNS = ["anonymous_customer_id", "customer", "identity_timestamp", "window_start", "window_end"]


def identity_rows(staged: DataFrame, activity: str | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """Rows of one staged table that identify a device as a customer, with the columns ``keep`` besides the usual ones."""
    df = staged if activity is None else staged.where(F.col("activity") == activity)
    return df.where(F.col("anonymous_customer_id").isNotNull() & F.col("customer").isNotNull()
                    & F.col("ts").isNotNull()).select(*IDENTITY_COLUMNS, *keep)


def identity_union(sources: Iterable[DataFrame]) -> DataFrame:
    """Identity rows of several sources as one table (no numbering)."""
    sources = list(sources)
    union = sources[0]
    for s in sources[1:]:
        union = union.unionByName(s)
    return union


def identity_events(sources: Iterable[DataFrame]) -> DataFrame:
    """Union of identity rows with ``identity_sequence`` per (device, customer) by (ts, id)."""
    return ordered_sequence(identity_union(sources), ["anonymous_customer_id", "customer"], "ts", ["activity_id"],
                            number="identity_sequence")


def default_identity_sources(stg_payments: DataFrame, stg_events: DataFrame,
                             stg_signups: DataFrame) -> list[DataFrame]:
    """Payments, ``identify`` events and sign-ups, each with both ids present."""
    return [identity_rows(stg_payments), identity_rows(stg_events, IDENTIFY), identity_rows(stg_signups)]


def change_summary(events: DataFrame) -> DataFrame:
    """Per device: last identity event, distinct customers (count and sorted list), events.

    Aggregates (device, customer) pairs first, so the list is built from
    distinct pairs and hot devices are combined map-side.
    """
    pairs = events.groupBy("anonymous_customer_id", "customer").agg(
        F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("anonymous_customer_id").agg(
        F.max("last_ts").alias("last_identity_event"),
        F.count("customer").cast("bigint").alias("customer_count"),
        F.array_join(F.array_sort(F.collect_list("customer")), ", ").alias("customers"),
        F.sum("n").cast("bigint").alias("total_identity_events"),
    )


def first_sightings(events: DataFrame) -> DataFrame:
    """The earliest identity row, by (ts, activity_id), of each (device, customer)."""
    first = events.groupBy("anonymous_customer_id", "customer").agg(
        F.min(F.struct("ts", "activity_id")).alias("f"))
    return first.select("anonymous_customer_id", "customer",
                        F.col("f.ts").alias("ts"), F.col("f.activity_id").alias("activity_id"))


def time_windows(events: DataFrame, grace_minutes: int = 30) -> DataFrame:
    """Identity windows ``(window_start, window_end]`` per (device, customer)."""
    first = first_sightings(events)
    seq = ordered_sequence(first, ["anonymous_customer_id"], "ts", ["activity_id"],
                           number="__k", following={"__next": "ts"})
    grace = F.lit(-grace_minutes)
    return seq.select(
        "anonymous_customer_id", "customer", F.col("ts").alias("identity_timestamp"),
        F.when(F.col("__k") == 1, F.expr(WINDOW_OPEN))
        .otherwise(F.timestamp_add("MINUTE", grace, F.col("ts"))).alias("window_start"),
        F.coalesce(F.timestamp_add("MINUTE", grace, F.col("__next")), F.expr(WINDOW_CLOSE)).alias("window_end"),
    )


def attribute(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Fill a missing ``customer`` from the device's window with start < ts <= end.

    A row that already names a customer keeps it; a NULL device matches nothing.
    Rows to attribute and window starts go through one ordered sequence per
    device; each row carries the latest window that started strictly before it
    (rows sort before windows at equal times, and windows with the same start
    by their end) and takes its customer if the row's time is within that
    window's end.
    """
    need = F.col("customer").isNull() & F.col("anonymous_customer_id").isNotNull() & F.col("ts").isNotNull()
    cols = rows.columns
    probes = rows.where(need).select(*cols, F.lit(0).alias("__kind"), F.col("activity_id").alias("__tie"),
                                     F.col("ts").alias("__time"),
                                     F.lit(None).cast("struct<e:timestamp_ntz,c:string>").alias("__win"))
    wins = windows.where(F.col("anonymous_customer_id").isNotNull()).select(
        *[(F.col("anonymous_customer_id") if c == "anonymous_customer_id" else F.lit(None).cast(t)).alias(c)
          for c, t in rows.dtypes],
        F.lit(1).alias("__kind"), F.col("customer").alias("__tie"), F.col("window_start").alias("__time"),
        F.struct(F.col("window_end").alias("e"), F.col("customer").alias("c")).alias("__win"))
    seq = ordered_sequence(probes.unionByName(wins), ["anonymous_customer_id"], "__time",
                           ["__kind", "__win", "__tie"], carry={"__w": "__win"})
    found = seq.where(F.col("__kind") == 0).select(
        *[F.coalesce(F.col("customer"), F.when(F.col("ts") <= F.col("__w.e"), F.col("__w.c"))).alias(c)
          if c == "customer" else F.col(c) for c in cols])
    return rows.where(~need).unionByName(found)


def resolve(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Attributed stream rows with occurrences numbered per (activity, person)."""
    base = rows.select(*[c for c in STREAM_COLUMNS if c in rows.columns and c not in
                         ("activity_occurrence", "activity_repeated_at")])
    return number_occurrences(materialize(attribute(base, windows), "attributed")).select(*STREAM_COLUMNS)


def relabelled(rows: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Devices whose windows differ between two states, and their ``rows`` that the new state gives another customer.

    A device differs if any window was added, removed or changed.  Rows that
    name a customer themselves keep it in both states and never count.
    """
    device = "anonymous_customer_id"
    whole = F.struct(*[c for c in WINDOW_COLUMNS if c != device])
    state = lambda windows, of: windows.select(device, whole.alias("window"), F.lit(of).alias("of"))
    differ = state(before, 0).unionByName(state(after, 1)).groupBy(device, "window").agg(
        F.count_if(F.col("of") == 0).alias("old"), F.count_if(F.col("of") == 1).alias("new")).groupBy(device).agg(
        F.sum("old").alias("windows_before"), F.sum("new").alias("windows_after"), F.bool_or(F.col("old") != F.col("new")).alias("differs"))
    changed = materialize(differ.where("differs").drop("differs"), "changed_devices")

    open_ = rows.where(F.col("customer").isNull()).select("activity_id", device, "customer", "ts").join(changed.select(device), device, "left_semi")
    once = materialize(attribute(open_, before), "attributed").withColumnRenamed("customer", "was").withColumn("customer", F.lit(None).cast("string"))
    moved = attribute(once, after).where(~F.col("customer").eqNullSafe(F.col("was")))
    found = moved.groupBy(device).agg(F.count("*").alias("relabelled_rows"), F.min("ts").alias("relabelled_from"), F.max("ts").alias("relabelled_to"))
    return changed.join(found, device, "left").select(device, "windows_before", "windows_after", F.coalesce("relabelled_rows", F.lit(0)).cast("bigint").alias("relabelled_rows"),
                                                      "relabelled_from", "relabelled_to")
