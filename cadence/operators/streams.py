"""Activity streams: one row per event in a fixed ten-column schema.

``to_activity_rows`` packs a staged table into the stream schema (the staged
``feature_*`` columns become one JSON object), ``number_occurrences`` adds each
row's position and the time of the next same activity per person, and
``filter_cohort`` selects all, first, last or n-th occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.sequence import ordered_sequence

STREAM_COLUMNS = [
    "activity_id", "anonymous_customer_id", "customer", "activity", "ts",
    "revenue_impact", "link", "feature_json", "activity_occurrence", "activity_repeated_at",
]
REVENUE_TYPE = "decimal(18,2)"
FEATURE_PREFIX = "feature_"


def person_key() -> Column:
    """The person a row belongs to: its customer, else its device."""
    return F.coalesce(F.col("customer"), F.col("anonymous_customer_id"))


def features_json(df: DataFrame) -> Column:
    """JSON object of the row's ``feature_*`` values, keyed without the prefix."""
    cols = [c for c in df.columns if c.startswith(FEATURE_PREFIX)]
    if not cols:
        return F.lit(None).cast("string")
    return F.to_json(F.struct(*[F.col(c).alias(c[len(FEATURE_PREFIX):]) for c in cols]))


def to_activity_rows(staged: DataFrame, revenue: str | None = None, link: str | None = None) -> DataFrame:
    """Staged rows in stream column order, without occurrence columns yet."""
    rev = F.col(revenue).cast(REVENUE_TYPE) if revenue else F.lit(None).cast(REVENUE_TYPE)
    lnk = F.col(link).cast("string") if link else F.lit(None).cast("string")
    return staged.select(
        F.col("activity_id"), F.col("anonymous_customer_id"), F.col("customer"),
        F.col("activity"), F.col("ts"), rev.alias("revenue_impact"), lnk.alias("link"),
        features_json(staged).alias("feature_json"),
    )


def number_occurrences(rows: DataFrame, person: Column | None = None) -> DataFrame:
    """Add ``activity_occurrence`` and ``activity_repeated_at`` per (activity, person).

    Order is (ts, activity_id).  Rows without a person or a time get NULL.
    Computed with the skew-safe ordered sequence, so a heavy person does not
    become a single task.
    """
    p = person if person is not None else person_key()
    keyed = rows.withColumn("__person", p)
    out = ordered_sequence(keyed, ["activity", "__person"], "ts", ["activity_id"],
                           number="activity_occurrence",
                           following={"activity_repeated_at": "ts"})
    cols = [c for c in STREAM_COLUMNS if c in out.columns]
    extra = [c for c in out.columns if c not in cols and c != "__person"]
    return out.select(*cols, *extra)


def build_stream(staged: DataFrame, revenue: str | None = None, person: Column | None = None,
                 require_time: bool = True) -> DataFrame:
    """Staged table to a numbered activity stream."""
    rows = to_activity_rows(staged, revenue)
    if require_time:
        rows = rows.where(F.col("ts").isNotNull())
    return number_occurrences(rows, person).select(*STREAM_COLUMNS)


COHORT_FILTERS = ("all", "first", "last", "nth")


def filter_cohort(stream: DataFrame, cohort_filter: str = "all", nth_occurrence: int = 1) -> DataFrame:
    """Keep every row, the first, the last or the n-th occurrence per person."""
    if cohort_filter == "all":
        return stream
    if cohort_filter == "first":
        return stream.where(F.col("activity_occurrence") == 1)
    if cohort_filter == "last":
        return stream.where(F.col("activity_occurrence").isNotNull() & F.col("activity_repeated_at").isNull())
    if cohort_filter == "nth":
        return stream.where(F.col("activity_occurrence") == nth_occurrence)
    raise ValueError(f"unknown cohort filter {cohort_filter!r}; use one of {COHORT_FILTERS}")
