"""Temporal joins between two activity streams of the same person.

``temporal_join(cohort, target, join_type, window)`` keeps every cohort row
and attaches either one picked target row (first/last) or an aggregate of the
matching targets, for twelve relations in time: ever, before, after and in
between the person's consecutive cohort rows.

Plan.  A range join "then rank" pairs every cohort row with every target of
the person, which is quadratic for heavy users.  Instead every question is
reduced to *what lies before and after a probe time*:

* targets and probe rows go through one skew-safe ordered sequence per person
  (``ordered_sequence``), in which a probe sorts before targets at equal time
  for a strict bound and after them for an inclusive one;
* an aggregate has a probe at each end of its range.  Both know the number and
  revenue of the targets before them, the first one also the next target and the
  last one the latest.  Differences give the result, and nothing is joined back;
* several joins on one cohort share a single sequence: each has targets and
  probes of its own in it;
* a pick needs one probe only: cohort rows ride through the sequence and carry the
  latest target before them, or - with the sequence run from the latest row
  down - the earliest target after them (an as-of lookup).

"Ever" joins need no order at all and use a per-person aggregate, which Spark
combines map-side before the shuffle.  Bounds: comparisons with the cohort
time and with the next cohort time are strict, window edges are inclusive.
``first_before`` takes the person's first-ever target and matches only when it
falls inside the window, even if later targets do.  ``max_target_occurrence``
assumes the target stream's occurrences are numbered per the same person key
as the join, as ``number_occurrences`` does.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.sequence import ordered_sequence
from cadence.operators.streams import STREAM_COLUMNS, filter_cohort, person_key

JOIN_TYPES = (
    "first_ever", "last_ever", "aggregate_all_ever",
    "first_before", "last_before", "aggregate_before",
    "first_after", "last_after", "aggregate_after",
    "first_in_between", "last_in_between", "aggregate_in_between",
)
_MIN_TS = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"
_MAX_TS = "TIMESTAMP_NTZ'9999-12-31 23:59:59.999999'"
_UNITS = {"second": "SECOND", "minute": "MINUTE", "hour": "HOUR", "day": "DAY",
          "week": "WEEK", "month": "MONTH", "quarter": "QUARTER", "year": "YEAR"}
_NO_WINDOW = (None, "", "all", "unlimited")
_SUM_TYPE = "decimal(28,2)"


def parse_window(window) -> tuple[int, str] | None:
    """'7 days' -> (7, 'DAY'); 'all', 'unlimited' or None -> None."""
    if isinstance(window, str):
        window = window.strip().lower()
    if window in _NO_WINDOW:
        return None
    m = re.fullmatch(r"(\d+)\s*([a-z]+?)s?", str(window))
    if not m or m.group(2) not in _UNITS:
        raise ValueError(f"window must look like '7 days', got {window!r}")
    return int(m.group(1)), _UNITS[m.group(2)]


def _shift(ts: Column, window: tuple[int, str], sign: int) -> Column:
    n, unit = window
    return F.timestamp_add(unit, F.lit(sign * n), ts)


def _targets(target: DataFrame, key: Column) -> DataFrame:
    return (target.withColumn("join_key", key)
            .where(F.col("join_key").isNotNull() & F.col("ts").isNotNull())
            .select("join_key",
                    F.col("activity_id").alias("t_id"), F.col("ts").alias("t_ts"),
                    F.col("feature_json").alias("t_features"),
                    F.col("activity_occurrence").cast("bigint").alias("t_occ"),
                    F.coalesce(F.col("revenue_impact").cast("decimal(18,2)"),
                               F.lit(0).cast("decimal(18,2)")).alias("t_rev")))


_PAYLOAD = ("t_id", "t_ts", "t_features", "t_occ")


def _ever_summary(c: DataFrame, t: DataFrame) -> DataFrame:
    order = F.struct("t_ts", "t_id")
    payload = F.struct(*_PAYLOAD)
    s = t.groupBy("join_key").agg(
        F.count(F.lit(1)).alias("__cnt"),
        F.min_by(payload, order).alias("__first"),
        F.max_by(payload, order).alias("__last"),
        F.sum("t_rev").cast(_SUM_TYPE).alias("__rev"),
        F.max("t_occ").alias("__mocc"),
    )
    return c.join(s, "join_key", "left")


def _bounds(join_type: str, w) -> tuple[tuple[Column, Column], tuple[Column, Column]]:
    """(time, inclusive) of both ends of the range in which ``join_type`` looks for targets.

    Targets up to the first end are outside, those up to the second inside; an
    inclusive end counts targets at its very time.  ``first_before`` looks at all
    targets, as it takes the person's first one or none.
    """
    ts, strict, incl = F.col("ts"), F.lit(False), F.lit(True)
    start, end = (F.expr(_MIN_TS), strict), (F.expr(_MAX_TS), incl)
    if join_type.endswith("_before") and join_type != "first_before":
        return (_shift(ts, w, -1), strict) if w else start, (ts, strict)
    if join_type.endswith("_after"):
        return (ts, incl), (_shift(ts, w, 1), incl) if w else end
    if join_type.endswith("_in_between"):
        return (ts, incl), (F.coalesce("next_cohort_ts", F.expr(_MAX_TS)), F.isnull("next_cohort_ts"))
    return start, end


def _spans(c: DataFrame, joins: Sequence[tuple[DataFrame, str, tuple[int, str] | None]]) -> DataFrame:
    """``c`` with ``__s0``, ``__s1``, ...: for each of ``joins`` (targets, join type, window) what its range holds.

    A span has the number ``n`` and ``revenue`` of the targets, and the ``first``
    and ``last`` one; it is NULL for a row without a person.  All joins go through
    one sequence, keyed by person and join.
    """
    kind_of = joins[0][0].select(F.struct(*_PAYLOAD).alias("p")).schema["p"].dataType.simpleString()
    keyed, own = c.where(F.col("join_key").isNotNull()), F.struct(*c.columns)
    row_of = c.select(own.alias("r")).schema["r"].dataType.simpleString()
    zero, parts = F.lit(0).cast("decimal(18,2)"), []
    for i, (t, join_type, w) in enumerate(joins):
        for high, (time, inclusive) in enumerate(_bounds(join_type, w)):
            parts.append(keyed.select(
                "join_key", F.lit(i).alias("__join"), time.alias("__time"), F.when(inclusive, F.lit(2)).otherwise(F.lit(0)).alias("__kind"),
                F.col("activity_id").alias("__tie"), F.lit(high).alias("__high"), F.lit(0).alias("__w"), zero.alias("__rev"),
                F.lit(None).cast(kind_of).alias("__t"), (F.lit(None).cast(row_of) if i or high else own).alias("__row")))
        parts.append(t.select(
            "join_key", F.lit(i).alias("__join"), F.col("t_ts").alias("__time"), F.lit(1).alias("__kind"), F.col("t_id").alias("__tie"),
            F.lit(None).cast("int").alias("__high"), F.lit(1).alias("__w"), F.col("t_rev").alias("__rev"),
            F.struct(*_PAYLOAD).cast(kind_of).alias("__t"), F.lit(None).cast(row_of).alias("__row")))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    seq = ordered_sequence(union, ["join_key", "__join"], "__time", ["__kind", "__tie", "__high"], running={"__n": "__w", "__cum": "__rev"},
                           carry={"__last": "__t"}, carry_back={"__next": "__t"}).where(F.col("__kind") != 1)
    at = lambda i, high, value: F.first(F.when((F.col("__join") == i) & (F.col("__high") == high), F.col(value)), ignorenulls=True)
    ends = seq.groupBy("join_key", "__tie").agg(F.first("__row", ignorenulls=True).alias("__row"), *(
        F.struct((at(i, 1, "__n") - at(i, 0, "__n")).alias("n"), (at(i, 1, "__cum") - at(i, 0, "__cum")).cast(_SUM_TYPE).alias("revenue"),
                 at(i, 0, "__next").alias("first"), at(i, 1, "__last").alias("last")).alias(f"__s{i}") for i in range(len(joins))))
    found = ends.select("__row.*", *(f"__s{i}" for i in range(len(joins))))
    return found.unionByName(c.where(F.col("join_key").isNull()), allowMissingColumns=True)


def _carry_latest(c: DataFrame, t: DataFrame, time: Column, inclusive: Column, forward: bool = False) -> DataFrame:
    """Each cohort row with ``__pick``: the person's latest target before ``time``
    or, with ``forward``, the earliest target after it.

    Cohort rows enter one ordered sequence per person as probes that keep
    all their columns; targets carry their payload, and each probe carries
    the nearest target on its side (strictly, or including equal times when
    ``inclusive``).  Looking forward runs the sequence from the latest row
    down.  No join back to the cohort is needed.
    """
    payload = F.struct(*_PAYLOAD)
    ptype = t.select(payload.alias("p")).schema["p"].dataType.simpleString()
    # Probe rank against targets (rank 1) at equal times: after them when inclusive.
    before, after = (2, 0) if forward else (0, 2)
    probes = c.where(F.col("join_key").isNotNull()).select(
        *c.columns, time.alias("__time"), F.when(inclusive, F.lit(after)).otherwise(F.lit(before)).alias("__kind"),
        F.col("activity_id").alias("__tie"), F.lit(None).cast(ptype).alias("__t"))
    dtypes = dict(c.dtypes)
    targets = t.select(*[F.col("join_key") if col == "join_key" else F.lit(None).cast(dtypes[col]).alias(col)
                         for col in c.columns],
                       F.col("t_ts").alias("__time"), F.lit(1).alias("__kind"), F.col("t_id").alias("__tie"),
                       payload.alias("__t"))
    seq = ordered_sequence(probes.unionByName(targets), ["join_key"], "__time", ["__kind", "__tie"],
                           carry={"__pick": "__t"}, descending=forward)
    found = seq.where(F.col("__kind") != 1).select(*c.columns, "__pick")
    unkeyed = c.where(F.col("join_key").isNull()).select(*c.columns, F.lit(None).cast(ptype).alias("__pick"))
    return found.unionByName(unkeyed)


def _aggregated(span: Column) -> list[Column]:
    has, zero = span["n"] > 0, F.lit(0).cast(_SUM_TYPE)
    return [F.when(has, span["n"]).otherwise(F.lit(0)).cast("bigint").alias("__count"), F.when(has, span["first"]["t_ts"]).alias("__fts"),
            F.when(has, span["last"]["t_ts"]).alias("__lts"), F.when(has, span["last"]["t_occ"]).alias("__maxocc"),
            F.when(has, span["revenue"]).otherwise(zero).alias("__revsum")]


def _picked(span: Column, join_type: str, w) -> list[Column]:
    """The first or last target of a span; ``first_before`` only takes the person's first one, if it is early and late enough."""
    pick, ts = span["first" if join_type.startswith("first_") else "last"], F.col("ts")
    match = span["n"] > 0
    if join_type == "first_before":
        match = match & (pick["t_ts"] < ts) & (pick["t_ts"] >= _shift(ts, w, -1) if w else F.lit(True))
    return [pick.alias("__t"), F.coalesce(match, F.lit(False)).alias("__m")]


def _match(c: DataFrame, t: DataFrame, join_type: str, w) -> DataFrame:
    ts = F.col("ts")
    nxt = F.col("next_cohort_ts") if "next_cohort_ts" in c.columns else None
    strict, incl = F.lit(False), F.lit(True)

    if join_type in ("first_ever", "last_ever", "aggregate_all_ever", "first_before") or \
            (join_type == "last_after" and w is None):
        j = _ever_summary(c, t)
        if join_type == "aggregate_all_ever":
            return j.select(*c.columns, F.coalesce("__cnt", F.lit(0)).alias("__count"),
                            F.col("__first.t_ts").alias("__fts"), F.col("__last.t_ts").alias("__lts"),
                            F.col("__mocc").alias("__maxocc"),
                            F.coalesce("__rev", F.lit(0).cast(_SUM_TYPE)).alias("__revsum"))
        pick = F.col("__last") if join_type in ("last_ever", "last_after") else F.col("__first")
        m = pick.isNotNull()
        if join_type == "first_before":
            m = m & (pick["t_ts"] < ts)
            if w is not None:
                m = m & (pick["t_ts"] >= _shift(ts, w, -1))
        if join_type == "last_after":
            m = m & (pick["t_ts"] > ts)
        return j.select(*c.columns, pick.alias("__t"), F.coalesce(m, F.lit(False)).alias("__m"))

    if join_type.startswith("aggregate_"):
        return _spans(c, [(t, join_type, w)]).select(*c.columns, *_aggregated(F.col("__s0")))

    # "Latest target before a bound": carried through one sequence, no joins.
    if join_type in ("last_before", "last_after", "last_in_between"):
        if join_type == "last_before":
            j = _carry_latest(c, t, ts, strict)
        elif join_type == "last_after":
            j = _carry_latest(c, t, _shift(ts, w, 1), incl)
        else:
            j = _carry_latest(c, t, F.coalesce(nxt, F.expr(_MAX_TS)), nxt.isNull())
        pick = F.col("__pick")
        tts = pick["t_ts"]
        m = pick.isNotNull()
        if join_type == "last_before" and w is not None:
            m = m & (tts >= _shift(ts, w, -1))
        if join_type in ("last_after", "last_in_between"):
            m = m & (tts > ts)
        return j.select(*c.columns, pick.alias("__t"), F.coalesce(m, F.lit(False)).alias("__m"))

    # "Earliest target after the cohort time": carried from the later side.
    j = _carry_latest(c, t, ts, strict, forward=True)
    pick = F.col("__pick")
    tts = pick["t_ts"]
    m = pick.isNotNull()
    if join_type == "first_after" and w is not None:
        m = m & (tts <= _shift(ts, w, 1))
    if join_type == "first_in_between":
        m = m & (nxt.isNull() | (tts < nxt))
    return j.select(*c.columns, pick.alias("__t"), F.coalesce(m, F.lit(False)).alias("__m"))


_DAYS = {
    "first_before": [("days_since_target", lambda t: F.datediff(F.col("ts"), t))],
    "last_before": [("days_since_target", lambda t: F.datediff(F.col("ts"), t))],
    "first_after": [("days_to_target", lambda t: F.datediff(t, F.col("ts")))],
    "last_after": [("days_to_target", lambda t: F.datediff(t, F.col("ts")))],
    "first_in_between": [("days_since_cohort_start", lambda t: F.datediff(t, F.col("ts"))),
                         ("days_to_cohort_end", lambda t: F.datediff(F.col("next_cohort_ts"), t))],
    "last_in_between": [("days_since_cohort_start", lambda t: F.datediff(t, F.col("ts"))),
                        ("days_to_cohort_end", lambda t: F.datediff(F.col("next_cohort_ts"), t))],
}


_MULTI_NAMES = {
    "target_count": "{n}_count", "first_target_timestamp": "{n}_first_timestamp", "last_target_timestamp": "{n}_last_timestamp",
    "total_target_revenue": "{n}_total_revenue",
    "target_activity_id": "{n}_activity_id", "target_timestamp": "{n}_timestamp", "target_features": "{n}_features",
    "target_occurrence": "{n}_occurrence", "target_occurred": "{n}_occurred", "max_target_occurrence": "{n}_max_occurrence",
    "days_since_target": "days_since_{n}", "days_to_target": "days_to_{n}",
    "days_since_cohort_start": "{n}_days_since_start", "days_to_cohort_end": "{n}_days_to_end",
}
"""What each result is called, and in which order it comes, where several joins share a row."""


def _results(join_type: str) -> dict[str, Column]:
    """The result columns of a join by name, from its count and sums or its pick."""
    if join_type.startswith("aggregate_"):
        return {"target_count": F.col("__count").cast("bigint"), "first_target_timestamp": F.col("__fts"), "last_target_timestamp": F.col("__lts"),
                "max_target_occurrence": F.col("__maxocc").cast("bigint"), "total_target_revenue": F.col("__revsum").cast(_SUM_TYPE),
                "target_occurred": (F.col("__count") > 0).cast("int")}
    m = F.col("__m")
    time = F.when(m, F.col("__t.t_ts"))
    return {"target_activity_id": F.when(m, F.col("__t.t_id")), "target_timestamp": time, "target_features": F.when(m, F.col("__t.t_features")),
            "target_occurrence": F.when(m, F.col("__t.t_occ")).cast("bigint"),
            **{name: days(time).cast("int") for name, days in _DAYS.get(join_type, [])}, "target_occurred": m.cast("int")}


def _shape(j: DataFrame, join_type: str) -> DataFrame:
    results = {name: column.alias(name) for name, column in _results(join_type).items()}
    lead = [*STREAM_COLUMNS, "join_key"]
    if join_type.endswith("_in_between"):  # the cohort's next time stands before what is measured from it
        early = [] if join_type.startswith("aggregate_") else ["target_activity_id", "target_timestamp", "target_features", "target_occurrence"]
        return j.select(*lead, *(results.pop(name) for name in early), "next_cohort_ts", *results.values())
    return j.select(*lead, *results.values())


def _checked(join_type: str, window) -> tuple[str, tuple[int, str] | None]:
    """A valid join type, and the window if the type heeds one."""
    if join_type not in JOIN_TYPES:
        raise ValueError(f"unknown join type {join_type!r}; use one of {JOIN_TYPES}")
    w = parse_window(window)
    return join_type, None if join_type.endswith(("_ever", "_in_between")) else w


def temporal_join(cohort: DataFrame, target: DataFrame, join_type: str, window=None,
                  cohort_filter: str = "all", nth_occurrence: int = 1,
                  person: Column | None = None) -> DataFrame:
    """One row per (filtered) cohort row with its matched target or aggregate.

    ``window`` is 'N unit' ('7 days', '1 month') or None / 'all' / 'unlimited';
    "ever" and "in between" joins ignore it.  ``person`` overrides the join key
    (default: customer, else device).  Cohort ``activity_id`` must be unique.
    A NULL person matches nothing.
    """
    join_type, w = _checked(join_type, window)
    key = person if person is not None else person_key()
    c = filter_cohort(cohort, cohort_filter, nth_occurrence).select(*STREAM_COLUMNS).withColumn("join_key", key)
    if join_type.endswith("_in_between"):
        c = ordered_sequence(c, ["join_key"], "ts", ["activity_id"], following={"next_cohort_ts": "ts"})
    t = _targets(target, key)
    return _shape(_match(c, t, join_type, w), join_type)


def multi_temporal_analysis(cohort: DataFrame, join_configs: Sequence[Mapping],
                            cohort_filter: str = "first", nth_occurrence: int = 1,
                            person: Column | None = None) -> DataFrame:
    """One wide row per cohort row with N independent temporal joins.

    Each config is ``{name, target, join_type, window?}``; every join is
    anchored on the cohort row, not on another config's result.  Columns per
    config ``n``: picks give ``n_activity_id, n_timestamp, n_features,
    n_occurrence, n_occurred`` and their day differences (``days_since_n``,
    ``days_to_n``, or ``n_days_since_start`` / ``n_days_to_end``); aggregates
    give ``n_count, n_first_timestamp, n_last_timestamp, n_total_revenue,
    n_occurred, n_max_occurrence``.
    """
    if not join_configs:
        return filter_cohort(cohort, cohort_filter, nth_occurrence).select(*STREAM_COLUMNS)
    key = person if person is not None else person_key()
    c = filter_cohort(cohort, cohort_filter, nth_occurrence).select(*STREAM_COLUMNS).withColumn("join_key", key)
    types = [_checked(cfg["join_type"], cfg.get("window")) for cfg in join_configs]
    if any(join_type.endswith("_in_between") for join_type, _ in types):
        c = ordered_sequence(c, ["join_key"], "ts", ["activity_id"], following={"next_cohort_ts": "ts"})
    spans = _spans(c, [(_targets(cfg["target"], key), *how) for cfg, how in zip(join_configs, types)])
    out, added = spans, []
    for i, (cfg, (join_type, w)) in enumerate(zip(join_configs, types)):
        span, n = F.col(f"__s{i}"), cfg["name"]
        found = _aggregated(span) if join_type.startswith("aggregate_") else _picked(span, join_type, w)
        results = _results(join_type)
        names = {result: name.format(n=n) for result, name in _MULTI_NAMES.items() if result in results}
        out = out.select("*", *found).select(*out.columns, *(results[result].alias(name) for result, name in names.items()))
        added += names.values()
    return out.select(*STREAM_COLUMNS, *added)
