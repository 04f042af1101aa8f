"""Data checks that return their violations as a ``DataFrame``.

A check passes when it returns no rows.  A row predicate that evaluates to
NULL passes (only a definite ``false`` is a violation).  Grouped checks treat
NULL group keys as one group.  Checks that compare neighbours in an order
(sequences, ranges, monotonic values) use the skew-safe ordered sequence, so
a very large group is still processed in parallel.  Checks that need one
global statistic compute it as a one-row aggregate and attach it with a
broadcast of that single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.timestamps import wall_clock
from cadence.operators.sequence import ordered_sequence


def _null_safe_join(a: DataFrame, b: DataFrame, keys: Sequence[str], how: str = "full") -> DataFrame:
    a2 = a.select(*[F.col(k).alias(f"__a_{k}") for k in keys], *[c for c in a.columns if c not in keys])
    b2 = b.select(*[F.col(k).alias(f"__b_{k}") for k in keys], *[c for c in b.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(f"__a_{k}").eqNullSafe(F.col(f"__b_{k}"))
        cond = c if cond is None else cond & c
    j = a2.join(b2, cond, how)
    return j.select(*[F.coalesce(F.col(f"__a_{k}"), F.col(f"__b_{k}")).alias(k) for k in keys],
                    *[c for c in j.columns if not c.startswith("__a_") and not c.startswith("__b_")])


def with_global(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach a one-row statistics frame to every row (broadcast of one row)."""
    return df.withColumn("__one", F.lit(1)).join(
        F.broadcast(stats.withColumn("__one", F.lit(1))), "__one").drop("__one")


def not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def is_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where a column expected to be NULL holds a value."""
    return df.where(F.col(column).isNotNull())


def duplicates(df: DataFrame, columns: Sequence[str], ignore_row_if: str | None = None,
               count_name: str = "n_records") -> DataFrame:
    """Key values held by more than one row, with their row count.

    ``ignore_row_if`` is None (NULL parts group like values),
    'any_value_is_missing' or 'all_values_are_missing'.
    """
    src = df
    if ignore_row_if == "any_value_is_missing":
        src = src.dropna(how="any", subset=list(columns))
    elif ignore_row_if == "all_values_are_missing":
        src = src.dropna(how="all", subset=list(columns))
    return (src.groupBy(*columns).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
            .where(F.col(count_name) > 1))


def unique(df: DataFrame, column: str, count_name: str = "n_records") -> DataFrame:
    """Non-NULL values that occur more than once."""
    return duplicates(df.where(F.col(column).isNotNull()), [column], count_name=count_name)


def grouped_counts(a: DataFrame, b: DataFrame, by: Sequence[str]) -> DataFrame:
    """Row counts per group of two tables, full-joined null-safely, missing as 0."""
    ca = a.groupBy(*by).agg(F.count(F.lit(1)).alias("n_a"))
    cb = b.groupBy(*by).agg(F.count(F.lit(1)).alias("n_b"))
    j = _null_safe_join(ca, cb, by) if by else with_global(ca, cb)
    return j.select(*by, F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"),
                    F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_b"))


def equal_rowcount(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Groups whose counts differ, with ``diff``; failures are the sum of ``diff``."""
    g = grouped_counts(a, b, by)
    return g.withColumn("diff", F.abs(F.col("n_a") - F.col("n_b"))).where(F.col("diff") > 0)


def fewer_rows_than(counts: DataFrame) -> DataFrame:
    """Per group of (n_a, n_b): the excess if a has more, 1 if equal, else 0."""
    f = F.when(F.col("n_a") > F.col("n_b"), F.col("n_a") - F.col("n_b")) \
        .when(F.col("n_a") == F.col("n_b"), F.lit(1)).otherwise(F.lit(0))
    return counts.withColumn("failures", f.cast("bigint")).where(F.col("failures") > 0)


def equality(a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None,
             precision: int | None = None) -> DataFrame:
    """Rows of a not in b ('a_minus_b') and of b not in a ('b_minus_a'), as sets."""
    cols = list(columns or a.columns)

    def prep(df):
        out = df.select(*cols)
        if precision is not None:
            out = out.select(*[F.round(F.col(c), precision).alias(c)
                               if dict(out.dtypes)[c] in ("double", "float") or dict(out.dtypes)[c].startswith("decimal")
                               else F.col(c) for c in cols])
        return out
    pa, pb = prep(a), prep(b)
    return (pa.subtract(pb).withColumn("which_diff", F.lit("a_minus_b"))
            .unionByName(pb.subtract(pa).withColumn("which_diff", F.lit("b_minus_a"))))


def cardinality_difference(a_values: Column, a: DataFrame, b_values: Column, b: DataFrame) -> DataFrame:
    """(value, count) pairs over non-NULL values found on one side only."""
    ca = a.select(a_values.alias("value")).where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))
    cb = b.select(b_values.alias("value")).where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))
    return (ca.subtract(cb).select(F.lit("a").alias("side"), "value", "n")
            .unionByName(cb.subtract(ca).select(F.lit("b").alias("side"), "value", "n")))


def expression_is_true(df: DataFrame, expression: Column | str, condition: Column | str | None = None) -> DataFrame:
    """Rows where the expression is false; NULL results pass."""
    e = F.expr(expression) if isinstance(expression, str) else expression
    src = df
    if condition is not None:
        src = src.where(F.expr(condition) if isinstance(condition, str) else condition)
    return src.where(~F.coalesce(e, F.lit(True)))


def at_least_one(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Groups (or the table) without any non-NULL value in ``column``."""
    g = df.groupBy(*by).agg(F.count(column).alias("__n"))
    return g.where(F.col("__n") == 0).drop("__n")


def not_constant(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Groups whose non-NULL values have exactly one distinct value (returned)."""
    g = df.groupBy(*by).agg(F.count_distinct(column).alias("__n"), F.min(column).alias(column))
    return g.where(F.col("__n") == 1).drop("__n")


def not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    c = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return df.where(c == "")


def not_null_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                        by: Sequence[str] = (), name: str = "share") -> DataFrame:
    """Groups whose non-NULL share lies outside [at_least, at_most]."""
    g = df.groupBy(*by).agg((F.count(column) / F.count(F.lit(1))).alias(name))
    return g.where((F.col(name) < at_least) | (F.col(name) > at_most))


def relationships_where(child: DataFrame, column: str, parent: DataFrame, field: str,
                        from_condition: Column | None = None, to_condition: Column | None = None) -> DataFrame:
    """Non-NULL child keys without a parent row, each side filtered first."""
    c = child if from_condition is None else child.where(from_condition)
    p = parent if to_condition is None else parent.where(to_condition)
    p = p.select(F.col(field).alias("__parent")).where(F.col("__parent").isNotNull())
    c = c.where(F.col(column).isNotNull())
    return c.join(p, c[column] == p["__parent"], "left_anti")


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True) -> DataFrame:
    """Rows outside the optional bounds; NULL passes."""
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < min_value) if inclusive else (c <= min_value))
    if max_value is not None:
        bad = bad | ((c > max_value) if inclusive else (c >= max_value))
    return df.where(F.coalesce(bad, F.lit(False)))


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose value is not in the set; NULL passes."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))


def not_accepted_values(df: DataFrame, column: str, values: Sequence, count_name: str = "n_rows") -> DataFrame:
    """Deny-listed values that occur, with their row counts."""
    return (df.where(F.col(column).isin(*values)).groupBy(column)
            .agg(F.count(F.lit(1)).cast("bigint").alias(count_name)))


def distinct_values_equal_set(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct values outside the set ('unexpected') and set members absent ('missing')."""
    spark = df.sparkSession
    present = df.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
    expected = spark.createDataFrame([(v,) for v in values], "value string")
    return (present.join(expected, "value", "left_anti").withColumn("kind", F.lit("unexpected"))
            .unionByName(expected.join(present, "value", "left_anti").withColumn("kind", F.lit("missing"))))


def recency(df: DataFrame, field: str, cutoff: Column, by: Sequence[str] = (), name: str = "latest") -> DataFrame:
    """Groups whose latest ``field`` is before ``cutoff``, or that have none."""
    g = df.groupBy(*by).agg(F.max(field).alias(name))
    return g.where(F.col(name).isNull() | (F.col(name) < cutoff))


def sequential_values(df: DataFrame, column: str, by: Sequence[str] = (), interval: int = 1,
                      tiebreak: Sequence[str] = (), previous_name: str = "previous") -> DataFrame:
    """Rows whose value is not the previous row's value plus ``interval``."""
    seq = ordered_sequence(df, list(by), column, list(tiebreak), previous={previous_name: column})
    return seq.where(F.col(previous_name).isNotNull() & (F.col(column) != F.col(previous_name) + interval))


def monotonic(df: DataFrame, order: str, value: str, by: Sequence[str] = (), tiebreak: Sequence[str] = (), *,
              decreasing: bool = False, strictly: bool = False, step=None, previous_name: str = "previous") -> DataFrame:
    """Rows (in ``order``) whose ``value`` breaks the trend from the previous row's.

    Values must not fall, or with ``decreasing`` not rise; with ``strictly``
    equal ones fail too.  ``step`` demands exactly that difference instead.
    """
    seq = ordered_sequence(df, list(by), order, list(tiebreak), previous={previous_name: value})
    change = (F.col(previous_name) - F.col(value)) if decreasing else (F.col(value) - F.col(previous_name))
    ok = (change == step) if step is not None else (change > 0) if strictly else (change >= 0)
    return seq.where(~ok)


def strictly_increasing_after(df: DataFrame, order: str, value: str, by: Sequence[str],
                              tiebreak: Sequence[str], previous_name: str) -> DataFrame:
    """Rows (in ``order``) whose ``value`` is not greater than the previous row's."""
    seq = ordered_sequence(df, list(by), order, list(tiebreak), previous={previous_name: value})
    return seq.where(F.col(previous_name).isNotNull() & (F.col(value) <= F.col(previous_name)))


def mutually_exclusive_ranges(df: DataFrame, lower: str, upper: str, partition_by: Sequence[str],
                              tiebreak: Sequence[str] = (), zero_length_range_allowed: bool = False,
                              gaps: str = "allowed") -> DataFrame:
    """Ranges per partition ordered by (lower, upper) that are inverted, empty,
    overlap the next range, or (per ``gaps``) leave or lack a gap; with ``kind``."""
    seq = ordered_sequence(df, list(partition_by), lower, [upper, *tiebreak], following={"__next_lower": lower})
    kinds = [("inverted", F.col(lower) > F.col(upper)),
             ("overlap", F.col("__next_lower") < F.col(upper))]
    if not zero_length_range_allowed:
        kinds.insert(1, ("zero_length", F.col(lower) == F.col(upper)))
    if gaps == "not_allowed":
        kinds.append(("gap", F.col("__next_lower") > F.col(upper)))
    elif gaps == "required":
        kinds.append(("no_gap", F.col("__next_lower") == F.col(upper)))
    tags = F.array(*[F.when(cond, F.lit(k)) for k, cond in kinds])
    out = seq.select(*df.columns, F.explode(tags).alias("kind")).where(F.col("kind").isNotNull())
    return out


def consistent_casing(df: DataFrame, column: str) -> DataFrame:
    """Lower-case forms with more than one distinct spelling, and the spellings."""
    d = df.select(column).where(F.col(column).isNotNull()).distinct()
    g = d.groupBy(F.lower(column).alias(f"{column}_lower")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_variants"),
        F.array_sort(F.collect_list(column)).alias("variants"))
    return g.where(F.col("n_variants") > 1)


def value_lengths_between(df: DataFrame, column: str, min_value=None, max_value=None,
                          name: str = "length") -> DataFrame:
    df2 = df.withColumn(name, F.length(column))
    return accepted_range(df2, name, min_value, max_value)


def match_like_list(df: DataFrame, column: str, patterns: Sequence[str], match_on: str = "any",
                    expect_match: bool = True) -> DataFrame:
    """Rows that fail LIKE patterns combined by any or all; NULL passes."""
    ms = [F.col(column).like(p) for p in patterns]
    combined = ms[0]
    for m in ms[1:]:
        combined = (combined | m) if match_on == "any" else (combined & m)
    ok = combined if expect_match else ~combined
    return df.where(F.col(column).isNotNull() & ~ok)


def match_regex_list(df: DataFrame, column: str, patterns: Sequence[str], match_on: str = "any",
                     expect_match: bool = True) -> DataFrame:
    """Rows that fail unanchored regular expressions combined by any or all; NULL passes."""
    ms = [F.col(column).rlike(p) for p in patterns]
    combined = ms[0]
    for m in ms[1:]:
        combined = (combined | m) if match_on == "any" else (combined & m)
    ok = combined if expect_match else ~combined
    return df.where(F.col(column).isNotNull() & ~ok)


def distinct_proportion(df: DataFrame, column: str, at_least: float, at_most: float = 1.0) -> DataFrame:
    """One row (n_rows, n_distinct, proportion) when distinct / rows is out of range."""
    g = df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
               F.count_distinct(column).cast("bigint").alias("n_distinct"))
    g = g.withColumn("proportion", F.col("n_distinct") / F.col("n_rows"))
    return g.where((F.col("proportion") < at_least) | (F.col("proportion") > at_most))


def distinct_count(df: DataFrame, column: str, relation: str, other: int | tuple[DataFrame, str]) -> DataFrame:
    """One row (distinct_count, compared_with) unless the distinct non-NULL values are as many as expected.

    ``relation`` is 'equal', 'less' or 'greater', and ``other`` a number or
    another table's column.
    """
    count = lambda d, c, name: d.agg(F.count_distinct(c).cast("bigint").alias(name))
    found = count(df, column, "distinct_count")
    both = with_global(found, count(*other, "compared_with")) if isinstance(other, tuple) else \
        found.withColumn("compared_with", F.lit(other).cast("bigint"))
    a, b = F.col("distinct_count"), F.col("compared_with")
    return both.where(~{"equal": a == b, "less": a < b, "greater": a > b}[relation])


def missing_periods(df: DataFrame, column: str, start, end, seconds: int, exclude=None) -> DataFrame:
    """``period_start`` of each period without a row, from ``start`` up to but excluding ``end``.

    Periods include their start but not their end.  ``exclude`` is a condition
    on ``period_start`` for periods that may be empty.
    """
    period = lambda t: F.floor(F.timestamp_diff("SECOND", wall_clock(start), t) / seconds)
    present = df.where((F.col(column) >= wall_clock(start)) & (F.col(column) < wall_clock(end))).select(period(F.col(column)).alias("period")).distinct()
    n = -(-int((end - start).total_seconds()) // seconds)
    empty = df.sparkSession.range(n).withColumnRenamed("id", "period").join(present, "period", "left_anti").select(
        F.timestamp_add("SECOND", F.col("period") * seconds, wall_clock(start)).alias("period_start"))
    return empty if exclude is None else empty.where(~exclude)


def quantile_at_most(df: DataFrame, value: str, share: float, limit: float, by: Sequence[str], name: str = "quantile") -> DataFrame:
    """Groups whose exact ``share`` quantile of ``value``, interpolated between neighbours, is above ``limit``."""
    g = df.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.percentile(value, share).alias(name))
    return g.where(F.col(name) > limit)


def statistics_in_ranges(df: DataFrame, column: str, by: Sequence[str], ranges: dict) -> DataFrame:
    """One row per (group, statistic) outside its inclusive range, with the value.

    ``ranges`` maps a statistic name (mean, median, stdev, min, max, sum) to
    ``(low, high)``; either bound may be None.  A NULL statistic passes.
    """
    fns = {"mean": F.avg, "median": F.median, "stdev": F.stddev_samp,
           "min": F.min, "max": F.max, "sum": F.sum}
    g = df.groupBy(*by).agg(*[fns[s](column).cast("double").alias(s) for s in ranges])
    rows = F.explode(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).alias("value"),
                                        F.lit(lo).cast("double").alias("lo"), F.lit(hi).cast("double").alias("hi"))
                               for s, (lo, hi) in ranges.items()]))
    x = g.select(*by, rows.alias("x")).select(*by, "x.*")
    bad = (F.col("lo").isNotNull() & (F.col("value") < F.col("lo"))) | \
          (F.col("hi").isNotNull() & (F.col("value") > F.col("hi")))
    return x.where(F.coalesce(bad, F.lit(False))).select(*by, "statistic", "value")


def top_values_in_set(df: DataFrame, column: str, values: Sequence, top_n: int) -> DataFrame:
    """The ``top_n`` most frequent values (ties by value) that are not in the set."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    top = counts.orderBy(F.desc("n_rows"), F.asc(column)).limit(top_n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc(column))).cast("int"))
    return ranked.where(~F.col(column).isin(*values)).select(column, "rank", "n_rows")


def distinct_within_record(df: DataFrame, columns: Sequence[str], ignore_row_if: str = "all_values_are_missing") -> DataFrame:
    """Rows in which two of the listed non-NULL values are equal."""
    src = df.dropna(how="all" if ignore_row_if == "all_values_are_missing" else "any", subset=list(columns))
    vals = F.filter(F.array(*[F.col(c) for c in columns]), lambda x: x.isNotNull())
    return src.where(F.size(vals) != F.size(F.array_distinct(vals)))


def within_n_stdevs(df: DataFrame, value: str, sigma: float = 3.0, z_name: str = "z") -> DataFrame:
    """Rows whose value lies more than ``sigma`` sample deviations from the mean."""
    stats = df.agg(F.avg(F.col(value).cast("double")).alias("__mean"),
                   F.stddev_samp(F.col(value).cast("double")).alias("__sd"))
    j = with_global(df, stats)
    z = F.when(F.col("__sd").isNotNull() & (F.col("__sd") != 0),
               (F.col(value).cast("double") - F.col("__mean")) / F.col("__sd"))
    return j.withColumn(z_name, z).where(F.abs(F.col(z_name)) > sigma).drop("__mean", "__sd")


def moving_stdev_anomalies(metric: DataFrame, by: Sequence[str], period: str, value: str,
                           trend_periods: int = 7, sigma: float = 3.0,
                           take_logs: bool = True, take_diffs: bool = True) -> DataFrame:
    """Periods whose (logged, differenced) metric is beyond ``sigma`` moving deviations.

    ``metric`` must hold one row per group and period with no gaps.  The
    moving mean and sample deviation cover the ``trend_periods`` periods
    before the current one.  Adds ``diff`` and ``z``.
    """
    w = Window.partitionBy(*by).orderBy(period)
    v = F.when(F.col(value) > 0, F.ln(F.col(value))) if take_logs else F.col(value).cast("double")
    out = metric.withColumn("__v", v)
    out = out.withColumn("diff", (F.col("__v") - F.lag("__v").over(w)) if take_diffs else F.col("__v"))
    trend = w.rowsBetween(-trend_periods, -1)
    out = out.withColumn("__mean", F.avg("diff").over(trend)).withColumn("__sd", F.stddev_samp("diff").over(trend))
    z = F.when(F.col("__sd").isNotNull() & (F.col("__sd") != 0), (F.col("diff") - F.col("__mean")) / F.col("__sd"))
    return out.withColumn("z", z).drop("__v", "__mean", "__sd")


def row_count_between(df: DataFrame, min_value=None, max_value=None, by: Sequence[str] = ()) -> DataFrame:
    """Groups (or the table) whose row count ``n_rows`` lies outside the inclusive bounds."""
    g = df.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return accepted_range(g, "n_rows", min_value, max_value)


def aggregation_equal(a: DataFrame, a_expr: Column, b: DataFrame, b_expr: Column, by: Sequence[str] = (),
                      tolerance: float = 0.0, tolerance_percent: float | None = None) -> DataFrame:
    """Groups whose aggregate on ``a`` differs from the one on ``b`` beyond the tolerance.

    Groups join null-safely; a group missing on one side compares against NULL
    and fails.  Returns ``value_a`` and ``value_b`` per failing group.
    """
    ga = a.groupBy(*by).agg(a_expr.cast("double").alias("value_a"))
    gb = b.groupBy(*by).agg(b_expr.cast("double").alias("value_b"))
    j = _null_safe_join(ga, gb, list(by)) if by else with_global(ga, gb)
    limit = F.lit(tolerance)
    if tolerance_percent is not None:
        limit = F.greatest(limit, F.abs(F.col("value_b")) * F.lit(tolerance_percent))
    ok = F.abs(F.col("value_a") - F.col("value_b")) <= limit
    return j.where(~F.coalesce(ok, F.lit(False)))


def column_pair(df: DataFrame, a: str, b: str, relation: str = "greater", or_equal: bool = False,
                value_pairs: Sequence[tuple] | None = None) -> DataFrame:
    """Rows failing a relation between two columns: 'greater' (A > B, or >=),
    'equal', or 'in_set' (the (A, B) pair is one of ``value_pairs``).  NULL passes."""
    if relation == "greater":
        ok = (F.col(a) >= F.col(b)) if or_equal else (F.col(a) > F.col(b))
    elif relation == "equal":
        ok = F.col(a) == F.col(b)
    elif relation == "in_set":
        pair = F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
        ok = F.when(F.col(a).isNull() | F.col(b).isNull(), F.lit(None).cast("boolean")).otherwise(
            pair.isin(*[F.struct(F.lit(x).alias("a"), F.lit(y).alias("b")) for x, y in value_pairs or []]))
    else:
        raise ValueError(f"unknown relation {relation!r}")
    return df.where(~F.coalesce(ok, F.lit(True)))


def multicolumn_sum_equal(df: DataFrame, columns: Sequence[str], total: float) -> DataFrame:
    """One row (``total``) when the sum over all rows and the listed columns differs from ``total``."""
    s = df.agg(sum((F.coalesce(F.sum(c), F.lit(0)) for c in columns), F.lit(0)).cast("double").alias("total"))
    return s.where(F.col("total") != F.lit(float(total)))
