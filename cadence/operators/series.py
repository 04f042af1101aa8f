"""Generated tables: number series, date spines, calendar and fiscal dimensions.

Spines are generated by Spark itself (``range`` or ``sequence``), never by a
driver loop.  Their size is set by a calendar span or a parameter, not by the
number of fact rows.  A span read from data is computed as a one-row
aggregate and expanded in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import calendar as cal

_INTERVALS = {"day": "1 day", "week": "7 days", "month": "1 month", "quarter": "3 months",
              "year": "1 year", "hour": "1 hour", "minute": "1 minute"}


def generate_series(spark: SparkSession, upper_bound: int, num_partitions: int | None = None) -> DataFrame:
    """``generated_number`` from 1 to ``upper_bound`` inclusive, generated in parallel."""
    if upper_bound is None or upper_bound <= 0:
        raise ValueError("upper_bound must be a positive integer")
    return spark.range(1, int(upper_bound) + 1, numPartitions=num_partitions).select(
        F.col("id").alias("generated_number"))


def _spine_type(datepart: str) -> str:
    return "timestamp_ntz" if datepart in ("hour", "minute") else "date"


def spine_from_bounds(bounds: DataFrame, start: str, end: str, datepart: str = "day",
                      end_inclusive: bool = False) -> DataFrame:
    """Expand a one-row frame of (start, end) into one row per ``datepart``.

    The column is ``date_<datepart>``: a time for hours and minutes, else a
    date.  The end is excluded unless ``end_inclusive``.
    """
    kind = _spine_type(datepart)
    step = F.expr(f"INTERVAL {_INTERVALS[datepart]}")
    s, e = F.col(start).cast(kind), F.col(end).cast(kind)
    seq = F.when(s <= e, F.sequence(s, e, step)).otherwise(F.array().cast(f"array<{kind}>"))
    out = bounds.select(F.explode(seq).alias("__d"), e.alias("__e"))
    if not end_inclusive:
        out = out.where(F.col("__d") < F.col("__e"))
    return out.select(F.col("__d").alias(f"date_{datepart}"))


def date_spine(spark: SparkSession, datepart: str, start_date, end_date) -> DataFrame:
    """``date_<datepart>`` from ``start_date`` up to but excluding ``end_date``."""
    kind = _spine_type(datepart)
    bound = lambda v: cal.as_date(v) if kind == "date" else (v if isinstance(v, Column) else F.lit(v)).cast(kind)
    bounds = spark.range(1).select(bound(start_date).alias("s"), bound(end_date).alias("e"))
    return spine_from_bounds(bounds, "s", "e", datepart)


def base_dates(spark: SparkSession, start_date=None, end_date=None, n_dateparts: int | None = None,
               datepart: str = "day", as_of=None) -> DataFrame:
    """Timestamp spine ``date_<datepart>`` at midnight.

    Either between two dates (end excluded), or from ``n_dateparts`` units
    before ``as_of`` up to tomorrow (``as_of`` + 1 day, excluded).
    """
    if start_date is not None and end_date is not None:
        spine = date_spine(spark, datepart, start_date, end_date)
    elif n_dateparts is not None and as_of is not None:
        today = cal.as_date(as_of)
        months = {"month": 1, "quarter": 3, "year": 12}.get(datepart)
        if months:
            start = F.add_months(today, -n_dateparts * months)
        elif datepart in ("day", "week"):
            start = F.date_sub(today, n_dateparts * (7 if datepart == "week" else 1))
        else:
            start = today.cast("timestamp_ntz") - F.expr(f"INTERVAL {n_dateparts} {datepart}")
        bounds = spark.range(1).select(start.alias("s"), F.date_add(today, 1).alias("e"))
        spine = spine_from_bounds(bounds, "s", "e", datepart)
    else:
        raise ValueError("give start_date and end_date, or n_dateparts and as_of")
    col = f"date_{datepart}"
    return spine.select(F.col(col).cast("timestamp_ntz").alias(col))


def _period(d: Column, unit: str, months: int) -> Column:
    """First and last day, length in days, and days gone by of the period that ``d`` lies in."""
    first = F.trunc(d, unit)
    last = F.date_sub(F.add_months(first, months), 1)
    return F.struct(first.alias("first_day"), last.alias("last_day"), (F.datediff(last, first) + 1).alias("days"),
                    (F.datediff(d, first) + 1).alias("day_number"))


def date_dimension_from_days(days: DataFrame, col: str = "date_day") -> DataFrame:
    """What reports group a date by, and the dates to compare it with.

    ``week`` (Monday to Sunday), ``month``, ``quarter`` and ``year`` are structs:
    a ``label`` that sorts by time, and the period's first and last day, its
    length, and the date's number in it.  ``a_year_ago`` has the same date one
    year earlier (February 28 for the 29th), and the same weekday 52 weeks
    earlier, which suits figures that depend on the weekday.
    """
    d = F.col(col)
    monday = cal.iso_week_start(d)
    named = lambda label, period: F.struct(label.alias("label"), *(period[f].alias(f) for f in ("first_day", "last_day", "days", "day_number")))
    week = F.struct(monday.alias("first_day"), F.date_add(monday, 6).alias("last_day"), F.lit(7).alias("days"),
                    (F.datediff(d, monday) + 1).alias("day_number"))
    return days.select(
        d.alias("date_day"), cal.day_name(d, short=False).alias("weekday"), (F.weekday(d) >= 5).alias("is_weekend"),
        named(cal.iso_year_week(d), week).alias("week"),
        named(F.date_format(d, "yyyy-MM"), _period(d, "month", 1)).alias("month"),
        named(F.concat(F.year(d), F.lit("-Q"), F.quarter(d)), _period(d, "quarter", 3)).alias("quarter"),
        named(F.year(d).cast("string"), _period(d, "year", 12)).alias("year"),
        F.struct(F.add_months(d, -12).alias("date"), F.date_sub(d, 364).alias("weekday")).alias("a_year_ago"))


def date_dimension(spark: SparkSession, start_date, end_date) -> DataFrame:
    """The calendar dimension from ``start_date`` up to but excluding ``end_date``."""
    return date_dimension_from_days(date_spine(spark, "day", start_date, end_date))


def fiscal_year_dates(days: DataFrame, col: str = "date_day", year_end_month: int = 12,
                      week_start_day: int = 1, shift_year: int = 1) -> DataFrame:
    """52/53-week fiscal years over a frame of consecutive dates.

    Weeks start on ``week_start_day`` (1 = Sunday .. 7 = Saturday).  For each
    calendar year Y, among weeks starting in ``year_end_month`` of Y, the one
    whose end is nearest to that month's last day ends fiscal year
    ``Y - shift_year``.  A fiscal year starts the day after the previous
    year-end, so the first year, which has none, is dropped.  Each day finds
    its year by an equi-join on candidate calendar years (a fiscal year ends
    in calendar year Y - 1, Y or Y + 1), not by a range join.
    """
    d = F.col(col)
    offset = F.pmod(F.dayofweek(d) - F.lit(week_start_day), F.lit(7))
    dated = days.select(d.alias("date_day"), F.date_sub(d, offset).alias("week_start_date"))
    dated = dated.withColumn("week_end_date", F.date_add("week_start_date", 6))

    starts = dated.where(F.col("date_day") == F.col("week_start_date")).select("week_start_date", "week_end_date")
    candidates = starts.where(F.month("week_start_date") == year_end_month).withColumn(
        "cal_year", F.year("week_start_date"))
    target = F.last_day(F.make_date(F.col("cal_year"), F.lit(year_end_month), F.lit(1)))
    year_ends = (candidates.withColumn("dist", F.abs(F.datediff("week_end_date", target)))
                 .groupBy("cal_year").agg(F.min_by("week_end_date", F.struct("dist", "week_end_date")).alias("fiscal_year_end_date")))
    years = year_ends.withColumn("prev_cal", F.col("cal_year") - 1)
    prev = year_ends.select(F.col("cal_year").alias("prev_cal"), F.col("fiscal_year_end_date").alias("prev_end"))
    years = (years.join(prev, "prev_cal", "inner")
             .select("cal_year", (F.col("cal_year") - shift_year).cast("int").alias("fiscal_year_number"),
                     F.date_add("prev_end", 1).alias("fiscal_year_start_date"), "fiscal_year_end_date"))

    y = F.year("date_day")
    cand = dated.withColumn("cal_year", F.explode(F.array(y - 1, y, y + 1)))
    joined = (cand.join(years, "cal_year", "inner")
              .where((F.col("date_day") >= F.col("fiscal_year_start_date"))
                     & (F.col("date_day") <= F.col("fiscal_year_end_date"))))
    return joined.select(
        "date_day", "fiscal_year_number", "fiscal_year_start_date", "fiscal_year_end_date",
        "week_start_date", "week_end_date",
        (F.floor(F.datediff("week_start_date", "fiscal_year_start_date") / 7) + 1).cast("int")
        .alias("fiscal_week_of_year"))


def fiscal_periods(fiscal_days: DataFrame) -> DataFrame:
    """4-5-4 periods and quarters on a fiscal calendar; week 53 joins period 12."""
    w = F.col("fiscal_week_of_year")
    q = F.least(F.floor((w - 1) / 13), F.lit(3)).cast("int")
    r = F.pmod(w - 1, F.lit(13))
    poq = F.when(w == 53, 3).when(r <= 3, 1).when(r <= 8, 2).otherwise(3)
    first_week = q * 13 + F.when(poq == 1, 0).when(poq == 2, 4).otherwise(9) + 1
    return fiscal_days.select(
        "date_day", "fiscal_year_number", "week_start_date", "week_end_date", "fiscal_week_of_year",
        (w - first_week + 1).cast("int").alias("fiscal_week_of_period"),
        (q * 3 + poq).cast("int").alias("fiscal_period_number"),
        (q + 1).cast("int").alias("fiscal_quarter_number"),
        poq.cast("int").alias("fiscal_period_of_quarter"))
