"""Calendar fields, week bounds, localized names and the 52/53-week fiscal calendar."""

import datetime as dt

from pyspark.sql import functions as F

from cadence.functions import calendar as cal
from cadence.operators import series


def test_week_bounds_and_iso_labels(spark):
    days = spark.createDataFrame([(dt.date(2020, 11, 29),), (dt.date(2020, 12, 1),), (dt.date(2024, 12, 30),)],
                                 "d date")
    d = F.col("d")
    rows = {r["d"]: r for r in days.select(
        "d", cal.week_start(d).alias("ws"), cal.week_end(d).alias("we"), cal.iso_week_start(d).alias("iws"),
        cal.week_of_year(d).alias("wk"), cal.iso_year_week(d).alias("label"),
        cal.day_of_week(d).alias("iso_dow"), cal.day_of_week(d, isoweek=False).alias("dow")).collect()}
    sunday = rows[dt.date(2020, 11, 29)]
    assert (sunday["ws"], sunday["we"], sunday["wk"], sunday["iso_dow"], sunday["dow"]) == \
        (dt.date(2020, 11, 29), dt.date(2020, 12, 5), 48, 7, 1)
    assert rows[dt.date(2020, 12, 1)]["iws"] == dt.date(2020, 11, 30)
    assert rows[dt.date(2024, 12, 30)]["label"] == "2025-W01"


def test_december_has_a_name_in_every_language(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 31),)], "d date")
    for lang in cal.MONTH_NAMES:
        assert df.select(cal.month_name(F.col("d"), short=False, language=lang)).first()[0] == \
            cal.MONTH_NAMES[lang][11]
    assert df.select(cal.day_name(F.col("d"), short=False, language="de")).first()[0] == "Dienstag"


def test_relative_periods(spark):
    df = spark.range(1).select(cal.n_weeks_ago(1, "2025-07-01").alias("w"), cal.n_months_ago(3, "2025-07-01").alias("m"),
                               cal.round_timestamp(F.lit(dt.datetime(2025, 1, 1, 12)).cast("timestamp_ntz")).alias("r"))
    r = df.first()
    assert (r["w"], r["m"], r["r"]) == (dt.date(2025, 6, 23), dt.date(2025, 4, 1), dt.datetime(2025, 1, 2))


def _expected_fiscal(first_year, last_year, year_end_month=1):
    """Plain-Python 52/53-week calendar: Sunday weeks, year ends nearest the month end."""
    ends = {}
    for y in range(first_year, last_year + 1):
        month_end = (dt.date(y, year_end_month % 12 + 1, 1) if year_end_month < 12 else dt.date(y + 1, 1, 1)) \
            - dt.timedelta(days=1)
        best = None
        d = dt.date(y, year_end_month, 1)
        while d.month == year_end_month:
            if d.isoweekday() == 7:
                end = d + dt.timedelta(days=6)
                if best is None or abs((end - month_end).days) < abs((best - month_end).days):
                    best = end
            d += dt.timedelta(days=1)
        ends[y] = best
    out = {}
    for y in range(first_year + 1, last_year + 1):
        start = ends[y - 1] + dt.timedelta(days=1)
        d = start
        while d <= ends[y]:
            week_start = d - dt.timedelta(days=d.isoweekday() % 7)
            out[d] = (y - 1, start, ends[y], week_start, (week_start - start).days // 7 + 1)
            d += dt.timedelta(days=1)
    return out


def test_fiscal_year_dates_match_brute_force(spark):
    days = series.date_spine(spark, "day", "2014-01-01", "2027-01-01")
    got = {r["date_day"]: (r["fiscal_year_number"], r["fiscal_year_start_date"], r["fiscal_year_end_date"],
                           r["week_start_date"], r["fiscal_week_of_year"])
           for r in series.fiscal_year_dates(days, year_end_month=1).collect()}
    want = _expected_fiscal(2014, 2026)
    assert got == {d: v for d, v in want.items() if d < dt.date(2027, 1, 1)}
    assert max(v[4] for v in got.values()) == 53


def test_fiscal_periods_put_week_53_in_period_12(spark):
    days = series.date_spine(spark, "day", "2014-01-01", "2027-01-01")
    fp = series.fiscal_periods(series.fiscal_year_dates(days, year_end_month=1))
    rows = fp.where(F.col("fiscal_week_of_year").isin(1, 4, 5, 9, 10, 13, 53)).select(
        "fiscal_week_of_year", "fiscal_period_number", "fiscal_week_of_period", "fiscal_quarter_number").distinct()
    got = {r[0]: tuple(r[1:]) for r in rows.collect()}
    assert got == {1: (1, 1, 1), 4: (1, 4, 1), 5: (2, 1, 1), 9: (2, 5, 1), 10: (3, 1, 1), 13: (3, 4, 1),
                   53: (12, 5, 4)}


def test_date_spine_excludes_end(spark):
    assert series.date_spine(spark, "day", "2025-01-01", "2025-07-01").count() == 181
    assert series.generate_series(spark, 5).count() == 5
