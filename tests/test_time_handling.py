"""Times do not depend on the session time zone, and only exact formats parse."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.keys import surrogate_key
from cadence.functions.timestamps import from_unixtimestamp, parse_iso_local, parse_micros_text, parse_utc_millis
from cadence.operators import series
from cadence.sources.typed import load_seed


@pytest.fixture(params=["UTC", "America/Los_Angeles"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_keys_in_the_hour_that_daylight_saving_skips(spark, zone):
    row = spark.range(1).select(surrogate_key([F.expr("TIMESTAMP_NTZ'2025-03-09 02:30:00'"), F.lit("a")], dtypes=[T.TimestampNTZType(), None]),
                                F.md5(F.lit("2025-03-09 02:30:00.000000-a"))).first()
    assert row[0] == row[1]


def test_seed_times_are_utc(spark, zone):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "seed.csv")
    with open(path, "w") as f:
        f.write("id,ts\n1,2025-03-09 02:30:00\n2,2025-01-01 03:04:05 +0000\n3,never\n")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("ts", T.TimestampNTZType())])
    got = load_seed(spark, path, schema, {"ts": ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm:ss Z"]})
    assert [r.ts for r in got.orderBy("id").collect()] == [dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 1, 1, 3, 4, 5), None]


@pytest.mark.parametrize("parse,text", [(parse_utc_millis, "2025-01-01 00:00:00.000 Z"), (parse_iso_local, "2025-01-01T00:00:00"),
                                        (parse_micros_text, "2025-01-01 00:00:00.000000")])
def test_a_trailing_line_feed_does_not_parse(spark, parse, text):
    row = spark.createDataFrame([(text, text + "\n")], "a string, b string").select(parse(F.col("a")), parse(F.col("b"))).first()
    assert row[0] == dt.datetime(2025, 1, 1) and row[1] is None


def test_epochs_out_of_range_are_null(spark):
    rows = spark.createDataFrame([(1e35,), (1.5e12,), (float("nan"),)], "e double").select(from_unixtimestamp(F.col("e"), "milliseconds")).collect()
    assert [r[0] for r in rows] == [None, dt.datetime(2017, 7, 14, 2, 40), None]


def test_spines_by_hour_quarter_and_year(spark):
    hours = [r[0] for r in series.date_spine(spark, "hour", dt.datetime(2025, 1, 1, 22), dt.datetime(2025, 1, 2, 1)).collect()]
    assert hours == [dt.datetime(2025, 1, 1, 22), dt.datetime(2025, 1, 1, 23), dt.datetime(2025, 1, 2)]
    years = series.base_dates(spark, n_dateparts=2, datepart="year", as_of=dt.date(2025, 5, 6)).collect()
    assert [r[0].year for r in years] == [2023, 2024, 2025]
    quarters = series.base_dates(spark, n_dateparts=2, datepart="quarter", as_of=dt.date(2025, 5, 6)).collect()
    assert [r[0].month for r in quarters] == [11, 2, 5]


def test_calendar_table(spark):
    days = {r.date_day: r for r in series.date_dimension(spark, dt.date(2020, 1, 1), dt.date(2022, 1, 1)).collect()}
    leap, new_year = days[dt.date(2020, 2, 29)], days[dt.date(2021, 1, 1)]
    assert (leap.month.label, leap.month.days, leap.year.days, leap.quarter.label) == ("2020-02", 29, 366, "2020-Q1")
    assert (leap.a_year_ago.date, leap.is_weekend, leap.weekday) == (dt.date(2019, 2, 28), True, "Saturday")
    assert (new_year.week.first_day, new_year.week.day_number, new_year.year.day_number) == (dt.date(2020, 12, 28), 5, 1)
    assert "53" in new_year.week.label and new_year.a_year_ago.weekday == dt.date(2020, 1, 3)
