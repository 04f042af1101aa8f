"""Checks against a fixed date find the same rows in every session time zone. The rows are made up for the tests."""

import datetime as dt

import pytest

from cadence.functions.timestamps import wall_clock
from cadence.operators.checks import missing_periods


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_periods_and_literals_keep_the_wall_clock(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ'2025-01-01 02:00:00' AS t UNION ALL SELECT TIMESTAMP_NTZ'2025-01-01 05:59:59'")
        found = missing_periods(df, "t", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1, 8), 7200).selectExpr("CAST(period_start AS STRING)").collect()
        assert sorted(r[0] for r in found) == ["2025-01-01 00:00:00", "2025-01-01 06:00:00"]
        assert spark.range(1).select(wall_clock(dt.datetime(2025, 7, 1)).cast("string")).first()[0] == "2025-07-01 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
