"""Check kernels on small made-up tables: a passing and a failing case each."""

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.operators import checks as ck


def test_row_count_and_aggregation(spark):
    a = spark.createDataFrame([("x", 1.0), ("x", 2.0), ("y", 5.0), (None, 1.0)], "g string, v double")
    b = spark.createDataFrame([("x", 3.0), ("y", 6.0), (None, 1.0)], "g string, v double")
    assert ck.row_count_between(a, 1, 2, ["g"]).count() == 0
    assert ck.row_count_between(a, 3, None).count() == 0 and ck.row_count_between(a, 5, None).count() == 1
    bad = ck.aggregation_equal(a, F.sum("v"), b, F.sum("v"), ["g"])
    assert [r["g"] for r in bad.collect()] == ["y"]
    assert ck.aggregation_equal(a, F.sum("v"), b, F.sum("v"), ["g"], tolerance_percent=0.2).count() == 0


def test_column_pairs_and_sums(spark):
    df = spark.createDataFrame([(2, 1), (1, 1), (None, 3), (0, 5)], "a int, b int")
    assert ck.column_pair(df, "a", "b").count() == 2
    assert ck.column_pair(df, "a", "b", or_equal=True).count() == 1
    assert ck.column_pair(df, "a", "b", "in_set", value_pairs=[(2, 1), (1, 1), (0, 5)]).count() == 0
    assert ck.multicolumn_sum_equal(df, ["a", "b"], 13).count() == 0
    assert ck.multicolumn_sum_equal(df, ["a", "b"], 12).count() == 1


def test_long_urls_are_searched_for_contact_data_in_one_pass(spark, tmp_path):
    from cadence.plans.checks import check_contact_data_in_urls
    urls = {"long": "https://a.example/" + "a" * 400_000, "mail": "https://a.example/?q=" + "b" * 400_000 + "%40made-up.example",
            "both": "https://a.example/?uid=7&to=x@made-up.example", "none": "https://a.example/@/x"}  # made up for the test
    spark.createDataFrame(list(urls.items()), "uuid string, current_url string").write.parquet(str(tmp_path / "event_data.parquet"))
    start = time.monotonic()
    found = {r["uuid"]: r["patterns_matched"] for r in check_contact_data_in_urls(spark, str(tmp_path)).collect()}
    assert found == {"mail": 1, "both": 2}
    assert time.monotonic() - start < 30  # starting anew at every character takes minutes
