"""Identity jobs on a few hand-built rows: what they read and write."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cadence.plans import identity, incremental
from cadence.sources.raw import RAW_SCHEMAS

T = dt.datetime


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A device views a tagged page, is identified as a customer and buys credits."""
    folder, url = tmp_path_factory.mktemp("tables"), "https://a.example/?utm_source="
    rows = {
        "event_data": [("e1", None, "d1", T(2025, 3, 1), "$pageview", "/", "s1", url + "news", "{}", T(2025, 3, 1)),
                       ("e2", None, "d1", T(2025, 3, 2), "$pageview", "/", "s1", "https://a.example/", "{}", T(2025, 3, 2)),
                       ("e3", "c1", "d1", T(2025, 4, 2), "$identify", "/", "s1", None, "{}", T(2025, 4, 2))],
        "model_usage": [],
        "payment_data": [("b1", "p1", "paid", "2025-03-05 00:00:00.000 Z", "ok", None, "c1")],
        "signed_up_data": [("u1", None, "c1", "2025-03-04T00:00:00", None)]}
    for name, table in rows.items():
        spark.createDataFrame(table, RAW_SCHEMAS[name]).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_relabelled_history(spark, root, capsys):
    found = {r["anonymous_customer_id"]: r["relabelled_rows"] for r in incremental.identity_stitching_audit(spark, root).collect()}
    assert found == {"d1": 2}
    incremental.identity_rows_with_arrival(spark, root).explain()
    assert "Exchange" not in capsys.readouterr().out  # read from a written table, not worked out for each reader


def test_last_touch_reads_only_tagged_events(spark, root):
    assert [tuple(r)[:2] for r in identity.last_touch_revenue_by_source(spark, root).collect()] == [("news", 1)]
    assert [tuple(r) for r in identity._utm_by_event(spark, root).collect()] == [("e1", "news")]


def test_first_touch_keeps_no_features(spark, root):
    assert [r["touch_activity_id"] for r in identity.first_touch_attribution(spark, root).collect()] == ["e1"]
    assert identity.resolved_table(spark, root).where(F.col("feature_json").isNotNull()).count() == 0
