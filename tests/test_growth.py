"""Growth reports against their reference SQL, and the rules that tie their figures together."""

import os

import pytest

from cadence.plans import growth, growth_sql
from tests.support import assert_same, duck

REPORTS = ["funnel_steps", "monthly_customer_churn", "cohort_lifetime_value", "quarterly_business_summary", "page_flow"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    assert_same(getattr(growth, name)(spark, root), duck(root), getattr(growth_sql, f"{name.upper()}_SQL"))


def staged_rows(monkeypatch, spark, **tables):
    """Replaces the staged tables with a few rows that are made up for the test."""
    frames = {f"stage_{name}": spark.createDataFrame(rows, columns).withColumn("ts", spark_time()) for name, (columns, rows) in tables.items()}
    monkeypatch.setattr(growth, "staged", lambda spark, root, name: frames[name])


def spark_time():
    from pyspark.sql import functions as F
    return F.col("ts").cast("timestamp_ntz")


def test_a_purchase_before_the_first_call_is_no_step(spark, monkeypatch):
    staged_rows(monkeypatch, spark,
                signed_up_data=("customer string, ts string", [("a", "2025-01-06 10:00"), ("a", "2025-01-20"), ("b", "2025-01-12 23:59"), (None, "2025-01-06"), ("c", None), ("d", "2025-01-13")]),
                model_usage=("customer string, ts string", [("a", "2025-01-06 10:00"), ("a", "2025-01-08"), ("b", "2025-02-01"), ("d", "2025-01-01")]),
                payment_data=("customer string, ts string", [("a", "2025-01-07"), ("b", "2025-02-02"), ("b", "2025-02-03"), ("d", "2025-02-02")]))
    rows = [(str(r.signup_week), r.step, r.customers, r.step_rate, r.overall_rate) for r in growth.funnel_steps(spark, "").collect()]
    assert sorted(rows) == [("2025-01-06", 1, 2, 1.0, 1.0), ("2025-01-06", 2, 2, 1.0, 1.0), ("2025-01-06", 3, 1, 0.5, 0.5),
                            ("2025-01-13", 1, 1, 1.0, 1.0), ("2025-01-13", 2, 0, 0.0, 0.0), ("2025-01-13", 3, 0, None, 0.0)]


def test_months_without_calls_lose_everyone_once(spark, monkeypatch):
    calls = [("a", "2025-01-05"), ("a", "2025-01-06"), ("b", "2025-01-31 23:59"), ("a", "2025-02-01"), ("b", "2025-04-01"), ("c", "2025-04-02")]
    staged_rows(monkeypatch, spark, model_usage=("customer string, ts string", calls))
    rows = [tuple(r)[1:] for r in growth.monthly_customer_churn(spark, "").orderBy("month_start").collect()]
    assert rows == [(2, 2, 0, 0, 0, None), (1, 0, 1, 0, 1, 0.5), (0, 0, 0, 0, 1, 1.0), (2, 1, 0, 1, 0, None)]


def test_no_calls_at_all_give_no_months(spark, monkeypatch):
    staged_rows(monkeypatch, spark, model_usage=("customer string, ts string", []))
    assert growth.monthly_customer_churn(spark, "").collect() == []


def test_moves_to_a_page_equal_moves_from_it(spark, data_dir):
    rows = growth.page_flow(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert rows
    for page in {r.to_path for r in rows}:
        assert sum(r.moves for r in rows if r.to_path == page) == sum(r.moves for r in rows if r.from_path == page)
