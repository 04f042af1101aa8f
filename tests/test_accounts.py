"""Sessions, billing accounts and identity coverage against reference SQL and on small histories."""

import os

import pytest
from pyspark.sql import functions as F

from cadence.plans import accounts, accounts_sql
from tests.support import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["identity_coverage", "started_session_stream", "customer_billing_history"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    assert_same(getattr(accounts, name)(spark, root), duck(root), getattr(accounts_sql, f"{name.upper()}_SQL"))


def test_a_return_to_an_earlier_account_is_a_new_version(spark, monkeypatch):
    # Payments made up for the test; the last two happen at one instant.
    rows = [("c", "2025-01-01", "1", "A"), ("c", "2025-01-02", "2", "A"), ("c", "2025-01-03", "3", "B"), ("c", "2025-01-04", "4", "A"),
            ("c", "2025-01-04", "5", "a"), (None, "2025-01-01", "6", "A"), ("d", None, "7", "A"), ("e", "2025-01-01", "8", "A")]
    paid = spark.createDataFrame(rows, "customer string, ts string, activity_id string, anonymous_customer_id string")
    monkeypatch.setattr(accounts, "staged", lambda *_: paid.withColumn("ts", F.col("ts").cast("timestamp_ntz")))
    found = accounts.customer_billing_history(spark, "").orderBy("customer", "version").collect()
    assert [(r.customer, r.version, r.anonymous_customer_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current, r.payments) for r in found] == [
        ("c", 1, "A", 1, 3, False, 2), ("c", 2, "B", 3, 4, False, 1), ("c", 3, "A", 4, 4, False, 1), ("c", 4, "a", 4, None, True, 1),
        ("e", 1, "A", 1, None, True, 1)]
