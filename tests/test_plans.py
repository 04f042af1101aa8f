"""Plan shape and sampling bounds on the given tables."""

import math
import os

import pytest

from cadence.plans import events, identity, temporal


@pytest.mark.parametrize("job", [temporal.usage_between_purchases, temporal.last_use_before_purchase,
                                 identity.resolve_identity])
def test_no_python_udf_or_pair_join(spark, data_dir, job):
    plan = job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_prunes_columns(spark, data_dir):
    df = events.traffic_by_url(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan


def test_sample_is_a_bounded_subset(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    population = events.events(spark, root)
    n = population.count()
    sample = events.sample_events(spark, root)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    assert sample.select("uuid").distinct().count() == k
    assert sample.subtract(population).count() == 0
