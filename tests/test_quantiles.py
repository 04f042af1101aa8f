"""Quantiles found by counting equal those of sorted values."""

import math
import random

import numpy as np
import pytest

from cadence.operators import quantiles
from cadence.operators.quantiles import exact_quantiles, with_quantiles

SHARES = {"low": 0.0, "median": 0.5, "p99": 0.99, "high": 1.0}


@pytest.mark.parametrize("kind", ["long", "double"])
def test_equal_to_sorted_values(spark, monkeypatch, kind):
    monkeypatch.setattr(quantiles, "SLICES", 8)  # so that several passes are needed
    rng = random.Random(1)
    make = {"long": lambda: rng.choice([5, 5, rng.randrange(-10**6, 10**6), 2**60 + rng.randrange(3)]), "double": lambda: rng.lognormvariate(0, 9)}[kind]
    rows = [(g, make()) for g in ("a", None, "b") for _ in range(400)] + [("one", make()), ("same", make()), ("gap", None)]
    rows += [rows[-2]] * 3 + ([("a", math.nan)] if kind == "double" else [])
    got = {r.g: r for r in exact_quantiles(spark.createDataFrame(rows, f"g string, v {kind}"), ["g"], "v", SHARES).collect()}
    assert set(got) == {"a", None, "b", "one", "same"}
    for g, row in got.items():
        values = [v for k, v in rows if k == g and v is not None and v == v]
        assert row.n_values == len(values)
        assert [row[n] for n in SHARES] == pytest.approx(list(np.quantile(np.array(values, float), list(SHARES.values()))), rel=1e-9)


def test_on_every_row(spark):
    df = spark.createDataFrame([("a", 1), ("a", 4), (None, 7), ("b", None)], "g string, v int")
    got = {(r.g, r.v, r.m) for r in with_quantiles(df, ["g"], "v", {"m": 0.5}).collect()}
    assert got == {("a", 1, 2.5), ("a", 4, 2.5), (None, 7, 7.0), ("b", None, None)}
    assert exact_quantiles(df.where("v > 9"), ["g"], "v", SHARES).count() == 0
