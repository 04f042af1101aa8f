"""Mined negatives against a comparison with all rows. The vectors are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import negatives

COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
SCHEMA = "vec_id long, embedding array<long>, label int, task int, windows string"


def brute(rows, anchors, positives=5, count=10):
    rows = [r for r in rows if None not in r[:3] and r[1] and None not in r[1]]
    out = set()
    for i, x, label in (r[:3] for r in rows if r[0] in anchors):
        scored = sorted((-sum(a * b for a, b in zip(x, y)), j, l) for j, y, l in (r[:3] for r in rows) if len(y) == len(x) and j != i)
        for score, j, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score]
            out |= {(i, j, rank + 1, k, -score, -s) for rank, (s, k, _) in enumerate(fit[:count])}
    return out


def table(spark, rows):
    return spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA)


@pytest.mark.parametrize("spread", [1, 40])
def test_negatives_equal_brute_force(spark, spread):
    """With a narrow spread most scores tie."""
    rng = random.Random(spread)
    rows = [(i, [rng.randrange(-spread, spread + 1) for _ in range(6)], rng.randrange(3)) for i in range(600)]
    rows += [(700, None, 1), (701, [1, None, 0, 0, 0, 0], 1), (702, [9] * 6, None), (None, [9] * 6, 1), (703, [], 1), (704, [0] * 6, 1), (705, [3, 4], 1), (706, [4, 3], 1), (707, [2, 2], 0)]
    anchors = {*range(0, 600, 50), *range(700, 708)}
    found = negatives.hard_negatives(table(spark, rows), F.col("vec_id").isin(*anchors))
    assert found.columns == COLUMNS
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == brute(rows, anchors)


def test_blocks_meet_each_other(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 50)
    rng = random.Random(3)
    rows = [(i, [rng.randrange(-9, 10) for _ in range(5)], i % 4) for i in range(260)]
    got = {tuple(r) for r in negatives.hard_negatives(table(spark, rows), F.col("vec_id") % 2 == 0).collect()}
    assert got == brute(rows, set(range(0, 260, 2)))


def test_an_empty_table(spark):
    assert negatives.hard_negatives(table(spark, []), F.lit(True)).count() == 0


def test_cells_are_visited_by_falling_bound_and_left_when_settled():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 8)) * 100
    x = np.round(centres[rng.integers(0, 40, 20_000)] + rng.normal(size=(20_000, 8)))
    cells = negatives.Cells(x, np.arange(len(x)), np.zeros(len(x), int), (negatives.codebook(x[:, :4]), negatives.codebook(x[:, 4:])))
    waves = list(cells.waves(x[0]))
    bounds = [bound for _, bound in waves]
    assert bounds == sorted(bounds, reverse=True) and sorted(np.concatenate([at for at, _ in waves])) == list(range(len(x)))
    for (_, bound), later in zip(waves, range(1, len(waves))):
        assert all((cells.x[at] @ x[0]).max() <= bound for at, _ in waves[later:] if len(at))
    wanted = waves[0][1] <= np.sort(x @ x[0])[-6]
    seen = []
    cells.waves = lambda query: (seen.append(1) or wave for wave in waves)
    next(cells.best(x[0], 0, 0, True, [{"key": 0, "low": -np.inf, "high": np.inf}], 5))
    assert not wanted or len(seen) == 1
    assert len(seen) < len(waves)
