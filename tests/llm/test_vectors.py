"""Linked vectors against a comparison of all pairs. The vectors are made up for the tests."""

import numpy as np

from cadence.llm import vectors


def at_cosine(rng, x, cosine):
    """A vector whose cosine with ``x`` is ``cosine``."""
    x = x / np.linalg.norm(x)
    other = rng.normal(size=len(x))
    other -= other @ x * x
    return cosine * x + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


def brute(rows, least):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in good.items()}
    name, links = {i: i for i, _ in rows}, {i: 0 for i, _ in rows}
    for i in unit:
        for j in unit:
            if i < j and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= least:
                links[i], links[j] = links[i] + 1, links[j] + 1
                a, b = sorted((name[i], name[j]))
                name = {k: a if n == b else n for k, n in name.items()}
    return {i: (i, links[i], name[i], name[i] == i) for i in name}


def test_links_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = []
    for cosine in (0.99, 0.97, 0.95):
        for _ in range(12):
            base = rng.normal(size=64)
            rows += [base, *(at_cosine(rng, base, cosine) for _ in range(3))]
    crowd = rng.normal(size=64)
    rows += [crowd + rng.normal(size=64) * 0.1 for _ in range(40)] + [crowd] * 5
    for width in (1, 48, 100):  # the first 48 components of a vector are another vector
        other = rng.normal(size=width)
        rows += [other, other, other + rng.normal(size=width) * 0.01, crowd[:width]]
    rows = [(i, np.float32(v).tolist()) for i, v in enumerate(rows)]
    rows += [(900, None), (901, []), (902, [0.0] * 64), (903, [float("nan")] * 64), (904, [None] * 64), (905, [1.0] * 3),
             (906, [float("inf")] * 64), (907, [1e38] * 64), (908, [1e-38] * 64)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS same", "2 AS task")
    for block in (1000, 15):
        monkeypatch.setattr(vectors, "ROWS_PER_BLOCK", block)
        assert {r.vec_id: tuple(r) for r in vectors.link_vectors(frame).collect()} == brute(rows, 0.9)


def test_pairs_at_the_threshold_meet():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(2000, 64))
    y = np.array([at_cosine(rng, v, 0.9) for v in x])
    met = [bool(set(a) & set(b)) for a, b in zip(vectors.buckets(x / np.linalg.norm(x, axis=1, keepdims=True)), vectors.buckets(y))]
    assert np.mean(met) > 0.97


def test_empty_table(spark):
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
