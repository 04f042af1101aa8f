"""Maximal segments against brute force, and held-out accuracy. Texts and insults are made up for the tests."""

import random

import numpy as np

from cadence.llm.toxicity import learn, maximal_segments, toxic_passages


def brute(scores, start=0):
    """The best segment, and then those left and right of it."""
    best = max(((sum(scores[a:b]), a - b, -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    a, b = best[3:]
    return brute(scores[:a], start) + [(start + a, start + b, best[0])] + brute(scores[b:], start + b)


def test_segments_equal_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.randrange(-9, 8) + rng.random() / 8 for _ in range(rng.randrange(14))]
        got, want = maximal_segments(np.array(scores)), brute(scores)
        assert [s[:2] for s in got] == [s[:2] for s in want] and np.allclose([s[2] for s in got], [s[2] for s in want])


def test_held_out_texts(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(400)]

    def text(toxic):
        found = [rng.choice(words) for _ in range(rng.randrange(40, 200))]
        for _ in range(3 * toxic):
            found.insert(rng.randrange(len(found)), rng.choice(["zonker", "ZONKISH", "quibbler"]))
        return " ".join(found)

    rows = [(i, text(i % 5 == 0)) for i in range(900)]
    docs = spark.createDataFrame([*rows, (None, None), (5000, ""), (5001, "İ zonker quibbler"), (5001, "İ zonker quibbler")], "doc_id long, text string").selectExpr("*", "1 AS toxicity")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    got = toxic_passages(docs, learn(docs, labels)).collect()
    assert len(got) == 904 and all(0 <= r.toxicity <= 1 for r in got)
    held = [(r.toxicity >= 0.3, r.doc_id % 5 == 0) for r in got if r.doc_id and 600 <= r.doc_id < 900]
    assert sum(a == b for a, b in held) > 0.97 * len(held)
    by_id = dict(rows)
    assert all(p.start < p.end <= len(by_id[r.doc_id]) for r in got if r.doc_id in by_id for p in r.passages)
    nothing = toxic_passages(docs, learn(docs, labels.limit(0))).collect()
    assert max(r.toxicity for r in nothing) < 0.3
    assert toxic_passages(docs.limit(0), learn(docs.limit(0), labels)).count() == 0
