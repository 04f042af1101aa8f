"""Manifests against a plain tree. The rows are made up for the tests."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cadence.llm import merkle


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def root(nodes):
    while len(nodes) > 1:
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("levels", [2, 10])
def test_roots_and_proofs_equal_a_plain_tree(spark, levels):
    rng = random.Random(levels)
    rows = [(i, rng.choice(["a", None, "é", "", "Z"]), h(str(i))) for i in range(203)]
    rows += [(None, "a", h("x")), (7, "a", h("7")), (7, "a", h("7")), (7, "a", h("other")), (999, "alone", h("y"))]
    df = spark.createDataFrame(rows, "id long, lang string, leaf string").selectExpr("*", "1 AS tree", "2 AS size", "3 AS keep")
    out = merkle.manifest(df, "lang", "id", "leaf", levels)
    assert out.columns == ["id", "lang", "leaf", "keep", "subroot", "root", "proof"]
    groups = {}
    for i, lang, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(lang, []).append(leaf)
    subroots = {lang: root(leaves) for lang, leaves in groups.items()}
    top = root([subroots[lang] for lang in sorted(subroots, key=lambda x: (x is not None, (x or "").encode()))])
    got = out.withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).withColumn("forged", merkle.fold(F.lit(h("forged")), F.col("proof"))).collect()
    assert sorted(map(str, [(r.id, r.lang, r.leaf) for r in got])) == sorted(map(str, rows))
    for r in got:
        assert (r.subroot, r.root, r.folded) == (subroots[r.lang], top, top) and r.forged != top


def test_empty_and_single_tables(spark):
    df = spark.createDataFrame([(1, None, h("a"))], "id long, lang string, leaf string")
    assert merkle.manifest(df.where("id > 1"), "lang", "id", "leaf").count() == 0
    only = merkle.manifest(df, "lang", "id", "leaf").first()
    assert (only.subroot, only.root, only.proof) == (h("a"), h("a"), [])


def test_record_digest(spark):
    row = spark.createDataFrame([(1, "é", None, "")], "a long, b string, c string, d string")
    assert row.select(merkle.record_digest("a", "b", "c", F.col("d"))).first()[0] == h("1:12:é-0:")
