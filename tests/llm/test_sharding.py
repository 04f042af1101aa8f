"""The shuffle is a permutation, spreads rows evenly and can be repeated. The texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from cadence.llm.sharding import permuted, shuffled_shards


@pytest.mark.parametrize("n", [1, 2, 3, 10, 97, 1000])
def test_permutation(spark, n):
    got = [r[0] for r in spark.range(n).select(permuted(spark, F.col("id"), n, 5)).collect()]
    assert sorted(got) == list(range(n))
    if n > 90:
        assert sum(abs(a - b) for a, b in zip(got, got[1:])) / n > n / 5  # neighbours part


@pytest.mark.parametrize("seed", range(8))
def test_spare_numbers_may_map_among_themselves(spark, seed):
    got = [r[0] for r in spark.range(3).select(permuted(spark, F.col("id"), 3, seed)).collect()]
    assert sorted(got) == [0, 1, 2]


def test_shards_are_even_and_repeatable(spark):
    rows = [(i, f"text {i}") for i in range(203)] + [(None, "a"), (None, None), (7, "text 7"), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS part", "2 AS slot")
    first = [tuple(r) for r in shuffled_shards(docs, 8, 3).select("doc_id", "text", "shard", "slot").collect()]
    again = [tuple(r) for r in shuffled_shards(docs.repartition(5), 8, 3).select("doc_id", "text", "shard", "slot").collect()]
    assert sorted(first, key=str) == sorted(again, key=str)
    assert sorted((a, b) for a, b, *_ in first if a is not None) == sorted((a, b) for a, b in rows if a is not None)
    slots = [sorted(s for *_, shard, s in first if shard == k) for k in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} <= {len(rows) // 8, len(rows) // 8 + 1}


def test_empty_table(spark):
    assert shuffled_shards(spark.createDataFrame([], "doc_id long, text string"), 8).count() == 0
