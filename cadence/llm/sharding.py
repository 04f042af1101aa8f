"""A reproducible shuffle of a table into shards, computed from row numbers alone.

A Feistel network is a one-to-one map whatever its round function.  Here it
permutes the row numbers.  Its domain is slightly larger than the table, so a
number that falls outside is mapped again until it lies inside (cycle walking).
Anyone who knows a row's number, the table's size and the seed can work out its
shard and its slot, and the other way round no two rows meet.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.ordering import numbered

ROUNDS = 6


def feistel(x: Column, left: int, right: int, seed: int) -> Column:
    """One pass over the domain 0 to ``left`` * ``right`` - 1.

    The halves take turns at being shifted by a hash of the other, each within
    its own range, so every round can be undone.
    """
    def step(state: Column, i: Column) -> Column:
        a, b = state["a"], state["b"]
        even = i % 2 == 0
        return F.struct(F.when(even, (a + F.pmod(F.xxhash64(F.lit(seed), i, b), F.lit(left))) % left).otherwise(a).alias("a"),
                        F.when(even, b).otherwise((b + F.pmod(F.xxhash64(F.lit(seed), i, a), F.lit(right))) % right).alias("b"))

    start = F.struct(F.floor(x / right).cast("long").alias("a"), (x % right).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: s["a"] * right + s["b"])


def _walk(spark: SparkSession, n: int, left: int, right: int, seed: int) -> int:
    """The most passes that any row number needs: spare ones, fewer than the table's square root, are followed in.

    Only those that a number inside the table maps to are followed.  They come
    back in, while others may map among themselves for ever.
    """
    spare, passes = spark.range(n, left * right).select(F.col("id").alias("x")), 1
    outside = spare.subtract(spare.select(feistel(F.col("x"), left, right, seed).alias("x")))
    while not outside.isEmpty():
        outside = outside.select(feistel(F.col("x"), left, right, seed).alias("x")).where(F.col("x") >= n)
        passes += 1
    return passes


def permuted(spark: SparkSession, number: Column, n: int, seed: int) -> Column:
    """The place of row ``number`` in a shuffled table of ``n`` rows: a permutation of 0 to ``n`` - 1."""
    n = max(n, 1)
    right = math.isqrt(n - 1) + 1
    left = -(-n // right)
    passes = F.sequence(F.lit(1), F.lit(_walk(spark, n, left, right, seed)))
    return F.aggregate(passes, number.cast("long"), lambda x, i: F.when(
        (i > 1) & (x < n), x).otherwise(feistel(x, left, right, seed)))


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, ...) with its ``row_number``, ``shard`` and ``slot``.

    Rows are numbered by doc_id and then a hash of the text, nulls first, so the
    result does not depend on how the input is stored.  The shards' sizes differ by one row
    at most, and slots count from 0 without gaps.  Rows alike in both columns
    are interchangeable.  Columns called like a new one give way to it.
    """
    rows = docs.drop("row_number", "shard", "slot", "part", "place", "before", "text_hash").withColumn("text_hash", F.xxhash64("text"))
    rows, n = numbered(rows, "doc_id", "text_hash")
    at = permuted(docs.sparkSession, F.col("row_number"), n, seed)
    return rows.drop("text_hash").withColumn("slot", at).withColumn("shard", (F.col("slot") % shards).cast("int")).withColumn(
        "slot", F.floor(F.col("slot") / shards).cast("long"))
