"""The bucketed ordered sequence equals plain per-key windows, hot keys and ties included.

Rows without a key or a time are left out of the sequence and get NULLs.
"""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cadence.operators.sequence import _bucket, ordered_sequence


def _rows():
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{rnd.randrange(40)}"
        ts = base + dt.timedelta(minutes=rnd.randrange(60 * 24 * 20))
        rows.append((key, ts, f"id{i:05d}", rnd.choice([None, rnd.randrange(100)])))
    rows += [("hot", base, "tie-b", 1), ("hot", base, "tie-a", 2), (None, base, "nokey", 3), ("k1", None, "nots", 4)]
    return rows


def test_matches_plain_windows(spark):
    df = spark.createDataFrame(_rows(), "k string, ts timestamp_ntz, id string, v int")
    got = ordered_sequence(df, ["k"], "ts", ["id"], number="n", previous={"prev_id": "id"},
                           following={"next_ts": "ts"}, running={"cum": "v"}, bucket_width=6 * 3600 * 1_000_000)
    w = Window.partitionBy("k").orderBy("ts", "id")
    ok = F.col("k").isNotNull() & F.col("ts").isNotNull()
    seq = df.where(ok).select("id",
                              F.row_number().over(w).alias("n"),
                              F.lag("id").over(w).alias("prev_id"),
                              F.lead("ts").over(w).alias("next_ts"),
                              F.sum(F.coalesce("v", F.lit(0))).over(
                                  w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"))
    rest = df.where(~ok).select("id", *[F.lit(None).alias(c) for c in ("n", "prev_id", "next_ts", "cum")])
    cols = ["id", "n", "prev_id", "next_ts", "cum"]
    want = {r[0]: tuple(r) for r in seq.collect() + rest.collect()}
    have = {r[0]: tuple(r) for r in got.select(*cols).collect()}
    assert have == want


def test_numeric_order(spark):
    df = spark.createDataFrame([("f", n) for n in [1, 2, 3, 5, 6, 2000, 2001]], "f string, line bigint")
    got = ordered_sequence(df, ["f"], "line", previous={"prev": "line"}, bucket_width=4)
    assert {r["line"]: r["prev"] for r in got.collect()} == {1: None, 2: 1, 3: 2, 5: 3, 6: 5, 2000: 6, 2001: 2000}


def test_carry_is_an_as_of_lookup(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = [(f"k{rnd.randrange(3)}", base + dt.timedelta(hours=rnd.randrange(24 * 30)), f"r{i:04d}",
             rnd.choice([None, None, f"v{i}"])) for i in range(800)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, id string, ref string")
    got = ordered_sequence(df, ["k"], "ts", ["id"], carry={"last_ref": "ref"}, bucket_width=3600 * 1_000_000)
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.last("ref", ignorenulls=True).over(w).alias("last_ref"))
    assert {r[0]: r[1] for r in got.select("id", "last_ref").collect()} == {r[0]: r[1] for r in want.collect()}


def test_descending_carry_looks_forward(spark):
    rnd = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    rows = [(f"k{rnd.randrange(3)}", base + dt.timedelta(hours=rnd.randrange(24 * 30)), f"r{i:04d}",
             rnd.choice([None, None, f"v{i}"])) for i in range(800)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, id string, ref string")
    got = ordered_sequence(df, ["k"], "ts", ["id"], carry={"next_ref": "ref"}, number="n", descending=True,
                           bucket_width=3600 * 1_000_000)
    w = Window.partitionBy("k").orderBy(F.col("ts").desc(), F.col("id").desc())
    want = df.select("id", F.last("ref", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
                     .alias("next_ref"), F.row_number().over(w).alias("n"))
    assert {r[0]: (r[1], r[2]) for r in got.select("id", "next_ref", "n").collect()} == \
        {r[0]: (r[1], r[2]) for r in want.collect()}


def test_busy_day_is_split(spark):
    """All rows of one key lie within a day: many groups share the work, and the numbers are those of one window."""
    rnd = random.Random(9)
    base = dt.datetime(2024, 1, 1)
    rows = [("hot", base + dt.timedelta(seconds=rnd.randrange(86_400)), f"r{i:04d}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, id string, v int")
    groups, largest = df.groupBy(_bucket(df, "ts", None).alias("b")).count().agg(F.count("*"), F.max("count")).first()
    assert groups > 1000 and largest < 15
    got = ordered_sequence(df, ["k"], "ts", ["id"], number="n", previous={"prev_id": "id"}, running={"cum": "v"})
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select("id", F.row_number().over(w).alias("n"), F.lag("id").over(w).alias("prev_id"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"))
    assert {tuple(r) for r in got.select("id", "n", "prev_id", "cum").collect()} == {tuple(r) for r in want.collect()}


def test_carry_back_finds_the_next_value_without_rereading_the_rest(spark, capsys):
    rnd = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    rows = [(f"k{rnd.randrange(3)}", base + dt.timedelta(minutes=rnd.randrange(900)), f"r{i:04d}", rnd.choice([None, None, f"v{i}"])) for i in range(800)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, id string, ref string")
    got = ordered_sequence(df, ["k"], "ts", ["id"], carry_back={"next_ref": "ref"}, bucket_width=3600 * 1_000_000)
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(0, Window.unboundedFollowing)
    want = df.select("id", F.first("ref", ignorenulls=True).over(w).alias("next_ref"))
    assert {tuple(r) for r in got.select("id", "next_ref").collect()} == {tuple(r) for r in want.collect()}
    got.explain()  # a frame up to the last row costs the square of a busy key's rows
    assert "unboundedfollowing" not in capsys.readouterr().out.lower()


def test_only_busy_keys_are_split(spark, monkeypatch):
    monkeypatch.setattr("cadence.operators.sequence.BUSY_ROWS", 500)  # "hot" has more rows, all others have fewer
    df = spark.createDataFrame(_rows(), "k string, ts timestamp_ntz, id string, v int")
    how = dict(number="n", previous={"before": "id"}, following={"after": "id"}, running={"cum": "v"}, carry={"last": "v"}, carry_back={"next": "v"})
    whole = ordered_sequence(df, ["k"], "ts", ["id"], **how)
    split = ordered_sequence(df, ["k"], "ts", ["id"], **how, bucket_width=3600 * 1_000_000)
    assert {tuple(r) for r in whole.collect()} == {tuple(r) for r in split.collect()}
