"""Column helpers on made-up rows, including malformed input."""

import datetime as dt

from pyspark.sql import functions as F

from cadence.functions import json as fj
from cadence.functions.keys import surrogate_key
from cadence.functions.numeric import haversine_distance, log_natural, safe_add, safe_divide
from cadence.functions.text import regexp_instr
from cadence.functions.timestamps import (from_unixtimestamp, parse_iso_local, parse_utc_millis,
                                          to_unixtimestamp)
from cadence.functions.urls import url_host, url_parameter, url_path


def test_url_parts(spark):
    # Made-up URLs covering schemes, scheme-less text, empty and look-alike parameters.
    rows = [("https://app.example.test/docs/api?utm_source=news&x=1", "app.example.test", "docs/api", "news"),
            ("android-app://com.example/pricing#top", "com.example", "pricing#top", None),
            ("www.example.test", "www.example.test", "", None),
            ("http://a.test/?utm_source=", "a.test", "", None),
            ("http://a.test/p?xutm_source=z", "a.test", "p", "z")]
    df = spark.createDataFrame([(r[0],) for r in rows], "u string")
    got = [tuple(r) for r in df.select(url_host(F.col("u")), url_path(F.col("u")),
                                       url_parameter(F.col("u"), "utm_source")).collect()]
    assert got == [r[1:] for r in rows]


def test_regexp_instr(spark):
    df = spark.createDataFrame([("ab/docs/api/x",), ("none",), (None,), ("/docs/api/a and /docs/api/b",)], "u string")
    got = [r[0] for r in df.select(regexp_instr(F.col("u"), "/docs/api/[a-z]+")).collect()]
    assert got == [3, 0, None, 1]
    second = [r[0] for r in df.select(regexp_instr(F.col("u"), "/docs/api/[a-z]+", occurrence=2)).collect()]
    assert second == [0, 0, None, 17]


def test_typed_json_fields(spark):
    df = spark.createDataFrame([('{"s": "x", "i": 12, "f": 1.5, "t": "12", "n": null}',), ("not json",)], "j string")
    v = fj.parse(F.col("j"))
    r = df.select(fj.typed_field(v, "s", "string"), fj.typed_field(v, "i", "int"), fj.typed_field(v, "f", "int"),
                  fj.typed_field(v, "t", "int"), fj.typed_field(v, "f", "double"), fj.typed_field(v, "n", "string"),
                  fj.typed_field(v, "missing", "double")).collect()
    assert tuple(r[0]) == ("x", 12, None, None, 1.5, None, None)
    assert tuple(r[1]) == (None,) * 7


def test_time_parsing(spark):
    df = spark.createDataFrame([("2025-01-02 03:04:05.678 Z", "2025-01-02T03:04:05"),
                                ("2025-01-02T03:04:05.678Z", "2025-01-02T03:04:05.123456"),
                                ("2025-13-02 03:04:05.678 Z", "yesterday"),
                                ("2025-01-02 03:04:05.678", "")], "a string, b string")
    got = [tuple(r) for r in df.select(parse_utc_millis(F.col("a")), parse_iso_local(F.col("b"))).collect()]
    assert got == [(dt.datetime(2025, 1, 2, 3, 4, 5, 678000), dt.datetime(2025, 1, 2, 3, 4, 5)),
                   (dt.datetime(2025, 1, 2, 3, 4, 5, 678000), dt.datetime(2025, 1, 2, 3, 4, 5, 123456)),
                   (None, None), (None, None)]


def test_epochs_round_trip(spark):
    df = spark.createDataFrame([(1736146605210,)], "ms bigint")
    r = df.select(from_unixtimestamp(F.col("ms"), "milliseconds").alias("t")).select(
        "t", to_unixtimestamp(F.col("t")).alias("s")).first()
    assert (r["t"], r["s"]) == (dt.datetime(2025, 1, 6, 6, 56, 45, 210000), 1736146605)


def test_null_safe_math_and_keys(spark):
    df = spark.createDataFrame([(None, None, 0), (2, 3, 4)], "a int, b int, c int")
    got = [tuple(r) for r in df.select(safe_add(F.col("a"), F.col("b")), safe_divide(F.col("b"), F.col("c")),
                                       log_natural(F.col("c"))).collect()]
    assert got[0] == (0, None, None) and got[1][0] == 5 and got[1][1] == 0.75
    k = spark.createDataFrame([(None, "x")], "a string, b string").select(
        surrogate_key([F.col("a"), F.col("b")])).first()[0]
    import hashlib
    assert k == hashlib.md5(b"-x").hexdigest()
    d = spark.range(1).select(haversine_distance(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0), "km")).first()[0]
    assert abs(d - 2 * 3961 * 0.00872654 * 1.60934) < 0.01
