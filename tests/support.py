"""Comparing Spark results with DuckDB reference SQL, null-safely and as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(root: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def assert_same(df, con, sql: str, ignore: tuple[str, ...] = ()):
    scols, srows = rows_of(df)
    dcols, drows = sql_rows(con, sql)
    assert scols == dcols, f"columns differ:\n spark {scols}\n sql   {dcols}"
    if ignore:
        keep = [i for i, c in enumerate(scols) if c not in ignore]
        srows = Counter({tuple(k[i] for i in keep): n for k, n in srows.items()})
        drows = Counter({tuple(k[i] for i in keep): n for k, n in drows.items()})
    only_s = srows - drows
    only_d = drows - srows
    assert not only_s and not only_d, (
        f"{sum(only_s.values())} rows only in spark, {sum(only_d.values())} only in sql;\n"
        f" spark: {list(only_s)[:3]}\n sql:   {list(only_d)[:3]}")
