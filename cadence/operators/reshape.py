"""Table reshaping: column selection, empty-to-NULL, pivot and unpivot, value
frequencies, quantiles, histograms, de-duplication and unions by name.

All of these are single declarative plans: pivots are one grouped aggregate
of conditional sums (no per-value scans), unpivot is one ``Expand``, and
de-duplication keeps the first row per partition with a map-side combined aggregate.
"""

from __future__ import annotations

import fnmatch
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def star(df: DataFrame, except_: Iterable[str] = (), prefix: str = "", suffix: str = "",
         relation_alias: str | None = None) -> list[Column]:
    """All columns except a case-insensitive list, in input order, optionally renamed."""
    drop = {c.lower() for c in except_}
    cols = []
    for c in df.columns:
        if c.lower() in drop:
            continue
        ref = F.col(f"{relation_alias}.{c}") if relation_alias else F.col(c)
        cols.append(ref.alias(f"{prefix}{c}{suffix}") if (prefix or suffix) else ref)
    return cols


def empty_to_null(df: DataFrame) -> DataFrame:
    """Every string column: '' becomes NULL; nothing is trimmed; order unchanged."""
    return df.select(*[
        F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name) for f in df.schema.fields])


def slugify(value: str) -> str:
    """Column-name form of a value: lower case, non-alphanumerics to '_'."""
    s = re.sub(r"[^0-9a-zA-Z_]+", "_", value.lower())
    s = re.sub(r"_+", "_", s)
    return "_" + s if s[:1].isdigit() else s


def pivot(df: DataFrame, group_by: Sequence[str], column: str, values: Sequence,
          agg: str = "sum", cmp: str = "=", then_value=1, else_value=0,
          prefix: str = "", suffix: str = "", quote_identifiers: bool = False,
          names: Mapping | None = None) -> DataFrame:
    """One conditional aggregate per value: ``agg(case when column cmp value then 1 else 0)``.

    Cells without a match aggregate ``else_value``, so counts are 0, never NULL.
    Column names are ``prefix + value + suffix``, slugified unless quoted.
    """
    ops = {"=": lambda c, v: c == v, "!=": lambda c, v: c != v, "<": lambda c, v: c < v,
           ">": lambda c, v: c > v, "<=": lambda c, v: c <= v, ">=": lambda c, v: c >= v}
    fn = getattr(F, agg)
    exprs = []
    for v in values:
        name = (names or {}).get(v) or f"{prefix}{v if quote_identifiers else slugify(str(v))}{suffix}"
        cond = F.when(ops[cmp](F.col(column), F.lit(v)), F.lit(then_value)).otherwise(F.lit(else_value))
        exprs.append(fn(cond).alias(name))
    return df.groupBy(*group_by).agg(*exprs)


def unpivot(df: DataFrame, exclude: Sequence[str] = (), remove: Sequence[str] = (),
            field_name: str = "field_name", value_name: str = "value", cast_to: str = "string") -> DataFrame:
    """Columns to rows: ``exclude`` columns stay as ids, ``remove`` columns are dropped.

    Values are cast to ``cast_to`` and NULL values stay as rows.
    """
    removed = set(remove)
    ids = [c for c in exclude if c not in removed]
    fields = [c for c in df.columns if c not in set(exclude) and c not in removed]
    cast = df.select(*ids, *[F.col(c).cast(cast_to).alias(c) for c in fields])
    return cast.unpivot(ids, fields, field_name, value_name)


def column_values(df: DataFrame, column: str, max_records: int | None = None,
                  where: Column | None = None) -> DataFrame:
    """Distinct non-NULL values with their row counts, most frequent first.

    Ties sort by value ascending; ``rank`` is the 1-based position.  With
    ``max_records`` only the top values are kept (a top-k report).
    """
    src = df if where is None else df.where(where)
    counts = src.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.orderBy(F.desc("n_rows"), F.asc(column))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    if max_records is not None:
        ranked = ranked.where(F.col("rank") <= max_records)
    return ranked


def percentiles(df: DataFrame, group_by: Sequence[str], column: str,
                quantiles: Mapping[str, float]) -> DataFrame:
    """Exact interpolated percentiles per group (``percentile``, not an approximation)."""
    return df.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.percentile(F.col(column), q).alias(name) for name, q in quantiles.items()])


def width_bucket(value: Column, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Equal-width bucket: 0 below the range, ``num_buckets + 1`` at or above the maximum."""
    return F.width_bucket(value, F.lit(min_value), F.lit(max_value), F.lit(num_buckets))


def histogram(df: DataFrame, column: str, min_value: float, max_value: float, num_buckets: int,
              count_name: str = "n") -> DataFrame:
    b = width_bucket(F.col(column), min_value, max_value, num_buckets).cast("int").alias("bucket")
    return df.where(F.col(column).isNotNull()).groupBy(b).agg(F.count(F.lit(1)).alias(count_name))


def deduplicate(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The first row of each partition by ``order_by`` ascending, NULLs last.

    NULL keys form one partition and rows containing NULLs are kept like any
    other.  Built as a ``min_by`` aggregate rather than a window, so Spark
    keeps one candidate per key on each map task before the shuffle and a
    heavy key never becomes one sorted partition.
    """
    order = F.struct(*[x for c in order_by for x in (F.col(c).isNull(), F.col(c))],
                     F.struct(*[F.col(c) for c in df.columns]))
    row = F.struct(*[F.col(c) for c in df.columns])
    keys = [F.col(c).alias(f"__k{i}") for i, c in enumerate(partition_by)]
    return df.groupBy(*keys).agg(F.min_by(row, order).alias("__r")).select("__r.*")


def union_relations(relations: Sequence[tuple[str, DataFrame]], source_column_name: str = "_source_relation",
                    include: Sequence[str] = (), exclude: Sequence[str] = (),
                    column_override: Mapping[str, str] | None = None) -> DataFrame:
    """UNION ALL by name over the superset of columns, with a lineage column first.

    Columns are ordered by first appearance; a column an input lacks is NULL;
    the first type seen wins unless overridden.  ``include`` and ``exclude``
    are mutually exclusive.
    """
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    order: list[str] = []
    types: dict[str, str] = {}
    for _, df in relations:
        for f in df.schema.fields:
            k = f.name.lower()
            if k not in types:
                order.append(f.name)
                types[k] = override.get(k, f.dataType.simpleString())
    if include:
        keep = {c.lower() for c in include}
        order = [c for c in order if c.lower() in keep]
    if exclude:
        drop = {c.lower() for c in exclude}
        order = [c for c in order if c.lower() not in drop]
    parts = []
    for name, df in relations:
        have = {c.lower(): c for c in df.columns}
        parts.append(df.select(
            F.lit(name).alias(source_column_name),
            *[(F.col(have[c.lower()]) if c.lower() in have else F.lit(None)).cast(types[c.lower()]).alias(c)
              for c in order]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def like_to_glob(pattern: str) -> str:
    return pattern.replace("*", "[*]").replace("?", "[?]").replace("%", "*").replace("_", "?")


def relations_by_pattern(spark: SparkSession, table_pattern: str, exclude: str | None = None,
                         database: str | None = None) -> list[tuple[str, DataFrame]]:
    """Catalog tables whose names match a case-insensitive LIKE pattern, in name order."""
    glob = like_to_glob(table_pattern.lower())
    ex = like_to_glob(exclude.lower()) if exclude else None
    names = sorted(t.name for t in spark.catalog.listTables(database)
                   if fnmatch.fnmatchcase(t.name.lower(), glob)
                   and not (ex and fnmatch.fnmatchcase(t.name.lower(), ex)))
    return [(n, spark.table(n if database is None else f"{database}.{n}")) for n in names]
