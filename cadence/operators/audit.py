"""A fused table audit: many data rules, one summary row per rule.

Row rules on one table are evaluated together in a single aggregate scan
(``count_if`` per rule) and then unpivoted; only key-uniqueness rules need
their own grouped aggregate.  A schema gate runs first: a rule on a column
that does not exist reports one ``column_exists`` failure instead of running.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("failures", T.LongType()),
])


def _row_rule(rule: str, col: str) -> Column | None:
    c = F.col(col)
    if rule == "not_null":
        return c.isNull()
    if rule == "not_empty_string":
        return F.trim(c) == ""
    return None


def duplicate_value_count(df: DataFrame, col: str) -> DataFrame:
    """One row, ``n``: distinct non-NULL values of ``col`` that occur more than once."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).count()
            .where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("n")))


def audit(tables: Mapping[str, DataFrame], rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Run ``(table_name, column_name, rule)`` rules and return one row per rule.

    Rules are 'not_null', 'not_empty_string' and 'unique'.  A rule that finds
    nothing reports 0.
    """
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, col, rule in rules:
        by_table.setdefault(table, []).append((col, rule))

    parts: list[DataFrame] = []
    gate_rows: list[tuple] = []
    spark = None
    for table, trules in by_table.items():
        df = tables[table]
        spark = df.sparkSession
        present = {c.lower() for c in df.columns}
        missing = sorted({c for c, _ in trules if c.lower() not in present})
        gate_rows += [(table, c, "column_exists", 1) for c in missing]
        live = [(c, r) for c, r in trules if c.lower() in present]

        row_rules = [(c, r, _row_rule(r, c)) for c, r in live if _row_rule(r, c) is not None]
        if row_rules:
            counts = df.agg(*[F.count_if(pred).alias(f"r{i}") for i, (_, _, pred) in enumerate(row_rules)])
            stacked = F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                         F.col(f"r{i}").cast("bigint").alias("failures"))
                for i, (c, r, _) in enumerate(row_rules)]))
            parts.append(counts.select(stacked.alias("x")).select(
                F.lit(table).alias("table_name"), "x.column_name", "x.rule", "x.failures"))
        for c, r in live:
            if r == "unique":
                parts.append(duplicate_value_count(df, c).select(
                    F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                    F.lit("unique").alias("rule"), F.col("n").cast("bigint").alias("failures")))
            elif _row_rule(r, c) is None:
                raise ValueError(f"unknown rule {r!r}")
    if spark is None:
        raise ValueError("no rules given")
    result = spark.createDataFrame(gate_rows, SUMMARY_SCHEMA)
    for p in parts:
        result = result.unionByName(p)
    return result
