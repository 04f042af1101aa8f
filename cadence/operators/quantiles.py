"""Exact quantiles of groups of any size, by repeated counting.

An exact percentile aggregate holds all values of a group in one task.  Here a
quantile is found like a number in a guessing game: the range that must hold it is
cut into equal slices, the rows in each slice are counted, and the slice with the
wanted position becomes the next range.  Each pass moves a bounded number of rows
for each group, whatever the group's size, and a few passes are enough.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.runtime import materialize

SLICES = 1024


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]) -> DataFrame:
    """(*keys, n_values, *quantiles) for each group of ``df`` with values; ``quantiles`` maps a column's name to its share.

    Quantiles are interpolated linearly between neighbouring values, at position
    share * (n - 1) from the smallest of n.  NULLs and NaNs do not count, and a
    NULL key is a group like others.
    """
    group, kind = F.struct(*keys) if keys else F.struct(F.lit(0)), df.schema[value].dataType.simpleString()
    v = F.col(value)
    rows = df.where(v.isNotNull() & ~F.isnan(v.cast("double"))).select(group.alias("g"), v.alias("v"))
    sizes = materialize(rows.groupBy("g").agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")), "sizes")
    shares = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), F.lit(float(q)).alias("q")) for name, q in quantiles.items())))
    place = F.col("s.q") * (F.col("n") - 1)
    both = F.explode(F.array_distinct(F.array(F.floor(place), F.ceil(place)))).alias("at")
    wanted = sizes.select("g", "n", "lo", "hi", shares.alias("s")).select("g", "lo", "hi", F.lit(0).cast("long").alias("below"), both).distinct()

    while True:
        wanted = materialize(wanted, "ranges")
        ranges = wanted.where("lo < hi").select(F.col("g").alias("of"), "lo", "hi").distinct()
        if ranges.isEmpty():
            break
        slice_ = F.least(F.floor((F.col("v") - F.col("lo")).cast("double") / (F.col("hi") - F.col("lo")).cast("double") * SLICES), F.lit(SLICES - 1))
        counts = rows.join(ranges, F.col("g").eqNullSafe(F.col("of")) & F.col("v").between(F.col("lo"), F.col("hi"))).groupBy(
            "g", "lo", "hi", slice_.alias("slice")).agg(F.count("*").alias("n"), F.min("v").alias("least"), F.max("v").alias("most"))
        upto = F.sum("n").over(Window.partitionBy("g", "lo", "hi").orderBy("slice"))  # SLICES rows at most
        found = counts.withColumn("upto", upto).select(F.col("g").alias("of"), F.col("lo").alias("from"), F.col("hi").alias("to"), "n", "upto", "least", "most")
        inside = F.col("at") - F.col("below")
        wanted = wanted.where("lo = hi").unionByName(wanted.where("lo < hi").join(
            found, F.col("g").eqNullSafe(F.col("of")) & (F.col("lo") == F.col("from")) & (F.col("hi") == F.col("to"))
            & (inside < F.col("upto")) & (inside >= F.col("upto") - F.col("n"))).select(
            "g", F.col("least").cast(kind).alias("lo"), F.col("most").cast(kind).alias("hi"), (F.col("below") + F.col("upto") - F.col("n")).alias("below"), "at"))

    values = wanted.groupBy("g").agg(F.map_from_entries(F.collect_list(F.struct("at", F.col("lo").cast("double")))).alias("at"))
    out = sizes.select("g", "n").join(values.withColumnRenamed("g", "of"), F.col("g").eqNullSafe(F.col("of")))

    def between(q: float):
        place = F.lit(float(q)) * (F.col("n") - 1)
        low, high = F.col("at")[F.floor(place)], F.col("at")[F.ceil(place)]
        return low + (high - low) * (place - F.floor(place))
    return out.select(*(F.col("g")[k].alias(k) for k in keys), F.col("n").alias("n_values"), *(between(q).alias(name) for name, q in quantiles.items()))


def with_quantiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]) -> DataFrame:
    """``df`` with its group's ``quantiles`` on every row; NULL for a group without values."""
    found = exact_quantiles(df, keys, value, quantiles).select(F.struct(*keys).alias("__of"), *quantiles)
    return df.join(found, F.struct(*keys).eqNullSafe(F.col("__of")), "left").drop("__of")
