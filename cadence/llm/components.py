"""Connected components of a link table, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.runtime import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, root) for every id in ``links`` (a, b): ``root`` is the smallest id reachable.

    Alternates two contractions until nothing changes: each id hands its larger
    neighbours, then its smaller ones, to the smallest id around it.  The number
    of passes grows with the logarithm of the longest chain.  Every pass is
    written, so a lost executor costs one pass.  Minima are combined before the
    shuffle and joined from a written table, so a hub's rows can be split.
    Links with a null end and links of an id to itself are ignored; an empty
    table gives an empty one.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                        .distinct(), "links")
    before = None
    while True:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = materialize(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "minima")
        large = materialize(both.join(least, "u").where("v > u and v > m").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
                            .distinct(), "links")
        least = materialize(large.groupBy("hi").agg(F.min("lo").alias("m")), "minima")
        edges = materialize(large.join(least, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                            .union(least.select("hi", F.col("m").alias("lo"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("hi").alias("id"), F.col("lo").alias("root"))
    return roots.union(roots.select(F.col("root").alias("id"), "root").distinct())
