"""Gapless numbers for the rows of a table in a fixed order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.runtime import materialize


def numbered(rows: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """``rows`` sorted by ``order`` with their ``row_number`` from 0, and how many there are.

    The rows are dealt into sorted ranges and written; each knows its place in
    its range.  The number of rows before a range follows from one count for
    each range, at most as many as there are shuffle partitions, and is joined on.
    """
    place = F.monotonically_increasing_id()
    written = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "part", F.shiftright(place, 33)).withColumn("place", place.bitwiseAND((1 << 33) - 1)), "sorted")
    sizes = written.groupBy("part").agg(F.count("*").alias("n")).orderBy("part").collect()
    before, starts = 0, []
    for part, n in sizes:
        starts.append((part, before))
        before += n
    table = F.broadcast(rows.sparkSession.createDataFrame(starts, "part long, before long"))
    return written.join(table, "part").withColumn("row_number", F.col("before") + F.col("place")).drop("part", "place", "before"), before
