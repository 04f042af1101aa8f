"""Keyed tables that rewrite only what a batch touches.

Rows are dealt into parts by a hash of their key.  A version is a small manifest
that names a folder for each part.  An upsert reads and writes the parts that its
batch falls into; the new manifest takes the folders of all others over as they are.
So the cost of a batch follows its own size, not the table's, and two versions can
be compared by reading only the parts in which their manifests differ.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.operators.incremental import VersionLog
from cadence.sources.sinks import _write_text

PART, SHARE, NEW, NEWEST, PLACE = "__part", "__share", "__new", "__newest", "__place"
SHARES = 8
"""How many tasks can work on one part."""


class KeyedTable(VersionLog):
    """A versioned table under ``root`` whose rows are replaced by ``keys``.

    ``split_by`` names the keys that decide a row's part, all of them by default.
    Rows alike in those lie together, so jobs that refresh whole groups read few
    parts.  ``parts`` holds for a new table; an existing one keeps its number.
    Versions are committed as in ``VersionLog``: written once, never changed or deleted.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], split_by: Sequence[str] | None = None, parts: int = 64):
        super().__init__(spark, root)
        self.keys, self.split_by = list(keys), list(split_by or keys)
        first = self._marker(1)
        self.parts = first["count"] if first else parts

    def part(self) -> Column:
        return F.pmod(F.xxhash64(*self.split_by), F.lit(self.parts)).cast("int")

    def folders(self, n: int) -> dict[int, str]:
        """The folder of each part that has rows in version ``n``."""
        marker = self._marker(n) if n > 0 else None
        return {int(p): path for p, path in marker["parts"].items()} if marker else {}

    def read(self, n: int, only: Sequence[int] | None = None, schema: T.StructType | None = None) -> DataFrame | None:
        """Version ``n``, or just its parts ``only``; None if there is no such version."""
        marker = self._marker(n) if n > 0 else None
        if marker is None:
            return None
        schema = schema or T.StructType.fromJson(marker["schema"])
        paths = [path for part, path in self.folders(n).items() if only is None or part in only]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def touched(self, rows: DataFrame) -> list[int]:
        """The parts that ``rows`` fall into, at most as many as the table has."""
        return sorted(r[0] for r in rows.select(self.part()).distinct().collect())

    def _merged(self, before: DataFrame | None, batch: DataFrame, newest_by: str | None) -> DataFrame:
        """Rows of the next version with their part.

        Old and new rows are dealt out once, by part and a finer hash, which serves
        the choice of rows as well as the writing.
        """
        columns = before.columns if before is not None else [c for c in batch.columns if c != newest_by]
        rows = batch.select(*columns, *([F.col(newest_by).alias(NEWEST)] if newest_by else []), F.lit(True).alias(NEW))
        if before is not None:
            rows = rows.unionByName(before.withColumn(NEW, F.lit(False)), allowMissingColumns=True)
        rows = rows.withColumn(PART, self.part()).withColumn(SHARE, F.pmod(F.xxhash64(F.lit(1), *self.keys), F.lit(SHARES))).repartition(PART, SHARE)
        order = Window.partitionBy(PART, SHARE, *self.keys).orderBy(*[F.col(c).desc() for c in ([NEW, NEWEST, *columns] if newest_by else [NEW])])
        place = F.row_number() if newest_by else F.dense_rank()
        return rows.withColumn(PLACE, place.over(order)).where(F.col(PLACE) == 1).select(*columns, PART)

    def upsert(self, n: int, batch: DataFrame, batches: Sequence[str] = (), newest_by: str | None = None) -> DataFrame:
        """Version ``n``: the one before it with the rows of ``batch`` replaced or added by key.

        With ``newest_by``, a column of the batch that isn't stored, only the latest
        row of each key counts.  A version that is committed already stays as it is.
        An empty batch gives a version with the same folders.
        """
        if not self.committed(n):
            touched = self.touched(batch)
            rows = self._merged(self.read(n - 1, touched), batch, newest_by)
            path = os.path.join(self.root, f"v={n:06d}", f"attempt={uuid.uuid4().hex[:12]}")
            if touched:
                rows.write.option("compression", "zstd").partitionBy(PART).parquet(path)
            folders = self.folders(n - 1) | {part: os.path.join(path, f"{PART}={part}") for part in touched}
            _write_text(self.spark, os.path.join(self.root, "_commits", f"{n:06d}"), json.dumps(
                {"parts": folders, "count": self.parts, "schema": rows.drop(PART).schema.jsonValue(), "batches": list(batches)}))
        return self.read(n)

    def changed_parts(self, old: int, new: int) -> list[int]:
        """Parts that were rewritten between two versions; all others are the same files."""
        a, b = self.folders(old), self.folders(new)
        return sorted(part for part in a.keys() | b.keys() if a.get(part) != b.get(part))
