"""Near-duplicate embeddings by cosine similarity.

Each vector is rotated by sign flips and Hadamard transforms, and hashed to the
nearest corner of a cross-polytope: its largest coordinate and that one's sign.
Two such corners name a bucket.  Every table has rotations of its own, and a
vector also enters the buckets that it nearly fell into.  Vectors that meet in a
bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import lists, sorted_groups
from cadence.llm.components import connected_components
from cadence.runtime import materialize

TABLES = 12
PROBES = 3
"""Buckets that a vector enters in each table: its own and the nearest others."""
ROWS_PER_BLOCK = 1000
"""Vectors in one block of a bucket; a task compares two such blocks."""


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what ``linked``, a square truth table, connects: one for each row joined to a component."""
    found, open_ = [], np.ones(len(linked), bool)
    for start in range(len(linked)):
        if not open_[start]:
            continue
        open_[start], todo = False, [start]
        while todo:
            new = np.flatnonzero(linked[todo.pop()] & open_)
            open_[new] = False
            todo += new.tolist()
            found += [(start, other) for other in new.tolist()]
    return found


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the width is a power of two."""
    half = 1
    while half < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
        half *= 2
    return x


def corners(x: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``PROBES`` nearest corners of each row after a random rotation, and how much farther each is than the first."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, x.shape[1]))
    for s in signs:
        x = hadamard(x * s) / np.sqrt(x.shape[1])
    order = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :PROBES]
    top = np.take_along_axis(x, order, 1)
    return 2 * order + (top < 0), np.abs(top[:, :1]) - np.abs(top)


def buckets(x: np.ndarray) -> np.ndarray:
    """The buckets of each row, ``PROBES`` for each table: its own, then those with the least extra distance."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    found = []
    for table in range(TABLES):
        (a, da), (b, db) = corners(x, 2 * table), corners(x, 2 * table + 1)
        extra = (da[:, :, None] + db[:, None, :]).reshape(len(x), -1)
        codes = (a[:, :, None] * 2 * width + b[:, None, :]).reshape(len(x), -1)
        best = np.argsort(extra, axis=1, kind="stable")[:, :PROBES]
        found.append(np.take_along_axis(codes, best, 1) + table * 4 * width * width)
    return np.hstack(found).astype(np.int64)


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors of ``width`` components as rows of length one."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = np.asarray(flat.flatten(), np.float64).reshape(-1, width)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # neither overflows nor vanishes when squared
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def link_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Vectors are linked when their cosine is at least ``least``.  ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest
    vec_id that links reach, and ``kept`` marks the rows that have it.  Vectors
    that are null, empty, zero, or hold a null or non-finite component have no
    links.  Vectors of each width are compared among themselves.  Equal vectors
    are compared as one, and each row counts.  Rows without an id take part, and
    the smallest id still names them; other columns are ignored.
    """
    good = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    rows = materialize(vectors.select("vec_id", F.when(good, F.col("embedding")).alias("embedding")).withColumn(
        "same", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding"))), "vectors")
    distinct = rows.where("same IS NOT NULL").groupBy("same").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("least"))

    value, key = (rows.schema[c].dataType.simpleString() for c in ("embedding", "vec_id"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.asarray(pc.list_value_length(batch.column("embedding")))
            for width in np.unique(widths).tolist():
                alike = batch.filter(pa.array(widths == width))
                found = buckets(_matrix(alike.column("embedding"), width))
                yield pa.RecordBatch.from_arrays(
                    [*alike.columns, pa.array(np.full(len(found), width), pa.int32()), lists(found.ravel(), np.full(len(found), found.shape[1]))],
                    names=[*batch.schema.names, "width", "buckets"])

    hashes = materialize(distinct.mapInArrow(
        hashed, f"same long, embedding {value}, copies long, least {key}, width int, buckets array<long>"), "hashes")
    placed = hashes.select("same", "width", F.explode("buckets").alias("bucket"))
    sizes = materialize(placed.groupBy("width", "bucket").agg(F.count("*").alias("n")).where("n > 1").select(
        "width", "bucket", F.ceil(F.col("n") / ROWS_PER_BLOCK).alias("blocks")), "sizes")
    # A bucket of several blocks is compared two blocks at a time.
    tasks = (placed.join(sizes, ["width", "bucket"]).withColumn("own", F.pmod(F.xxhash64("same"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("same", "bucket", "own", F.xxhash64("width", "bucket", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
                     (F.col("own") != F.col("other")).alias("across")))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector's links in this task (a, n), and links that connect what is linked (a, b)."""
        for _, group in sorted_groups(batches, "task"):
            if group.num_rows < 2:
                continue
            x = _matrix(group.column("embedding"), len(group.column("embedding")[0]))
            same, copies, own = (np.asarray(group.column(c)) for c in ("same", "copies", "own"))
            linked = x @ x.T >= least
            np.fill_diagonal(linked, False)
            if group.column("across")[0].as_py():
                linked &= own[:, None] != own
            a, b = np.nonzero(linked)
            if not len(a):
                continue
            # A pair counts in the first bucket that both are in.
            codes, here = buckets(x), group.column("bucket")[0].as_py()
            counts = np.ones(len(a), bool)
            for i in range(codes.shape[1]):
                early = codes[a, i] < here
                for j in range(codes.shape[1]):
                    counts &= ~(early & (codes[a, i] == codes[b, j]))
            n = np.bincount(a[counts], copies[b[counts]], len(x)).astype(np.int64)
            some, pairs = np.flatnonzero(n), np.array(spanning_links(linked)).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([same[some], same[pairs[0]]])), pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(same[pairs[1]])]),
                 pa.array(np.concatenate([n[some], np.zeros_like(pairs[0])]))], names=["a", "b", "n"])

    links = materialize(tasks.join(hashes.select("same", "embedding", "copies"), "same").repartition("task")
                        .sortWithinPartitions("task").mapInArrow(compared, "a long, b long, n long"), "links")
    roots = connected_components(links.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("id", "same")
    found = materialize(hashes.select("same", "copies", "least").join(roots, "same", "left").join(
        links.groupBy(F.col("a").alias("same")).agg(F.sum("n").alias("n")), "same", "left").select(
        "same", "least", F.coalesce("root", "same").alias("root"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "found")
    named = found.groupBy("root").agg(F.min("least").alias("component_id")).join(found, "root").select("same", "n_links", "component_id")
    return rows.select("vec_id", "same").join(materialize(named, "named"), "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("same").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
