"""Hard negatives for contrastive training, found exactly with an inverted multi-index.

Vectors are cut in half, and each half has a codebook of its own.  A vector's two
codes name its cell.  For a query, a half's score is at most that of its code plus
the code's radius times the query's length, and two such bounds add up to one for
the cell.  A heap visits the cells by falling bound.  A window of scores is settled
once it is full and no cell that is left can hold a better row.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.batches import sorted_groups
from cadence.runtime import materialize

SAMPLE = 10_000
"""Vectors that the codebooks are fitted on; every vector is indexed and may be found."""
CODES = 16
BLOCK = 8192
"""Vectors, and queries, that meet in one task."""
WAVE = 1024
"""Vectors that are scored before the windows are looked at again."""
QUERY = "array<struct<key: long, low: double, high: double>>"


def codebook(x: np.ndarray, codes: int = CODES) -> np.ndarray:
    """Centres of ``codes`` clusters of rows, by Lloyd's iteration from evenly spaced rows."""
    centres = x[np.linspace(0, len(x) - 1, min(codes, len(x))).astype(int)]
    for _ in range(10):
        code = nearest(x, centres)
        centres = np.stack([x[code == c].mean(axis=0) if (code == c).any() else centre for c, centre in enumerate(centres)])
    return centres


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def falling_sums(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """(sum, i, j) for all pairs of places in two falling lists, by falling sum: the multi-sequence heap."""
    heap = [(-(a[0] + b[0]), 0, 0)]
    while heap:
        total, i, j = heappop(heap)
        yield -total, i, j
        if j + 1 < len(b):
            heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
        if not j and i + 1 < len(a):
            heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))


class Cells:
    """An inverted multi-index of some vectors."""

    def __init__(self, x: np.ndarray, ids: np.ndarray, labels: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> None:
        half = books[0].shape[1]
        halves = x[:, :half], x[:, half:]
        codes = [nearest(part, book) for part, book in zip(halves, books)]
        self.books, self.half, self.radii = books, half, [np.zeros(len(book)) for book in books]
        for part, book, code, radius in zip(halves, books, codes, self.radii):
            np.maximum.at(radius, code, np.linalg.norm(part - book[code], axis=1) * (1 + 1e-9))
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.x, self.ids, self.labels = x[order], ids[order], labels[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def waves(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Places of vectors, at least ``WAVE`` at a time, and the highest score that a later one can have."""
        bounds = [book @ part + radius * np.linalg.norm(part) * (1 + 1e-9)
                  for book, radius, part in zip(self.books, self.radii, (query[: self.half], query[self.half :]))]
        orders = [np.argsort(-bound, kind="stable") for bound in bounds]
        runs, held = [], 0
        for bound, i, j in falling_sums(*(bound[order] for bound, order in zip(bounds, orders))):
            if held >= WAVE:
                yield np.concatenate(runs), bound + 1e-6 * abs(bound)
                runs, held = [], 0
            cell = orders[0][i] * len(self.books[1]) + orders[1][j]
            runs.append(np.arange(self.starts[cell], self.starts[cell + 1]))
            held += len(runs[-1])
        yield np.concatenate(runs), -np.inf

    def best(self, query: np.ndarray, own: int, label: int, same: bool, windows: list[dict], count: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(key, ids, scores) of the first ``count`` vectors in each window of scores, whose label is ``label`` or, if not ``same``, another."""
        found = {w["key"]: (np.empty(0), np.empty(0, np.int64)) for w in windows}
        least = {w["key"]: w["low"] for w in windows}
        for at, bound in self.waves(query):
            at = at[((self.labels[at] == label) == same) & (self.ids[at] != own)]
            scores = self.x[at] @ query
            for w in windows:
                inside = (scores >= least[w["key"]]) & (scores <= w["high"])
                if inside.any():
                    s, i = (np.concatenate(pair) for pair in zip(found[w["key"]], (scores[inside], self.ids[at[inside]])))
                    first = np.lexsort((i, -s))[:count]
                    found[w["key"]] = s[first], i[first]
                    if len(first) == count:
                        least[w["key"]] = s[first[-1]]
            windows = [w for w in windows if bound >= least[w["key"]]]
            if not windows:
                break
        for key, (scores, ids) in found.items():
            yield key, ids, scores


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten(), np.float64).reshape(len(column), -1)


def search(vectors: DataFrame, queries: DataFrame, books: dict[int, tuple[np.ndarray, np.ndarray]], same: bool, count: int) -> DataFrame:
    """(anchor, key, found, score): the ``count`` best of ``vectors`` (id, label, vector) in each window of ``queries`` (id, label, vector, windows).

    Vectors and queries are dealt into blocks, and every two blocks meet in a task.
    """
    blocks = lambda rows: F.lit(-(-rows.count() // BLOCK) or 1)
    n, m = blocks(vectors), blocks(queries)
    to = lambda i, j: (i.cast("long") * m + j).alias("task")
    spread = lambda of: F.explode(F.sequence(F.lit(0), of - 1))
    dealt = lambda of: F.pmod(F.xxhash64("id"), of)
    both = vectors.select("*", dealt(n).alias("i"), spread(m).alias("j")).unionByName(
        queries.select("*", spread(n).alias("i"), dealt(m).alias("j")), allowMissingColumns=True)
    width = F.size("vector")
    tasks = both.select("id", "label", "vector", F.col("windows").cast(QUERY).alias("windows"), to(F.col("i"), F.col("j")), width.alias("width")).withColumn(
        "task", F.col("width") * n * m + F.col("task"))  # vectors of another width have no score

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in sorted_groups(batches, "task"):
            asks = rows.column("windows").is_valid()
            given, asked = rows.filter(pa.compute.invert(asks)), rows.filter(asks)
            if not given.num_rows or not asked.num_rows:
                continue
            x = _matrix(given.column("vector"))
            half = x.shape[1] // 2
            cells = Cells(x, *(np.asarray(given.column(c)) for c in ("id", "label")),
                          books.get(x.shape[1], (np.zeros((1, half)), np.zeros((1, x.shape[1] - half)))))
            for query, own, label, windows in zip(_matrix(asked.column("vector")), *(asked.column(c).to_pylist() for c in ("id", "label", "windows"))):
                for key, ids, scores in cells.best(query, own, label, same, windows, count):
                    if len(ids):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(ids), own)), pa.array(np.full(len(ids), key)), pa.array(ids), pa.array(scores.astype(np.int64))],
                            names=["anchor", "key", "found", "score"])

    found = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(met, "anchor long, key long, found long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "key").orderBy(F.desc("score"), "found"))
    return found.withColumn("place", place).where(F.col("place") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows of ``vectors`` that ``anchors`` holds for.

    ``vectors`` has a vec_id, a label and an embedding of whole numbers.  Rows score
    by their inner product with the anchor, ties by smaller vec_id.  An anchor's
    positives are the first other rows of its label.  The negatives of a positive
    are the first rows of other labels that score ``low`` to ``high`` percent of what
    it does.  Rows with a null id, label or vector, or a null or non-finite component, take no part.
    Repeated rows are found as often as they come, but an anchor's copies are not its
    positives.  Vectors of each width are compared among themselves; scores are
    exact below 2**53.  An empty table gives an empty one; other columns are ignored.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")))
    rows = materialize(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("chosen")), "vectors")
    sample: dict[int, list] = {}
    for row in rows.orderBy(F.xxhash64("id", "vector")).limit(SAMPLE).select("vector").collect():
        sample.setdefault(len(row.vector), []).append(row.vector)
    books = {width: tuple(codebook(part) for part in np.split(np.array(some), [width // 2], axis=1)) for width, some in sample.items()}

    given, asked = rows.drop("chosen"), rows.where("chosen").drop("chosen").distinct()
    anything = F.array(F.struct(F.lit(0).alias("key"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))).cast(QUERY)
    near = materialize(search(given, asked.withColumn("windows", anything), books, True, positives), "positives")
    edge = lambda percent: F.col("score") * percent / 100
    windows = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct(
        F.col("place").alias("key"), F.ceil(edge(low)).alias("low"), F.floor(edge(high)).alias("high"))).cast(QUERY).alias("windows"))
    far = search(given, materialize(asked.join(windows, "id"), "anchors"), books, False, negatives)
    return far.select("anchor", F.col("key").alias("of"), F.col("place").alias("rank"), F.col("found").alias("negative_id"), F.col("score").alias("negative_score")).join(
        near.select(F.col("anchor").alias("anchor_id"), F.col("place").alias("at"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score")),
        (F.col("anchor") == F.col("anchor_id")) & (F.col("of") == F.col("at"))).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
