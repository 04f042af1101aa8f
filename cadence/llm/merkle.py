"""A Merkle manifest of a table: one digest for each group and one for all, with proofs for every row.

The trees are worked out by time-forward processing.  Every node has a label that
is higher than those of its children, and hands its digest to its parent as a
message.  A priority queue ordered by label delivers the messages, so a node is
computed when its turn comes and all its inputs have arrived.  Going back through
the labels, each parent then hands its children their proofs' remainders.

A task takes the queue through ten levels over a run of nodes.  Between the
tasks, Spark's sorted shuffle is the queue: it spills to disk and has no size limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import sorted_groups
from cadence.llm.ordering import numbered
from cadence.runtime import materialize

LEVELS = 10
STEP = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
PROOF = "array<struct<before: string, after: string>>"


def record_digest(*fields: str | Column) -> Column:
    """The SHA-256 of a row's fields: ``-`` for a null, else the number of UTF-8 bytes, a colon and the value."""
    def sealed(field: str | Column) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(sealed, fields)).cast("binary"), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, digest, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]).cast("binary"), 256))


def rise(digests: list[str], levels: int) -> tuple[str, list[tuple[tuple[int, int], list[tuple[int, str]]]]]:
    """The digest ``levels`` levels above a run of nodes, and the inputs (child, digest) of each node in between by label."""
    queue, done, top = [((1, i // 2), i, d) for i, d in enumerate(digests)], [], digests[0]
    while queue and levels:
        label, inputs = queue[0][0], []
        while queue and queue[0][0] == label:
            inputs.append(heappop(queue)[1:])
        top = sha256("".join(d for _, d in inputs).encode()).hexdigest()
        done.append((label, inputs))
        if label[0] < levels:
            heappush(queue, ((label[0] + 1, label[1] // 2), label[1], top))
    return top, done


def descend(done: list, count: int, above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The proof of each of ``count`` nodes, given that of the node above them all."""
    proofs = {(done[-1][0] if done else (0, 0)): above}
    for (level, place), inputs in reversed(done):
        rest = proofs.pop((level, place))
        for i, (child, _) in enumerate(inputs):
            proofs[level - 1, child] = [("".join(d for _, d in inputs[:i]), "".join(d for _, d in inputs[i + 1:])), *rest]
    return [proofs[0, i] for i in range(count)]


def _risen(levels: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in sorted_groups(batches, "run"):
            tree, at, size = (rows.column(c)[0].as_py() for c in ("tree", "at", "size"))
            top, _ = rise(rows.column("digest").to_pylist(), min(levels, (size - 1).bit_length()))
            yield pa.RecordBatch.from_pylist([{"tree": tree, "at": at >> levels, "size": -(-size >> levels), "digest": top}])
    return run


def _descended(levels: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in sorted_groups(batches, "run"):
            above, nodes = [tuple(s.values()) for s in rows.column("proof")[0].as_py()], rows.slice(1)
            _, done = rise(nodes.column("digest").to_pylist(), min(levels, (nodes.column("size")[0].as_py() - 1).bit_length()))
            proofs = pa.array(descend(done, nodes.num_rows, above), STEP)
            yield from nodes.set_column(nodes.schema.get_field_index("proof"), "proof", proofs).combine_chunks().to_batches()
    return run


def _proved(nodes: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """The top of each tree (tree, digest), and ``nodes`` (tree, at, size, digest, ...) with the ``proof`` of each up to there.

    ``tree`` is a number with room for the tree's ``size`` nodes before the next one's.
    """
    run, passes = (F.col("tree") + F.shiftright("at", levels)).alias("run"), [nodes]
    while not passes[-1].where("size > 1").isEmpty():
        rows = passes[-1].select("tree", "at", "size", "digest", run).repartition("run").sortWithinPartitions("run", "at")
        passes.append(materialize(rows.mapInArrow(_risen(levels), "tree long, at long, size long, digest string"), "nodes"))
    tops = passes.pop() if len(passes) > 1 else nodes
    found = tops.withColumn("proof", F.array().cast(PROOF))
    for below in reversed(passes if tops is not nodes else []):
        message = found.select((F.col("tree") + F.col("at")).alias("run"), F.lit(-1).cast("long").alias("at"), "proof")
        rows = below.select("*", run).unionByName(message, allowMissingColumns=True).repartition("run").sortWithinPartitions("run", "at")
        found = rows.mapInArrow(_descended(levels), rows.schema).drop("run")
    return tops.select("tree", "digest"), found


def manifest(rows: DataFrame, group: str, order: str, digest: str, levels: int = LEVELS) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of all groups and each row's ``proof``.

    The leaves of a group ascend by ``order``, and rows that tie by ``digest``.
    While a level has several nodes, every two become one digest, of their own
    digests joined; a last one alone becomes the digest of its own.  The groups'
    roots, in their groups' order, form the last tree.  Nulls are a group and an
    order of their own, and come first.  ``proof`` lists what is joined before and
    after a row's digest on each level up to the root.  Columns called like a
    new one give way to it.
    """
    new = ["tree", "at", "size", "proof", "run", "subroot", "root", "row_number", "first", "part", "place", "before"]
    kept = [c for c in rows.columns if c not in new]
    leaves, _ = numbered(rows.select(*kept), group, order, digest)
    trees = materialize(leaves.groupBy(F.col(group).alias("of")).agg(F.min("row_number").alias("tree"), F.count("*").alias("size")), "trees")
    nodes = leaves.select(F.struct(*kept).alias("row"), "row_number", F.col(group).alias("group"), F.col(digest).alias("digest")).join(
        trees, F.col("group").eqNullSafe(F.col("of"))).select("row", "tree", (F.col("row_number") - F.col("tree")).alias("at"), "size", "digest")
    tops, proofs = _proved(nodes, levels)

    # Trees are numbered by their first rows, and so in the order of their groups.
    groups, count = numbered(tops.withColumnRenamed("digest", "subroot"), "tree")
    roots, rest = _proved(groups.select(F.lit(0).cast("long").alias("tree"), F.col("row_number").alias("at"), F.lit(count).cast("long").alias("size"),
                                        F.col("subroot").alias("digest"), F.col("tree").alias("of")), levels)
    root = roots.first()
    whole = materialize(rest.select("of", F.col("digest").alias("subroot"), F.lit(root and root.digest).cast("string").alias("root"), F.col("proof").alias("rest")), "groups")
    return proofs.join(whole, F.col("tree") == F.col("of")).select("row.*", "subroot", "root", F.concat("proof", "rest").alias("proof"))
