"""A compact file format for token ids: canonical Huffman codes in independent blocks.

The ids of all texts are counted, and frequent ones get short codes, none longer
than ``LONGEST`` bits.  A canonical code follows from its lengths alone, so the
files hold one small table of lengths and the coded blocks.  A block has whole
texts and the bit offsets of every ``STRIDE``-th id, from which it is decoded
many ids at a time, each step by one look into a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.batches import lists, slices
from cadence.llm.tokens import encoder
from cadence.runtime import materialize

LONGEST = 18
BLOCK = 1 << 16
"""A block ends with the text that brings it to so many ids."""
STRIDE = 256


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits for each symbol so that all take the fewest in sum, none more than ``longest``; 0 where the count is 0.

    Merges pairs level by level and then counts, from the last level back, how
    often each symbol was taken.
    """
    used = np.flatnonzero(counts)
    order = used[np.argsort(counts[used], kind="stable")]
    weights, lengths = counts[order].astype(np.float64), np.zeros(len(counts), np.uint8)
    if len(order) < 2:
        lengths[order] = 1
        return lengths
    level, single = weights, [np.ones(len(order), bool)]
    for _ in range(longest - 1):
        merged = np.concatenate([weights, level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)])
        rank = np.argsort(merged, kind="stable")
        single.append(rank < len(order))
        level = merged[rank]
    take = 2 * len(order) - 2
    for alone in reversed(single):
        symbols = int(alone[:take].sum())
        lengths[order[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes that count upwards, by length and then by symbol."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.uint64(1) << (np.uint64(LONGEST) - lengths[order].astype(np.uint64))
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(steps) - steps) >> (np.uint64(LONGEST) - lengths[order].astype(np.uint64))
    return codes


def encoded(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The coded ids, and the bit offset of every ``STRIDE``-th one."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    at = ends - size
    word, shift = at >> 6, 64 - (at & 63) - size
    code = codes[ids]
    here = np.where(shift >= 0, code << np.maximum(shift, 0).astype(np.uint64), code >> np.maximum(-shift, 0).astype(np.uint64))
    out = np.zeros(int(ends[-1] >> 6) + 2, np.uint64)
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    out[word[starts]] = np.add.reduceat(here, starts)  # no two codes share a bit
    over = np.flatnonzero(shift < 0)
    out[word[over] + 1] += code[over] << (64 + shift[over]).astype(np.uint64)
    return out.astype(">u8").tobytes()[: int(ends[-1] + 7 >> 3)], at[::STRIDE]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbol, and its code's length, for every possible next ``LONGEST`` bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    each = 1 << (LONGEST - lengths[order].astype(np.int64))
    table = np.zeros(1 << LONGEST, np.uint32)
    table[: each.sum()] = np.repeat(order, each)
    return table, lengths.astype(np.int64)[table]


def decoded(payload: bytes, offsets: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``n`` ids of a block; all stretches between offsets advance together."""
    b = np.frombuffer(payload + bytes(8), np.uint8).astype(np.uint32)
    windows = b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]
    symbols, sizes = table
    at, out = np.array(offsets, np.int64), np.zeros((STRIDE, len(offsets)), np.uint32)
    last = 8 * len(payload)
    for step in range(min(STRIDE, n)):
        bits = (windows[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - LONGEST)
        out[step] = symbols[bits]
        at = np.minimum(at + sizes[bits], last)  # the last stretch may end early
    return out.T.ravel()[:n]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int = 2) -> None:
    """Writes the ids of every text of ``docs`` (doc_id, text), each with ``end`` after it, in order of doc_id.

    ``path`` is a new folder that all machines reach.  Null texts are empty and
    still have their end id.  Rows without an id come first; rows with the same
    id stand in the order of their texts.  Other columns are ignored.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, last, part = encoder(tokenizer).many, np.array([end], "<u4").tobytes(), TaskContext.get().partitionId()
        held: list[tuple[object, bytes]] = []
        before = n = 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int64()), pa.array([before], pa.int64()), pa.array([[i for i, _ in held]], pa.list_(kind)),
                 pa.array([[len(x) // 4 for _, x in held]], pa.list_(pa.int64())), pa.array([b"".join(x for _, x in held)], pa.binary())],
                names=["part", "before", "doc_ids", "lengths", "ids"])

        for batch in slices(batches, "text", 1_000_000):  # encoding takes many times a text's memory
            kind = batch.schema.types[0]
            for doc_id, ids in zip(batch.column(0).to_pylist(), ids_of(batch.column(1).to_pylist())):
                held.append((doc_id, ids + last))
                n += len(held[-1][1]) // 4
                if n >= BLOCK:
                    yield block()
                    before, n, held = before + n, 0, []
        if held:
            yield block()

    raw = materialize(docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        blocks, f"part long, before long, doc_ids array<{key}>, lengths array<long>, ids binary"), "ids")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    found = raw.select("ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()  # a vocabulary at most
    counts = np.zeros(max((r.id for r in found), default=0) + 1, np.int64)
    for r in found:
        counts[r.id] = r.n
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, ids in enumerate(batch.column("ids")):
                payload, offsets = encoded(np.frombuffer(ids.as_buffer(), "<u4"), codes, lengths)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(i, 1) for c in ("part", "before", "doc_ids", "lengths")), pa.array([payload], pa.binary()),
                     lists(offsets, np.array([len(offsets)]))], names=["part", "before", "doc_ids", "lengths", "payload", "offsets"])

    raw.mapInArrow(coded, f"part long, before long, doc_ids array<{key}>, lengths array<long>, payload binary, offsets array<long>"
                   ).write.option("compression", "none").parquet(f"{path}/blocks")
    docs.sparkSession.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "id long, length int").coalesce(1).write.parquet(f"{path}/lengths")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) for each text of a folder by ``write_tokens``.

    ``start`` counts the ids of all texts before it, and ``ids`` holds little-endian unsigned 32-bit integers.
    """
    lengths = np.array([r.length for r in spark.read.parquet(f"{path}/lengths").orderBy("id").collect()], np.uint8)
    blocks = spark.read.parquet(f"{path}/blocks")
    key = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    parts = blocks.groupBy("part").agg(F.max(F.col("before") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    total, starts = 0, {}
    for part, n in parts.orderBy("part").collect():  # one row for each task that wrote
        starts[part], total = total, total + n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                sizes = np.asarray(row["lengths"].values)
                ids = decoded(row["payload"].as_py(), np.asarray(row["offsets"].values), int(sizes.sum()), table)
                ends = np.cumsum(sizes)
                data, first = ids.astype("<u4").tobytes(), ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(first + starts[row["part"].as_py()] + row["before"].as_py()), pa.array(sizes),
                     pa.array([data[4 * a : 4 * b] for a, b in zip(first, ends)], pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(run, f"doc_id {key}, start long, n_tokens long, ids binary")
