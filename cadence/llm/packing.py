"""Packs tokenized texts into training sequences of nearly equal cost.

The cost of a piece is estimated as linear plus quadratic in its length, as
attention works within each piece.  Texts fill whole sequences first.  What is
left of them is packed in groups: from the longest down, each goes to the
sequence with the lowest cost so far that still has room for it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import lists, slices, sorted_groups
from cadence.llm.tokens import encoder

GROUP = 2048
"""Texts that are packed together, on average; each group is one small unit of work."""


def balanced(lengths: list[int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (text, start, length, sequence, offset) for texts shorter than ``size``, a power of two.

    The sequences have room for all tokens and no more: as many of ``size`` as
    can be filled, and shorter ones for the rest, each a power of two long.  So
    nothing needs padding.  A text is cut only where no sequence has room for
    all that is left of it.
    """
    whole, rest = divmod(sum(lengths), size)
    rooms = np.array([size] * whole + [1 << b for b in reversed(range(size.bit_length())) if rest >> b & 1], np.int64)
    used, costs, pieces = np.zeros_like(rooms), np.zeros(len(rooms)), []
    for text in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start = 0
        while start < lengths[text]:
            length = lengths[text] - start
            fits = rooms - used >= length
            s = int(np.where(fits, costs, np.inf).argmin() if fits.any() else (rooms - used).argmax())
            length = min(length, int(rooms[s] - used[s]))
            pieces.append((text, start, length, s, int(used[s])))
            used[s] += length
            costs[s] += length + length * length / size
            start += length
    return pieces


def pack_texts(docs: DataFrame, tokenizer: str, size: int = 1024, end: int = 0) -> DataFrame:
    """One row for each piece of every text of ``docs`` (doc_id, text).

    A text's ids are those of ``tokenizer``, a file that every machine has, and
    then ``end``.  ``start`` counts the text's ids before the piece, and
    ``offset`` those before it in its sequence.  ``size`` is a power of two.
    Null and empty texts are the end id alone.  Repeated rows are packed as often
    as they come, and rows without an id like others; other columns are ignored.
    """
    groups = max(1, docs.count() // GROUP)
    key = docs.schema["doc_id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Checksums of the whole sequences that a text fills, and the ids that are left."""
        ids_of, last = encoder(tokenizer).many, np.array([end], "<u4").tobytes()
        for batch in slices(batches, "text"):
            ids = [i + last for i in ids_of(batch.column("text").to_pylist())]
            full = [[zlib.crc32(i[at : at + 4 * size]) for at in range(0, len(i) - 4 * size + 1, 4 * size)] for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([zlib.crc32(i) for i in ids], pa.int64()),
                 lists(np.array([c for f in full for c in f], np.int64), np.array([len(f) for f in full])),
                 pa.array([i[4 * size * len(f) :] for i, f in zip(ids, full)], pa.binary())], names=["doc_id", "crc", "full", "rest"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, rows in sorted_groups(batches, "group"):
            full, rest = rows.column("full").to_pylist(), rows.column("rest").to_pylist()
            filled = ((i, n * size, size, crc) for i, f in enumerate(full) for n, crc in enumerate(f))
            out = [(*piece, sequence, 0) for sequence, piece in enumerate(filled)]
            alone = len(out)
            for i, start, length, s, offset in balanced([len(r) // 4 for r in rest], size):
                crc = zlib.crc32(rest[i][4 * start : 4 * (start + length)])
                out.append((i, size * len(full[i]) + start, length, crc, alone + s, offset))
            i, start, length, crc, sequence, offset = np.array(out, np.int64).T
            tokens = np.array([size * len(f) + len(r) // 4 for f, r in zip(full, rest)], np.int64)
            columns = [start, length, crc, tokens[i], (int(group) << 32) + sequence, offset]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").combine_chunks().take(pa.array(i)), *map(pa.array, columns)],
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    pieces = docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {key}, crc long, full array<long>, rest binary")
    return (pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "crc"), F.lit(groups))).repartition("group")
            .sortWithinPartitions("group", "doc_id", "crc").mapInArrow(
                packed, f"doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"))
