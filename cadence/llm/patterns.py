"""Packs tokenized texts into as few training sequences as it can, without cutting any that fits.

Only the number of texts of each length matters, so the packing is planned on
that histogram, whatever the size of the table:

1. Patterns of up to three lengths that fill a sequence exactly are enumerated.
2. A non-negative least squares fit says how often to repeat each pattern so that
   together they use the histogram up; the repeats are rounded down.
3. What is left is packed from the longest down, each text where it fits best.

The plan is a short table of slots.  Texts sorted by length find their slot, and
so their sequence and place, by their row number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cadence.llm.batches import slices
from cadence.llm.ordering import numbered
from cadence.llm.tokens import encoder
from cadence.runtime import materialize

REPEATS = 20
"""How often a pattern should come on average: fewer texts get fewer patterns, or rounding would leave most of them over."""
PASSES = 400


def exact_patterns(counts: np.ndarray, size: int) -> np.ndarray:
    """Lengths that add up to ``size``, three in a row; 0 stands for none.

    For each longest length the rest is one text or two; of the ways to halve it
    unevenly, as many are taken as there are texts for.
    """
    splits = max(1, int(counts @ np.arange(size + 1) // size // REPEATS // size))
    longest = np.arange(-(-size // 3), size)
    found = [np.stack([longest, size - longest, 0 * longest], 1)[longest >= size - longest]]
    for part in range(splits):
        rest = size - longest
        least = np.maximum(1, rest - longest)
        third = least + (rest // 2 - least) * (splits - part) // splits
        found.append(np.stack([longest, rest - third, third], 1)[(third >= least) & (third <= rest - third)])
    patterns = np.unique(np.concatenate(found), axis=0)
    return patterns[(counts[patterns] > 0).all(axis=1, where=patterns > 0)]


def fitted(counts: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Repeats of each pattern, none negative, whose lengths come nearest to ``counts`` in squares: accelerated projected gradients."""
    used = (patterns > 0).astype(float)
    total = lambda x: np.bincount(patterns.ravel(), (x[:, None] * used).ravel(), len(counts))
    share = np.maximum(total(np.ones(len(patterns))), 1)
    step = 1 / (3 * share[patterns].max(axis=1, where=patterns > 0, initial=1))
    x = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(PASSES):
        after = np.maximum(0, ahead + step * ((counts - total(ahead))[patterns] * used).sum(axis=1))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        x, ahead, pace = after, after + (pace - 1) / faster * (after - x), faster
    return x


def plan(counts: np.ndarray, size: int) -> np.ndarray:
    """Slots for ``counts[n]`` texts of each length n up to ``size``.

    Each slot takes texts of one length: (length, first, texts, sequence, each, offset).
    From the ``first`` of that length on, ``texts`` of them go to the sequences from
    ``sequence`` on, ``each`` to one, side by side from ``offset``.
    """
    left, slots, sequences = counts.astype(np.int64), [], 0

    def fill(length: int, texts: int, sequence: int, each: int, offset: int) -> None:
        slots.append((length, int(counts[length] - left[length]), texts, sequence, each, offset))
        left[length] -= texts

    patterns = exact_patterns(counts, size)
    repeats = np.floor(fitted(counts, patterns)).astype(np.int64)
    for p in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)].tolist():
        parts = [(n, k) for n, k in zip(*(a.tolist() for a in np.unique(patterns[p], return_counts=True))) if n]
        times, offset = min(int(repeats[p]), *(int(left[n]) // k for n, k in parts)), 0
        if times:
            for n, k in parts:
                fill(n, times * k, sequences, k, offset)
                offset += n * k
            sequences += times

    room: dict[int, list[tuple[int, int]]] = {}  # space: runs of sequences (first, number) that have it
    for n in np.flatnonzero(left[1:])[::-1].tolist():
        n += 1
        while left[n]:
            space = min((s for s in room if s >= n), default=size)
            if space not in room:
                room[size] = [(sequences, -(-int(left[n]) // (size // n)))]
                sequences += room[size][0][1]
            first, number = room[space].pop()
            each = min(space // n, int(left[n]))
            whole = min(number, int(left[n]) // each)
            fill(n, whole * each, first, each, size - space)
            room.setdefault(space - each * n, []).append((first, whole))
            if whole < number:
                room[space].append((first + whole, number - whole))
            if not room[space]:
                del room[space]
    return np.array(slots, np.int64).reshape(-1, 6)


def pack_by_patterns(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 0) -> DataFrame:
    """One row for each piece of every text of ``docs`` (doc_id, text).

    A text's ids are those of ``tokenizer``, a file that every machine has, and
    then ``end``.  Only texts longer than ``size`` are cut, into pieces of that
    length and a last one.  ``start`` counts the text's ids before the piece, and
    ``offset`` those before it in its sequence.  Null and empty texts are the end
    id alone.  Repeated rows are packed as often as they come, and rows without
    an id like others; an empty table gives an empty one, and other columns are
    ignored.  Patterns grow in number with the square of ``size``.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, last = encoder(tokenizer).many, np.array([end], "<u4").tobytes()
        for batch in slices(batches, "text"):
            found = [(row, at // size, at, min(size, len(i) // 4 - at), zlib.crc32(i[4 * at : 4 * (at + size)]))
                     for row, i in enumerate(i + last for i in ids_of(batch.column("text").to_pylist())) for at in range(0, len(i) // 4, size)]
            row, piece, *rest = map(pa.array, np.array(found, np.int64).T)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(row), piece.cast(pa.int32()), *rest], names=names)

    pieces = docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {key}, piece int, start long, length long, ids_crc32 long")
    rows, _ = numbered(materialize(pieces, "pieces"), "length", "doc_id", "piece", "ids_crc32")
    counts = np.zeros(size + 1, np.int64)
    for length, n in rows.groupBy("length").count().collect():  # at most as many as a sequence has places
        counts[length] = n
    slots = plan(counts, size)
    begins = (np.cumsum(counts) - counts)[slots[:, 0]] + slots[:, 1]
    slots, begins = slots[np.argsort(begins)], np.sort(begins)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = np.asarray(batch.column("row_number"))
            slot = np.searchsorted(begins, number, "right") - 1
            length, _, _, sequence, each, offset = slots[slot].T
            turn = number - begins[slot]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(sequence + turn // each), pa.array(offset + turn % each * length)],
                                             names=[*names, "sequence_id", "offset"])

    return rows.select(*names, "row_number").mapInArrow(
        placed, f"doc_id {key}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
