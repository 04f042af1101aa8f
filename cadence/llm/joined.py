"""Byte-pair encoding of long texts in parallel, by joining the encodings of their parts.

A long text is halved until its parts are short, whatever lies at the cuts, and
the parts are encoded by many tasks at once.  Then they are joined in pairs.
Around each join a window is encoded anew, and grows until both sides agree with
it exactly: its first token is the left part's at that place, its last one the
right part's, and neither end touches anything that the cut could have changed.
Byte-pair encoding is settled by neighbours: a row of tokens is the encoding if
each adjacent pair is.  Every pair of the joined row stands in one of the three.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import slices, sorted_groups
from cadence.llm.tokens import encoder, vocabulary
from cadence.runtime import materialize

PART = 32_768
"""Characters of the longest part that is encoded in one piece."""
WINDOW = 32
"""Bytes on each side of a join that are encoded anew at first; more than any special token has."""


def settled(data: bytes, at: int) -> bool:
    """Whether encoding may start or end at byte ``at`` of ``data`` without changing how the text is split.

    So it is before a space that leads a visible character, and inside a run of
    letters, where only the tokens must still agree.
    """
    if at in (0, len(data)):
        return True
    if 0x80 <= data[at] < 0xC0:
        return False
    after = data[at : at + 8].decode(errors="ignore")
    if after[0] == " ":
        return len(after) > 1 and not after[1].isspace() and after[1].isprintable()
    return after[0].isalpha() and (before := data[max(0, at - 16) : at].decode(errors="ignore")[-4:]).isalpha() and len(before) == 4


def join(left: np.ndarray, right: np.ndarray, encode: Callable[[str], bytes], words: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """The ids of two texts put together, from the ids of each; ``words`` and ``sizes`` are the tokens' bytes."""
    window = WINDOW
    while True:
        i, j = len(left), 0
        reach = 0
        while i > 0 and reach < window:
            i -= 1
            reach += sizes[left[i]]
        reach = 0
        while j < len(right) and reach < window:
            reach += sizes[right[j]]
            j += 1
        # The tokens around the window show whether it may end there.
        a, b = max(0, i - 16), min(len(right), j + 8)
        lead, tail = b"".join(words[t] for t in left[a:i]), b"".join(words[t] for t in right[j:b])
        inner = b"".join(words[t] for t in left[i:]) + b"".join(words[t] for t in right[:j])
        data = lead + inner + tail
        if (i == 0 or settled(data, len(lead))) and (j == len(right) or settled(data, len(lead) + len(inner))):
            middle = np.frombuffer(encode(inner.decode()), "<u4")
            if (i == 0 or middle[0] == left[i]) and (j == len(right) or middle[-1] == right[j - 1]):
                return np.concatenate([left[:i], middle, right[j:]])
        elif i == 0 and j == len(right):
            raise AssertionError("a whole text is always settled")
        window += max(1, window // 4)


def joined(parts: list[np.ndarray], encode: Callable[[str], bytes], words: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """The ids of a text from those of its parts, joined in pairs like the branches of a tree."""
    while len(parts) > 1:
        parts = [join(*parts[i : i + 2], encode, words, sizes) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return parts[0]


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text): little-endian unsigned 32-bit integers.

    The ids equal those of the whole text.  Null and empty texts have none.
    Rows come back as often as they came; other columns are ignored.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text")

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer).many
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids_of(batch.column("text").to_pylist()), pa.binary())],
                                             names=[*batch.schema.names[:-1], "ids"])

    def halved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                n = 1 << (-(-len(text) // PART) - 1).bit_length()
                edges = [len(text) * i // n for i in range(n + 1)]
                for i in range(n):
                    yield pa.RecordBatch.from_arrays([pa.array([row], pa.int64()), pa.array([doc_id], batch.schema.types[1]), pa.array([i], pa.int64()),
                                                      pa.array([text[edges[i] : edges[i + 1]]], pa.string())], names=["row", "doc_id", "part", "text"])

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, words = encoder(tokenizer), vocabulary(tokenizer)
        sizes = np.array([len(w) for w in words])
        for _, group in sorted_groups(batches, "row"):
            parts = [np.frombuffer(x.as_py(), "<u4") for x in group.column("ids")]
            yield pa.RecordBatch.from_arrays([group.column("doc_id").combine_chunks()[:1], pa.array(
                [joined(parts, ids_of, words, sizes).astype("<u4").tobytes()], pa.binary())], names=["doc_id", "ids"])

    long = F.length("text") > PART
    # The parts are written with their row's number, so a task that runs again finds the same.
    parts = materialize(rows.where(long).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        halved, f"row long, doc_id {key}, part long, text string").repartition("row", "part"), "parts")
    ids = parts.mapInArrow(short, f"row long, doc_id {key}, part long, ids binary").repartition("row").sortWithinPartitions("row", "part")
    return rows.where(~F.coalesce(long, F.lit(False))).mapInArrow(short, f"doc_id {key}, ids binary").union(
        ids.mapInArrow(put_together, f"doc_id {key}, ids binary"))


def decode(ids: bytes, words: list[bytes]) -> str:
    """The text of little-endian unsigned 32-bit ids; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(words.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
