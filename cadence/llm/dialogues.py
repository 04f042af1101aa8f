"""Training conversations from trees of replies.

A message may have several replies, so each path from a first message to a leaf
is a possible conversation.  Paths are found by joining the table of messages to
itself: each pass doubles how far up a message sees, and so even a thread of
thousands of turns takes a dozen passes.  The branches of a tree are ranked by
the mean score of their messages, and each chosen path becomes one conversation.

The text is kept in pieces, one for each turn, in order.  Turns are marked by
control strings.  Where a text itself holds something like the start of one, a
``~`` is put behind its ``<``; reading it takes one away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.ordering import numbered
from cadence.runtime import materialize

START, END = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*)<\|im_end\|>\n", re.DOTALL)


def escaped(text: Column) -> Column:
    """``text`` without any control string; no ``<`` is left that only ``~`` part from a ``|``."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(~*)\|", r"<~$1|")


def unescaped(text: str) -> str:
    return re.sub(r"<~(~*)\|", r"<\1|", text)


def threads(messages: DataFrame) -> DataFrame:
    """Messages (tree, id, parent, role, text, score) for conversations (conv_id, turn, role, text) without branches.

    Each row replies to the one before it, by turn and then role and text.
    Every row counts, repeated ones and those without a turn or conv_id too.
    """
    rows, _ = numbered(messages.select("conv_id", "turn", "role", "text"), "conv_id", "turn", "role", "text")
    first = materialize(rows.groupBy("conv_id").agg(F.min("row_number").alias("first")), "first").withColumnRenamed("conv_id", "of")
    return rows.join(first, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        F.col("conv_id").alias("tree"), F.col("row_number").alias("id"),
        F.when(F.col("row_number") > F.col("first"), F.col("row_number") - 1).alias("parent"), "role", "text", F.lit(1.0).alias("score"))


def reply_paths(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """(path, tree, rank, position, role, text) for each turn of the chosen paths of ``messages``.

    ``messages`` has unique ``id``s, the ``parent`` that each replies to, null
    for the first of a tree, and a ``score``, null for 0.  ``path`` is the id of
    the leaf.  ``branches`` paths of each tree are chosen, or all: those with the
    highest mean score, and of equal ones the earliest leaf.  Replies to
    messages that aren't there start a path of their own; replies in a circle
    are an error.
    """
    messages = materialize(messages.select("tree", "id", "parent", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score")), "messages")
    known = messages.select(F.col("id").alias("parent"))
    ups = [materialize(messages.where("parent IS NOT NULL").join(known, "parent", "left_semi").select("id", F.col("parent").alias("up")), "ups")]
    depth = materialize(messages.select("id", "score", F.lit(1).cast("long").alias("turns")).join(ups[0], "id", "left"), "depth")
    while not ups[-1].isEmpty():
        above = depth.select(F.col("id").alias("up"), F.col("score").alias("s"), F.col("turns").alias("t"), F.col("up").alias("next"))
        depth = materialize(depth.join(above, "up", "left").select(
            "id", (F.col("score") + F.coalesce("s", F.lit(0.0))).alias("score"), (F.col("turns") + F.coalesce("t", F.lit(0))).alias("turns"),
            F.col("next").alias("up")), "depth")
        if len(ups) > 40:
            raise ValueError("some messages reply to each other in a circle")
        ups.append(materialize(depth.where("up IS NOT NULL").select("id", "up"), "ups"))

    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("turns")), "id"))
    leaves = messages.select("tree", "id").join(ups[0].select(F.col("up").alias("id")).distinct(), "id", "left_anti").join(
        depth.select("id", "score", "turns"), "id").withColumn("rank", rank)
    leaves = leaves if branches is None else leaves.where(F.col("rank") <= branches)
    path = materialize(leaves.select("id", F.col("id").alias("path"), "rank", F.col("turns").alias("position")), "paths")
    for k in reversed(range(len(ups) - 1)):  # a turn's distance from the leaf is a sum of powers of two, each used once
        path = materialize(path.union(path.join(ups[k], "id").select("up", "path", "rank", F.col("position") - (1 << k))), "paths")
    return path.join(messages, "id").select("path", "tree", "rank", "position", "role", "text")


def formatted(turns: DataFrame) -> DataFrame:
    """Pieces (path, tree, rank, position, piece, loss_start, loss_length) for ``turns`` by ``reply_paths``.

    A conversation is its pieces one after the other.  The loss covers the
    escaped text of each assistant turn, by its place in the piece.
    """
    role, text = escaped(F.col("role")), escaped(F.col("text"))
    learned = F.col("role") == "assistant"
    return turns.select("path", "tree", "rank", "position", F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END)).alias("piece"),
                        (F.lit(len(START) + 1) + F.length(role)).alias("loss_start"),
                        F.when(learned, F.length(text)).otherwise(F.lit(0)).alias("loss_length"))


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """Reads conversations back from their pieces, and returns counts and checksums of what they hold.

    One row for each path: conv_id, n_turns, turns_sha256 (role, line feed, text,
    line feed of each turn), loss_chars and loss_sha256 (what the loss covers,
    unescaped), formatted_chars.  Turns stream by, so a conversation of any
    length takes little memory.
    """
    key = pieces.schema["tree"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def row() -> pa.RecordBatch:
            tree, n, turns, chars, loss, size = state
            return pa.RecordBatch.from_arrays(
                [pa.array([v], kind) for v, kind in ((tree, kind_of_tree), (n, pa.int64()), (turns.hexdigest(), pa.string()), (chars, pa.int64()),
                                                     (loss.hexdigest(), pa.string()), (size, pa.int64()))],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        for batch in batches:
            kind_of_tree = batch.schema.field("tree").type
            for path, tree, piece, start, length in zip(*(batch.column(c).to_pylist() for c in ("path", "tree", "piece", "loss_start", "loss_length"))):
                if state and path != current:
                    yield row()
                    state = None
                current = path
                state = state or [tree, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = map(unescaped, TURN.fullmatch(piece).groups())
                learned = unescaped(piece[start : start + length])
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += len(piece)
        if state:
            yield row()

    return pieces.select("path", "position", "tree", "piece", "loss_start", "loss_length").repartition("path").sortWithinPartitions(
        "path", "position").mapInArrow(read, f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
