"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

Think of a sparse matrix with a row for each text and a column for each n-gram.
The product with its transpose holds the overlap of every pair of texts.  Only
a few of its cells can reach the threshold, and those are found in two steps:

1. The columns are cut into blocks by hash.  Two similar texts differ in few
   columns, so with more blocks than differences they agree on a whole block.
   Texts that agree on a block, and whose profiles are close enough for a link,
   fall into one group.  A passage that many texts share makes them agree on
   blocks, but it doesn't bring them into a group.  A few blocks of each text
   find most groups; the others are compared only where they may join two.
2. Each group's part of the product is computed by blocks of rows.  Pairs that
   sizes and rare columns rule out are discarded, and overlap counts of the rest
   add up column by column.

Both steps are exact: no link is missed, and none is found below the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import lists, slices, sorted_groups, whole_groups
from cadence.llm.components import connected_components
from cadence.llm.shingles import STEP, mix, shingles
from cadence.runtime import materialize

ROWS_PER_BLOCK = 4000
"""Texts in one block of rows; a task takes two such blocks."""
GRAMS_PER_BLOCK = 4_000_000
GRAMS_AT_ONCE = 2_000_000
"""Cells of the incidence matrix that are added up at a time."""

BINS = 256
"""Length of a set's profile."""
FIRST_BLOCKS = 4
"""Blocks of each set that are compared before all others."""
FEW_ROWS = 8
"""Blocks with more sets than this are compared row by row."""


@lru_cache
def size_classes(percent: int) -> list[int]:
    """Lower ends of set-size classes; texts that can be linked lie in the same or in neighbouring classes."""
    ends = [1]
    while ends[-1] < 1 << 40:
        ends.append(ends[-1] * 100 // percent + 1)
    return ends


@lru_cache
def block_counts(percent: int, size_class: int) -> tuple[int, int]:
    """How many grams linked sets can differ in where the larger is of ``size_class``, and how many spare blocks to cut.

    Even the smallest set that may have a partner in the class should usually
    leave no more blocks than those empty: the expected number and one deviation.
    """
    ends = size_classes(percent)
    most, spare = (100 - percent) * 2 * (ends[size_class + 1] - 1) // (100 + percent), 1
    while most:
        blocks = most + 1 + spare
        load = ends[max(0, size_class - 1)] / blocks
        none = math.exp(-load)
        if spare >= blocks * none + math.sqrt(blocks * none * (1 - (1 + load) * none)):
            break
        spare += 1 + spare // 20
    return most, spare


def block_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Sorted hashes of whole column blocks; two sets at ``percent`` similarity or more, unless equal, share at least one.

    Sets of a size class can differ in ``most`` grams.  Of ``most + 1 + spare``
    blocks at least ``1 + spare`` are then equal.  Empty blocks tell nothing and
    are left out; a set with more than ``spare`` of them is cut anew with other
    blocks as well, until it has few enough.  A partner for which only empty
    blocks were equal has as many, and so does the same.
    """
    if not len(grams):
        return grams
    ends = size_classes(percent)
    own = int(np.searchsorted(ends, len(grams), "right")) - 1
    keys = []
    for size_class in (own, own + 1):
        most, spare = block_counts(percent, size_class)
        if not most:
            continue
        blocks, seed = most + 1 + spare, size_class << 8
        while True:
            seed += 1
            mixed = mix(grams + np.uint64(int(STEP) * seed % 2**64))
            block = ((mixed >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            order = np.argsort(block, kind="stable")
            starts = np.flatnonzero(np.diff(block[order], prepend=np.uint64(blocks)))
            sums = np.add.reduceat(mix(mixed)[order], starts)
            keys.append(mix(sums + STEP * (block[order][starts] + np.uint64(seed << 32))))
            if blocks - len(starts) <= spare:
                break
    return np.sort(np.concatenate(keys)) if keys else grams[:0]


def profile(grams: np.ndarray) -> bytes:
    """How many grams fall into each of ``BINS`` bins; sets differ in at least as many grams as their profiles do."""
    return np.minimum(np.bincount((grams >> np.uint64(56)).astype(np.int64), minlength=BINS), 255).astype(np.uint8).tobytes()


def _signed(values) -> np.ndarray:
    return np.asarray(values, np.uint64).view(np.int64)


def _described(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [shingles(text, words) for text in batch.column("text").to_pylist()]
            sizes = np.array([len(grams) for grams in sets])
            keys = [block_keys(grams, percent) for grams in sets]
            whole = _signed(mix(np.array([np.add.reduce(mix(grams + STEP)) for grams in sets], np.uint64)))
            # Equal sets have equal blocks, so the first of them carries them for all.
            first = set(np.unique(whole, return_index=True)[1].tolist())
            keys = [k if i in first else k[:0] for i, k in enumerate(keys)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                 pa.array(np.searchsorted(size_classes(percent), sizes, "right"), pa.int32()), pa.array(whole),
                 lists(_signed(np.concatenate(keys)), np.array([len(k) for k in keys])), pa.array([profile(grams) for grams in sets], pa.binary())],
                names=["doc_id", "text_hash", "n_shingles", "size_class", "set_id", "blocks", "profile"])
    return run


def group_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all of ``sets`` that links connect.

    Works out the product of the sparse incidence matrix row by row.  Two linked
    sets share so many columns that even the rarest of each have one in common, so
    a row meets only sets that have one of its rarest columns among their own.
    Of those, the ones of another size or already connected are left out, and
    the overlaps with the rest are added up.  A passage that many sets share is
    common and costs nothing.  Nothing is left to find once every set outside the
    largest component has had its row, so copies of one text need few.
    """
    size, label, found = np.array([len(s) for s in sets]), np.arange(len(sets)), []
    starts = np.cumsum(size) - size
    names, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    order = np.lexsort((column, count[column], row))  # each row's columns, the rarest first
    early = order[np.arange(len(order)) - starts[row] <= (size - -(-size * percent // 100))[row]]
    early = early[count[column[early]] > 1]
    rare, holder = column[early], row[early]
    first = np.searchsorted(holder, np.arange(len(sets) + 1))
    by_column = np.argsort(rare, kind="stable")
    holders, ends = holder[by_column], np.searchsorted(rare[by_column], np.arange(len(names) + 1))

    own, open_ = np.zeros(len(names), bool), np.diff(first) > 0
    while len(left := np.flatnonzero(open_ & (label != np.bincount(label).argmax()))):
        one = left[0]
        open_[one] = False
        near = np.concatenate([holders[ends[c] : ends[c + 1]] for c in rare[first[one] : first[one + 1]].tolist()])
        near = np.unique(near[label[near] != label[one]])
        near = near[percent * np.maximum(size[near], size[one]) <= 100 * np.minimum(size[near], size[one])]
        if not len(near):
            continue
        mine = column[starts[one] : starts[one] + size[one]]
        own[mine] = True
        for some in np.split(near, np.flatnonzero(np.diff(np.cumsum(size[near]) // GRAMS_AT_ONCE)) + 1):
            begin = np.cumsum(size[some]) - size[some]
            cells = np.arange(size[some].sum()) + np.repeat(starts[some] - begin, size[some])
            shared = np.add.reduceat(own[column[cells]], begin, dtype=np.int64)
            new = some[100 * shared >= percent * (size[some] + size[one] - shared)]
            found += [(int(one), other) for other in new.tolist()]
            label[np.isin(label, label[new])] = label[one]
        own[mine] = False
    return found


def resembling(size: np.ndarray, profiles: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets ``a`` and ``b`` (row numbers) can be linked, as far as sizes and profiles tell; never false for linked ones."""
    can = percent * np.maximum(size[a], size[b]) <= 100 * np.minimum(size[a], size[b])
    a, b = np.broadcast_arrays(a, b)
    for some in np.array_split(np.flatnonzero(can), can.sum() // ROWS_PER_BLOCK + 1):
        one, other = profiles[a[some]], profiles[b[some]]
        apart = (np.maximum(one, other) - np.minimum(one, other)).sum(1, dtype=np.int64)
        can[some] = (100 + percent) * apart <= (100 - percent) * (size[a[some]] + size[b[some]])
    return can


def candidates(block: np.ndarray, size: np.ndarray, profiles: np.ndarray, percent: int,
               roots: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that connect all rows of a block that links can connect; the rows come sorted by block.

    Rows with equal ``roots`` count as connected.  Blocks of few rows are compared at once, all rows with all.  In a larger one
    rows are taken one by one, and none needs a turn in the largest component.
    """
    roots = np.arange(len(block)) if roots is None else roots
    starts = np.flatnonzero(np.diff(block, prepend=~block[:1]))
    lengths = np.diff(starts, append=len(block))
    left = np.repeat(np.where(lengths <= FEW_ROWS, lengths, 0), lengths) - (np.arange(len(block)) - np.repeat(starts, lengths))
    for step in range(1, FEW_ROWS):
        a = np.flatnonzero(left > step)
        a = a[roots[a] != roots[a + step]]
        can = resembling(size, profiles, a, a + step, percent)
        yield a[can], a[can] + step
    for start, length in zip(starts[lengths > FEW_ROWS], lengths[lengths > FEW_ROWS]):
        label, open_ = np.unique(roots[start : start + length], return_inverse=True)[1], np.ones(length, bool)
        while len(rest := np.flatnonzero(open_ & (label != np.bincount(label).argmax()))):
            one = rest[0]
            open_[one] = False
            near = np.flatnonzero(label != label[one])
            new = near[resembling(size, profiles, start + near, start + one, percent)]
            yield np.full(len(new), start + one), start + new
            label[np.isin(label, label[new])] = label[one]


def fewest_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the ids which ``a`` and ``b`` connect, one less than each component has ids."""
    names, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, other = at[: len(a)], at[len(a) :]
    label = np.arange(len(names))
    while (label[one] != label[other]).any():
        least = np.minimum(label[one], label[other])
        for end in (one, other):
            np.minimum.at(label, label[end], least)
        while (label != label[label]).any():
            label = label[label]
    rest = np.flatnonzero(label != np.arange(len(names)))
    return names[rest], names[label[rest]]


def _compared(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "block"):
            roots, profiles = np.asarray(rows.column("root")), np.frombuffer(b"".join(rows.column("profile").to_pylist()), np.uint8).reshape(-1, BINS)
            pairs = list(candidates(np.asarray(rows.column("block")), np.asarray(rows.column("n_shingles")), profiles, percent, roots))
            a, b = fewest_links(*(roots[np.concatenate(side)] for side in zip(*pairs)))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
    return run


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """(id, root) for every set that may have links; linked sets have the same root.

    Similar sets agree on most blocks, so their lowest ones already connect
    nearly all of a group.  Of all blocks, only those with sets of different
    groups are then left to compare, and each group takes part under one name.
    """
    compared = lambda rows: rows.repartition("block").sortWithinPartitions("block").mapInArrow(_compared(percent), "a long, b long")
    profiles = sets.where("size(blocks) > 0").select("set_id", "n_shingles", "profile")
    first = connected_components(compared(sets.select(F.col("set_id").alias("root"), "n_shingles", "profile", F.explode(
        F.slice("blocks", 1, FIRST_BLOCKS)).alias("block"))))
    first = materialize(first, "first")

    keyed = sets.join(first.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        "set_id", F.coalesce("root", "set_id").alias("root"), F.explode("blocks").alias("block")).where(
        "set_id IS NOT NULL AND block IS NOT NULL").repartition("block")  # both readers then need the same filter and share one exchange
    # Similar sets meet in many blocks; of blocks with the same members one is enough.
    shared = keyed.groupBy("block").agg(F.min("root").alias("a"), F.max("root").alias("b"), F.count("*").alias("n"), F.sum(
        F.shiftright(F.xxhash64("set_id"), 24)).alias("sum")).where("a <> b").groupBy("a", "b", "n", "sum").agg(F.min("block").alias("block")).select("block")
    links = compared(keyed.join(shared, "block").join(profiles.distinct(), "set_id"))
    return connected_components(links.union(first.select("id", "root")))


def _multiplied(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in sorted_groups(batches, "task"):
            ids, first = np.unique(np.asarray(rows.column("set_id")), return_index=True)
            texts = rows.column("text")
            if pairs := group_links([shingles(texts[int(i)].as_py(), words) for i in first], percent):
                a, b = np.array(pairs).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])
    return run


def _tasks(members: DataFrame) -> DataFrame:
    """Each set of a group with every task that multiplies it.

    A small group is one task.  Of a larger one, each size class is dealt into
    blocks of rows, and a task takes two blocks that may hold linked sets.
    """
    sized = members.groupBy("root", "size_class").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("grams"))
    blocks = F.ceil(F.greatest(F.col("n") / ROWS_PER_BLOCK, F.col("grams") / GRAMS_PER_BLOCK))
    groups = materialize(sized.groupBy("root").agg(
        F.map_from_entries(F.collect_list(F.struct("size_class", blocks.alias("blocks")))).alias("blocks"),
        ((F.sum("n") <= ROWS_PER_BLOCK) & (F.sum("grams") <= GRAMS_PER_BLOCK)).alias("small")), "groups")
    count = lambda c: F.coalesce(F.col("blocks")[c], F.lit(0)).cast("long")
    name = lambda c, i: F.struct(c.cast("long").alias("c"), i.cast("long").alias("i"))
    own = name(F.col("size_class"), F.pmod(F.xxhash64("set_id"), count(F.col("size_class"))))
    near = F.flatten(F.transform(F.sequence(F.col("size_class") - 1, F.col("size_class") + 1), lambda c: F.transform(
        F.filter(F.sequence(F.lit(0).cast("long"), count(c)), lambda i: i < count(c)), lambda i: name(c, i))))
    # Two blocks cover themselves too, so a block alone is a task only where it is the only one near.
    pairs = F.transform(F.when(F.size("near") > 1, F.filter("near", lambda o: o != F.col("own"))).otherwise(F.col("near")),
                        lambda o: F.xxhash64("root", F.least("own", o), F.greatest("own", o)))
    return (members.join(groups, "root").withColumn("own", own).withColumn("near", near)
            .withColumn("task", F.explode(F.when(F.col("small"), F.array(F.xxhash64("root"))).otherwise(pairs)))
            .select("task", "set_id", "doc_id", "text_hash"))


def link_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, text_hash, kept) for every row of ``docs`` (doc_id, text).

    Two texts are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``percent`` / 100.  ``component_id`` is
    the smallest doc_id that links reach, the text's own included.  Null and
    blank texts have no shingles and no links; their component is their own id.
    Rows without an id take part, and the smallest id still names them.
    ``kept`` marks the row with that id, told apart by its ``text_hash``, and
    texts without shingles.
    Repeated rows come back as often as they came; other columns are ignored.
    Shingles and sets are told apart by 64-bit hashes.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sets = materialize(texts.select("doc_id", "text_hash", F.col("text").cast("binary").alias("text")).mapInArrow(
        _described(words, percent),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, n_shingles long, size_class int, set_id long, blocks array<long>, profile binary"), "sets")
    one = F.min(F.struct("doc_id", "text_hash", "n_shingles", "size_class"))  # a text to stand for each set
    members = materialize(sets.join(_groups(sets, percent).withColumnRenamed("id", "set_id"), "set_id").groupBy("set_id", "root")
                          .agg(one.alias("one")).select("set_id", "root", "one.*"), "members")
    wanted = _tasks(members).withColumnRenamed("doc_id", "id").withColumnRenamed("text_hash", "hash")
    links = wanted.join(texts, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))).select(
        "task", "set_id", F.col("text").cast("binary").alias("text"))
    links = links.repartition("task").sortWithinPartitions("task").mapInArrow(_multiplied(words, percent), "a long, b long")

    roots = connected_components(links).withColumnRenamed("id", "set_id")
    least = materialize(sets.where("n_shingles > 0").groupBy("set_id").agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")).alias("least"))
                        .join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")), "least")
    named = materialize(least.groupBy("root").agg(F.min("least").alias("best")).join(least, "root")
                        .select("set_id", "best"), "named")
    blank = F.col("n_shingles") == 0
    return sets.select("doc_id", "text_hash", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(blank, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("component_id"), "text_hash",
        (blank | (F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & F.col("text_hash").eqNullSafe(F.col("best.text_hash")))).alias("kept"))
