"""Texts packed by patterns: every token once, and few sequences. The texts are made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from cadence.llm import patterns

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_plans_are_near_the_fewest_sequences():
    rng = np.random.default_rng(1)
    for n, size in ((3000, 256), (40_000, 256), (500, 2048), (0, 64), (1, 64)):
        counts = np.bincount(np.minimum(size, rng.lognormal(np.log(size / 4), 0.9, n).astype(int) + 1), minlength=size + 1)
        slots = patterns.plan(counts, size)
        used, taken = defaultdict(list), np.zeros(size + 1, int)
        for length, first, texts, sequence, each, offset in slots.tolist():
            assert first == taken[length]
            taken[length] += texts
            for k in range(texts):
                used[sequence + k // each].append((offset + k % each * length, length))
        assert (taken == counts).all()
        for parts in used.values():
            ends = [0, *(o + n for o, n in sorted(parts))]
            assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= size
        assert len(used) <= 1.01 * -(-counts @ np.arange(size + 1) // size) + 1


def test_patterns_fill_a_sequence_and_fit_the_histogram():
    counts = np.full(65, 500)
    found = patterns.exact_patterns(counts, 64)
    assert (found.sum(axis=1) == 64).all() and len(np.unique(np.sort(found, axis=1), axis=0)) == len(found)
    repeats = patterns.fitted(counts, found)
    total = sum(np.bincount(found[:, i], repeats, 65) for i in range(3))
    assert repeats.min() >= 0 and np.abs(total - counts)[1:64].mean() < 100


def test_every_token_is_packed_once(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "It's ONE", "é 10 <|endoftext|> x", "long word " * 200, *(" ".join(rng.choice(["an", "odd", "über", "7"]) for _ in range(rng.randrange(90))) for _ in range(150))]
    rows = [*enumerate(texts), (None, "no id"), (5, texts[5]), (5, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS piece", "2 AS row_number", "3 AS length")
    plain = Tokenizer.from_file(FILE)
    ids = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 9], "<u4") for i, t in rows}
    sequences, seen = defaultdict(list), defaultdict(int)
    for r in patterns.pack_by_patterns(docs, FILE, 128, 9).collect():
        assert r.start == 128 * r.piece and r.length == min(128, len(ids[r.doc_id]) - r.start)
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        seen[r.doc_id, r.piece] += 1
    assert seen == {(i, p): 3 if i == 5 else 1 for i, _ in rows for p in range(-(-len(ids[i]) // 128))}
    for parts in sequences.values():
        ends = [0, *(o + n for o, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 128
    assert patterns.pack_by_patterns(docs.where("doc_id < 0"), FILE).count() == 0
