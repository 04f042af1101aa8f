"""Round trips of the token file format. The texts are made up for the tests."""

import os
import random
import tempfile

import numpy as np
import pytest

from cadence.llm import huffman
from cadence.llm.tokens import encoder

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("n,symbols", [(1, 1), (255, 2), (256, 5), (5000, 3000), (70000, 50000)])
def test_ids_survive(n, symbols):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n), symbols).astype(np.uint32)
    lengths = huffman.code_lengths(np.bincount(ids))
    assert lengths.max() <= huffman.LONGEST and sum(2.0 ** -lengths[lengths > 0].astype(float)) <= 1
    payload, offsets = huffman.encoded(ids, huffman.canonical_codes(lengths), lengths)
    assert (huffman.decoded(payload, offsets, n, huffman.decoding_table(lengths)) == ids).all()


def test_lengths_are_the_best():
    assert sorted(huffman.code_lengths(np.array([5, 9, 12, 13, 16, 45, 0]))) == [0, 1, 3, 3, 3, 4, 4]
    assert sorted(huffman.code_lengths(np.array([5, 9, 12, 13, 16, 45]), 3)) == [2, 2, 3, 3, 3, 3]


def test_texts_come_back_in_order(spark, monkeypatch):
    monkeypatch.setattr(huffman, "BLOCK", 100)
    rng = random.Random(1)
    rows = [(i, " ".join(str(rng.random()) for _ in range(rng.randrange(60)))) for i in rng.sample(range(1000), 90)]
    rows += [(3000, None), (3001, ""), (None, "no id"), (3002, "twice"), (3002, "twice"), (3003, "long " * 900)]
    path = tempfile.mkdtemp(prefix="run-") + "/tokens"
    huffman.write_tokens(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS part", "2 AS ids").repartition(5), path, FILE)
    got = sorted(huffman.read_tokens(spark, path).collect(), key=lambda r: r.start)
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0))
    assert [(r.doc_id, bytes(r.ids)) for r in got] == [(i, encoder(FILE)(t) + b"\2\0\0\0") for i, t in rows]
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]


def test_empty_table(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/tokens"
    huffman.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, FILE)
    assert huffman.read_tokens(spark, path).count() == 0
