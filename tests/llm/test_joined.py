"""Joined encodings equal those of the whole text. The texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cadence.llm import joined
from cadence.llm.tokens import encoder, vocabulary

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k")
WORDS = vocabulary(FILE + ".tiktoken")
SIZES = np.array([len(w) for w in WORDS])
PIECES = ["a", "e", "th", "ing", "'s", "'", "'re", " ", "  ", "\n", "\t", "1", "23", "é", "日本", "。", "-", "--", "<|endoftext|>", "<|", "T", " ", "😀", "́"]


def check(text, cuts):
    encode = encoder(FILE + ".tiktoken")
    edges = [0, *sorted(cuts), len(text)]
    parts = [np.frombuffer(encode(text[a:b]), "<u4") for a, b in zip(edges, edges[1:])]
    assert joined.joined(parts, encode, WORDS, SIZES).tobytes() == encode(text)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), min_size=1, max_size=200), st.data())
def test_any_cut(pieces, data):
    text = "".join(pieces)
    check(text, data.draw(st.lists(st.integers(0, len(text)), max_size=4)))


@pytest.mark.parametrize("alphabet", ["abcdefghij", "aab", "ab ", "a' s", "é日本", " \n", "-=", "0123"])
def test_long_runs(alphabet):
    rng = random.Random(alphabet)
    for _ in range(20):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(2, 2000)))
        check(text, [rng.randrange(len(text)) for _ in range(5)])


def test_vocabularies_agree():
    assert vocabulary(FILE + ".json") == WORDS


def test_table(spark, monkeypatch):
    monkeypatch.setattr(joined, "PART", 50)
    rng = random.Random(8)
    rows = [(i, "".join(rng.choice(PIECES) for _ in range(rng.randrange(300)))) for i in range(60)]
    rows += [(None, None), (1, ""), (2, "x" * 400), (2, "x" * 400), (None, "y z " * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS part", "2 AS row")
    got = joined.encode_texts(docs, FILE + ".tiktoken").collect()
    encode = encoder(FILE + ".json")
    assert sorted(((r.doc_id, bytes(r.ids)) for r in got), key=str) == sorted(((i, encode(t)) for i, t in rows), key=str)
    assert sorted(joined.decode(r.ids, WORDS) for r in got) == sorted(t or "" for _, t in rows)
    assert joined.encode_texts(docs.limit(0), FILE + ".tiktoken").count() == 0
