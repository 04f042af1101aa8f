"""Packed pieces hold every token once and waste none. The texts are made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from cadence.llm import packing, tokens
from cadence.llm.tokens import encoder

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k")
ODD = ["a  b", "a \n b", "x\x1c y \x85 z", "  lead", " lead", "  x é", "it's 'tis 's", "<|endoftext|> a<|endoftext|>", "日本 語 の",
       "a\t b", " ", "", " 'x don't", "tab \x00 z", "é ́x", "x" * 3000, "ab" * 999 + " c", "<|odd|> <|endoftext", "\n\n  \n a"]


def test_encoders_equal_the_tokenizer():
    plain = Tokenizer.from_file(FILE + ".json")
    rng = random.Random(2)
    mixed = ["".join(rng.choice([*ODD, " ", " a", "\n"]) for _ in range(rng.randrange(6))) for _ in range(500)]
    texts = [*ODD, *mixed]
    want = [plain.encode(text, add_special_tokens=False).ids for text in texts]
    for kind in (".json", ".tiktoken"):
        encode = encoder(FILE + kind)
        assert [np.frombuffer(encode(text), "<u4").tolist() for text in texts] == want
        for _ in range(2):  # the second time from memory
            assert [np.frombuffer(ids, "<u4").tolist() for ids in encode.many(texts)] == want
        assert encode.many([]) == [] and encode.many([None, ""]) == [b"", b""] and encode.many([None, "a ", " b", None])[0] == b""


def test_a_full_memory_changes_nothing(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN", 5)
    encode = tokens.Encoder(FILE + ".json")
    for text in ODD * 2:
        assert encode.many([text, "a b", text]) == [encode(text), encode("a b"), encode(text)]


def test_sequences_are_full_and_their_costs_near():
    rng = random.Random(3)
    lengths = [rng.randrange(1, 300) for _ in range(500)]
    pieces = packing.balanced(lengths, 1024)
    costs = defaultdict(float)
    for text, start, length, s, offset in pieces:
        costs[s] += length + length**2 / 1024
    full = sorted(costs.values())[-(sum(lengths) // 1024):]
    assert max(full) < 1.2 * min(full)
    assert len(pieces) < 1.15 * len(lengths)


def test_every_token_is_packed_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 20)
    rng = random.Random(4)
    texts = [None, *ODD, *(" ".join(str(rng.random()) for _ in range(rng.randrange(200))) for _ in range(60))]
    rows = [*enumerate(texts), (None, "no id"), (5, texts[5]), (5, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS `group`", "2 AS crc")
    out = packing.pack_texts(docs, FILE + ".json", 256, 7).collect()
    ids = {i: np.frombuffer(encoder(FILE + ".json")(t) + b"\7\0\0\0", "<u4") for i, t in rows}
    assert sum(r.length for r in out) == sum(len(ids[i]) for i, _ in rows)
    sequences = defaultdict(list)
    for r in out:
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *(o + n for o, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0


def test_empty_table(spark):
    assert packing.pack_texts(spark.createDataFrame([], "doc_id long, text string"), FILE + ".json").count() == 0
