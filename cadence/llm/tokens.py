"""Token ids of many texts.

Two kinds of files work: a tokenizer of the ``tokenizers`` library (``.json``),
or a rank file for ``tiktoken`` (``.tiktoken``).  For the same vocabulary both
give the same ids, the second several times faster.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How byte-level tokenizers split text before they merge."""
KNOWN = 3_000_000
"""Pieces of text whose ids a worker remembers; beyond that it keeps those that it still meets."""
BYTES = np.arange(256)
WHITE = (BYTES == 32) | (BYTES >= 9) & (BYTES <= 13)
VISIBLE = (BYTES > 32) & (BYTES < 127)
STARTS = VISIBLE | (BYTES >= 0xC3) & (BYTES <= 0xE0)
"""Bytes that are ASCII white space, visible ASCII characters, and those that only a character other than white space starts with."""


def edges(spaced: bool) -> np.ndarray:
    """For each pair of bytes (first * 256 + second) whether a tokenizer always splits text between them.

    ``spaced`` ones keep a space with the word that it leads.  An apostrophe may
    belong to the letters after it, as in ``'s``.
    """
    a, b = BYTES[:, None], BYTES[None, :]
    letter = lambda x: (x | 32 >= 97) & (x | 32 <= 122) & (x < 128)
    digit = lambda x: (x >= 48) & (x <= 57)
    sign = lambda x: (x > 32) & (x < 127) & ~letter(x) & ~digit(x)
    found = letter(a) & ~letter(b) & (b < 128) | digit(a) & ~digit(b) & (b < 128) | sign(a) & (digit(b) | WHITE[b] | letter(b) & (a != 39))
    return (found | WHITE[a] & VISIBLE[b] & ((a != 32) | (not spaced)) | (digit(a) & digit(b) & (not spaced))).ravel()


def visible_bytes() -> dict[int, int]:
    """The character that stands for each byte in ``.json`` vocabularies: itself where it can be seen, else one from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = (256 + i for i in range(256))
    return {b: b if b in seen else next(rest) for b in range(256)}


class Memory:
    """The ids of pieces of text, at some twenty bytes a piece; pieces are told apart by 64-bit hashes."""

    def __init__(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.starts = self.counts = np.empty(0, np.int64)
        self.used = np.empty(0, bool)
        self.ids = np.empty(0, "<u4")

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key is or would be, and whether it is there."""
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        return at, known

    def add(self, keys: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Takes in new ``keys``; ``ids`` holds ``counts`` ids for each in turn."""
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        starts = len(self.ids) + np.cumsum(counts) - counts
        self.keys = np.insert(self.keys, at, keys[order])
        self.starts = np.insert(self.starts, at, starts[order])
        self.counts = np.insert(self.counts, at, counts[order])
        self.used = np.insert(self.used, at, True)
        self.ids = np.concatenate([self.ids, ids])

    def tidy(self) -> None:
        """When full, forgets what was not met since the last time, or everything if that is too little."""
        if max(len(self.keys), len(self.ids) // 4) <= KNOWN:
            return
        keep = self.used if self.used.mean() < 0.5 else np.zeros(len(self.used), bool)
        counts = self.counts[keep]
        self.ids = self.ids[ranges(self.starts[keep], counts)]
        self.keys, self.counts, self.starts = self.keys[keep], counts, np.cumsum(counts) - counts
        self.used = np.zeros(len(self.keys), bool)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[0]``, ``starts[0] + 1``, ... for ``counts[0]`` numbers, then the same for the others."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Two styles of tokenizer are known: byte-level ones, whose words keep the space
    before them, and those that mark the end of words and drop white space.  Both
    split text between a letter and a sign or digit, and where white space ends.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.spaced = not self.tokenizer.model.end_of_word_suffix
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.between = "\n" if self.spaced else " 0 "
        self.mark = self.tokenizer.encode(self.between, add_special_tokens=False).ids[0]
        self.edges = edges(self.spaced)
        self.memory = Memory()

    def __call__(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; a null text has none."""
        return np.array(self.tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()

    def many(self, texts: list[str | None]) -> list[bytes]:
        """The same for each of ``texts``, several times faster: each distinct piece is encoded once and then remembered."""
        whole = {i: self(text) for i, text in enumerate(texts) if text and any(s in text for s in self.special)}
        raw = [b"" if i in whole else (text or "").encode() for i, text in enumerate(texts)]
        data = np.frombuffer(b"".join(raw), np.uint8)
        if not len(data):
            return [whole.get(i, b"") for i in range(len(texts))]
        ends = np.cumsum([0, *map(len, raw)])
        offsets = self._cut(data, ends)
        pieces = pa.BinaryArray.from_buffers(
            pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        starts, counts = self._ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        each = np.asarray(pieces.indices)
        ids = self.memory.ids[ranges(starts[each], counts[each])]
        self.memory.tidy()
        places = np.append(0, np.cumsum(counts[each]))[np.searchsorted(offsets, ends)].tolist()
        return [whole[i] if i in whole else ids[a:b].tobytes() for i, (a, b) in enumerate(zip(places, places[1:]))]

    def _cut(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where pieces start and end in ``data``, whose texts end at ``ends``."""
        latin = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # accented letters count like a plain one
        data = np.where(np.append(latin, False) | np.append(False, latin), 97, data)
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = self.edges[data[:-1].astype(np.uint16) << 8 | data[1:]]
        if self.spaced:  # the last white space before a word stands apart, and a space goes with the word
            leads = WHITE[data[:-1]] & VISIBLE[data[1:]]
            leads[ends[(ends > 0) & (ends < len(data))] - 1] = False
            cut[:-2] |= leads
            cut[1:-1] &= ~leads | (data[:-1] != 32)
        cut[ends] = True
        return np.flatnonzero(cut)

    def _ids(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Where the memory has the ids of each piece, and how many."""
        keys = np.fromiter(map(xxh3_64_intdigest, pieces), np.uint64, len(pieces))
        at, known = self.memory.places(keys)
        if not known.all():
            new = np.flatnonzero(~known)
            found = self._encoded([pieces[i] for i in new.tolist()])
            self.memory.add(keys[new], np.array([len(f) for f in found]), np.concatenate(found))
            at, _ = self.memory.places(keys)
        self.memory.used[at] = True
        return self.memory.starts[at], self.memory.counts[at]

    def _encoded(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of each piece.  Most are encoded in one go with a mark between them, as a call costs more than a word."""
        stop, first = self.between.strip(" ").encode(), 1 if self.spaced else 0
        joined = [stop not in p and bool(STARTS[p[first if p[0] == 32 and len(p) > 1 else 0]]) for p in pieces]
        text = self.between.join(p.decode() for p, j in zip(pieces, joined) if j)
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        marks = np.flatnonzero(ids == self.mark)
        if len(marks) != max(0, sum(joined) - 1):
            joined, marks = [False] * len(pieces), marks[:0]
        together = iter(zip([0, *(marks + 1).tolist()], [*marks.tolist(), len(ids)]))
        alone = iter(self.tokenizer.encode_batch_fast([p.decode() for p, j in zip(pieces, joined) if not j], add_special_tokens=False))
        return [ids[slice(*next(together))] if j else np.array(next(alone).ids, "<u4") for j in joined]


class RankEncoder:
    """Gives the ids of a rank file; ``<|endoftext|>`` is the id after the last rank."""

    def __init__(self, path: str) -> None:
        from tiktoken import Encoding

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})

    def __call__(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; a null text has none."""
        return self.encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes()

    def ordinary(self, text: str | None) -> bytes:
        """The same, but ``<|endoftext|>`` is text like any other and never gives its own id."""
        return self.encoding.encode_to_numpy(text or "", disallowed_special=()).astype("<u4").tobytes()

    def many(self, texts: list[str | None]) -> list[bytes]:
        """The same for each of ``texts``."""
        return [self(text) for text in texts]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder | RankEncoder:
    """The encoder of a tokenizer file, kept for as long as the worker lives."""
    return RankEncoder(path) if path.endswith(".tiktoken") else Encoder(path)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> list[bytes]:
    """The bytes that each id of a tokenizer file stands for."""
    if path.endswith(".tiktoken"):
        encoding = encoder(path).encoding
        return [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
    tokenizer = encoder(path).tokenizer
    hidden = {chr(c): b for b, c in visible_bytes().items()}
    words = sorted((i, t) for t, i in tokenizer.get_vocab().items())
    return [bytes(hidden[c] for c in t) if all(c in hidden for c in t) else t.encode() for _, t in words]
