"""Sets of word n-grams as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
"""Maps A-Z to a-z and leaves every other byte alone."""

STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly; a one-to-one map."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """The sorted distinct ``words``-word shingles of a UTF-8 text.

    Words are runs without ASCII white space, and A-Z count as a-z.  A text
    with fewer words is one shingle; one without any has none.
    """
    found = (text or b"").translate(LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    if not width:
        return hashes
    grams = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        grams = mix(grams * STEP + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(grams)
