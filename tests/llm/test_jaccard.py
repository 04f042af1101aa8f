"""Linked texts against a brute-force comparison of all pairs. The texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cadence.llm import jaccard
from cadence.llm.batches import whole_groups


def brute(rows, words, percent):
    """One row per document: (id, set size, smallest id reachable)."""
    def grams(text):
        found = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        width = min(words, len(found))
        return {tuple(found[i:i + width]) for i in range(len(found) - width + 1)} if width else set()
    sets = [grams(t) for _, t in rows]
    name = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]) and name[i] != name[j]:
                old, new = name[i], name[j]
                name = [new if n == old else n for n in name]
    least = {}
    for (i, _), n in zip(rows, name):
        if i is not None:
            least[n] = min(i, least.get(n, i))
    return sorted(((i, len(s), least.get(n)) for (i, _), s, n in zip(rows, sets, name)), key=str)


def copies(rng, n, length, edits):
    """Texts made from one original by changing a few words."""
    base = [f"w{rng.randrange(10**6)}" for _ in range(length)]
    for _ in range(n):
        text = base[:]
        for _ in range(rng.randrange(edits + 1)):
            text[rng.randrange(length)] = f"x{rng.randrange(10**6)}"
        yield " ".join(text)


def found(spark, rows, words, percent):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS root", "2 AS set_id", "3 AS task")
    return sorted((tuple(r) for r in jaccard.link_texts(docs, words, percent).select("doc_id", "n_shingles", "component_id").collect()), key=str)


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_links_equal_brute_force(spark, words, percent):
    rng = random.Random(words)
    texts = [t for n in (4, 9, 12, 30, 60, 150, 400) for _ in range(3) for t in copies(rng, 8, n, max(1, n // 40))]
    texts += [None, "", " \n", "One", "one", "one two", "One TWO", "É a b", "é a b", texts[5], texts[5]]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)] + [(None, texts[5]), (None, "alone"), (3, texts[9]), (3, texts[9])]
    assert found(spark, rows, words, percent) == brute(rows, words, percent)


def test_large_groups_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "ROWS_PER_BLOCK", 7)
    rng = random.Random(5)
    rows = list(enumerate(t for n in (40, 90) for t in copies(rng, 60, n, 3)))
    assert found(spark, rows, 3, 90) == brute(rows, 3, 90)


def test_empty_table(spark):
    assert found(spark, [], 5, 80) == []


def test_similar_sets_share_a_block():
    rng = np.random.default_rng(1)
    for percent in (80, 90):
        for n in [*range(2, 60), 500, 3000]:
            for _ in range(10):
                base = rng.integers(0, 2**63, n).astype(np.uint64)
                gone = rng.integers(0, n * (100 - percent) // 100 + 1)
                other = base[gone:]
                if 100 * len(other) >= percent * n and gone:
                    assert set(jaccard.block_keys(np.unique(base), percent)) & set(jaccard.block_keys(np.unique(other), percent))


def test_sets_of_any_size_are_cut_few_times():
    rng = np.random.default_rng(2)
    for percent in (80, 90):
        for n in (1, 2, 3, 5, 8, 13, 100, 1000, 5000, 20_000):
            grams = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
            assert len(jaccard.block_keys(grams, percent)) < 2 * n + 20


def test_rows_connect_what_all_pairs_connect(monkeypatch):
    rng = np.random.default_rng(3)
    bases = [rng.integers(0, 2**63, 60).astype(np.uint64) for _ in range(6)]
    sets = [np.unique(np.concatenate([base[rng.integers(0, 14):], rng.integers(0, 2**63, rng.integers(0, 5)).astype(np.uint64)]))
            for base in bases for _ in range(12)]
    sets = [sets[i] for i in rng.permutation(len(sets))]

    def components(links):
        name = np.arange(len(sets))
        for a, b in links:
            name[name == name[b]] = name[a]
        return {frozenset(np.flatnonzero(name == n).tolist()) for n in name}

    similar = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
    want = components([(i, j) for i in range(len(sets)) for j in range(i) if similar(sets[i], sets[j])])
    for grams in (100, 10**6):
        monkeypatch.setattr(jaccard, "GRAMS_AT_ONCE", grams)
        assert components(jaccard.group_links(sets, 80)) == want


def test_large_sets_at_the_very_threshold_are_linked():
    """Products of such counts don't fit 32-bit floats."""
    shared = np.arange(671_121, dtype=np.uint64)
    longer = np.append(shared, np.uint64(10**9) + np.arange(74_569, dtype=np.uint64))
    assert len(jaccard.group_links([longer, shared], 90)) == 1


def test_a_passage_in_many_texts_links_none_of_them():
    rng = np.random.default_rng(4)
    passage = rng.integers(0, 2**63, 150).astype(np.uint64)
    sets = [np.unique(np.append(passage, rng.integers(0, 2**63, 50).astype(np.uint64))) for _ in range(300)]
    assert {frozenset(link) for link in jaccard.group_links(sets + [sets[7][:-9]], 80)} == {frozenset((7, 300))}


def test_texts_that_only_share_a_passage_are_not_grouped(spark, monkeypatch):
    """A group's texts are sent around, so groups must not grow with the number of texts that quote the same."""
    grouped, tasks = [], jaccard._tasks

    def counted(members):
        grouped.append(members.count())
        return tasks(members)

    monkeypatch.setattr(jaccard, "_tasks", counted)
    rng = random.Random(6)
    passage = " ".join(f"p{i}" for i in range(150))
    rows = [(i, f"{passage} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(100))) for i in range(60)]
    rows.append((60, rows[7][1] + " more"))
    assert found(spark, rows, 5, 80) == brute(rows, 5, 80)
    assert grouped == [2]


def test_links_of_a_group_grow_with_its_texts(spark, monkeypatch):
    """Copies with different edits agree on many blocks, each time other ones of them."""
    links, components = [], jaccard.connected_components

    def counted(found):
        links.append(found.count())
        return components(found)

    monkeypatch.setattr(jaccard, "connected_components", counted)
    rows = list(enumerate(copies(random.Random(7), 200, 150, 4)))
    assert found(spark, rows, 3, 90) == brute(rows, 3, 90)
    assert sum(links) < 10 * len(rows)


def test_fewest_links_connect_the_same_ids():
    rng = np.random.default_rng(6)
    for n in (0, 1, 30, 60, 200):
        a, b = rng.integers(-50, 50, (2, n))
        name = {i: i for i in range(-50, 50)}
        for one, other in zip(a.tolist(), b.tolist()):
            old, new = name[one], name[other]
            name = {i: new if m == old else m for i, m in name.items()}
        low, again = len(set(name.values())), {i: i for i in name}
        for one, other in zip(*(side.tolist() for side in jaccard.fewest_links(a, b))):
            assert name[one] == name[other] and again[one] != again[other]
            old, new = again[one], again[other]
            again = {i: new if m == old else m for i, m in again.items()}
        assert len(set(again.values())) == low


@pytest.mark.parametrize("few", [1, 8, 100])
def test_candidates_of_a_block_connect_all_similar_sets(monkeypatch, few):
    monkeypatch.setattr(jaccard, "FEW_ROWS", few)
    rng = np.random.default_rng(5)
    sets, block = [], []
    for number, length in enumerate((1, 2, 8, 9, 40)):
        base = rng.integers(0, 2**63, 900).astype(np.uint64) * np.uint64(2)
        for _ in range(length):
            sets.append(np.unique(np.concatenate([base[rng.integers(0, 200):], rng.integers(0, 2**63, rng.integers(0, 60)).astype(np.uint64)])))
            block.append(number)
    size, block = np.array([len(s) for s in sets]), np.array(block)
    profiles = np.frombuffer(b"".join(map(jaccard.profile, sets)), np.uint8).reshape(len(sets), -1)
    name = np.arange(len(sets))
    for a, b in jaccard.candidates(block, size, profiles, 80):
        assert (block[a] == block[b]).all()
        for one, other in zip(a, b):
            name[name == name[other]] = name[one]
    for i in range(len(sets)):
        for j in range(i):
            if block[i] == block[j] and 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j])):
                assert name[i] == name[j]


def test_runs_of_equal_keys_stay_whole():
    keys = [1, 1, 2, 3, 3, 3, 3, 4, 5, 5]
    for width in range(1, 11):
        batches = [pa.RecordBatch.from_pydict({"k": keys[i:i + width]}) for i in range(0, len(keys), width)]
        tables = [t.column("k").to_pylist() for t in whole_groups(batches, "k")]
        assert sum(tables, []) == keys
        assert all(a[-1] != b[0] for a, b in zip(tables, tables[1:]))
