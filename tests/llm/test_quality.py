"""Text statistics against a plain count, and outliers among texts. The texts are made up for the tests."""

import random
import re
from collections import Counter

from cadence.llm.quality import quality_rules

COLUMNS = "doc_id long, text string, lang string, source string"


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "\n\n", "a", "a b", "a b c", "a b c a b c", "a a a a a", " x\x0by z   w #|<", "é\né\n \né", "a b c d a b c\n" * 3, "\r\n a\r\n a"]
    texts += ["".join(rng.choice("ab \n#") for _ in range(rng.randrange(300))) for _ in range(60)]
    rows = [(i, t, rng.choice([None, "en"]), "s") for i, t in enumerate(texts)] + [(None, "a", None, None), (3, "\n\n", "en", "s")]
    frame = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "1 AS n_words", "2 AS distance")
    got = quality_rules(frame).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(tuple, got), key=str) == sorted(((i, *counted(t)) for i, t, *_ in rows), key=str)


def test_outliers_go_and_their_like_stay(spark):
    rng = random.Random(2)
    clean = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(60, 400)))
    rows = [(i, clean(), "en", rng.choice(["big", "big", "small"])) for i in range(300)]
    rows += [(1000 + i, clean().replace(" ", "### "), "en", "big") for i in range(40)] + [(2000, "short text", "en", "big"), (2001, "a b c " * 40, "en", "big")]
    kept = {r.doc_id for r in quality_rules(spark.createDataFrame(rows, COLUMNS)).where("kept").collect()}
    assert kept == set(range(300))
    assert quality_rules(spark.createDataFrame([], COLUMNS)).count() == 0


def test_a_clean_text_may_have_any_length(spark):
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    rows = [(i, words(rng.randrange(60, 400)), "en", "s") for i in range(300)] + [(300, words(900_000), "en", "s")]  # the last has 5 MB
    assert quality_rules(spark.createDataFrame(rows, COLUMNS)).where("kept").count() == 301


def test_copies_of_junk_hide_no_junk(spark):
    rng = random.Random(4)
    clean = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(60, 400)))
    menu = clean().replace(" ", " ### ")
    rows = [(i, clean(), "en", "s") for i in range(300)] + [(1000 + i, menu, "en", "s") for i in range(200)]
    rows += [(2000 + i, clean().replace(" ", " ### "), "en", "s") for i in range(20)]
    got = quality_rules(spark.createDataFrame(rows, COLUMNS))
    assert got.count() == 520
    assert {r.doc_id for r in got.where("kept").collect()} == set(range(300))
