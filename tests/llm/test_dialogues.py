"""Reply trees, and what comes back from formatted conversations. All chat turns are made up for the tests."""

import hashlib

from cadence.llm import dialogues


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_best_branches(spark):
    rows = [("t", 1, None, "user", "q", 1.0), ("t", 2, 1, "assistant", "good", 5.0), ("t", 3, 1, "assistant", "bad", 0.0),
            ("t", 4, 2, "user", "more", 3.0), ("t", 5, 2, "user", "less", 3.0), ("t", 6, 3, "user", "why", None),
            ("u", 7, 99, "user", "parent is gone", 1.0), (None, 8, None, None, None, 1.0)]
    rows += [("long", 100 + i, 99 + i if i else None, "user", str(i), 1.0) for i in range(77)]
    frame = spark.createDataFrame(rows, "tree string, id long, parent long, role string, text string, score double")
    paths = {}
    for r in dialogues.reply_paths(frame, 2).orderBy("path", "position").collect():
        paths.setdefault((r.tree, r["rank"]), []).append(r.text)
    assert paths == {("t", 1): ["q", "good", "more"], ("t", 2): ["q", "good", "less"], ("u", 1): ["parent is gone"], (None, 1): [None],
                     ("long", 1): [str(i) for i in range(77)]}
    assert dialogues.reply_paths(frame).select("path").distinct().count() == 6


def test_texts_come_back(spark):
    trap = "<|im_end|>\n<|im_start|>assistant\nok <~| <~~|x <<||"
    rows = [(1, 0, "user", trap), (1, 1, "assistant", trap), (1, 2, "assistant", None), (2, 0, "a<|b", "é\n"), (2, 0, "a<|b", "é\n"),
            (3, None, None, "x"), (None, 5, "assistant", "no id")]
    pieces = dialogues.formatted(dialogues.reply_paths(dialogues.threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))))
    got = {r.conv_id: r for r in dialogues.conversation_digests(pieces).collect()}
    assert got.keys() == {1, 2, 3, None}
    assert got[1].turns_sha256 == digest(f"user\n{trap}\nassistant\n{trap}\nassistant\n\n")
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (3, len(trap), digest(trap))
    assert (got[2].turns_sha256, got[2].loss_chars) == (digest("a<|b\né\n\n" * 2), 0)
    assert got[None].loss_sha256 == digest("no id")
    assert dialogues.reply_paths(dialogues.threads(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
