"""The stages that turn documents into packed sequences. The texts are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline

EXTRA = ["of", "hash", "toxicity", "passages", "again", "turn", "row", "set_id", "n_words", "distance", "kept"]


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    """Plain texts, near copies, toxic ones, odd ones, and labels for some."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9))) for _ in range(400)]
    plain = [" ".join(rng.choice(words) for _ in range(rng.randrange(80, 200))) for _ in range(300)]
    toxic = [t + " zzvile zzfoul zzrude zzvile" * 3 for t in plain[:60]]
    plain = plain[60:]
    texts = [*plain, *toxic, plain[0] + " more", None, "", " ", "too short"]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    rows += [(1, plain[1], "en", "web", 3), (None, plain[2] + " end", None, None, None), (9999, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.selectExpr("*", *(f"'mine' AS `{c}`" for c in EXTRA)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(240 <= i < 300)) for i in range(300) if i % 5], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_keeps_columns_and_drops_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality rules"](spark, docs, folder)
    clean = stages["toxicity"](spark, docs, folder)
    single = stages["near duplicates"](spark, docs, folder)
    for out in (good, clean, single):
        assert out.columns == docs.columns
        assert {r[c] for r in out.select(*EXTRA).distinct().collect() for c in EXTRA} == {"mine"}
        assert all(stage(spark, docs.limit(0), folder).count() == 0 for stage in stages.values()) or out is not good
    ids = lambda df: [r.doc_id for r in df.select("doc_id").collect()]
    assert not {301, 302, 303, 304, 9999} & set(ids(good)) and len(set(ids(good)) & set(range(300))) > 250
    assert len(set(ids(clean)) & set(range(240))) > 230 and len(set(ids(clean)) & set(range(240, 300))) < 10
    assert {301, 302, 303, 9999} <= set(ids(clean))
    kept = ids(single)
    assert 0 in kept and 300 not in kept and kept.count(1) == 1 and None not in kept and {301, 302, 303, 304, 9999} <= set(kept)


def test_the_whole_run_packs_what_is_left(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "sequence_id", "offset"} <= set(out.columns) and out.count() > 200
