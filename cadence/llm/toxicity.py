"""Toxic passages and a toxicity score for each text, learned from labelled documents.

Words and word stems get a log-odds weight: how much more often they occur in
toxic texts, shrunk by a Dirichlet prior with the frequencies of both classes.
All other words weigh a little below zero.  One linear scan then finds every
maximum-scoring segment of a text.  How high such segments rise by chance in
clean texts follows an extreme-value law, which turns their scores into one
comparable figure for texts of any length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.batches import slices
from cadence.llm.shingles import shingles
from cadence.runtime import materialize

SAMPLE = 20_000
"""At most about so many labelled texts are learned from, chosen by a hash of their id."""
FEATURES = 20_000
"""At most so many words and stems have a weight."""
PRIOR = 100.0
"""Strength of the Dirichlet prior: as many words seen before in either class, besides half of one for each feature."""
LEAST_Z = 3.3
LEAST_TEXTS = 3
STEMS = range(4, 9)
WORD = re.compile(r"\w+")


def features(word: str) -> list[str]:
    """A word and its stems, which end in ``*``."""
    return [word, *(word[:n] + "*" for n in STEMS if n <= len(word))]


def lowered(text: str) -> str:
    """Lower case with every character at its old place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)


@dataclass
class Model:
    """Weights of words and stems, and what clean texts score by chance."""

    weights: dict[str, float]
    other: float = -0.05
    rate: float = 1.0  # of the exponential tail of chance segments
    chance: float = 1e-3  # chance segments above nothing, for each word
    slope: float = 1.0
    offset: float = -3.0
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def score(self, word: str) -> float:
        if len(self.known) > 500_000:
            self.known.clear()
        return self.known.setdefault(word, max((self.weights[f] for f in features(word) if f in self.weights), default=self.other))

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words, and (first word, word after the last, score) of each maximal segment."""
        words = WORD.findall(lowered(text or ""))
        known = self.known
        scores = np.array([known[w] if w in known else self.score(w) for w in words])
        return len(words), maximal_segments(scores)

    def evidence(self, words: int, segments: list[tuple[int, int, float]]) -> float:
        """Minus the logarithm of the chance that clean text of this length has such segments, summed."""
        total = 0.0
        for _, _, score in segments:
            expected = self.chance * words * math.exp(-self.rate * score)
            total -= math.log(-math.expm1(-expected)) if expected > 1e-12 else math.log(max(expected, 1e-300))
        return min(total, 1e3)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * math.log1p(evidence) + self.offset))))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximum-scoring segments (start, end, score): none can be made longer or shorter for a higher score.

    Takes one pass: each positive score opens a segment, which swallows earlier
    ones for as long as that raises its sum.  ``back`` skips what cannot match.
    """
    ups = np.flatnonzero(scores > 0)
    if not len(ups):
        return []
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, earlier with a lower sum before
    for i in ups.tolist():
        start, end, low, high = i, i + 1, sums[i], sums[i + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
        found.append((start, end, low, high, j))
    return [(a, b, float(high - low)) for a, b, low, high, _ in found]


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(toxic, part, text) of labelled texts; of copies and near copies one is kept, as their words count once."""
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, SAMPLE / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def family(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            least = [int(s[0] >> np.uint64(1)) if len(s) else 0 for t in batch.column("text").to_pylist() for s in [shingles((t or "").encode(), 5)]]
            yield pa.RecordBatch.from_arrays([pa.array(least, pa.int64()), *batch.columns], names=["family", *batch.schema.names])

    # At most SAMPLE pairs of numbers are broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text", "doc_id").mapInArrow(
        family, "family long, toxic int, text string, doc_id long")
    return materialize(rows.groupBy("family", "toxic").agg(F.min_by("text", "doc_id").alias("text"))
                       .withColumn("part", F.pmod(F.xxhash64("family"), F.lit(10))), "labelled")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in slices(batches, "text"):
        for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
            counts[toxic].update({f for w in set(WORD.findall(lowered(text or ""))) for f in features(w)})
    names = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in counts)],
                                     names=["feature", "clean", "toxic"])


def _weights(sample: DataFrame) -> dict[str, float]:
    counts = materialize(sample.select("toxic", "text").mapInArrow(_counted, "feature string, clean long, toxic long")
                         .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "features")
    n = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).first()
    if not n.toxic or not n.clean:
        return {}
    prior = 0.5 + PRIOR * (F.col("clean") + F.col("toxic")) / (n.clean + n.toxic)

    def logit(count, total):
        return F.log((count + prior) / (total + PRIOR - count - prior))

    ratio = logit(F.col("toxic"), n.toxic) - logit(F.col("clean"), n.clean)
    z = ratio / F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    best = (counts.where(F.col("toxic") >= LEAST_TEXTS).select("feature", ratio.alias("weight"), z.alias("z"))
            .where(F.col("z") >= LEAST_Z).orderBy(F.desc("z"), "feature").limit(FEATURES).collect())
    return {r.feature: r.weight for r in best}


def _calibrated(model: Model, sample: DataFrame) -> Model:
    """Fits the extreme-value law on clean texts and the probability on both classes; none of them gave weights."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            each = [model.passages(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([n for n, _ in each], pa.int64()),
                                              pa.array([[s for _, _, s in g] for _, g in each], pa.list_(pa.float64()))],
                                             names=["toxic", "words", "scores"])

    rows = sample.select("toxic", "text").mapInArrow(found, "toxic int, words long, scores array<double>").collect()  # SAMPLE at most
    clean = [s for r in rows if not r.toxic for s in r.scores]
    model.rate = (len(clean) + 1) / (sum(clean) + 1)
    model.chance = (len(clean) + 1) / (sum(r.words for r in rows if not r.toxic) + 1000)
    x = np.array([[math.log1p(model.evidence(r.words, [(0, 0, s) for s in r.scores])), 1.0] for r in rows] or [[0.0, 1.0]])
    y = np.array([r.toxic for r in rows] or [0], float)
    start = np.array([model.slope, model.offset])
    fit = start.copy()
    for _ in range(30):  # logistic regression, held near the start by a weak prior
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -50, 50)))
        fit += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (y - p) - 0.1 * (fit - start))
    model.slope, model.offset = max(float(fit[0]), 1e-3), float(fit[1])
    return model


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) marks.

    Seven tenths of the sample give the weights and the rest calibrates.  With
    no toxic or no clean text to learn from, nothing is found toxic.
    """
    sample = _sample(docs, labels)
    model = Model(_weights(sample.where("part < 7")))
    known = len(model.weights)
    return _calibrated(model, sample.where("part >= 7")) if known else model


def toxic_passages(docs: DataFrame, model: Model, carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``carried`` columns, toxicity and passages for every row of ``docs``, which has a ``text``.

    ``toxicity`` lies between 0 and 1.  ``passages`` lists the character range
    and score of each maximal segment that chance explains with less than 5 %;
    it is empty for null and blank texts, which still get a score.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores, spans = [], []
            for text in batch.column("text").to_pylist():
                words, segments = model.passages(text)
                scores.append(model.probability(model.evidence(words, segments)))
                segments = [s for s in segments if model.evidence(words, [s]) > 3]
                at = [m.span() for m in WORD.finditer(lowered(text))] if segments else []
                spans.append([{"start": at[a][0], "end": at[b - 1][1], "score": s} for a, b, s in segments])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), pa.array(scores, pa.float64()), pa.array(spans, kind)],
                                             names=[*carried, "toxicity", "passages"])

    found = T.StructType.fromDDL("toxicity double, passages array<struct<start: long, end: long, score: double>>")
    schema = T.StructType([*(docs.schema[c] for c in carried), *found])
    return docs.select(*dict.fromkeys([*carried, "text"])).mapInArrow(run, schema)
