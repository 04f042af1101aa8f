"""Rejects texts whose statistics are unlike those of their language and source.

Each (language, source) group gets a robust centre and scatter: the mean and
covariance of the half of its distinct texts with the smallest determinant,
found by repeated concentration steps.  A text far from that centre, in
Mahalanobis distance, is an outlier.  Neither junk among the texts nor a text
with many copies moves the estimates much.
Everything is a column expression or an aggregate that Spark combines before
the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.runtime import materialize

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
SHARE = 0.5
"""Share of a group's distinct texts that the estimates rest on."""
SPREAD = 2.11
"""A normal distribution of four statistics has so many times the covariance of its nearest ``SHARE``."""
STEPS = 4
GROUP = 200
"""A group counts as much as its language once it has so many texts, and a language as much as the whole."""
CUTOFF = 30.0
"""Squared distance beyond which a text goes; chance takes fewer than two texts in 100,000 of a normal distribution beyond it."""
NOISE = {"word": 0.08, "symbols": 0.25, "lines": 0.15, "repeats": 0.15}
"""Transformed statistics, and the deviation of each that is harmless even where all other texts agree.

Length is none of them: long texts are as good as others, and the base rules reject short ones."""


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice: equal windows are neighbours once sorted."""
    windows = F.sort_array(F.transform(F.sequence(F.lit(1), F.size(words) - 2), lambda i: F.struct(
        F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)).alias("h"), i.alias("i"))))

    def starts(w: Column) -> Column:
        twice = F.filter(F.transform(w, lambda x, k: F.when(
            x["h"].eqNullSafe(F.get(w, k - 1)["h"]) | x["h"].eqNullSafe(F.get(w, k + 1)["h"]), x["i"])), lambda i: i.isNotNull())
        return F.sort_array(twice)

    covered = lambda s: F.aggregate(F.transform(s, lambda i, k: F.least(F.coalesce(F.get(s, k + 1) - i, F.lit(3)), F.lit(3))),
                                    F.lit(0), lambda a, b: a + b)
    return F.when(F.size(words) < 3, F.lit(0)).otherwise(_let(windows, lambda w: _let(starts(w), covered)))


def text_statistics(text: Column) -> Column:
    """A struct with the counts of ``text``; words are runs without ASCII white space, and a null text has none.

    ``word_chars`` counts the characters of words, ``n_symbols`` those of
    ``SYMBOLS``, ``n_dup_lines`` lines with a word that repeat an earlier one,
    and ``n_repeat_words`` words in three-word windows found more than once.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    counts = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated(w).cast("long").alias("n_repeat_words")))
    return F.struct(
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"), counts.alias("counts"))


def _transformed() -> list[Column]:
    """The statistics on scales on which clean texts spread evenly, in units of ``NOISE``."""
    n = F.greatest("n_words", F.lit(1))
    values = {"word": F.log(F.greatest("word_chars", F.lit(1)) / n),
              "symbols": F.log1p(100 * F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
              "lines": F.sqrt(F.col("n_dup_lines") / n), "repeats": F.col("n_repeat_words") / n}
    return [(v / NOISE[k]).alias(k) for k, v in values.items()]


def _moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Count, sums and sums of products of the statistics for each group."""
    names = list(NOISE)
    return rows.groupBy(*keys).agg(F.count("*").alias("n"), F.array(*(F.sum(a) for a in names)).alias("sums"), F.array(
        *(F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[: i + 1])).alias("products"))


def _pooled(groups: DataFrame, wide: DataFrame, keys: list[str]) -> DataFrame:
    """Moments of each group with those of a wider one, which weigh as much as ``GROUP`` texts."""
    other = wide.select(*(F.col(k).alias(f"of_{k}") for k in keys), F.col("n").alias("m"), F.col("sums").alias("s"), F.col("products").alias("p"))
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys] or [F.lit(True)]
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y * F.lit(GROUP) / F.col("m"))
    joined = groups.join(F.broadcast(other) if not keys else other, reduce(Column.__and__, same))
    return joined.select(*(c for c in ("lang", "source") if c in groups.columns), (F.col("n") + GROUP).alias("n"),
                         add("sums", "s").alias("sums"), add("products", "p").alias("products"))


def _factors(moments: DataFrame) -> DataFrame:
    """The mean and the Cholesky factor of the covariance, scaled by ``SPREAD`` and with ``NOISE`` added; one narrow row for each group."""
    p = len(NOISE)
    at = lambda i, j: i * (i + 1) // 2 + j
    rows = moments.withColumn("mean", F.transform("sums", lambda s: s / F.col("n")))
    for i in range(p):
        for j in range(i + 1):
            cov = F.col("products")[at(i, j)] / F.col("n") - F.col("mean")[i] * F.col("mean")[j]
            rest = reduce(Column.__sub__, (F.col(f"f{i}{k}") * F.col(f"f{j}{k}") for k in range(j)), SPREAD * cov + F.lit(float(i == j)))
            rows = rows.withColumn(f"f{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-6))) if i == j else rest / F.col(f"f{j}{j}"))
    return rows.select("lang", "source", "mean", F.array(*(F.col(f"f{i}{j}") for i in range(p) for j in range(i + 1))).alias("factor"))


def _distance(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance from their group's centre."""
    names, at = list(NOISE), lambda i, j: i * (i + 1) // 2 + j
    right = fit.select(F.col("lang").alias("l"), F.col("source").alias("s"), "mean", "factor")
    out = rows.join(right, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")))
    for i, a in enumerate(names):  # forward substitution
        rest = reduce(Column.__sub__, (F.col("factor")[at(i, k)] * F.col(f"y{k}") for k in range(i)), F.col(a) - F.col("mean")[i])
        out = out.withColumn(f"y{i}", rest / F.col("factor")[at(i, i)])
    total = reduce(Column.__add__, (F.col(f"y{i}") * F.col(f"y{i}") for i in range(len(names))))
    return out.select(*rows.columns, total.alias("distance"))


def _estimates(rows: DataFrame) -> DataFrame:
    """Moments of each group, steadied by those of its language and of all texts where it is small."""
    own = materialize(_moments(rows, ["lang", "source"]), "moments")
    up = lambda *keys: own.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.array(
        *(F.sum(F.col(c)[i]) for i in range(k))).alias(c) for c, k in (("sums", len(NOISE)), ("products", len(NOISE) * (len(NOISE) + 1) // 2))))
    return materialize(_factors(_pooled(own, _pooled(up("lang"), up(), []), ["lang"])), "factors")


def quality_rules(docs: DataFrame) -> DataFrame:
    """One row for every row of ``docs`` (doc_id, text, lang, source) with its statistics and verdict.

    ``base_failed`` marks texts under 50 words or with more than half of their
    words in repeated windows.  They and the outliers are not ``kept``.  The
    estimates use only texts that pass the base rules, and each text once in
    its group, but every row is judged.  Null languages and
    sources are groups of their own; null and empty texts fail.  Repeated rows
    come back as often as they came; other columns are ignored.  ``text_hash``
    tells rows with the same id apart.
    """
    stats = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "lang", "source", text_statistics(F.col("text")).alias("t")).select(
        "doc_id", "text_hash", "lang", "source", "t.counts.n_words", "t.word_chars", "t.n_symbols", "t.n_dup_lines", "t.counts.n_repeat_words")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = materialize(stats.withColumn("base_failed", failed), "statistics")
    scaled = stats.select("*", *_transformed())
    good = scaled.where("NOT base_failed")

    # Start from each statistic's distance to its median, and then concentrate.
    narrow = materialize(good.select("lang", "source", "text_hash", *NOISE).dropDuplicates(["lang", "source", "text_hash"]).drop("text_hash"), "distinct")
    middle = narrow.groupBy("lang", "source").agg(F.array(*(F.percentile_approx(a, 0.5) for a in NOISE)).alias("mean"))
    p = len(NOISE)
    unit = F.array(*(F.lit(float(i == j)) for i in range(p) for j in range(i + 1)))
    fit = materialize(middle.withColumn("factor", unit), "factors")
    for _ in range(STEPS):
        far = _distance(narrow, fit)
        edge = materialize(far.groupBy("lang", "source").agg(F.percentile_approx("distance", SHARE).alias("edge")), "edges")
        core = far.join(edge.select(F.col("lang").alias("l"), F.col("source").alias("s"), "edge"),
                        F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))).where("distance <= edge")
        fit = _estimates(core)
    judged = _distance(good, fit).select(*stats.columns, "distance").unionByName(
        stats.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(False))).alias("kept"), "distance", "text_hash")
