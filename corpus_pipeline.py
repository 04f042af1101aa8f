"""Turns a table of documents into packed training sequences.

Each stage takes what the one before it kept: documents of poor quality go, then
toxic ones, then all but one of each group of near-duplicates.  The rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm import queries
from cadence.llm.jaccard import link_texts
from cadence.llm.packing import pack_texts
from cadence.llm.quality import quality_rules
from cadence.llm.toxicity import learn, toxic_passages
from cadence.runtime import job_dir


def _chosen(docs: DataFrame, verdict: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` that ``verdict`` (doc_id, text_hash) has, or with ``left_anti`` the others."""
    rows = docs.select(F.struct("*").alias("row"))  # one column, so that no name of its own can clash
    return rows.join(verdict.select("doc_id", "text_hash"), F.col("row.doc_id").eqNullSafe(F.col("doc_id")) &
                     F.xxhash64("row.text").eqNullSafe(F.col("text_hash")), how).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops short, repetitive and outlying documents, null and empty ones among them.  Repeated rows share their fate."""
    return _chosen(docs, quality_rules(docs).where("NOT kept"), "left_anti")


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops toxic documents, as the labels teach them.  Null and empty texts are not toxic, and repeated rows share their fate."""
    model = learn(docs, queries.table(spark, sf_dir, "labels"))
    rows = docs.select("text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))
    return toxic_passages(rows, model, ("row", "text")).where(F.col("toxicity") < queries.TOXIC).select(
        *(c if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles.

    Null and empty texts resemble nothing and stay; of repeated rows one stays.
    """
    kept = _chosen(docs, link_texts(docs, words=5, percent=80).where("kept"), "left_semi")
    turn = F.row_number().over(Window.partitionBy("row.doc_id", F.xxhash64("row.text")).orderBy("row.doc_id"))
    return kept.select(F.struct("*").alias("row")).withColumn("turn", turn).where("turn = 1").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of text in sequences of 1024 tokens; a null or empty text is an end mark."""
    return pack_texts(docs, queries.tokenizer("byte_bpe_50k.tiktoken"))


STAGES = [("quality rules", good_quality), ("toxicity", not_toxic), ("near duplicates", one_of_each), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each one's result is written and read again."""
    docs, path = queries.table(spark, sf_dir, "documents"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
