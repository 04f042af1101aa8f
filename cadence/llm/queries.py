"""Jobs that prepare a folder of tables for language-model training.

Each applies one operator to a whole table and returns a row for each of its
rows or pieces, with counts and checksums of what the operator made.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.batches import slices
from cadence.llm.huffman import read_tokens, write_tokens
from cadence.llm.jaccard import link_texts
from cadence.llm.joined import decode, encode_texts
from cadence.llm.packing import pack_texts
from cadence.llm.patterns import pack_by_patterns
from cadence.llm.quality import quality_rules
from cadence.llm.sharding import shuffled_shards
from cadence.llm.tokens import vocabulary
from cadence.llm.toxicity import learn, toxic_passages
from cadence.llm.vectors import link_vectors
from cadence.runtime import job_dir

TOXIC = 0.3
"""Texts with at least this toxicity count as toxic."""


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out from learning, for measuring."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = learn(docs, table(spark, root, "labels").where(~held_out))
    return toxic_passages(docs, model).select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                                              (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"), "passages")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings with a cosine of 0.9 or more, and the one of each component that stays."""
    return link_vectors(table(spark, root, "embeddings"), 0.9)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document, and which ones are fit for training."""
    return quality_rules(table(spark, root, "documents"))


def document_token_file(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents to a compact token file and returns where it has each, with a checksum of its ids."""
    path = job_dir(spark, "document_token_file")
    write_tokens(table(spark, root, "documents"), path, tokenizer(), end=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def shuffled_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document in a reproducible shuffle over 8 shards of equal row counts."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shuffled_shards(table(spark, root, "documents"), 8).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles."""
    return link_texts(table(spark, root, "documents"), words=3, percent=90).select("doc_id", "n_shingles", "component_id")


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of every document's token ids, and of the text that they decode to."""
    docs, path = table(spark, root, "documents"), tokenizer("byte_bpe_50k.tiktoken")

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        digits = [str(i) for i in range(len(words))]
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for batch in slices(batches, "ids"):
            ids = batch.column("ids").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array([digest(",".join(map(digits.__getitem__, memoryview(i).cast("I")))) for i in ids], pa.string()),
                 pa.array([digest(decode(i, words)) for i in ids], pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encode_texts(docs, path).mapInArrow(
        checked, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    return pack_texts(table(spark, root, "documents"), tokenizer(), size=1024, end=0)


def pattern_packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies in as few training sequences of 2048 tokens as can be, cut only where it is longer."""
    return pack_by_patterns(table(spark, root, "documents"), tokenizer("word_bpe_49k.json"), size=2048, end=0)
