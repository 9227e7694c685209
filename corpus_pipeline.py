"""Turns a raw table of documents into tokenized training texts.

Each stage takes (spark, docs, location) and returns the documents it keeps, with
the columns of the input; the last one adds their token ids and decodes them again. `run` writes every
stage's result to the session's shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acoflow.llm import benchmark_overlap, byte_bpe, quality_rules, secret_scan, simhash_dups
from acoflow.llm.storage import read_table, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Removes documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash_dups.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Removes documents that contain an item of the benchmark."""
    return benchmark_overlap.without_benchmark(docs, read_table(spark, location, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Replaces credentials inside the texts; every document stays."""
    return secret_scan.redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Adds `token_ids`, little-endian 32-bit ids of the byte-level vocabulary, and gives the text as decoded from them."""
    coded = docs.withColumn("token_ids", byte_bpe.coded_text("text"))
    return coded.withColumns({"text": coded.token_ids.text.cast("string"), "token_ids": coded.token_ids.ids})


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    docs = read_table(spark, location, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
