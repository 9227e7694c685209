"""Deals documents into shards that fit a byte limit, by extendible hashing.

A document's key is hashed to 64 bits. The directory starts with one shard for all;
a shard over the limit is split on the next bit of the hash, and only such shards
are, so small ones stay whole. A shard is named by its leading bits and later
additions move only documents of the shards that they overfill.

A null text has no bytes. Rows with equal keys cannot be told apart by hashing
and share a shard; where they, or a single text, exceed the limit, the shard
holds nothing else and `over_limit` is true. Null keys hash like a value.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acoflow.llm.storage import read_table

MAX_BYTES = 64 << 20
SPARE_BITS = 3  # bits counted beyond those that an even split needs


def prefixes(rows: DataFrame, depth: int) -> DataFrame:
    """Bytes of each non-empty hash prefix of up to `depth` bits."""
    leaves = rows.groupBy(F.substring("bits", 1, depth).alias("leaf")).agg(
        F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_docs"),
        F.min("bits").alias("low"), F.max("bits").alias("high"))
    depths = F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth")
    return leaves.select("*", depths).groupBy(F.expr("substring(leaf, 1, depth)").alias("shard")).agg(
        F.sum("n_bytes").alias("shard_bytes"), F.sum("n_docs").alias("shard_docs"),
        (F.min("low") == F.max("high")).alias("one_key"))


def directory(rows: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """The shards, and the most bits that one may take. Each is the shortest prefix that fits."""
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(64, ceil(log2(max(1, total / max_bytes))) + SPARE_BITS)
    while True:
        nodes = prefixes(rows, depth)
        done = (F.col("shard_bytes") <= max_bytes) | F.col("one_key")
        if depth == 64 or nodes.where((F.length("shard") == depth) & ~done).isEmpty():
            break
        depth = min(64, depth + 4)
    parents = nodes.where(~done).select(F.col("shard").alias("parent"))
    ends = nodes.where(done | (F.length("shard") == 64))
    above = F.expr("substring(shard, 1, length(shard) - 1)")
    return ends.where("shard = ''").union(
        ends.where("shard <> ''").join(parents, above == F.col("parent"), "left_semi")), depth


def assign_shards(docs: DataFrame, max_bytes: int = MAX_BYTES, key: str = "doc_id") -> DataFrame:
    """(key, n_bytes, shard, shard_bytes, shard_docs, over_limit) per row of `docs`."""
    rows = docs.select(key, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       F.lpad(F.bin(F.xxhash64(key)), 64, "0").alias("bits"))
    shards, depth = directory(rows, max_bytes)
    leaves = rows.select(F.substring("bits", 1, depth).alias("leaf")).distinct()
    named = leaves.select("leaf", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth")).select(
        "leaf", F.expr("substring(leaf, 1, depth)").alias("shard")).join(shards, "shard")
    return rows.join(named, F.substring("bits", 1, depth) == F.col("leaf")).select(
        key, "n_bytes", "shard", "shard_bytes", "shard_docs", (F.col("shard_bytes") > max_bytes).alias("over_limit"))


def shard_documents(spark: SparkSession, location: str) -> DataFrame:
    """One row per document: its shard, and the shard's size."""
    return assign_shards(read_table(spark, location, "documents"))
