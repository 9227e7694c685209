"""Groups near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits: each is the majority among the XXH64 hashes of the
text's three-word shingles. Texts whose fingerprints differ in at most three
bits are linked, and linked texts form a group. Fingerprints are cut into five
blocks; two that differ in three bits agree in at least two blocks, so comparing
only fingerprints with two equal blocks loses no link.

Texts of fewer than three words hash as one shingle. Wordless and null texts have
fingerprint zero and are linked like any other. Letters A-Z are lower-cased. A
group whose rows all lack a doc_id has none either.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acoflow.llm.components import connected_components
from acoflow.llm.storage import read_table, stored, text_udf

SHINGLE = 3
MAX_BITS = 3
CHUNK = 2048  # fingerprints of one bucket that are compared with as many others at once

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def shingle_hashes(text: bytes | None, size: int) -> np.ndarray:
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined, size = b" ".join(words), min(size, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64)


def simhash(text: bytes | None, size: int) -> int:
    """The fingerprint as a signed 64-bit number."""
    hashes = shingle_hashes(text, size)
    lanes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(lanes[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text, size: int = SHINGLE):
    @text_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(x, size) for x in texts], dtype="int64")
    return hashed(text.cast("binary"))


def block_masks(max_bits: int) -> list[int]:
    """Masks over two of max_bits + 2 blocks, as signed numbers."""
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [x - (1 << 64) if x >> 63 else x for x in (a | b for a, b in combinations(blocks, 2))]


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within max_bits that connect whatever such links connect, without the redundant ones."""
    rest, links = np.unique(values), []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            x = reached.pop()
            near = np.bitwise_count((rest ^ x).view(np.uint64)) <= max_bits
            if near.any():
                found = rest[near]
                links += [(int(x), int(y)) for y in found]
                reached.extend(found)
                rest = rest[~near]
    return links


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the distinct numbers in column `print` that connect all within max_bits.

    A bucket of fingerprints that agree in two blocks is dealt into chunks, and
    every two chunks meet in a row of their own, so no row grows with the bucket."""
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.col("print").bitwiseAND(F.lit(m)).alias("part"))
                               for i, m in enumerate(block_masks(max_bits)))))
    keyed = prints.select("print", keys.alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / CHUNK)
    own = F.pmod(F.xxhash64("print"), F.col("chunks"))
    met = (keyed.join(shared.select("key", chunks.alias("chunks")), "key").withColumn("own", own)
           .select("key", "print", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("other"))
           .groupBy("key", F.least("own", "other"), F.greatest("own", "other")).agg(F.collect_list("print").alias("prints"))
           .where(F.size("prints") > 1))

    @text_udf("array<struct<a: long, b: long>>")
    def linked(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in spanning_links(x, max_bits)] for x in groups])
    return met.select(F.explode(linked("prints")).alias("link")).select("link.*").distinct()


def grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """Per row of `docs`: its `doc` (a struct of doc_id and text hash), its `print`, and `first`, the
    smallest `doc` of its group. Missing ids come last."""
    doc = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    prints = stored(docs.select(doc.alias("doc"), fingerprint(F.col("text"), shingle).alias("print")), "fingerprints")
    firsts = prints.groupBy("print").agg(F.min("doc").alias("first"))
    roots = stored(connected_components(close_pairs(firsts, max_bits)), "fingerprint-groups")
    joined = firsts.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    groups = joined.groupBy("root").agg(F.min("first").alias("first"))
    return prints.join(joined.select("print", "root").join(groups, "root").select("print", "first"), "print")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, print, component_id) per row of `docs`; component_id is the group's smallest doc_id."""
    return grouped(docs, shingle, max_bits).select("doc.doc_id", "print", F.col("first.doc_id").alias("component_id"))


def keep_first(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group: the one with the smallest doc_id. Rows are told apart by doc_id and
    text, so different texts under one id are judged separately; of equal rows, one stays."""
    rows = grouped(docs, shingle, max_bits)
    others = rows.where("doc <> first").select("doc.*").distinct()
    again = rows.where("doc = first").groupBy("doc").agg(F.count("*").alias("n")).where("n > 1").select("doc.*")

    def same(found):
        return docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    kept = docs.join(others, same(others), "left_anti")
    if again.isEmpty():
        return kept
    return kept.join(again, same(again), "left_anti").union(
        docs.join(again, same(again), "left_semi").dropDuplicates(["doc_id", "text"]))


def group_documents(spark: SparkSession, location: str) -> DataFrame:
    """One row per document: its fingerprint and the smallest doc_id of its group."""
    found = near_duplicates(read_table(spark, location, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
