"""Removes every string of 400 bytes that stands more than once in the corpus, all its copies included.

Texts are read as UTF-8 bytes. A window is 400 consecutive bytes of a text; where the
same bytes also start elsewhere, in the same text or another, they are removed.

1. Every window is assigned to its anchor, the 128 bytes in it with the smallest hash.
   Neighbouring windows with the same anchor form a passage. Equal windows have equal
   anchors, so an anchor with a single passage rules out a repeat.
2. Passages that occur several times are repeated throughout.
3. One copy of each different passage is dealt into shards by anchor. A shard sorts all
   places in its passages by the 400 bytes that follow, so that equal ones meet.
4. Passages of an anchor with very many different ones are cut into windows instead, and
   an aggregate counts equal ones, so a phrase may stand in every document.

A null text counts as empty. Rows are told apart by id and text, so ids may repeat or
be missing; rows that are equal in both repeat each other. Removal may cut a character of
several bytes, so the rest is bytes and not always valid UTF-8.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from acoflow.llm.storage import read_table, stored, text_udf
from acoflow.llm.suffix_order import repeated_starts

WINDOW = 400
ANCHOR = 128
SLAB = 1 << 18  # bytes looked at at once
SHARD = 4_000  # passages sorted together, on average
MANY = 8_000  # passages of one anchor that may share a shard

ROW = ["doc_id", "digest"]
_MIX = np.uint64(0x9E3779B97F4A7C15)


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 128 bytes from each position on; each step joins two neighbours."""
    hashes, size = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy(), 8
    while size < ANCHOR:
        hashes = hashes[:-size] * _MIX + hashes[size:]
        hashes ^= hashes >> np.uint64(29)
        size *= 2
    return hashes * _MIX


def smallest_within(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each `size` consecutive values, from minima running to and from every `size`-th place."""
    blocks = np.pad(values, (0, -len(values) % size), constant_values=np.iinfo(values.dtype).max).reshape(-1, size)
    after = np.minimum.accumulate(blocks, axis=1).ravel()
    before = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - size + 1
    return np.minimum(before[:n], after[size - 1:size - 1 + n])


def passages_of(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, fingerprint, first window, number of windows and of copies of each passage in texts that end at `ends`.
    Copies that follow each other, as in a long line of dashes, are one entry."""
    found = []
    for low in range(0, len(data) - WINDOW + 1, SLAB):
        part = data[low:low + SLAB + WINDOW - 1]
        hashes = anchor_hashes(part)
        places = np.arange(len(hashes), dtype=np.uint64)
        at = smallest_within(hashes >> np.uint64(32) << np.uint64(32) | places, WINDOW - ANCHOR + 1) & np.uint64(0xFFFFFFFF)
        windows = low + np.arange(len(at))
        whole = np.flatnonzero(ends[np.searchsorted(ends, windows, "right")] >= windows + WINDOW)
        if len(whole):
            first = np.flatnonzero(np.diff(at[whole], prepend=np.uint64(0xFFFFFFFF)))
            found.append((hashes[at[whole[first]]], windows[whole[first]], np.diff(first, append=len(whole))))
    if not found:
        return (np.empty(0, np.int64),) * 5
    anchors, starts, sizes = map(np.concatenate, zip(*found))
    view = memoryview(data)
    prints = np.fromiter((xxh3_64_intdigest(view[a:a + n + WINDOW - 1]) for a, n in zip(starts.tolist(), sizes.tolist())),
                         np.uint64, len(starts))
    again = (prints[1:] == prints[:-1]) & (starts[1:] == starts[:-1] + sizes[:-1])
    first = np.flatnonzero(np.append(True, ~again))
    copies = np.diff(first, append=len(starts))
    return anchors[first].view(np.int64), prints[first].view(np.int64), starts[first], sizes[first] * copies, copies


def passages(docs: DataFrame) -> DataFrame:
    """Every passage of `docs` (doc_id, digest, text as bytes)."""
    names = ["anchor", "print", "start", "n", "copies"]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64)
            for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes) // (4 * SLAB))) + 1):
                if not len(rows):
                    continue
                texts = batch.column("text").slice(rows[0], len(rows))
                ends = np.cumsum(sizes[rows])
                anchors, prints, starts, n, copies = passages_of(np.frombuffer(b"".join(texts.to_pylist()), np.uint8), ends)
                own = np.searchsorted(ends, starts, "right")
                ids = [batch.column(c).take(pa.array(rows[own])) for c in ROW]
                starts = starts - (ends - sizes[rows])[own]
                yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, (anchors, prints, starts, n, copies))], [*ROW, *names])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(found, f"doc_id {kind}, digest long, " + ", ".join(f"{x} long" for x in names))


def joined(a: DataFrame, b: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Like join on columns of equal names, but missing values are equal."""
    b = b.withColumnsRenamed({k: f"{k}_" for k in keys})
    on = [a[k].eqNullSafe(b[f"{k}_"]) for k in keys]
    return a.join(b, on, how).drop(*(f"{k}_" for k in keys))


def with_bytes(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """`pieces` (doc_id, digest, anchor, start, n) with `body`, the bytes of their windows."""
    def cut(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([[text[a:a + n + WINDOW - 1] for a, n in zip(s, m)] for text, s, m in zip(texts, starts, sizes)],
                         dtype=object)
    wanted = pieces.groupBy(*ROW).agg(F.collect_list(F.struct("anchor", "start", "n")).alias("wanted"))
    cuts = joined(docs, wanted, ROW).select(*ROW, "wanted", text_udf("array<binary>")(cut)("text", "wanted.start", "wanted.n")
                                            .alias("bodies"))
    return cuts.select(*ROW, F.explode(F.arrays_zip("wanted", "bodies")).alias("x")).select(*ROW, "x.wanted.*", F.col("x.bodies").alias("body"))


def shard_repeats(shard: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows in the passages of `shard` that start at several places."""
    sizes = shard.n.to_numpy()
    begins = np.cumsum(sizes + WINDOW - 1) - sizes - WINDOW + 1
    own = np.repeat(np.arange(len(shard)), sizes)
    starts = np.arange(len(own)) + own * (WINDOW - 1)
    again = np.sort(repeated_starts(b"".join(shard.body), starts, WINDOW))
    first = np.flatnonzero(np.append(True, np.diff(again) > 1)) if len(again) else again
    row = np.searchsorted(begins, again[first], "right") - 1
    result = shard.iloc[row][ROW]
    return result.assign(start=shard.start.to_numpy()[row] + again[first] - begins[row], n=np.diff(first, append=len(again)))


def crowded_repeats(rows: DataFrame) -> DataFrame:
    """The same for passages of crowded anchors, by counting each window's hash."""
    def hashed(bodies: pd.Series) -> pd.Series:
        return pd.Series([np.array([xxh3_64_intdigest(x[i:i + WINDOW]) for i in range(len(x) - WINDOW + 1)], np.uint64).view(np.int64)
                          for x in bodies], dtype=object)
    windows = rows.select(*ROW, "anchor", "start", F.posexplode(text_udf("array<long>")(hashed)("body")).alias("i", "window"))
    windows = stored(windows.select(*ROW, "anchor", "window", (F.col("start") + F.col("i")).alias("start")), "crowded-windows")
    several = windows.groupBy("anchor", "window").agg(F.count("*").alias("times")).where("times > 1")
    return windows.join(several, ["anchor", "window"], "left_semi").select(*ROW, "start", F.lit(1).cast("long").alias("n"))


def repeats(docs: DataFrame) -> DataFrame:
    """Per row of `docs` with a repeated window: the `marks`, runs of such windows."""
    found = stored(passages(docs), "passages")
    one = F.struct(*ROW, "start", (F.col("n") / F.col("copies")).cast("long").alias("n"))
    distinct = stored(found.groupBy("anchor", "print").agg(F.sum("copies").alias("copies"), F.min(one).alias("first")),
                      "distinct-passages")
    copied = found.join(distinct.where("copies > 1"), ["anchor", "print"], "left_semi")

    variants = distinct.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    firsts = stored(distinct.join(variants, "anchor").select("anchor", "variants", "first.*"), "first-passages")
    shards = max(1, firsts.count() // SHARD)
    few = with_bytes(docs, firsts.where(F.col("variants") <= MANY)).withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    sorted_out = few.groupBy("shard").applyInPandas(shard_repeats, f"doc_id {kind}, digest long, start long, n long")
    crowded = crowded_repeats(with_bytes(docs, firsts.where(F.col("variants") > MANY)))
    marks = copied.select(*ROW, "start", "n").union(sorted_out).union(crowded)
    return marks.groupBy(*ROW).agg(F.collect_list(F.struct("start", "n")).alias("marks"))


def removed_runs(size: int, starts: np.ndarray | None, counts: np.ndarray | None) -> list[tuple[int, int]]:
    """The maximal runs of bytes that repeated windows cover."""
    runs: list[tuple[int, int]] = []
    if starts is not None:
        order = np.argsort(starts)
        for start, end in zip(starts[order].tolist(), (starts + counts + WINDOW - 1)[order].tolist()):
            if runs and start <= runs[-1][1]:
                runs[-1] = runs[-1][0], max(end, runs[-1][1])
            else:
                runs.append((start, end))
    return runs


def rest_of(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    ends = [0, *(end for _, end in runs)]
    return b"".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in runs), len(text)]))


def with_marks(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, text, marks) for every row; `text` is binary."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return joined(rows, repeats(rows), ROW, "left")


def deduplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """One row per document: its bytes, how many are removed in how many runs, and a digest of the rest."""
    def digests(texts: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, s, n in zip(texts, starts, counts):
            runs = removed_runs(len(text), s, n)
            rest = rest_of(text, runs)
            rows.append((len(text), len(text) - len(rest), len(runs), hashlib.sha256(rest).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])
    digest = text_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")(digests)
    marked = with_marks(read_table(spark, location, "documents"))
    return marked.select("doc_id", digest("text", "marks.start", "marks.n").alias("kept")).select("doc_id", "kept.*")
