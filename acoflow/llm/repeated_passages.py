"""Removes passages of 20 or more words that stand earlier in the corpus.

A window is 20 consecutive words of a document. It is removed if the same words
also start earlier: in a document with a smaller doc_id, or before it in the same
document. A word stays if no removed window covers it.

1. Every window is assigned to its anchor, the run of four words in it with the
   smallest hash. Neighbouring windows with the same anchor form a passage. Equal
   windows have equal anchors, so anchors that occur once rule out a repeat.
2. Equal passages are reduced to the first. All later ones are repeats throughout.
3. The first ones are dealt into shards by anchor. A shard indexes its passages with
   an FM-index, and a backward search over its wavelet tree finds for each window all
   places where it starts, of which the earliest counts.
4. Passages of an anchor with very many of them are cut into windows instead, and an
   aggregate keeps the first of equal ones, so a phrase may stand in every document.

Null texts and texts of fewer than 20 words keep all their words. Rows with equal
doc_id and text count as one document, whose copies don't repeat each other. Rows
with equal doc_id and different texts are documents of their own, in an order that a
hash of their texts fixes. Rows without a doc_id keep their words, and no other row
loses words to them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acoflow.llm.fm_index import FMIndex
from acoflow.llm.storage import read_table, stored, text_udf
from acoflow.llm.texts import run_hashes, word_hashes

WINDOW = 20
ANCHOR = 4  # words
SHARD = 8_000  # passages indexed together, on average
MANY = 8_000  # passages of one anchor that may share a shard

PASSAGE = "anchor long, print long, start long, n long"
_BY = WINDOW - ANCHOR + 1


def text_passages(text: bytes | None) -> tuple[np.ndarray, ...]:
    """Anchor, fingerprint, first window and number of windows of each passage."""
    hashes = word_hashes((text or b"").split())
    if len(hashes) < WINDOW:
        return (np.empty(0, np.int64),) * 4
    anchors, windows = run_hashes(hashes, ANCHOR), run_hashes(hashes, WINDOW)
    at = np.lib.stride_tricks.sliding_window_view(anchors, _BY).argmin(axis=1) + np.arange(len(windows))
    start = np.flatnonzero(np.diff(at, prepend=-1))
    n = np.diff(start, append=len(at))
    # A passage has at most 17 windows, so its first and last together cover its words.
    prints = windows[start] * np.uint64(0x9E3779B97F4A7C15) + (windows[start + n - 1] ^ n.astype(np.uint64))
    return anchors[at[start]].view(np.int64), prints.view(np.int64), start, n


def row_key(docs: DataFrame | pd.DataFrame) -> list[str]:
    """The columns that tell rows apart: doc_id, and a digest of the text in tables that need it."""
    return [c for c in ("doc_id", "digest") if c in docs.columns]


def key_schema(docs: DataFrame) -> str:
    return "".join(f"{c} long, " for c in row_key(docs))


def passages(docs: DataFrame) -> DataFrame:
    key = row_key(docs)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [text_passages(x) for x in part.column("text").to_pylist()]
                rows = np.repeat(np.arange(len(texts)), [len(x[0]) for x in texts])
                columns = [pa.array(np.concatenate(x)) for x in zip(*texts)]
                yield pa.RecordBatch.from_arrays([*(part.column(c).take(pa.array(rows)) for c in key), *columns],
                                                 [*key, "anchor", "print", "start", "n"])
    return docs.mapInArrow(found, key_schema(docs) + PASSAGE)


def new_windows(shard: pd.DataFrame) -> pd.DataFrame:
    """Of the passages in `shard` (row key, start, words), the windows that start nowhere earlier."""
    split = [x.split() for x in shard.words]
    sizes = np.array([len(x) for x in split])
    words, known = pd.factorize(np.array([w for x in split for w in (*x, b"")], dtype=object))
    ends = np.cumsum(sizes + 1)
    begins = ends - sizes - 1
    offsets = np.arange(len(words)) - np.repeat(begins, sizes + 1)
    rows = {c: np.repeat(shard[c].to_numpy(), sizes + 1) for c in (*row_key(shard), "start")}
    rows["start"] = rows["start"] + offsets
    windows = np.flatnonzero(offsets <= np.repeat(sizes, sizes + 1) - WINDOW)
    index = FMIndex(words, len(known), WINDOW)
    low, high = index.search(words, windows, WINDOW)
    age = np.empty(len(words) + 1, np.int64)
    age[np.lexsort(list(rows.values())[::-1])] = np.arange(len(words))
    age[-1] = len(words)
    oldest = np.minimum.reduceat(age[np.append(index.positions, -1)], np.column_stack((low, high)).ravel())[::2]
    new = windows[(high - low == 1) | (oldest == age[windows])]
    return pd.DataFrame({c: values[new] for c, values in rows.items()})


def with_words(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """`pieces` (row key, anchor, start, n) with `words`, the text of their `n` windows."""
    def cut(texts: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.Series:
        split = map(bytes.split, texts)
        return pd.Series([[b" ".join(words[a:end]) if (end := a + n + WINDOW - 1) <= len(words) else None
                           for a, n in zip(s, c)] for words, s, c in zip(split, starts, counts)], dtype=object)
    cut_out = text_udf("array<binary>")(cut)
    key = row_key(docs)
    wanted = pieces.groupBy(*key).agg(F.collect_list(F.struct("anchor", "start", "n")).alias("wanted"))
    cuts = docs.join(wanted, key).select(*key, "wanted", cut_out("text", "wanted.start", "wanted.n").alias("words"))
    return cuts.select(*key, F.explode(F.arrays_zip("wanted", "words")).alias("x")).select(
        *key, "x.wanted.*", "x.words").where("words is not null")


def repeats(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (row key, text) with repeated anchors, the `marks` that `kept_words` reads: its passages that have
    one, and the windows in them that start nowhere earlier."""
    key = row_key(docs)
    docs = docs.where("doc_id is not null")
    found = passages(docs)
    shared = found.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    suspects = stored(found.join(shared, "anchor"), "suspect-passages")
    firsts = suspects.groupBy("anchor", "print").agg(F.min(F.struct(*key, "start", "n")).alias("first"))
    firsts = stored(firsts.select("anchor", "first.*"), "first-passages")
    crowded = firsts.groupBy("anchor").agg(F.count("*").alias("times")).where(F.col("times") > MANY).select("anchor")

    shards = max(1, firsts.count() // SHARD)
    rows = with_words(docs, firsts.join(crowded, "anchor", "left_anti"))
    new = rows.select(*key, "start", "words", F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).groupBy(
        "shard").applyInPandas(new_windows, key_schema(docs) + "start long")

    each = F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("start")
    windows = with_words(docs, firsts.join(crowded, "anchor").select(*key, "anchor", each, F.lit(1).alias("n")))
    oldest = windows.groupBy("words").agg(F.min(F.struct(*key, "start")).alias("first")).select("first.*")

    both = suspects.select(*key, "start", "n").union(new.union(oldest).select(*key, "start", F.lit(0).cast("long")))
    return both.groupBy(*key).agg(F.collect_list(F.struct("start", "n")).alias("marks"))


def kept_words(text: bytes | None, starts: np.ndarray | None, counts: np.ndarray | None) -> tuple[int, list[bytes]]:
    """The number of words, and those that no repeated window covers. Marks with a count are suspect
    passages; those without are windows found to be new."""
    words = (text or b"").split()
    if starts is None:
        return len(words), words
    edges = np.zeros(len(words) + 1, np.int64)
    suspect = counts > 0
    np.add.at(edges, starts[suspect], 1)
    np.add.at(edges, starts[suspect] + counts[suspect], -1)
    repeated = np.cumsum(edges)[:-1] > 0
    repeated[starts[~suspect]] = False
    sums = np.concatenate((np.zeros(WINDOW, np.int64), np.cumsum(repeated)))
    covered = sums[WINDOW:] > sums[:-WINDOW]
    return len(words), [w for w, gone in zip(words, covered.tolist()) if not gone]


def with_marks(docs: DataFrame) -> DataFrame:
    """(row, text, marks) for every row of `docs`: the row itself as a struct, and its text as bytes.

    Where no id repeats, an id tells its row, and passages need not carry a digest as well.
    """
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("times")).where("doc_id is not null and times > 1")
    digest = [] if repeated.isEmpty() else [F.xxhash64("text").alias("digest")]
    key = [F.col("doc_id").cast("long").alias("doc_id"), *digest]
    text = F.col("text").cast("binary").alias("text")
    rows = docs.select(*key, text, F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"))
    return rows.join(repeats(docs.select(*key, text)), row_key(rows), "left").select("row", "text", "marks")


def without_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with the repeated passages cut from `text`. Changed texts have one space between words."""
    def rest(texts: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.Series:
        left = map(kept_words, texts, starts, counts)
        return pd.Series([b" ".join(kept).decode() if n > len(kept) else text and text.decode()
                          for text, (n, kept) in zip(texts, left)], dtype=object)
    marked = with_marks(docs)
    shorter = text_udf("string")(rest)(F.col("text").cast("binary"), "marks.start", "marks.n")
    return marked.select(*(shorter.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))


def deduplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """One row per document: its words, how many are removed, and a digest of the rest."""
    def digests(texts: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        rows = [(n, n - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest())
                for n, kept in map(kept_words, texts, starts, counts)]
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256"])
    digest = text_udf("n_words long, n_removed long, kept_sha256 string")(digests)
    docs = with_marks(read_table(spark, location, "documents").select("doc_id", "text"))
    return docs.select("row.doc_id", digest("text", "marks.start", "marks.n").alias("kept")).select("doc_id", "kept.*")
