"""Finds benchmark items inside documents, however long the documents are.

An item is found where at least 80 % of its five-word shingles occur in the
document. MinHash signatures only agree for sets of similar size, so items are
partitioned by size, and for each size class a document is cut into overlapping
windows about twice that long, one of which holds any occurrence whole. A window
and an item that share the minimum of one of 64 permutations make a candidate;
the shingles of every candidate are then compared exactly.

Letters A-Z are lower-cased. An item of fewer than five words is one shingle of its own
length, found where the same words follow each other. Such short phrases also stand in
texts that owe nothing to the benchmark, so they are reported but remove no document.
Nothing is found in null texts, nor items without words. Items with equal texts are all
reported. Items are searched in blocks of bounded size, one pass over the
documents each.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acoflow.llm.storage import read_table, text_udf
from acoflow.llm.texts import run_hashes, word_hashes

SHINGLE = 5
CONTAINED = 0.8
SMALLEST = 4  # shingles of the smallest size class; each class is twice as large
BLOCK = 10_000  # items searched at once; bounds what tasks receive
SLAB = 1 << 14  # shingles hashed at once

_rng = np.random.default_rng(7)
PERMUTATIONS = _rng.integers(1 << 62, size=(64, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SALTS = _rng.integers(1 << 62, size=(64, 1), dtype=np.uint64)
_NONE = np.uint64(2**64 - 1)


def minima(hashes: np.ndarray, size: int) -> np.ndarray:
    """Per permutation, the minimum of each block of `size` consecutive shingles."""
    parts = []
    for at in range(0, len(hashes), max(SLAB, size)):
        slab = hashes[at:at + max(SLAB, size)] * PERMUTATIONS
        slab = np.pad(slab, ((0, 0), (0, -slab.shape[1] % size)), constant_values=_NONE)
        parts.append(slab.reshape(len(slab), -1, size).min(axis=2))
    return np.concatenate(parts, axis=1)


def shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[i:] for i in range(SHINGLE))))


def short_key(words: list[bytes]) -> int:
    return int(run_hashes(word_hashes(words), len(words))[0])


class ItemIndex:
    """Signatures of benchmark items by size class."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items, classes = [], defaultdict(lambda: defaultdict(list))
        self.short = defaultdict(lambda: defaultdict(list))  # by number of words, then by their hash
        for item_id, text in items:
            words = (text or "").encode().lower().split()
            if own := shingles(words):
                size = max(SMALLEST, 1 << (len(own) - 1).bit_length())
                hashes = run_hashes(word_hashes(words), SHINGLE)
                for key in ((hashes * PERMUTATIONS).min(axis=1, keepdims=True) ^ SALTS).ravel().tolist():
                    classes[size][key].append(len(self.items))
                self.items.append((item_id, own))
            elif words:
                self.short[len(words)][short_key(words)].append((item_id, words))
        self.short = {n: dict(keys) for n, keys in self.short.items()}
        self.classes = {size: (np.array(sorted(keys), np.uint64), dict(keys)) for size, keys in sorted(classes.items())}

    def short_items(self, words: list[bytes], hashes: np.ndarray) -> list[dict]:
        found = set()
        for n, keys in self.short.items():
            runs = run_hashes(hashes, n)
            for at in np.flatnonzero(np.isin(runs, np.fromiter(keys, np.uint64))):
                found.update(item_id for item_id, item in keys[int(runs[at])] if words[at:at + n] == item)
        return [{"item_id": i, "n_shared": 1, "containment": 1.0} for i in sorted(found)]

    def search(self, text: bytes | None) -> list[dict]:
        """The items in `text`, short ones included."""
        words = (text or b"").lower().split()
        hashes = word_hashes(words)
        return self.short_items(words, hashes) + self.long_items(words, run_hashes(hashes, SHINGLE))

    def long_items(self, words: list[bytes], hashes: np.ndarray) -> list[dict]:
        if not (len(hashes) and self.classes):
            return []
        size, found = min(self.classes), set()
        blocks = minima(hashes, size)
        for wanted, (keys, items) in self.classes.items():
            while size < wanted:
                size, blocks = 2 * size, np.pad(blocks, ((0, 0), (0, blocks.shape[1] % 2)), constant_values=_NONE)
                blocks = np.minimum(blocks[:, ::2], blocks[:, 1::2])
            windows = np.minimum(blocks[:, :-1], blocks[:, 1:]) if blocks.shape[1] > 1 else blocks
            signatures = (windows ^ SALTS).ravel()
            at = np.minimum(np.searchsorted(keys, signatures), len(keys) - 1)
            for key in set(signatures[keys[at] == signatures].tolist()):
                found.update(items[key])
        own = shingles(words) if found else ()
        hits = ((self.items[i][0], len(self.items[i][1] & own), len(self.items[i][1])) for i in sorted(found))
        return [{"item_id": i, "n_shared": n, "containment": n / of} for i, n, of in hits if n >= CONTAINED * of]


def item_blocks(items: DataFrame):
    rows = items.select(F.col("item_id").cast("long"), "text").toLocalIterator()
    while block := [tuple(x) for x in islice(rows, BLOCK)]:
        yield ItemIndex(block)


def contained_items(text: Column, index: ItemIndex) -> Column:
    sent = SparkSession.getActiveSession().sparkContext.broadcast(index)

    @text_udf("array<struct<item_id: long, n_shared: long, containment: double>>")
    def searched(texts: pd.Series) -> pd.Series:
        return pd.Series([sent.value.search(x) for x in texts], dtype=object)
    return searched(text.cast("binary"))


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of `docs` that contain no benchmark item of five or more words."""
    for index in item_blocks(items):
        index.short = {}
        docs = docs.where(F.size(contained_items(docs["text"], index)) == 0)
    return docs


def find_benchmark(spark: SparkSession, location: str) -> DataFrame:
    """One row per document and benchmark item that it contains, with the share of the item's shingles found."""
    docs = read_table(spark, location, "documents")
    found = [docs.select("doc_id", F.explode(contained_items(docs["text"], index)).alias("hit"))
             for index in item_blocks(read_table(spark, location, "benchmark"))]
    empty = spark.createDataFrame([], "doc_id long, hit struct<item_id: long, n_shared: long, containment: double>")
    return reduce(DataFrame.union, found, empty).select("doc_id", "hit.*")
