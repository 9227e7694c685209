"""Encodes texts with a byte-level BPE vocabulary, and decodes them again.

The vocabulary is a file of ranks (`<base64 token> <rank>` per line). Texts are
split by a pattern, and the words that are new to a worker are encoded together
by replaying the merges over all of them: an index maps each mergeable pair to
the positions where it stands, the lowest rank is merged everywhere at once, and
only the neighbours of a merge enter the index anew. Ids are cached per word, so
a frequent word costs one lookup.

A null text counts as empty: no ids, no bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acoflow.llm.storage import read_table, text_udf

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CACHED_WORDS = 200_000  # after so many new words, a worker forgets those not met since the last time


class Vocabulary:
    """Ranks of one file, with the ids of words seen so far."""

    def __init__(self, lines: list[bytes], pattern: str = PATTERN):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        get = self.ranks.get
        self.merges = {(get(t[:i]), get(t[i:])): rank for t, rank in self.ranks.items() for i in range(1, len(t))
                       if t[:i] in self.ranks and t[i:] in self.ranks}
        self.seen: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def replay(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word, found by merging across all words in order of rank."""
        symbols, after = [], []
        for word in words:
            symbols += [self.ranks[word[i:i + 1]] for i in range(len(word))]
            after += [*range(len(after) + 1, len(after) + len(word)), -1]
        before = [-1] * len(after)
        for i, j in enumerate(after):
            if j >= 0:
                before[j] = i
        merges, places = self.merges.get, {}
        for i, j in enumerate(after):
            if j >= 0 and (rank := merges((symbols[i], symbols[j]))) is not None:
                places.setdefault(rank, []).append(i)
        heap = list(places)
        heapify(heap)
        while heap:
            rank = heappop(heap)
            todo = sorted(set(places.pop(rank, ())))
            for k, i in enumerate(todo):
                j = after[i]
                if j < 0 or merges((symbols[i], symbols[j])) != rank:
                    continue
                symbols[i], symbols[j] = rank, -1
                after[i], after[j] = after[j], -1
                lower = False
                for left, right in ((before[i], i), (i, after[i])):
                    if left < 0 or right < 0:
                        continue
                    before[right] = left
                    if (new := merges((symbols[left], symbols[right]))) is not None:
                        if new not in places:
                            places[new] = []
                            heappush(heap, new)
                        places[new].append(left)
                        lower |= new < rank
                if lower:  # a merge that ranks before the rest of this one comes first
                    if k + 1 < len(todo):
                        places[rank] = todo[k + 1:]
                        heappush(heap, rank)
                    break
        ids, at = [], 0
        for word in words:
            ids.append([x for x in symbols[at:at + len(word)] if x >= 0])
            at += len(word)
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        split = [self.split(text) for text in texts]
        if len(self.seen) > CACHED_WORDS:
            self.earlier, self.seen = self.seen, {}
        unseen = {word for words in split for word in words if word not in self.seen}
        self.seen |= {word: self.earlier[word] for word in unseen if word in self.earlier}
        new = [word for word in unseen if word not in self.seen]
        coded = [word.encode() for word in new]
        whole = [self.ranks.get(word) for word in coded]
        rest = iter(self.replay([word for word, rank in zip(coded, whole) if rank is None]))
        for word, rank in zip(new, whole):
            ids = next(rest) if rank is None else [rank]
            self.seen[word] = np.array(ids, "<u4").tobytes()
        return [b"".join(map(self.seen.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def rank_lines(folder: str | None = None, name: str = RANKS_FILE) -> list[bytes]:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read().splitlines()


@lru_cache(maxsize=1)
def vocabulary(folder: str | None = None, name: str = RANKS_FILE) -> Vocabulary:
    return Vocabulary(rank_lines(folder, name))


STEP = 200  # texts whose new words are encoded together


def steps(texts: pd.Series):
    for at in range(0, len(texts), STEP):
        yield [x or "" for x in texts.iloc[at:at + STEP]]


def token_ids(text: Column | str, folder: str | None = None) -> Column:
    """The ids of each text, as little-endian 32-bit numbers."""
    @text_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        known = vocabulary(folder)
        return pd.Series([ids for part in steps(texts) for ids in known.encode(part)], dtype=object)
    return encoded(text)


def decoded_text(ids: Column | str, folder: str | None = None) -> Column:
    """The bytes that ids from `token_ids` stand for; null for null."""
    @text_udf("binary")
    def decoded(rows: pd.Series) -> pd.Series:
        return rows.map(vocabulary(folder).decode, na_action="ignore")
    return decoded(ids)


def coded_text(text: Column | str, folder: str | None = None) -> Column:
    """A struct of the `ids` of each text and the `text` decoded from them, in one pass."""
    @text_udf("ids binary, text binary")
    def coded(texts: pd.Series) -> pd.DataFrame:
        known = vocabulary(folder)
        ids = [x for part in steps(texts) for x in known.encode(part)]
        return pd.DataFrame({"ids": ids, "text": [known.decode(x) for x in ids]}, dtype=object)
    return coded(text)


def encode_documents(spark: SparkSession, location: str) -> DataFrame:
    """One row per document: its number of tokens, a digest of the ids, and one of the text decoded from them."""
    @text_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        known = vocabulary()
        rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(known.decode(ids)).hexdigest())
                for part in steps(texts) for ids in known.encode(part)]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
    docs = read_table(spark, location, "documents")
    return docs.select("doc_id", digests("text").alias("coded")).select("doc_id", "coded.*")
