"""Counts the tokens that a SentencePiece BPE model makes of each text.

Only the number is needed, so no ids are made: a word starts as one symbol per
character (or per byte, for characters outside the vocabulary), and each merge of
its best adjacent pair takes one away. The symbols form a linked list, and a heap
yields the pair of lowest rank, leftmost first. Pieces never cross the start of a
word, so words are counted separately and the counts cached.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acoflow.llm.storage import read_table, text_udf

MODEL_FILE = "piece_bpe_32k.model"
LIMIT = 4096  # tokens that fit a training sequence
SPACE = "▁"
CACHED_WORDS = 500_000  # words whose count a worker remembers; beyond that it starts anew


class Counter:
    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ranks = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ranks):
            raise ValueError(f"{path} has pieces that span words")
        self.normalize = model.normalize
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.seen: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        ranks, symbols = self.ranks, list(word)
        count = sum(1 if x in ranks else len(x.encode()) for x in symbols)
        after, before = [*range(1, len(word)), -1], list(range(-1, len(word) - 1))
        heap = [(ranks[pair], i, pair) for i in range(len(word) - 1) if (pair := word[i:i + 2]) in ranks]
        heapify(heap)
        while heap:
            _, i, pair = heappop(heap)
            j = after[i]
            if j < 0 or symbols[i] + symbols[j] != pair or not symbols[i]:
                continue  # one of the two has merged with another neighbour meanwhile
            count -= 1
            symbols[i], symbols[j] = pair, ""
            after[i], after[j] = after[j], -1
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0:
                    before[right] = left
                    if (wider := symbols[left] + symbols[right]) in ranks:
                        heappush(heap, (ranks[wider], left, wider))
        return count

    def count(self, text: str) -> int:
        seen, total = self.seen, 0
        for word in self.words(self.normalize(text)) if text else ():
            n = seen.get(word)
            if n is None:
                if len(seen) >= CACHED_WORDS:
                    seen.clear()
                n = seen[word] = self.count_word(word)
            total += n
        return total


@lru_cache(maxsize=1)
def counter(folder: str | None = None, name: str = MODEL_FILE) -> Counter:
    return Counter(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def token_count(text: Column | str, folder: str | None = None) -> Column:
    @text_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([counter(folder).count(x or "") for x in texts], dtype="int64")
    return counted(text)


def count_documents(spark: SparkSession, location: str) -> DataFrame:
    """One row per document: its UTF-8 bytes, its tokens, and whether they exceed LIMIT."""
    docs = read_table(spark, location, "documents")
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       token_count("text").alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > LIMIT)
