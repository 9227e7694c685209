"""Removal of repeated strings against comparing every window, on texts made up for the test."""

import hashlib
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from acoflow.llm import repeated_strings
from acoflow.llm.repeated_strings import WINDOW
from acoflow.llm.suffix_order import repeated_starts
from tests.llm.helpers import ODD, prose


def by_hand(texts):
    texts = [(x or "").encode() for x in texts]
    places = Counter(x[i:i + WINDOW] for x in texts for i in range(len(x) - WINDOW + 1))
    rows = []
    for x in texts:
        gone = np.zeros(len(x) + 1, bool)
        for i in range(len(x) - WINDOW + 1):
            if places[x[i:i + WINDOW]] > 1:
                gone[i:i + WINDOW] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        rest = bytes(b for b, g in zip(x, gone) if not g)
        rows.append((len(x), len(x) - len(rest), spans, hashlib.sha256(rest).hexdigest()))
    return rows


def edited(text: str, rng: random.Random) -> str:
    at = rng.randrange(len(text))
    return text[:at] + "é!" + text[at + 3:]


def made_up_texts():
    rng = random.Random(8)
    base, line = prose(1, 700), prose(2, 60)
    texts = [base, base, *(edited(base, rng) for _ in range(6)), *ODD, "-" * 1500, "-" * 399, "ab" * 400]
    texts += [prose(100 + i, 40) + " " + line[:rng.randint(300, len(line))] + " " + prose(200 + i, 50) for i in range(25)]
    return texts + [prose(3, 250) * 2, *(prose(50 + i, 300) for i in range(5))]


@pytest.mark.parametrize("many", [repeated_strings.MANY, 3])
def test_exactly_the_repeated_strings_go(spark, tmp_path, monkeypatch, many):
    monkeypatch.setattr(repeated_strings, "MANY", many)
    texts = made_up_texts()
    ids = [None if i in (1, 5) else i // 2 for i in range(len(texts))]
    table = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, marks string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    result = repeated_strings.deduplicate_documents(spark, str(tmp_path))
    assert Counter(map(tuple, result.collect())) == Counter((i, *row) for i, row in zip(ids, by_hand(texts)))


def test_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert repeated_strings.deduplicate_documents(spark, str(tmp_path)).count() == 0


def test_sorting_finds_the_places_that_agree():
    rng = random.Random(1)
    parts = [bytes(rng.choices(b"ab", k=60)) for _ in range(30)]
    text = b"".join(rng.choice(parts) for _ in range(200)) + b"a" * 150
    starts = np.arange(0, len(text) - 100)
    count = Counter(text[i:i + 100] for i in starts)
    assert sorted(repeated_starts(text, starts, 100).tolist()) == [i for i in starts if count[text[i:i + 100]] > 1]


def test_slabs_do_not_change_the_windows_found(monkeypatch):
    data = np.frombuffer("".join(map(str, made_up_texts())).encode(), np.uint8)
    ends = np.array([0, 5000, 5100, 5100, len(data)])

    def windows():
        anchor, _, start, n, _ = repeated_strings.passages_of(data, ends)
        frame = pd.DataFrame({"anchor": np.repeat(anchor, n), "start": np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())})
        return frame[frame.anchor != frame.anchor.mode()[0]]
    whole = windows()
    monkeypatch.setattr(repeated_strings, "SLAB", 700)
    assert len(whole) > 10_000 and windows().equals(whole)
