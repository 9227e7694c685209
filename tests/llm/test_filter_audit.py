"""The filter audit against removing rows filter by filter, on texts made up for the test."""

import random
from itertools import permutations

from acoflow.llm.filter_audit import FILTERS, audit
from tests.llm.helpers import ODD, documents, prose

LABELS = "doc_id long, quality int, toxic int"


def failed(texts: list[str]) -> list[set[str]]:
    result = []
    for i, text in enumerate(texts):
        words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
        own = {"A"} if len(words) < 200 else set()
        own |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        own |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text) else set()
        own |= {"D"} if set(text) & set("#$%&*|") else set()
        result.append(own | ({"E"} if text in texts[:i] else set()))
    return result


def by_hand(rows, labels):
    """rows: (part, failed filters); labels: doc -> (quality, toxic)."""
    expected = {}
    for part in {part for part, _ in rows}:
        own = [(i, fails) for i, (p, fails) in enumerate(rows) if p == part]
        total = dict.fromkeys(FILTERS, 0)
        for order in permutations(FILTERS):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [(i, fails) for i, fails in left if letter in fails]
                left = [x for x in left if letter not in x[1]]
                total[letter] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in f for _, f in own) - len(gone), sum(f == {letter} for _, f in own),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone)]
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(total[order[step - 1]])
    return {key: tuple(values) for key, values in expected.items()}


def test_every_order_and_step_equals_removing_rows(spark):
    rng = random.Random(3)
    texts = [x or "" for x in ODD] + [prose(i % 9, rng.choice([150, 250, 900])) + rng.choice(["", " 5 %", " LOUD" * 60])
                                      for i in range(60)]
    docs = documents(spark, [None if i == 0 else x for i, x in enumerate(texts)])
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, len(texts), 2)}
    table = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(None, 1, 1), (5000, 1, 1)], LABELS)
    result = audit(docs.withColumnRenamed("kept", "mask"), table)
    expected = by_hand([(f"src{i % 3}", x) for i, x in enumerate(failed(texts))], labels)
    assert {tuple(row[:3]): tuple(row[3:]) for row in result.collect()} == expected
    assert len(expected) == 3 * 120 * 5


def test_missing_sources_and_ids_repeated_rows_and_no_rows(spark):
    rows = [(1, "same text", None), (1, "same text", None), (None, "same text", ""), (2, None, "a"), (3, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, None, 1), (1, 1, None)], LABELS)
    result = {tuple(row[:3]): row for row in audit(docs, labels).collect()}
    assert len(result) == 2 * 120 * 5
    first = result["", "EABCD", 1]
    assert (first.kept, first.removed, first.good_lost, first.toxic_lost) == (1, 2, 1, 1)
    assert result["a", "EABCD", 1].removed == 1
    assert audit(docs.limit(0), labels).count() == 0
