"""Predicts the language of texts in two steps: the family, then the language in it.

Both steps use linear support vector machines that tell one class from another:
every two families have one, and so has every two languages of a family. The class
that wins most duels is predicted. Features are hashed runs of two and three bytes
of the lower-cased letters.

The machines are fitted on a sample of labelled texts, at most PER_LANGUAGE of each
language. Texts that are null or have no letter are `und` with score 0, and so is
everything if no labelled text was given. Languages of unknown family form a family
of their own.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acoflow.llm.storage import read_table, text_udf

PER_LANGUAGE = 500
SIZE = 1 << 11  # features
EPOCHS = 20

FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "iranian": "fa ku ps tg",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv mg ms su tl",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

_LETTERS = bytes(x if x > 127 or chr(x).isalpha() else 32 for x in range(256))


def features(text: str) -> np.ndarray:
    """Square roots of the counts of hashed byte runs, scaled to length one."""
    letters = b" " + b" ".join(text.lower().encode().translate(_LETTERS).split()) + b" "
    x = np.frombuffer(letters, np.uint8).astype(np.uint32)
    two = x[:-1] * np.uint32(0x9E3779B1) + x[1:] * np.uint32(0x85EBCA6B)
    three = two[:-1] + x[2:] * np.uint32(0xC2B2AE35) + np.uint32(0x27D4EB2F)
    mixed = np.concatenate((two, three))
    mixed ^= mixed >> np.uint32(15)
    counts = np.sqrt(np.bincount(mixed * np.uint32(0x2C1B3C6D) >> np.uint32(21), minlength=SIZE))
    return (counts / max(1.0, np.linalg.norm(counts))).astype(np.float32)


def fit_pair(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Weights of a linear support vector machine, by dual coordinate descent. y is 1 or -1."""
    weights, alpha, order = np.zeros(x.shape[1], np.float32), np.zeros(len(y)), np.random.default_rng(0)
    scale = np.maximum((x * x).sum(axis=1), 1e-9)
    for _ in range(EPOCHS):
        for i in order.permutation(len(y)):
            new = min(cost, max(0.0, alpha[i] + (1 - y[i] * (x[i] @ weights)) / scale[i]))
            if new != alpha[i]:
                weights += np.float32((new - alpha[i]) * y[i]) * x[i]
                alpha[i] = new
    return weights


class Duels:
    """One machine for every two of some classes."""

    def __init__(self, classes: list[str], weights: dict[tuple[str, str], np.ndarray]):
        self.classes, self.pairs = classes, list(combinations(range(len(classes)), 2))
        self.weights = np.array([weights[classes[a], classes[b]] for a, b in self.pairs]).reshape(-1, SIZE)

    def winner(self, x: np.ndarray) -> tuple[str, float]:
        """The class with most wins (then the clearest ones), and the probability-like score of its closest duel."""
        margins, wins = self.weights @ x, np.zeros((len(self.classes), 2))
        closest = np.full(len(self.classes), np.inf)
        for (a, b), m in zip(self.pairs, margins):
            wins[a if m > 0 else b, 0] += 1
            wins[a, 1], wins[b, 1] = wins[a, 1] + m, wins[b, 1] - m
            closest[a], closest[b] = min(closest[a], m), min(closest[b], -m)
        best = max(range(len(wins)), key=lambda i: (*wins[i], -i))
        return self.classes[best], float(1 / (1 + np.exp(-3 * np.clip(closest[best], -10, 10))))


class Model:
    def __init__(self, languages: list[str], weights: dict[tuple[str, str], np.ndarray]):
        members: dict[str, list[str]] = {}
        for code in sorted(languages):
            members.setdefault(FAMILY_OF.get(code, code), []).append(code)
        self.families = Duels(sorted(members), weights) if members else None
        self.languages = {family: Duels(codes, weights) for family, codes in members.items()}

    def predict(self, text: str | None) -> tuple[str, float]:
        if not (text and self.families and any(map(str.isalpha, text))):
            return "und", 0.0
        x = features(text)
        family, sure = self.families.winner(x)
        language, surer = self.languages[family].winner(x)
        return language, min(sure, surer)


def sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """Up to `per_language` texts of each language, chosen by a hash of doc_id. Only ids are ranked."""
    ids = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang")
    by = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = ids.withColumn("rank", F.row_number().over(by)).where(F.col("rank") <= per_language).select("doc_id")
    return labelled.select("doc_id", "text", "lang").join(chosen.distinct(), "doc_id", "left_semi")


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> Model:
    """Fits all machines on a sample of `labelled` (doc_id, text, lang), one task for each."""
    languages = [x.lang for x in labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
                 .select("lang").distinct().collect()]
    family = {code: FAMILY_OF.get(code, code) for code in languages}
    duels = list(combinations(sorted(set(family.values())), 2))
    duels += [x for x in combinations(sorted(languages), 2) if family[x[0]] == family[x[1]]]
    sides = [(code, a, b, 1 if code == a or family[code] == a else -1) for code in languages for a, b in duels
             if code in (a, b) or family[code] in (a, b)]
    if not sides:
        return Model(languages, {})

    @text_udf("array<float>")
    def vector(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    def trained(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        weights = fit_pair(np.stack(rows.x), rows.side.to_numpy())
        return pd.DataFrame({"a": rows.a.iloc[:1], "b": rows.b.iloc[:1], "weights": [weights]})

    sides = labelled.sparkSession.createDataFrame(sides, "lang string, a string, b string, side int")
    rows = sample(labelled, per_language).select("doc_id", "lang", vector("text").alias("x"))
    machines = rows.join(sides, "lang").groupBy("a", "b").applyInPandas(trained, "a string, b string, weights array<float>")
    return Model(languages, {(m.a, m.b): np.array(m.weights, np.float32) for m in machines.collect()})


def language(text: Column | str, model: Model) -> Column:
    """A struct of lang_pred and score."""
    @text_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(x) for x in texts], columns=["lang_pred", "score"])
    return predicted(text)


def identify_documents(spark: SparkSession, location: str) -> DataFrame:
    """One row per document: its predicted language. A quarter of the documents is held out of fitting."""
    docs = read_table(spark, location, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"))
    model = fit(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language("text", model).alias("found")).select("doc_id", "held_out", "found.*")
