"""Rejects low-quality texts against what is usual for their language and source.

Fixed rules reject texts of under ten words and texts in which over a fifth of
the words stand in repeated five-word windows. Beyond that, three rates (symbols
per word, share of repeated lines, share of repeated words) are compared with
limits that follow the data: quantile sketches per language and source give the
median and lower quartile, and a text fails when it lies far above them. Sources
with few texts use the merged sketches of their language.

A null or wordless text has zero counts and is rejected. Null languages and
sources form groups of their own.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acoflow.llm.storage import read_table, stored, text_udf

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

# Rate -> how far above the usual range a text may lie whatever the spread.
SLACK = {"symbol_rate": 0.2, "dup_line_rate": 0.4, "repeat_rate": 0.15}
SPREADS = 3.0  # further allowance, in distances between lower quartile and median
FEWEST = 100  # texts that a source needs for limits of its own


def repeated_words(words: list[bytes]) -> int:
    """Words lying in a window of WINDOW words that occurs twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, done = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + WINDOW - max(i, done)
            done = i + WINDOW
    return covered


def count_text(text: bytes | None) -> tuple[int, ...]:
    text = text or b""
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    solid = b"".join(words)
    return (len(words), len(solid.decode(errors="replace")), len(solid) - len(solid.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines))


def counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_text(x) for x in texts], columns=COUNTS)


def measured(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns `keep` of `docs`, and `quality`: a struct of counts and rates."""
    c = F.col("counts")
    rate = {"symbol_rate": c.n_symbols / c.n_words, "dup_line_rate": c.n_dup_lines / c.n_lines,
            "repeat_rate": c.n_repeat_words / c.n_words}
    some = F.when(c.n_words > 0, True)
    count = text_udf(", ".join(f"{x} long" for x in COUNTS))(counts)
    packed = docs.select(F.struct(*keep).alias("row"), F.struct("lang", "source").alias("of"),
                         count(F.col("text").cast("binary")).alias("counts"))
    return packed.select("row", "of", F.struct(
        "counts.*", *(F.when(some, r).alias(k) for k, r in rate.items()),
        ((c.n_words < 10) | (100 * c.n_repeat_words > 20 * c.n_words)).alias("base_failed")).alias("quality"))


def group_limits(rows: DataFrame) -> DataFrame:
    """Highest accepted rates per language and source, from mergeable quantile sketches."""
    sketches = rows.groupBy("of").agg(*(F.kll_sketch_agg_double(F.col(f"quality.{k}")).alias(k) for k in SLACK))
    wider = sketches.groupBy(F.col("of.lang").alias("lang")).agg(
        *(F.kll_merge_agg_double(k).alias(f"lang_{k}") for k in SLACK))
    both = sketches.join(wider, F.col("of.lang").eqNullSafe(F.col("lang")))

    def limit(name):
        own = F.kll_sketch_get_n_double(name) >= FEWEST
        sketch = F.when(own, F.col(name)).otherwise(F.col(f"lang_{name}"))
        some = F.kll_sketch_get_n_double(sketch) > 0
        low, mid = (F.when(some, F.kll_sketch_get_quantile_double(sketch, F.lit(q))) for q in (0.25, 0.5))
        return (mid + SPREADS * (mid - low) + SLACK[name]).alias(name)
    return both.select(F.col("of").alias("limits_of"), F.struct(*(limit(k) for k in SLACK)).alias("limits"))


def judged(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """`rows` with `kept`: false if a fixed rule or a limit of the text's group rejects it."""
    passes = [F.coalesce(F.col(f"quality.{k}") <= F.col(f"limits.{k}"), F.lit(True)) for k in SLACK]
    same = F.col("of.lang").eqNullSafe(F.col("limits_of.lang")) & F.col("of.source").eqNullSafe(F.col("limits_of.source"))
    return rows.join(limits, same, "left").withColumn(
        "kept", ~F.col("quality.base_failed") & reduce(lambda a, b: a & b, passes))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that pass. Texts are measured once for the limits and
    again for the verdict, which costs less than moving them between executors."""
    limits = group_limits(measured(docs, "doc_id"))
    return judged(measured(docs, *docs.columns), limits).where("kept").select("row.*")


def rate_documents(spark: SparkSession, location: str) -> DataFrame:
    """One row per document: its counts, the fixed rules' verdict and the final one."""
    rows = stored(measured(read_table(spark, location, "documents"), "doc_id"), "text-quality")
    return judged(rows, group_limits(rows)).select(
        "row.doc_id", *(f"quality.{k}" for k in COUNTS[:5]), "quality.base_failed", "kept",
        *(f"quality.{k}" for k in SLACK))
