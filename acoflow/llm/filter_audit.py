"""Shows how filters interact: what each one removes after every possible set of earlier ones.

Five filters fail a text that

- A: has under 200 words,
- B: has distinct words for less than half of its words,
- C: has letters A-Z for more than 2 % of its characters,
- D: holds any of `# $ % & * |`,
- E: equals the text of a document with a smaller doc_id.

A document is reduced to the mask of filters that it fails, and documents are
counted per source and mask: 32 cells at most. A recursive query then extends
filter orders by one unused letter at a time, joins them with the cells and carries
the filters applied so far; each level of the recursion gives the figures of its
step. So the documents are read once, however many orders there are.

A null text counts as empty, a null source as the empty one. A document without
labels is neither good nor toxic, one with several is what any of them says. Rows
with the same doc_id and text count as copies but for one. An empty table gives
no rows.
"""

from __future__ import annotations

from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acoflow.llm.storage import read_table, stored

FILTERS = "ABCDE"
SPACE = r"[\x20\x09-\x0D]+"
BITS = ", ".join(f"('{letter}', {1 << i})" for i, letter in enumerate(FILTERS))
CELL = "struct<mask: int, docs: long, good: long, toxic: long>"

# Sums a column over a part's cells where a condition on the mask holds.
_SUM = "aggregate(filter(c.cells, x -> {where}), 0L, (n, x) -> n + x.{column})"
_FAILS, _GONE = "x.mask & f.bit <> 0", "x.mask & s.applied <> 0"
_STEP = {
    "kept": _SUM.format(where="x.mask & (s.applied | f.bit) = 0", column="docs"),
    "removed": _SUM.format(where=f"{_FAILS} and not {_GONE}", column="docs"),
    "redundant": _SUM.format(where=f"{_FAILS} and {_GONE}", column="docs"),
    "unique_fails": _SUM.format(where="x.mask = f.bit", column="docs"),
    "good_lost": _SUM.format(where=f"{_FAILS} and not {_GONE}", column="good"),
    "toxic_lost": _SUM.format(where=f"{_FAILS} and not {_GONE}", column="toxic"),
}

# Every order of one to five filters, with the figures of its last step.
STEPS = f"""
with recursive
    filters(letter, bit) as (values {BITS}),
    steps(part, prefix, applied, {", ".join(_STEP)}) as (
        select part, '', 0, {", ".join("0L" for _ in _STEP)} from {{cells}}
        union all
        select s.part, s.prefix || f.letter, s.applied | f.bit, {", ".join(_STEP.values())}
        from steps s
        join {{cells}} c on c.part = s.part
        join filters f on s.applied & f.bit = 0
    )
select * from steps where prefix <> ''
"""


def mask_of_text(text: Column) -> Column:
    """The bits of filters A to D that a text fails."""
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    n = F.size(words)
    failed = [n < 200, 100 * F.size(F.array_distinct(words)) < 50 * n,
              100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text), text.rlike("[#$%&*|]")]
    return sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failed)), F.lit(0))


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part with its `cells`: documents, good and toxic ones per mask of failed filters.

    Only the first document of equal texts passes filter E, and equal texts have an
    equal mask otherwise. So it is enough to count all documents and the first ones.
    """
    text = F.coalesce("text", F.lit(""))
    judged = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                          F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), mask_of_text(text).alias("mask"),
                       F.unhex(F.sha2(text, 256)).alias("digest")).join(judged, "doc_id", "left")
    rows = stored(rows.select("doc_id", "part", "mask", "digest", *(F.coalesce(c, F.lit(0).cast("long")).alias(c)
                                                                    for c in ("good", "toxic"))), "filter-masks")

    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "mask", "good", "toxic")).alias("first")
    firsts = rows.groupBy("digest").agg(first).select("first.*")
    copies = 1 << FILTERS.index("E")
    columns = ["part", "mask", "good", "toxic", "docs"]
    counted = rows.withColumn("docs", F.lit(1)).withColumn("mask", F.col("mask") + copies).select(columns).union(
        firsts.select("part", "mask", "good", "toxic", F.lit(1))).union(
        firsts.select("part", F.col("mask") + copies, -F.col("good"), -F.col("toxic"), F.lit(-1)))
    cells = counted.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in ("docs", "good", "toxic")))
    return cells.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).cast(f"array<{CELL}>")
                                     .alias("cells"))


def filter_steps(cells: DataFrame) -> DataFrame:
    """Per part and order of some of the filters: the figures of the order's last filter."""
    spark = cells.sparkSession
    limit = "spark.sql.cteRecursionRowLimit"  # the number of parts is not known to be small
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)
    try:
        return stored(spark.sql(STEPS, cells=cells), "filter-steps")
    finally:
        spark.conf.set(limit, before)


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, complete order of the filters and step in it."""
    steps = filter_steps(stored(mask_cells(docs, labels), "filter-cells"))
    letter = F.right("prefix", F.lit(1)).alias("letter")
    # An order of k filters begins (5 - k)! complete ones, all of which have that step.
    weight = F.element_at(F.array(*(F.lit(factorial(len(FILTERS) - k)) for k in range(1, 6))), F.length("prefix"))
    shapley = steps.groupBy("part", letter).agg(F.sum(F.col("removed") * weight).alias("shapley"))
    orders = steps.where(F.length("prefix") == len(FILTERS)).select(
        "part", F.col("prefix").alias("filter_order"), F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    prefix = F.substring("filter_order", F.lit(1), F.col("step"))
    return (orders.withColumn("prefix", prefix).join(steps, ["part", "prefix"]).withColumn("letter", F.right("prefix", F.lit(1)))
            .join(shapley, ["part", "letter"]).select("part", "filter_order", "step", *_STEP, "shapley"))


def audit_documents(spark: SparkSession, location: str) -> DataFrame:
    return audit(read_table(spark, location, "documents"), read_table(spark, location, "labels"))
