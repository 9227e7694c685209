"""Unbroken stretches of enrollment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def continuous_coverage(eligibility: DataFrame) -> DataFrame:
    """One row per person and unbroken run of covered days, with the gap since the run before.

    Spans that overlap or follow on the next day belong together; one without an end
    stays open. Spans are first reduced to the latest end for each first day, so the
    rows of a person are bounded by the days of the calendar, however many spans
    were delivered.
    """
    start, end = F.col("enrollment_start_date"), F.col("enrollment_end_date")
    latest = F.max(F.struct(end.isNull().alias("open"), end.alias("day"))).alias("last")
    spans = (eligibility.where(start.isNotNull() & (end.isNull() | (end >= start)))
             .groupBy("person_id", start.alias("start")).agg(latest))

    own = Window.partitionBy("person_id").orderBy("start")
    reached = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("reached", reached)
    new = F.col("reached").isNull() | (~F.col("reached.open") & (F.datediff("start", "reached.day") > 1))
    runs = spans.withColumn("run", F.sum(new.cast("int")).over(own))
    stretches = runs.groupBy("person_id", "run").agg(
        F.min("start").alias("coverage_start"), F.max("last.open").alias("open"), F.max("last.day").alias("day"),
        F.min_by("reached.day", "start").alias("before"))
    last = F.when(~F.col("open"), F.col("day"))
    return stretches.select(
        "person_id", "coverage_start", last.alias("coverage_end"),
        (F.datediff(last, "coverage_start") + 1).cast("bigint").alias("covered_days"),
        (F.datediff("coverage_start", "before") - 1).cast("bigint").alias("gap_days"))
