"""What a newly arrived assignment list changes in the attribution of member months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def year_of(month: str = "year_month") -> Column:
    return F.substring(month, 1, 4)


def newest_list(assignments: DataFrame) -> str | None:
    """The list delivered last: the latest file date (a file takes its rows' latest, undated ones come last), then the greatest name."""
    files = assignments.groupBy("file_name").agg(F.max("file_date").alias("dated"))
    newest = files.orderBy(F.col("dated").desc_nulls_last(), F.col("file_name").desc_nulls_last()).first()
    return newest and newest.file_name


def reachable_years(new_rows: DataFrame, pins_before: DataFrame, pins_after: DataFrame) -> list[str]:
    """Years whose attribution decoded `new_rows` may change: those of their months, and those that
    are now pinned to another package."""
    old = pins_before.select("report_year", F.col("pinned_delivery_year").alias("old"))
    moved = pins_after.join(old, "report_year", "left").where(~F.col("old").eqNullSafe(F.col("pinned_delivery_year")))
    years = new_rows.select(year_of().alias("year")).union(moved.select(F.col("report_year").cast("string"))).distinct()
    return [row.year for row in years.where("year is not null").collect()]  # as many as there are years


def attribution_changes(spine: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Per year of the spine: its member months, and how many have another winning list or standing `after` than `before`."""
    keys = ["person_id", "year_month"]
    old, new = (x.select(*keys, F.struct(F.col("file_name").alias("file"), F.col("is_assigned").alias("assigned")).alias(side))
                for x, side in ((before, "old"), (after, "new")))
    changes = old.join(new, keys, "full").select(
        *keys, F.coalesce("old.assigned", F.lit(False)).alias("was"), F.coalesce("new.assigned", F.lit(False)).alias("is"),
        F.col("old.file").eqNullSafe(F.col("new.file")).alias("same_file")).where("not same_file or was <> is")
    return (spine.join(changes, keys, "left").groupBy(year_of().alias("year"))
            .agg(F.count("*").alias("member_months"), F.count("is").alias("changed_months"),
                 F.count_if(~F.col("was") & F.col("is")).alias("newly_assigned_months"),
                 F.count_if(F.col("was") & ~F.col("is")).alias("no_longer_assigned_months")))
