"""What a redelivered report workbook changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acoflow.functions.parsing import clean_cell_text, plain_decimal, to_double


def redelivery_changes(cells: DataFrame) -> DataFrame:
    """Every cell added, removed or altered against the delivery that a file replaces.

    Each cell is dealt to the comparison with the file before its own and to the
    one with the file after, so one grouping compares all neighbouring files.
    """
    cells = cells.filter(~F.col("submission_id").startswith("STLMT."))
    files = cells.groupBy("sheet", "aco_id", "performance_year", "file_path").agg(
        *(F.max(c).alias(c) for c in ("benchmark_year", "period", "file_date", "submission_id")))
    order = Window.partitionBy(
        "sheet", "aco_id", "performance_year", F.when(F.col("sheet") == "aexpu_table_1", F.col("benchmark_year")),
        F.when(F.col("sheet").startswith("qexpu"), F.col("period"))).orderBy(
        F.col("file_date").asc_nulls_first(), "submission_id", "file_path")
    pairs = files.select("sheet", "aco_id", "performance_year", "file_path", F.lag("file_path").over(order).alias("before"),
                         F.lead("file_path").over(order).alias("after"))
    sides = F.array(F.struct(F.lit(True).alias("is_new"), F.col("before").alias("older"), F.col("file_path").alias("newer")),
                    F.struct(F.lit(False).alias("is_new"), F.col("file_path").alias("older"), F.col("after").alias("newer")))
    place = ["sheet", "aco_id", "performance_year", "older", "newer", "row_num", "column_group_label", "column_label"]
    dealt = (cells.join(pairs, ["sheet", "aco_id", "performance_year", "file_path"])
             .select("sheet", "aco_id", "performance_year", "row_num", "column_group_label", "column_label", "value_text",
                     F.inline(sides)).filter("older is not null and newer is not null"))
    cell = F.struct("value_text")  # a struct also tells a cell without text from no cell
    both = dealt.groupBy(*place).agg(F.max(F.when(F.col("is_new"), cell)).alias("new"),
                                     F.max(F.when(~F.col("is_new"), cell)).alias("old"))

    def filled(side):
        text = F.col(f"{side}.value_text")
        return F.when(clean_cell_text(text) != "", text)
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~filled("new").eqNullSafe(filled("old")), "changed"))
    new, old = (to_double(plain_decimal(f"{side}.value_text")) for side in ("new", "old"))
    return both.withColumn("change", change).filter("change is not null").select(
        "sheet", "aco_id", "performance_year", F.col("older").alias("previous_file_path"), F.col("newer").alias("file_path"),
        "row_num", "column_group_label", "column_label", "change", F.col("old.value_text").alias("previous_value_text"),
        F.col("new.value_text").alias("value_text"), (new - old).alias("numeric_difference"))
