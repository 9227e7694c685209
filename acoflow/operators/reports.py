"""Conforming report workbooks: delivery ranks, cohorts and classified cells.

Report files are delivered again and again. Every conformed table keeps
every file and ranks it within its window, so consumers choose the latest
with a flag instead of losing history. Rankings run over distinct files
(a few per window), then join back to the cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acoflow.functions.cohorts import COHORTS, cohort_of_label, label_key
from acoflow.functions.ordering import attach_file_rank, delivery_order, rank_files
from acoflow.functions.parsing import four_digit_year, plain_decimal, to_double

ENROLLMENT_TYPE_SECTION = "%ENROLLMENT TYPE%"


def _sheet(cells: DataFrame, name: str) -> DataFrame:
    return cells.filter(F.col("sheet") == name)


def _value(c="value_text") -> Column:
    return to_double(plain_decimal(c))


def rank_deliveries(cells: DataFrame) -> DataFrame:
    """One row per file in each (sheet, organisation, year, period) window, ranked."""
    keys = ["sheet", "aco_id", "performance_year", "period"]
    return rank_files(cells, keys).select(*keys, "file_path", "submission_id", "file_date",
                                           "submission_rank", "is_latest_submission")


def conform_cohorts(cells: DataFrame) -> DataFrame:
    """Each cell's row label mapped to cohort key, display label and sort order."""
    return cells.select(
        "sheet", "file_path", "row_num", "column_label", "row_label",
        cohort_of_label("row_label", "section_label").alias("enrollment_type"),
        cohort_of_label("row_label", "section_label", part=1).alias("enrollment_type_label"),
        cohort_of_label("row_label", "section_label", part=2).alias("enrollment_type_sort"))


def _benchmark_sheet(cells: DataFrame, sheet: str) -> DataFrame:
    """A benchmark-workbook sheet with cohort, parsed value and (aco, year) rank."""
    ranked = attach_file_rank(_sheet(cells, sheet), ["aco_id", "performance_year"])
    return ranked.select(
        "aco_id", four_digit_year("performance_year").alias("performance_year"), "submission_id",
        "file_path", "file_date", "section_code", "row_label", "column_label",
        cohort_of_label("row_label", "section_label").alias("enrollment_type"),
        _value().alias("value_numeric"), "submission_rank", "is_latest_submission")


_HISTORICAL_COLUMNS = ["aco_id", "performance_year", "submission_id", "file_path", "section_code", "row_label",
                       "enrollment_type", "by_label", "value_numeric", "submission_rank", "is_latest_submission"]


def historical_benchmark(cells: DataFrame) -> DataFrame:
    """Benchmark Table 1, all sections: cohort, year label, value and delivery rank."""
    return _benchmark_sheet(cells, "bnmrk_table_1").withColumn("by_label", F.col("column_label")) \
        .select(*_HISTORICAL_COLUMNS)


def trend_factors(cells: DataFrame) -> DataFrame:
    """Benchmark Table 2, the trend audit trail, conformed like Table 1."""
    return _benchmark_sheet(cells, "bnmrk_table_2").withColumn("by_label", F.col("column_label")) \
        .select(*_HISTORICAL_COLUMNS)


def prospective_trend(cells: DataFrame) -> DataFrame:
    """Benchmark Table 6 factors for performance-year columns PY1-PY5 only."""
    py = F.upper(F.trim(F.col("column_label")))
    t6 = _sheet(cells, "bnmrk_table_6").filter(py.isin("PY1", "PY2", "PY3", "PY4", "PY5"))
    return (_benchmark_sheet(t6, "bnmrk_table_6")
            .withColumn("py_label", F.upper(F.trim("column_label")))
            .withColumn("py_number", F.substring("py_label", 3, 1).cast("int"))
            .select("aco_id", "performance_year", "submission_id", "file_path", "section_code",
                    "enrollment_type", "py_label", "py_number", "value_numeric", "submission_rank",
                    "is_latest_submission"))


def benchmark_risk_scores(cells: DataFrame, with_file_date: bool = False) -> DataFrame:
    """Per benchmark workbook, cohort and base year: ACO score, ratio to BY3, national mean.

    Rows are the union of keys found in Table 1 sections C/D and in Table 4,
    matched on file path; a repeated key keeps its largest value.
    """
    by = F.upper(F.trim("column_label"))
    cohort = cohort_of_label("row_label", "section_label")
    t1 = (F.col("sheet") == "bnmrk_table_1") & F.col("section_code").isin("C", "D")
    t4 = F.col("sheet") == "bnmrk_table_4"
    risk = (cells.filter((t1 | t4) & by.isin("BY1", "BY2", "BY3"))
            .withColumn("enrollment_type", cohort).withColumn("by_label", by)
            .filter(F.col("enrollment_type").isin(*COHORTS))
            .withColumn("value", _value()))
    grid = risk.groupBy("file_path", "enrollment_type", "by_label").agg(
        F.max(F.when(t1 & (F.col("section_code") == "C"), F.col("value"))).alias("aco_risk_score"),
        F.max(F.when(t1 & (F.col("section_code") == "D"), F.col("value"))).alias("risk_ratio_to_by3"),
        F.max(F.when(t4, F.col("value"))).alias("national_mean_risk_score"))
    files = risk.groupBy("file_path").agg(F.max("aco_id").alias("aco_id"),
                                          F.max("performance_year").alias("performance_year_text"),
                                          F.max("submission_id").alias("submission_id"),
                                          F.max("file_date").alias("file_date"))
    w = Window.partitionBy("aco_id", "performance_year_text").orderBy(*delivery_order())
    files = (files.withColumn("submission_rank", F.dense_rank().over(w))
             .withColumn("is_latest_submission", F.col("submission_rank") == 1))
    return grid.join(files, "file_path").select(
        "aco_id", four_digit_year("performance_year_text").alias("performance_year"), "submission_id",
        "file_path", "enrollment_type", "by_label", "aco_risk_score", "risk_ratio_to_by3",
        "national_mean_risk_score", "submission_rank", "is_latest_submission",
        *(["file_date"] if with_file_date else []))


def _expenditure_metric(section: Column, row: Column) -> Column:
    sec = F.upper(F.trim(section))
    blank = F.trim(section).isNull() | (F.trim(section) == "")
    rk = F.upper(F.trim(row))
    return (F.when(blank & (rk == "TOTAL ASSIGNED BENEFICIARIES"), "total_assigned_beneficiaries")
            .when(blank & (rk == "NUMBER OF ACOS"), "number_of_acos")
            .when(sec == "TOTAL EXPENDITURES BY ASSIGNED BENEFICIARY MEDICARE ENROLLMENT TYPE",
                  "total_expenditures_per_capita")
            .when(sec == "PERSON YEARS BY ASSIGNED BENEFICIARY MEDICARE ENROLLMENT TYPE", "person_years")
            .otherwise("unmapped"))


def _column_variant(label: Column) -> Column:
    k = F.upper(F.trim(label))
    return (F.when(k == "ACO-SPECIFIC", "aco_specific").when(k == "ALL MSSP ACOS", "all_mssp_acos")
            .when(k.startswith("NATIONAL ASSIGNABLE FFS"), "national_assignable_ffs").otherwise("unmapped"))


def _section_cohort() -> Column:
    return F.when(F.upper(F.trim("section_label")).like(ENROLLMENT_TYPE_SECTION),
                  cohort_of_label("row_label", with_total_fallback=False))


def annual_expenditures(cells: DataFrame) -> DataFrame:
    """Annual expenditure cells classified, with base-year labels and per-year ranks.

    The base-year label is 'BY' || (4 - r), r the dense rank of the benchmark
    year (descending) within the organisation, year and submission.
    """
    annual = _sheet(cells, "aexpu_table_1").filter(~F.coalesce(F.col("submission_id"), F.lit("")).startswith("STLMT."))
    annual = annual.withColumn("benchmark_year_num", four_digit_year("benchmark_year"))
    ranked = attach_file_rank(annual, ["aco_id", "performance_year", "benchmark_year"])
    wy = Window.partitionBy("aco_id", "performance_year", "submission_id").orderBy(
        F.col("benchmark_year_num").desc_nulls_last())
    label = F.when(F.col("benchmark_year_num").isNotNull(),
                   F.concat(F.lit("BY"), (4 - F.dense_rank().over(wy)).cast("string")))
    return ranked.select(
        "aco_id", four_digit_year("performance_year").alias("performance_year"),
        F.col("benchmark_year_num").alias("benchmark_year"), label.alias("benchmark_year_label"),
        "submission_id", "file_path", _expenditure_metric(F.col("section_label"), F.col("row_label")).alias("metric"),
        _section_cohort().alias("enrollment_type"), _column_variant(F.col("column_label")).alias("column_variant"),
        "column_label", _value().alias("value_numeric"), "submission_rank", "is_latest_submission")


def quarterly_expenditures(cells: DataFrame) -> DataFrame:
    """Quarterly expenditure cells classified like the annual ones, ranked per quarter."""
    ranked = attach_file_rank(_sheet(cells, "qexpu_table_1"), ["aco_id", "performance_year", "period"])
    quarter = F.when(F.col("period").rlike(r"\A.{4}Q[1-4]\z"), F.substring("period", 6, 1).cast("int"))
    return ranked.select(
        "aco_id", four_digit_year("performance_year").alias("performance_year"), "period",
        quarter.alias("quarter_num"), "submission_id", "file_path",
        _expenditure_metric(F.col("section_label"), F.col("row_label")).alias("metric"),
        _section_cohort().alias("enrollment_type"), _column_variant(F.col("column_label")).alias("column_variant"),
        "column_label", _value().alias("value_numeric"), "submission_rank", "is_latest_submission")


def regional_expenditures(cells: DataFrame) -> DataFrame:
    """Regional expenditure and weight cells, marking each file's latest reported quarter."""
    ranked = attach_file_rank(_sheet(cells, "qexpu_table_2"), ["aco_id", "performance_year", "period"])
    sec = F.upper(F.trim("section_label"))
    col = F.upper(F.trim("column_label"))
    typed = ranked.select(
        "*",
        F.when(sec == "REGIONAL EXPENDITURES ($)", "regional_expenditure").when(sec == "NATIONAL WEIGHT", "national_weight")
        .when(sec == "REGIONAL WEIGHT", "regional_weight").otherwise("unmapped").alias("metric"),
        F.when(col == "BENCHMARK YEAR 3", "benchmark_year_3").when(col.isin("Q1", "Q2", "Q3", "Q4"), "quarter")
        .otherwise("unmapped").alias("period_type"),
        F.when(col.isin("Q1", "Q2", "Q3", "Q4"), F.substring(col, 2, 1).cast("int")).alias("quarter_num"),
        _value().alias("value_numeric"))
    per_file = Window.partitionBy("file_path")
    reported = ((F.col("metric") == "regional_expenditure") & (F.col("period_type") == "quarter")
                & F.col("value_numeric").isNotNull())
    typed = typed.withColumn("_latest_q", F.max(F.when(reported, F.col("quarter_num"))).over(per_file))
    return typed.select(
        "aco_id", four_digit_year("performance_year").alias("performance_year"), "period", "submission_id",
        "file_path", "metric", cohort_of_label("row_label", "section_label").alias("enrollment_type"),
        "period_type", "quarter_num", "value_numeric",
        F.coalesce((F.col("period_type") == "quarter") & (F.col("quarter_num") == F.col("_latest_q")),
                   F.lit(False)).alias("is_latest_quarter"),
        "submission_rank", "is_latest_submission")


def base_calendar_year(cells: DataFrame) -> DataFrame:
    """Calendar year of base year 3 per benchmark submission, from the parameters sheet."""
    params = (_sheet(cells, "bnmrk_parameters")
              .filter((F.col("group_label") == "Expenditure & Risk Score Period")
                      & (F.col("row_label") == "Benchmark Year 3 (BY3)")))
    tail = F.substring(F.trim("value_text"), -4, 4)
    w = Window.partitionBy("aco_id", "performance_year", "submission_id").orderBy(
        F.col("file_date").desc_nulls_last(), F.col("file_path").desc_nulls_last(),
        F.col("row_num").desc_nulls_last(), F.col("value_text").desc_nulls_last())
    return (params.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("aco_id", four_digit_year("performance_year").alias("performance_year"), "submission_id",
                    F.when(tail.rlike(r"\A[0-9]{4}\z"), tail.cast("int")).alias("by3_calendar_year")))
