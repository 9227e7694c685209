"""Staging: typing delivered cells and flat feeds.

Staging keeps every delivered row and column; it only adds typed columns
beside the text, so later layers never re-parse and nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acoflow.functions.parsing import (four_digit_year, grouped_decimal, plain_decimal, settlement_decimal,
                                       strict_yyyymmdd, text_date, to_double)


def stage_report_cells(cells: DataFrame) -> DataFrame:
    """Every report cell with its text, parsed number, years and file date."""
    return cells.select(
        "sheet", "row_num", "section_code", "section_label", "row_label", "column_label", "value_text",
        plain_decimal("value_text").alias("value_numeric"), "file_path", "file_name", "file_date", "aco_id",
        four_digit_year("performance_year").alias("performance_year_num"),
        four_digit_year("benchmark_year").alias("benchmark_year_num"), "submission_id", "period")


def type_numbers(cells: DataFrame) -> DataFrame:
    """Cell text typed four ways; markers give NULL in every column."""
    dec = plain_decimal("value_text")
    return cells.select(
        "file_path", "sheet", "row_num", "column_label", "value_text", dec.alias("value_decimal"),
        grouped_decimal("value_text").alias("value_grouped"),
        four_digit_year(F.translate(F.col("value_text"), "\t\n\x0b\x0c\r", "     "), trim=True).alias("value_year"),
        to_double(dec).alias("value_double"))


def stage_settlement_cells(cells: DataFrame) -> DataFrame:
    """Every settlement cell with a number parsed tolerating commas and exponents."""
    return cells.select(
        "table_code", "row_num", "section_code", "row_label", "row_kind", "column_code", "column_label",
        "value_text", settlement_decimal("value_text").alias("value_numeric"), "file_path", "aco_id",
        four_digit_year("performance_year").alias("performance_year_num"), "submission_id", "is_embargoed")


EXCLUSION_TEXT_COLUMNS = ["mbi", "hicn", "firstname", "middlename", "lastname", "dob", "gender",
                          "beneexcreasons", "headercode", "filecreationdate", "performanceyear",
                          "reportmonth", "file_path", "directory_name", "file_name"]


def stage_exclusions(exclusions: DataFrame) -> DataFrame:
    """Beneficiary exclusions: fifteen text columns unchanged, file date parsed."""
    return exclusions.select(*EXCLUSION_TEXT_COLUMNS, text_date("file_date").alias("file_date"))


def type_dates(exclusions: DataFrame) -> DataFrame:
    """The exclusion feed's three text dates typed by the accepted layouts."""
    return exclusions.select("mbi", "file_path", "dob", text_date("dob").alias("dob_date"),
                             text_date("filecreationdate").alias("file_creation_date"),
                             text_date("file_date").alias("file_date_parsed"))


def stage_id_crosswalk(xref: DataFrame) -> DataFrame:
    """Excluded-beneficiary id crosswalk with strict YYYYMMDD identifier dates."""
    return xref.select(
        "performance_year", "report_month", "current_bene_mbi", "previous_bene_mbi",
        strict_yyyymmdd("previous_identifier_effective_date").alias("previous_identifier_effective_date"),
        strict_yyyymmdd("previous_identifier_obsolete_date").alias("previous_identifier_obsolete_date"),
        "file_path", "file_name", text_date("file_date").alias("file_date"))


def stage_feed(feed: DataFrame) -> DataFrame:
    """A pass-through feed: every column as delivered."""
    return feed.select("*")


def stage_quality_measure(feed: DataFrame) -> DataFrame:
    """A quality-measure feed: all columns kept, file_date parsed and moved last."""
    others = [F.col(f"`{c}`") for c in feed.columns if c.lower() != "file_date"]
    date_col = next((c for c in feed.columns if c.lower() == "file_date"), None)
    parsed = (text_date(F.col(date_col).cast("string")) if date_col else F.lit(None).cast("date"))
    return feed.select(*others, parsed.alias("file_date"))
