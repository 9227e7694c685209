"""Typing of delivered text: markers give NULL, shapes are strict."""

import datetime

import pytest
from pyspark.sql import functions as F

from acoflow.functions.parsing import (grouped_decimal, plain_decimal, settlement_decimal, strict_yyyymmdd,
                                       text_date)


def _one(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn("t")).collect()]


def test_plain_numbers_and_markers(spark):
    got = _one(spark, plain_decimal, ["12.5", " 12.5\t", "+5", ".5", "1.", "-", "N/A", "60%", "", None,
                                      "1,234", "1.25E8", "NaN", "1d", "123456789012345"])
    as_float = [None if g is None else float(g) for g in got]
    assert as_float == [12.5, 12.5, 5.0, 0.5, 1.0] + [None] * 10


def test_grouped_numbers(spark):
    got = _one(spark, grouped_decimal, ["1,234.5", "12,345,678", "1,23", "1234", "-"])
    assert [None if g is None else float(g) for g in got] == [1234.5, 12345678.0, None, 1234.0, None]


def test_settlement_numbers(spark):
    en_dash = "–"
    got = _one(spark, settlement_decimal, ["-1,234", "1.25E8", "1.5E-4", en_dash, "-", "Y", "", None, " 2,000.50 "])
    assert [None if g is None else float(g) for g in got] == [-1234.0, 125000000.0, 0.00015, None, None, None,
                                                              None, None, 2000.5]


def test_text_dates(spark):
    got = _one(spark, text_date, ["19480312", "03/12/1948", "1948-03-12", "1948-03-12 10:11:12", "2025",
                                  "2025-03", "2024-02-30", " 1948-03-12 ", None, "1948/03/12"])
    d = datetime.date(1948, 3, 12)
    assert got == [d, d, d, d, None, None, None, d, None, None]


def test_strict_yyyymmdd(spark):
    got = _one(spark, strict_yyyymmdd, ["20240115", "", "2024011", "20241315", "2024-01-15", None])
    assert got == [datetime.date(2024, 1, 15), None, None, None, None, None]
