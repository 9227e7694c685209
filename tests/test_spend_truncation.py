"""Capped yearly spend against sorting everyone, and tied assignment rows, on made-up rows."""

import math
from random import Random

import pytest
from pyspark.sql import functions as F
from acoflow.operators.members import TIE_COLUMNS, lowest_first

YEARLY = "performance_year int, enrollment_type string, person_id string, months bigint, annual double"


def test_tied_rows_give_the_lowest_flag_then_the_lowest_score(spark):
    rows = [(4, None, None, 0.1), (2, None, 1.5, 0.2), (2, None, 0.5, 0.3), (None, 0.1, 0.1, 0.4)]
    table = spark.createDataFrame([(a, b, c, *([None] * (len(TIE_COLUMNS) - 4)), d) for a, b, c, d in rows],
                                  ", ".join(f"{c} double" if i else f"{c} int" for i, c in enumerate(TIE_COLUMNS)))
    assert table.agg(F.max_by(TIE_COLUMNS[-1], lowest_first(TIE_COLUMNS))).first()[0] == 0.3
