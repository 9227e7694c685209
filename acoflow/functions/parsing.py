"""Typing of delivered text: numbers, years and dates.

Workbook cells and flat feeds arrive as text. Every parser here returns NULL
for text it does not accept rather than guessing: markers such as '-',
'N/A' or '60%' are no value, never 0 or 0.6. Shapes are checked with a
whole-string pattern before any cast, because Spark's casts are more lenient
than the accepted layouts (they take 'NaN', '1d' or '2025-03').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal type of every parsed cell value.
CELL_DECIMAL = DecimalType(38, 24)

# A plain decimal: optional sign, at most 14 integer digits, optional fraction.
PLAIN_NUMBER = r"\A[+-]?([0-9]{1,14}(\.[0-9]*)?|\.[0-9]+)\z"
# The same number written with comma thousands separators.
GROUPED_NUMBER = r"\A[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?\z"
# A settlement number after commas are removed: sign, digits, fraction, exponent.
SETTLEMENT_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
FOUR_DIGITS = r"\A[0-9]{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_cell_text(c) -> Column:
    """Tabs, line breaks, vertical tabs and form feeds become spaces; outer spaces are trimmed."""
    return F.trim(F.translate(_col(c), "\t\n\x0b\x0c\r", "     "))


def plain_decimal(c) -> Column:
    """Cell text as decimal(38,24) when it is a plain number, else NULL."""
    t = clean_cell_text(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast(CELL_DECIMAL))


def grouped_decimal(c) -> Column:
    """Plain or comma-grouped number as decimal(38,24), commas removed."""
    t = clean_cell_text(c)
    ok = t.rlike(PLAIN_NUMBER) | t.rlike(GROUPED_NUMBER)
    return F.when(ok, F.regexp_replace(t, ",", "").try_cast(CELL_DECIMAL))


def settlement_decimal(c) -> Column:
    """Settlement text: commas removed, trimmed, sign and exponent allowed."""
    t = F.trim(F.regexp_replace(_col(c), ",", ""))
    return F.when(t.rlike(SETTLEMENT_NUMBER), t.try_cast(CELL_DECIMAL))


def four_digit_year(c, trim: bool = False) -> Column:
    """Text of exactly four digits as an integer, else NULL (optionally trimmed first)."""
    t = F.trim(_col(c)) if trim else _col(c)
    return F.when(t.rlike(FOUR_DIGITS), t.try_cast("int"))


def to_double(c) -> Column:
    """Decimals become doubles before any arithmetic, so no digits are lost."""
    return _col(c).cast("double")


# Accepted text-date layouts: whole-string shape and the matching pattern.
DATE_LAYOUTS = [
    (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"\A[0-9]{8}\z", "yyyyMMdd"),
    (r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "MM/dd/yyyy"),
    (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "yyyy-MM-dd HH:mm:ss"),
]


def text_date(c) -> Column:
    """Trimmed text in one of the accepted layouts as a date; else NULL.

    The time of day in the timestamp layout is dropped. An impossible day
    (2024-02-30) or any other shape gives NULL.
    """
    t = F.trim(_col(c))
    out = None
    for shape, pattern in DATE_LAYOUTS:
        parsed = F.try_to_date(t, pattern)
        out = F.when(t.rlike(shape), parsed) if out is None else out.when(t.rlike(shape), parsed)
    return out


def strict_yyyymmdd(c) -> Column:
    """Exactly eight digits forming a real date, else NULL (no trimming)."""
    t = _col(c)
    return F.when(t.rlike(r"\A[0-9]{8}\z"), F.try_to_date(t, "yyyyMMdd"))
