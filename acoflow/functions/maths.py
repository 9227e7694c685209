"""Null-propagating arithmetic on doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is zero or either side is NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def fixed_sum(terms: list[Column]) -> Column:
    """Terms added left to right; NULL if any term is NULL.

    Named terms in a fixed order keep floating-point sums repeatable, which a
    grouped sum over a shuffle does not guarantee.
    """
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def guarded_least(a: Column, b: Column) -> Column:
    """The smaller value, or NULL if one is unknown."""
    return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))


def sum_skipping_nulls(terms: list[Column]) -> Column:
    """Sum of the known terms in the given order; NULL if none is known."""
    all_null = terms[0].isNull()
    for t in terms[1:]:
        all_null = all_null & t.isNull()
    return F.when(~all_null, fixed_sum([F.coalesce(t, F.lit(0.0)) for t in terms]))
