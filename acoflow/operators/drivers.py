"""Why the projected benchmark moved from one quarter to the next."""

from __future__ import annotations

from itertools import combinations
from math import factorial, prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acoflow.operators.projection import COHORT_KEYS

# The benchmark is a sum of products of its inputs; those with a minus divide.
TERMS = [(2 / 3, ("b", "-a", "g", "l")), (2 / 3, ("e", "-d", "h", "l")), (1 / 3, ("j", "l"))]
INPUTS = ["a", "b", "d", "e", "g", "h", "j", "l"]


def factor_value(factor: str, when: str) -> Column:
    column = F.col(f"{when}.{factor[-1]}")
    return 1 / column if factor[0] == "-" else column


def product_share(factors: tuple[str, ...], own: str) -> Column:
    """What switching `own` from its earlier to its later value adds to the product of `factors`, averaged
    over all orders in which the factors can be switched (its Shapley value)."""
    others = [f for f in factors if f != own]
    shares = []
    for size in range(len(others) + 1):
        weight = factorial(size) * factorial(len(others) - size) / factorial(len(factors))
        for switched in combinations(others, size):
            shares.append(prod((factor_value(f, "later" if f in switched else "earlier") for f in others), start=F.lit(weight)))
    return (factor_value(own, "later") - factor_value(own, "earlier")) * sum(shares[1:], shares[0])


def contribution(name: str) -> Column:
    """An input matters only to the terms that hold it, so its share in the sum is the sum of its shares there."""
    parts = [weight * product_share(factors, own) for weight, factors in TERMS for own in factors if own[-1] == name]
    return sum(parts[1:], parts[0])


def projection_change_drivers(current_benchmark: DataFrame, inputs: DataFrame) -> DataFrame:
    """Eight rows per cohort and quarter with an earlier one: each input's change and its part in the benchmark's."""
    in_order = Window.partitionBy("aco_id", "enrollment_type").orderBy("performance_year", "period")
    quarters = current_benchmark.where("period is not null").join(inputs.select(*COHORT_KEYS, *INPUTS), COHORT_KEYS)
    state = F.struct("period", "m", *INPUTS)
    pairs = (quarters.select("aco_id", "performance_year", "period", "enrollment_type", state.alias("later"),
                             F.lag(state).over(in_order).alias("earlier")).where("earlier is not null"))
    rows = F.array(*(F.struct(F.lit(x).alias("input"), F.col(f"earlier.{x}").alias("previous_value"),
                              F.col(f"later.{x}").alias("value"), contribution(x).alias("contribution")) for x in INPUTS))
    return pairs.select("aco_id", "performance_year", "period", "enrollment_type",
                        F.col("earlier.period").alias("previous_period"), F.inline(rows),
                        (F.col("later.m") - F.col("earlier.m")).alias("benchmark_change")).select(
        "aco_id", "performance_year", "period", "enrollment_type", "previous_period", "input", "previous_value", "value",
        "contribution", "benchmark_change")
