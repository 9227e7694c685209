"""Column rules that the raw inputs must keep before a build starts."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acoflow.operators.checks import check_accepted_values, check_expression, check_not_null, check_references

# (table, column, kind of rule, and its accepted values, referenced column or pattern)
RULES = [
    ("assignments", "current_bene_mbi_id", "not_null", None),
    ("settlement_population", "bene_mbi_id", "not_null", None),
    ("exclusion_xref", "current_bene_mbi", "not_null", None),
    ("exclusion_xref", "previous_bene_mbi", "not_null", None),
    ("assignments", "enroll_flag", "accepted_values", [0, 1, 2, 3, 4]),
    ("settlement_cells", "table_code", "accepted_values", ["1", "2", "3", "A1", "A2"]),
    ("aco_agreements", "msr_type", "accepted_values", ["Variable", "Fixed"]),
    ("aco_agreements", "acpt_performance_year_label", "accepted_values", ["PY1", "PY2", "PY3", "PY4", "PY5"]),
    ("member_spend", "person_id", "reference", ("member_months", "person_id")),
    ("assignments", "bene_member_month", "expression", r"\A[0-9]{4}(0[1-9]|1[0-2])\z"),
    ("report_cells", "performance_year", "expression", r"\A[0-9]{4}\z"),
]


def violations(raw: Callable[[str], DataFrame], table: str, column: str, kind: str, allowed) -> DataFrame:
    """The rows of `table` that break one rule. NULL breaks only not_null."""
    rows = raw(table)
    if kind == "not_null":
        return check_not_null(rows, [column])
    if kind == "accepted_values":
        return check_accepted_values(rows, column, allowed)
    if kind == "reference":
        parent, key = allowed
        return check_references(rows, column, raw(parent).select(key).distinct(), key)
    return check_expression(rows, F.col(column).rlike(allowed), F.col(column).isNotNull())


def audit_raw_inputs(raw: Callable[[str], DataFrame], set_aside: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """One row per rule: the rows of its table, and how many break it.

    `raw` reads an input by name. `set_aside` stores the offending rows of a
    table, each with the rule it breaks, and returns them as stored.
    """
    reports = []
    for table in dict.fromkeys(rule[0] for rule in RULES):
        rules = [rule for rule in RULES if rule[0] == table]
        broken = [violations(raw, *rule).withColumns({"broken_column": F.lit(rule[1]), "broken_rule": F.lit(rule[2])})
                  for rule in rules]
        stored = set_aside(table, reduce(DataFrame.unionByName, broken))
        counts = [F.struct(F.lit(column).alias("column_name"), F.lit(kind).alias("rule_kind"),
                           F.count_if((F.col("broken_column") == column) & (F.col("broken_rule") == kind))
                           .alias("violation_count")) for _, column, kind, _ in rules]
        total = raw(table).agg(F.count("*").alias("row_count"))
        # Both sides are single rows.
        reports.append(total.join(stored.agg(F.array(*counts).alias("rules")), how="cross").select(
            F.lit(table).alias("table_name"), "row_count", F.inline("rules")))
    return reduce(DataFrame.unionByName, reports).select("table_name", "column_name", "rule_kind", "row_count",
                                                         "violation_count")
