"""Reports that SQL over the raw tables cannot state briefly, on small made-up rows."""

import pytest

from acoflow.operators import audit, provenance
from acoflow.operators.redeliveries import redelivery_changes

COHORTS = ["esrd", "disabled", "aged_dual", "aged_non_dual"]


def test_settled_ratio_is_weighted_from_the_cohorts(spark):
    ratios = spark.createDataFrame([("A1", 2025, "2025Q1", c, 1.5, 1.25) for c in COHORTS] + [("A2", 2025, "2025Q1", "esrd", 1.0, 1.0)],
                                   "aco_id string, performance_year int, period string, enrollment_type string,"
                                   " risk_ratio double, aggregate_ratio double")
    printed = [("A1", 2025, c, 0.25, 1.0 + i) for i, c in enumerate(COHORTS)] + [("A1", 2025, "weighted_average", None, 9.0)]
    columns = "aco_id string, performance_year int, enrollment_type string, risk_score_weight double, uncapped_risk_ratio double"
    basis = spark.createDataFrame([(2025, "mixed")], "performance_year int, risk_score_basis string")

    def report(rows):
        found = provenance.risk_projection_accuracy(ratios, spark.createDataFrame(rows, columns), basis).collect()
        return {r["enrollment_type"]: r for r in found}
    rows = report(printed)
    assert set(rows) == {*COHORTS, "weighted"}  # A2 isn't settled
    assert (rows["weighted"]["projected_risk_ratio"], rows["weighted"]["settled_risk_ratio"]) == (1.25, 2.5)
    assert rows["disabled"]["difference"] == 0.5
    assert report(printed[1:])["weighted"]["difference"] is None


@pytest.mark.parametrize("sources, expected", [
    (["assignment_list_type_score"] * 2, "by3_year_scores"), (["assignment_list_monthly_score"] * 2, "performance_year_scores"),
    (["assignment_list_type_score", "assignment_list_monthly_score"], "mixed")])
def test_score_basis(spark, sources, expected):
    months = spark.createDataFrame([(True, "esrd", 1.0, "202501", s) for s in sources] + [(False, "esrd", 1.0, "202601", None)],
                                   "is_assigned boolean, enrollment_type string, risk_score double, year_month string,"
                                   " risk_score_source string")
    assert [tuple(r) for r in provenance.score_basis(months).collect()] == [(2025, expected)]


def test_provenance_keeps_every_spend_row(spark):
    spend = spark.createDataFrame([("m1", "p1", "ds", "202501", 2025)] * 2 + [("m2", "p2", "ds", "202401", 2024)],
                                  "member_month_id string, person_id string, data_source string, year_month string, year_nbr int")
    risk = spark.createDataFrame([("p1", "ds", "202501", True, "flag", "list", "file")],
                                 "person_id string, data_source string, year_month string, is_assigned boolean,"
                                 " enrollment_type_source string, risk_score_source string, file_name string")
    serving = spark.createDataFrame([(2025, "A1", "2025Q3", "S1")],
                                    "performance_year int, aco_id string, period string, benchmark_submission_id string")
    pairings = spark.createDataFrame([("A1", 2025, "2025Q3", "S1", "Q1", True)] * 4,
                                     "aco_id string, performance_year int, period string, benchmark_submission_id string,"
                                     " quarterly_submission_id string, is_agreement_defaulted boolean")
    quarters = pairings.distinct().selectExpr("aco_id", "performance_year", "period", "benchmark_submission_id", "0.5D cap_factor")
    sources = provenance.serving_sources(serving, pairings, quarters)
    rows = sorted(tuple(r)[5:] for r in provenance.member_month_provenance(spend, risk, sources).collect())
    priced = (True, "A1", "2025Q3", 3, "S1", "Q1", True, 0.5, True, "flag", "list", "file")
    assert rows == [(False, *[None] * 7, False, None, None, None), priced, priced]


def test_audit_counts_and_sets_aside(spark, data_dir):
    from acoflow.plans.frames import Frames
    aside = {}
    agreements = spark.createDataFrame([("Variable", "PY1"), ("variable", None), ("Fixed", "PY9"), ("variable", "PY2")],
                                       "msr_type string, acpt_performance_year_label string")
    raw = Frames(spark, f"{data_dir}/sf0.001", overrides={"aco_agreements": agreements}).raw

    def set_aside(table, rows):
        aside[table] = rows
        return rows
    found = {(r["table_name"], r["column_name"]): (r["row_count"], r["violation_count"])
             for r in audit.audit_raw_inputs(raw, set_aside).collect()}
    assert len(found) == len(audit.RULES)
    assert found["aco_agreements", "msr_type"] == (4, 2)
    assert found["aco_agreements", "acpt_performance_year_label"] == (4, 1)
    assert sorted(r["broken_column"] for r in aside["aco_agreements"].collect()) == [
        "acpt_performance_year_label", "msr_type", "msr_type"]


def test_redelivery_compares_neighbouring_files(spark):
    columns = ("sheet string, aco_id string, performance_year string, benchmark_year string, period string, submission_id string,"
               " file_path string, file_date string, row_num long, column_group_label string, column_label string, value_text string")

    def cell(file, date, row, value):
        return ("bnmrk_table_1", "A1", "2025", None, "x", "S" + file, file, date, row, None, "BY1", value)
    cells = [cell("a", None, 1, "1.5"), cell("a", None, 2, " "), cell("a", None, 3, "7"),
             cell("b", "2025-01-01", 1, "2.5"), cell("b", "2025-01-01", 2, None), cell("b", "2025-01-01", 4, "-")]
    found = redelivery_changes(spark.createDataFrame(cells, columns)).collect()
    assert sorted((r["row_num"], r["change"], r["numeric_difference"]) for r in found) == [
        (1, "changed", 1.0), (3, "removed", None), (4, "added", None)]
