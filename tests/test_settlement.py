"""Settlement results, risk bounds and bundle costs on small made-up rows."""

import pytest

from acoflow.functions.cohorts import COHORTS
from acoflow.operators import bundles, risk, settlement

CELL = ("table_code string, section_key string, row_kind string, column_key string, enrollment_type string, value_text "
        "string, value_numeric double, file_date string")


def test_a_partly_dated_workbook_gives_one_row(spark):
    cells = spark.createDataFrame([("2", "I", "CODE", "PY", "total", "100", 100.0, None),
                                   ("3", "E", "CODE", "PY", "total", "90", 90.0, "2026-09-01"),
                                   ("3", "P", "CODE", "PY", "total", "Savings", None, "2026-09-01")], CELL)
    row, = settlement.settlement_result(cells.selectExpr(
        "*", "'A1' aco_id", "'2025' performance_year", "'book' file_path", "'S1' submission_id", "false is_embargoed",
        "true is_preferred_submission", "false is_placeholder")).collect()
    assert (row.t2_i, row.t3_e, row.t3_p, row.file_date) == (100.0, 90.0, "Savings", "2026-09-01")
    assert len(row) == 7 + 91


@pytest.mark.parametrize("missing, bound", [("risk_ratio", 1.13), ("growth", None), ("weight", None)])
def test_growth_bound_needs_growth_and_weights_only(spark, missing, bound):
    rows = [{"enrollment_type": c, "weight": 1.0, "risk_ratio": 1.0, "growth": 1.1, "o": 0.25, "m": 10.0} for c in COHORTS]
    rows[2][missing] = None
    ratios = spark.createDataFrame([tuple(r.values()) for r in rows], "enrollment_type string, weight double, risk_ratio "
                                   "double, growth double, o double, m double").selectExpr(
        "*", "'A1' aco_id", "2025 performance_year", "'2025Q1' period", "'S1' benchmark_submission_id")
    row, = risk.cap_growth_scenario(risk.quarter_risk(ratios)).collect()
    assert row.scenario_bound == (bound and pytest.approx(bound))


def test_newest_file_restates_an_episode(spark):
    rows = [("epi", "E1", "1", "B", "100", None, "f1", "2025-01-01"), ("ip", "E1", "2", None, None, "70", "f1", None),
            ("epi", "E1", "1", "B", "120", None, "f2", "2025-02-01"), ("hh", "E1", "3", None, None, "-5.5", "f2", "2025-02-01"),
            ("hh", "E1", "3", None, None, "-5.5", "f2", "2025-02-01"), ("pb", "E1", "4", None, None, "N/A", "f2", None),
            ("ip", "E1", "9", None, None, "1", "f3", "2025-03-01"), ("ip", None, "9", None, None, "1", "f2", None)]
    lines = spark.createDataFrame(rows, "feed string, episode_id string, line_id string, bundle_code string, target_price "
                                  "string, paid_amount string, file_path string, file_date string")
    row, = bundles.bundle_episode_costs(lines).collect()
    assert tuple(row) == ("E1", "B", 120.0, 0.0, -5.5, 0.0, 0.0, -5.5, 125.5)
