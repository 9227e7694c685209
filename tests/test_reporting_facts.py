"""Reporting facts and comparisons with the settlement, on small made-up rows worked out by hand."""

import pytest

from acoflow.operators import checks, risk, settlement

COHORTS = ["esrd", "disabled", "aged_dual", "aged_non_dual"]
QUARTER = "aco_id string, performance_year int, period string"
SUBMISSION = f"{QUARTER}, benchmark_submission_id string"
Q1 = ("A1", 2025, "2025Q1", "S1")


def ratio_rows(spark):
    """Ratios 1.0, 1.25, 1.5 and 1.75 with weights 1 to 4."""
    rows = [(*Q1, c, 2.0 + i / 2, 2.0, 1.0 + i / 4, float(i + 1), 1.0, 0.25, 1000.0) for i, c in enumerate(COHORTS)]
    return spark.createDataFrame(rows, f"{SUBMISSION}, enrollment_type string, mean_risk_score double, by3_risk_score double,"
                                       " risk_ratio double, weight double, growth double, o double, m double")


def test_weight_shares_and_the_aggregate_ratio(spark):
    ratios = ratio_rows(spark)
    rows = {r.enrollment_type: r for r in risk.aggregate_risk_ratio(ratios, risk.quarter_risk(ratios)).collect()}
    assert [rows[c].weight_share for c in COHORTS] == pytest.approx([0.1, 0.2, 0.3, 0.4])
    assert {r.aggregate_ratio for r in rows.values()} == {(1.0 + 2 * 1.25 + 3 * 1.5 + 4 * 1.75) / 10}
    assert all(r.is_complete for r in rows.values())
    rest = ratios.where("enrollment_type <> 'esrd'")
    rows = risk.aggregate_risk_ratio(rest, risk.quarter_risk(rest)).collect()
    assert [r.is_complete for r in rows] == [False] * 3 and sum(r.weight_share for r in rows) == pytest.approx(1)


def compared_rows(spark):
    """Settled ratios of A1; A2 has a projection and no settlement, A3 the reverse."""
    keys = "aco_id string, performance_year int, enrollment_type string"
    settled = [("A1", 2025, c, 1.5 + i) for i, c in enumerate(COHORTS)] + [("A3", 2025, "esrd", 1.0)]
    ratios = spark.createDataFrame(settled, f"{keys}, risk_ratio double")
    cap = spark.createDataFrame([("A1", 2025, c, 1.25 + i, 2.0, 1.03, True) for i, c in enumerate(COHORTS)],
                                f"{keys}, final_risk_ratio double, aggregate_ratio double, aggregate_cap double, is_cap_binding boolean")
    printed = spark.createDataFrame([("A1", 2025, c, 1.0 + i, 1.5 + i, 0.25) for i, c in enumerate(COHORTS)]
                                    + [("A1", 2025, "weighted_average", 9.0, None, None)],
                                    f"{keys}, uncapped_risk_ratio double, final_risk_ratio double, risk_score_weight double")
    current = spark.createDataFrame([Q1, Q1, ("A2", 2025, "2025Q1", "S2")], SUBMISSION)
    return risk.risk_vs_settlement(current, ratios, cap, printed), cap


def test_recomputed_ratios_beside_printed_ones(spark):
    rows = {r.enrollment_type: r for r in compared_rows(spark)[0].collect()}
    assert set(rows) == {*COHORTS, "weighted_average"}
    assert {r.aco_id for r in rows.values()} == {"A1"}
    assert all(rows[c].risk_ratio_difference == 0.5 and rows[c].final_risk_ratio_difference == -0.25 for c in COHORTS)
    total = rows["weighted_average"]
    assert (total.settled_risk_ratio, total.printed_uncapped_risk_ratio, total.risk_ratio_difference) == (2.0, 2.5, -0.5)
    assert total.final_risk_ratio_difference is None


def test_each_cohort_gets_its_own_settled_figures(spark):
    columns = [f"{p}_{c}" for p in ("t2_g", "t2_h", "t3_c") for c in COHORTS]
    result = spark.createDataFrame([("A1", 2025, "D1", *map(float, range(12)))],
                                   "aco_id string, performance_year int, submission_id string, "
                                   + ", ".join(f"{c} double" for c in columns))
    blended = spark.createDataFrame([(*Q1, c, 1.0) for c in COHORTS] + [("A2", 2025, "2025Q1", "S2", "esrd", 1.0)],
                                    f"{SUBMISSION}, enrollment_type string, m double")
    found = {(r.aco_id, r.enrollment_type): tuple(r)[6:] for r in settlement.benchmark_vs_settlement(blended, result).collect()}
    assert found == {("A2", "esrd"): (False, None, None, None, None),
                     **{("A1", c): (True, "D1", float(i), 4.0 + i, 8.0 + i) for i, c in enumerate(COHORTS)}}


def test_the_quarter_fact_gathers_every_group_of_columns(spark):
    bare = ("A2", 2025, "2025Q1", "S2")  # a quarter without cohorts, settlement or serving projection
    current = spark.createDataFrame([(*Q1, 0.5), (*bare, 0.25)], f"{SUBMISSION}, r double")
    serving = spark.createDataFrame([Q1[:3]], QUARTER)
    pairings = spark.createDataFrame([(*q, "Fixed", 0.02, False) for q in (Q1, bare) for _ in COHORTS],
                                     f"{SUBMISSION}, msr_type string, fixed_msr_rate double, is_agreement_defaulted boolean")
    basis = spark.createDataFrame([(2025, "mixed")], "performance_year int, risk_score_basis string")
    compared, cap = compared_rows(spark)
    ratios = ratio_rows(spark)
    outcomes = spark.createDataFrame([(*Q1, 0.5, True, "D1"), (*bare, 0.25, False, None)],
                                     f"{SUBMISSION}, r double, is_settled boolean, settlement_submission_id string")
    fact = risk.aco_quarter_fact(current, serving, risk.quarter_risk(ratios), ratios, pairings, basis, compared, cap, outcomes)
    assert len(set(fact.columns)) == len(fact.columns)
    rows = {r.aco_id: r.asDict() for r in fact.collect()}
    assert set(rows) == {"A1", "A2"}
    a1, a2 = rows["A1"], rows["A2"]
    expected = {"r": 0.5, "is_serving_projection": True, "msr_type": "Fixed", "fixed_msr_rate": 0.02, "risk_score_basis": "mixed",
                "mean_risk_score_aged_dual": 3.0, "by3_risk_score_esrd": 2.0, "risk_ratio_disabled": 1.25, "weight_aged_non_dual": 4.0,
                "aggregate_ratio": 1.5, "is_cap_binding": True, "settled_risk_ratio_disabled": 2.5,
                "settled_final_risk_ratio_disabled": 2.25, "settled_minus_printed_risk_ratio_esrd": 0.5,
                "printed_weighted_risk_ratio": 2.5, "settled_aggregate_ratio": 2.0, "settled_is_cap_binding": True,
                "settled_minus_projected_risk_ratio": 0.5, "is_settled": True, "settlement_submission_id": "D1"}
    assert {k: a1[k] for k in expected} == expected
    assert a1["cap_factor"] == pytest.approx(1.03 / 1.5)
    kept = {"r": 0.25, "is_serving_projection": False, "msr_type": "Fixed", "risk_score_cap": 0.03, "cap_upper_bound": 1.03,
            "aggregate_ratio": None, "settled_aggregate_ratio": None, "is_settled": False}
    assert {k: a2[k] for k in kept} == kept


def test_the_settled_month_of_a_direct_match_counts(spark):
    months = spark.createDataFrame(
        [("A0", 2025, "old", "202501", "esrd", 9.0, "p", "cclf_beneficiary_xref"), ("A2", 2025, "p", "202501", "disabled", 2.0, "p", "direct"),
         ("A1", 2025, "p", "202501", "aged_dual", 1.0, "p", "direct"), ("A1", 2025, "p", "202501", "aged_dual", 1.0, "p", "direct"),
         ("A1", 2025, "x", "202501", "esrd", 3.0, None, None)],
        "aco_id string, performance_year int, bene_mbi_id string, year_month string, enrollment_type string, risk_score double,"
        " person_id string, mbi_crosswalk_source string")
    keys = "aco_id string, performance_year int, enrollment_type string"
    ratios = spark.createDataFrame([("A1", 2025, "aged_dual", 1.1), ("A2", 2025, "disabled", 1.2)], f"{keys}, risk_ratio double")
    cap = spark.createDataFrame([("A1", 2025, "aged_dual", 1.05)], f"{keys}, final_risk_ratio double")
    result = spark.createDataFrame([("A1", 2025, 1200.0, 12.0, 24.0, 36.0, 48.0)], "aco_id string, performance_year int, t2_i double, "
                                   + ", ".join(f"t2_g_{c} double" for c in COHORTS))
    lookup = risk.settled_member_lookup(months, ratios, cap, result)
    fact = spark.createDataFrame([("m1", "p", "202501"), ("m2", "p", "202502")], "member_month_id string, person_id string, year_month string")
    rows = {r.member_month_id: tuple(r)[2:] for r in risk.member_month_settlement(fact, lookup).collect()}
    assert rows == {"m1": ("A1", "aged_dual", 1.0, 1.1, 1.05, 100.0, 3.0), "m2": (None,) * 7}


def test_spine_months_without_a_risk_row_are_reported(spark):
    columns = "person_id string, data_source string, year_month string"
    spine = spark.createDataFrame([("p", "s", "202501"), ("p", "t", "202501"), ("p", "s", "202502")], columns)
    covered = spark.createDataFrame([("p", "s", "202501"), ("q", "t", "202501")], columns)
    assert sorted(tuple(r) for r in checks.check_spine_covered(spine, covered).collect()) == [("p", "s", "202502"), ("p", "t", "202501")]
