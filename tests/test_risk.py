"""Risk caps: single factor, per-cohort clip, settled cap, member rates."""

import pytest

from acoflow.operators import risk as rsk
from acoflow.operators import settlement as stl

RATIO_COLS = ("aco_id string, performance_year int, period string, benchmark_submission_id string,"
              " enrollment_type string, weight double, risk_ratio double, growth double, o double, m double")
COHORTS = ["esrd", "disabled", "aged_dual", "aged_non_dual"]


def _quarters(spark, ratios, weights=None):
    weights = weights or [1.0] * len(ratios)
    rows = [("A1", 2025, "2025Q1", "S1", c, w, r, 1.0, 0.25, 1000.0)
            for c, r, w in zip(COHORTS, ratios, weights)]
    return rsk.quarter_risk(spark.createDataFrame(rows, RATIO_COLS)).first()


def test_single_factor_binding(spark):
    q = _quarters(spark, [1.5, 1.25, 1.25, 1.25])
    assert q["aggregate_ratio"] == 1.3125
    assert q["cap_factor"] == 0.7847619047619048 and q["is_cap_binding"] is True


@pytest.mark.parametrize("ratio", [0.875, 1.03])
def test_single_factor_not_binding(spark, ratio):
    q = _quarters(spark, [ratio] * 4)
    assert q["cap_factor"] == 1.0 and q["is_cap_binding"] is False


def test_missing_ratio_makes_aggregate_null(spark):
    q = _quarters(spark, [1.5, None, 1.25, 1.25])
    assert q["aggregate_ratio"] is None and q["cap_factor"] is None and q["capped_benchmark"] is None
    assert q["cms_capped_benchmark"] is None


def test_per_cohort_clip_only_when_binding(spark):
    q = _quarters(spark, [1.5, 1.25, 1.25, 1.25])
    assert q["cms_capped_benchmark"] == pytest.approx(4 * 0.25 * 1000.0 * 1.03)
    q = _quarters(spark, [1.2, 0.9, 0.9, 0.9])
    assert q["is_cap_binding"] is False
    assert q["cms_capped_benchmark"] == pytest.approx(0.25 * 1000.0 * (1.2 + 0.9 * 3))


SETTLED = ("aco_id string, performance_year int, enrollment_type string, eligible_months bigint,"
           " scored_months bigint, person_years double, mean_risk_score double, mean_demographic_score double,"
           " risk_ratio double, demographic_ratio double, historical_benchmark double")


def test_settled_cap_example(spark):
    rows = [("A1", 2025, "esrd", 12, 12, 1.0, 2.0, 1.0, 2.0, 1.0, 100.0),
            ("A1", 2025, "disabled", 12, 12, 1.0, 1.0, 1.0, 1.0, 1.0, 100.0)]
    out = {r["enrollment_type"]: r for r in stl.settlement_risk_cap(spark.createDataFrame(rows, SETTLED)).collect()}
    assert out["esrd"]["aggregate_cap"] == 1.03
    assert out["esrd"]["final_risk_ratio"] == 1.03 and out["disabled"]["final_risk_ratio"] == 1.0
    assert out["esrd"]["is_cap_binding"] is True


def test_settled_weights_null_when_benchmark_missing(spark):
    rows = [("A1", 2025, "esrd", 12, 12, 1.0, 2.0, 1.0, 2.0, 1.0, None),
            ("A1", 2025, "disabled", 12, 12, 1.0, 1.0, 1.0, 1.0, 1.0, 100.0)]
    out = stl.settlement_risk_cap(spark.createDataFrame(rows, SETTLED)).collect()
    assert all(r["weight"] is None and r["final_risk_ratio"] is None for r in out)


def test_member_rates_example(spark):
    spend = spark.createDataFrame([("m1", 1, "p1", "ds", "k", "202501", 2025, 5000.0, 5000.0)],
                                  "member_month_id string, member_month_sk bigint, person_id string, data_source string,"
                                  " patient_source_key string, year_month string, year_nbr int, total_paid double,"
                                  " medical_paid double")
    risk = spark.createDataFrame([("p1", "ds", "202501", True, "esrd", 1.5)],
                                 "person_id string, data_source string, year_month string, is_assigned boolean,"
                                 " enrollment_type string, risk_score double")
    serving = spark.createDataFrame([(2025, "A1", "2025Q4", "S1", 3000.0)],
                                    "performance_year int, aco_id string, period string, benchmark_submission_id string,"
                                    " p_pmpm double")
    rates = spark.createDataFrame([(2025, "esrd", 3000.0, 4000.0, 1.25, 0.5)],
                                  "performance_year int, enrollment_type string, flat_rate double, cohort_rate double,"
                                  " by3_risk_score double, cap_factor double")
    r = rsk.member_month_benchmark(spend, risk, serving, rates).first()
    assert r["risk_adjusted_rate"] == 4800.0 and r["capped_rate"] == 2400.0
    assert r["flat_variance"] == 2000.0 and r["has_benchmark"] is True
