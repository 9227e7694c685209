"""Benchmark blend, mean benchmark, savings rate and verdicts on small hand-built rows."""

import pytest
from pyspark.sql import functions as F

from acoflow.operators import projection as proj

KEYS = "aco_id string, performance_year int, period string, benchmark_submission_id string, enrollment_type string"


def test_blend_example(spark):
    df = spark.createDataFrame([("A1", 2025, "2025Q1", "S1", "esrd", 100.0, 125.0, 200.0, 220.0, 0.25, 0.75, 1.0625,
                                 1000.0, 30.0, 200.0)],
                               KEYS + ", a double, b double, d double, e double, g double, h double, j double,"
                                      " l double, n double, n_total double")
    r = proj.blended_benchmark(df).first()
    assert r["i"] == 1.1375000000000002
    assert r["k"] == 1.1125
    assert r["m"] == 1112.5
    assert r["o"] == 0.15
    assert r["is_calculable"] is True


def test_blend_zero_divisor_gives_null(spark):
    df = spark.createDataFrame([("A1", 2025, "2025Q1", "S1", "esrd", 0.0, 125.0, 200.0, 220.0, 0.25, 0.75, 1.0,
                                 1000.0, 30.0, 0.0)],
                               KEYS + ", a double, b double, d double, e double, g double, h double, j double,"
                                      " l double, n double, n_total double")
    r = proj.blended_benchmark(df).first()
    assert r["c"] is None and r["m"] is None and r["o"] is None and r["is_calculable"] is False


def test_mean_benchmark_fixed_order_and_missing_cohort(spark):
    rows = [("A1", 2025, "2025Q1", "S1", c, o, m) for c, o, m in
            [("esrd", 0.1, 1000.0), ("disabled", 0.2, 2000.0), ("aged_dual", 0.3, 3000.0), ("aged_non_dual", 0.4, 4000.0)]]
    rows += [("A1", 2025, "2025Q1", "S2", c, 0.25, 10.0) for c in ["esrd", "disabled", "aged_dual"]]
    df = spark.createDataFrame(rows, KEYS + ", o double, m double")
    got = {r["benchmark_submission_id"]: r["p"] for r in proj.mean_benchmark(df).collect()}
    assert got == {"S1": 3000.0, "S2": None}


BANDS = [(None, 999, "0.0870000000", "0.0870000000"), (1000, 2999, "0.0870000000", "0.0500000000"),
         (3000, None, "0.0200000000", "0.0200000000")]


def _msr(spark, s_values, msr_type="Variable", rate=None):
    bands = spark.createDataFrame(BANDS, "assigned_beneficiaries_low bigint, assigned_beneficiaries_high bigint,"
                                         " msr_at_low string, msr_at_high string").select(
        "assigned_beneficiaries_low", "assigned_beneficiaries_high", F.col("msr_at_low").cast("decimal(38,10)"),
        F.col("msr_at_high").cast("decimal(38,10)"))
    q = spark.createDataFrame([("A1", 2025, f"2025Q{i + 1}", s) for i, s in enumerate(s_values)],
                              "aco_id string, performance_year int, period string, s double")
    settings = spark.createDataFrame([("A1", 2025, f"2025Q{i + 1}", "S1", msr_type, rate) for i in range(len(s_values))],
                                     "aco_id string, performance_year int, period string,"
                                     " benchmark_submission_id string, msr_type string, fixed_msr_rate double")
    out = proj.minimum_savings_rate(q, settings, bands).orderBy("period").collect()
    return [(r["u"], r["msr_basis_applied"]) for r in out]


def test_msr_interpolation_and_open_bands(spark):
    got = _msr(spark, [1500.0, 500.0, 10000.0, None])
    assert got[0] == (0.07774537268634317, "variable")
    assert got[1] == (0.087, "variable")
    assert got[2] == (0.02, "variable")
    assert got[3] == (None, None)


def test_msr_fixed_election_from_5000(spark):
    got = _msr(spark, [4999.0, 5000.0], "Fixed", 0.015)
    assert got == [(0.02, "variable"), (0.015, "fixed")]


def test_savings_status_and_verdicts(spark):
    mean = spark.createDataFrame([("A1", 2025, f"2025Q{i}", "S1", 3000.0) for i in (1, 2, 3)] +
                                 [("A1", 2025, "2025Q4", "S1", None)],
                                 "aco_id string, performance_year int, period string, benchmark_submission_id string, p double")
    msr = spark.createDataFrame([("A1", 2025, f"2025Q{i}", "S1", 1000.0, 0.087, "variable") for i in (1, 2, 3, 4)],
                                "aco_id string, performance_year int, period string, benchmark_submission_id string,"
                                " s double, u double, msr_basis_applied string")
    qi = spark.createDataFrame([("A1", 2025, "2025Q1", 2700.0), ("A1", 2025, "2025Q2", 2970.0),
                                ("A1", 2025, "2025Q3", 3300.0), ("A1", 2025, "2025Q4", 2700.0)],
                               "aco_id string, performance_year int, period string, q double")
    deliveries = spark.createDataFrame([("A1", 2025, "S1", True)],
                                       "aco_id string, performance_year int, benchmark_submission_id string,"
                                       " is_latest_benchmark_submission boolean")
    out = {r["period"]: r for r in proj.projected_savings(mean, msr, qi, deliveries).collect()}
    assert out["2025Q1"]["savings_status"] == "above_msr" and out["2025Q1"]["w"] is True
    assert out["2025Q2"]["savings_status"] == "below_msr" and out["2025Q2"]["w"] is False
    assert out["2025Q3"]["savings_status"] == "no_savings" and out["2025Q3"]["v"] is False
    assert out["2025Q4"]["savings_status"] is None and out["2025Q4"]["w"] is None
    assert out["2025Q4"]["is_calculable"] is False
