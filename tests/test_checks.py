"""Each data check is empty on clean rows and finds a planted fault."""

from pyspark.sql import functions as F

from acoflow.operators import checks as chk

BANDS = "assigned_beneficiaries_low bigint, assigned_beneficiaries_high bigint, msr_at_low double, msr_at_high double"


def test_bands_contiguous(spark):
    clean = [(None, 499, 0.1, 0.1), (500, 999, 0.1, 0.05), (1000, None, 0.05, 0.05)]
    assert chk.check_bands_contiguous(spark.createDataFrame(clean, BANDS)).count() == 0
    faulty = [(None, 499, 0.1, 0.1), (501, 999, 0.1, 0.05), (900, None, 0.04, 0.04)]
    problems = sorted(r["problem"] for r in chk.check_bands_contiguous(spark.createDataFrame(faulty, BANDS)).collect())
    assert problems == ["gap", "open_high", "overlap", "rate_step"] or problems == ["gap", "overlap", "rate_step"]


def test_bands_open_ends_counted(spark):
    two_open = [(None, 499, 0.1, 0.1), (None, 999, 0.1, 0.1), (1000, 2000, 0.1, 0.1)]
    problems = [r["problem"] for r in chk.check_bands_contiguous(spark.createDataFrame(two_open, BANDS)).collect()]
    assert "open_low" in problems and "open_high" in problems


def test_fixed_rate_present(spark):
    df = spark.createDataFrame([("A1", 2025, "Fixed", None), ("A2", 2025, "Fixed", 0.02), ("A3", 2025, "Variable", None)],
                               "aco_id string, performance_year int, msr_type string, fixed_msr_rate double")
    assert [r["aco_id"] for r in chk.check_fixed_rate_present(df).collect()] == ["A1"]


def test_verdicts_agree(spark):
    rows = [("A1", 2025, "Q1", "S", True, "above_msr"), ("A1", 2025, "Q2", "S", True, "below_msr"),
            ("A1", 2025, "Q3", "S", False, "above_msr"), ("A1", 2025, "Q4", "S", None, "no_savings"),
            ("A1", 2025, "Q5", "S", None, None)]
    df = spark.createDataFrame(rows, "aco_id string, performance_year int, period string,"
                                     " benchmark_submission_id string, w boolean, savings_status string")
    got = {r["period"]: r["reason"] for r in chk.check_verdicts_agree(df).collect()}
    assert got == {"Q2": "boolean_true_without_above_msr", "Q3": "above_msr_without_boolean_true",
                   "Q4": "one_populated_one_null"}


def test_member_fact_one_to_one(spark):
    spend = spark.createDataFrame([("m1",), ("m2",), ("m2",), ("m3",)], "member_month_id string")
    fact = spark.createDataFrame([("m1",), ("m2",), ("m2",), ("m4",)], "member_month_id string")
    got = {r["member_month_id"]: (r["spend_rows"], r["fact_rows"]) for r in chk.check_member_fact_one_to_one(spend, fact).collect()}
    assert got == {"m3": (1, 0), "m4": (0, 1)}


def test_weighted_average(spark):
    cols = ("aco_id string, performance_year int, enrollment_type string, risk_score_weight double,"
            " uncapped_risk_ratio double")
    good = [("A1", 2025, c, 0.25, 1.0) for c in ["esrd", "disabled", "aged_dual", "aged_non_dual"]]
    good.append(("A1", 2025, "weighted_average", None, 1.0))
    assert chk.check_weighted_average(spark.createDataFrame(good, cols)).count() == 0
    bad = good[:-1] + [("A1", 2025, "weighted_average", None, 1.01)]
    assert chk.check_weighted_average(spark.createDataFrame(bad, cols)).count() == 1


def test_one_latest_delivery(spark):
    """A submission may ship one annual workbook per benchmark year, but not two for the same one."""
    cells = [("aexpu_table_1", "D1", "D1", year, f"D1-{year}") for year in ("2022", "2023", "2024")]
    cells += [("aexpu_table_1", "STLMT.1", "STLMT.1", "2024", f"settled-{i}") for i in range(2)]
    cells += [("qexpu_table_1", "D2", quarter, None, f"D2-{quarter}") for quarter in ("2025Q1", "2025Q2")]
    schema = "sheet string, submission_id string, period string, benchmark_year string, file_path string"

    def found(rows):
        df = spark.createDataFrame(rows, schema).selectExpr(
            "*", "'A1' aco_id", "'2025' performance_year", "cast(null as date) file_date")
        return [tuple(r)[3:] for r in chk.check_one_latest_delivery(df).collect()]
    assert found(cells * 2) == []
    assert found(cells + [("aexpu_table_1", "D1", "D1", "2024", "again")]) == [(None, "2024", 1, 1)]
    assert found(cells + [("qexpu_table_1", "D2", "2025Q2", None, "again")]) == [("2025Q2", None, 1, 1)]


def test_report_cell_grain(spark, data_dir):
    cells = spark.read.parquet(f"{data_dir}/sf0.001/report_cells.parquet")
    assert chk.check_report_cell_grain(cells).count() == 0
    assert chk.check_report_cell_grain(cells.unionByName(cells.limit(1))).count() == 1


def test_report_marks_errors_and_warnings(spark):
    empty = spark.createDataFrame([], "x int")
    one = spark.createDataFrame([(1,)], "x int")
    rep = {r["check_name"]: r["status"] for r in chk.check_report(
        {"check_one_aco_per_year": one, "check_spine_covered": one, "check_assigned_typed": empty}).collect()}
    assert rep == {"check_one_aco_per_year": "warn", "check_spine_covered": "fail", "check_assigned_typed": "pass"}


def test_flat_rate_reconciles(spark):
    fact = spark.createDataFrame([(2025, f"2025{m:02d}", True, True, 100.0) for m in range(1, 13)],
                                 "year_nbr int, year_month string, has_benchmark boolean, is_assigned boolean,"
                                 " flat_rate double")
    serving = spark.createDataFrame([(2025, "A1", "2025Q4", "S1", 100.0)],
                                    "performance_year int, aco_id string, period string, benchmark_submission_id string,"
                                    " p_pmpm double")

    def inputs(person_years):
        return spark.createDataFrame([("A1", 2025, "2025Q4", "S1", c, person_years)
                                      for c in ["esrd", "disabled", "aged_dual", "aged_non_dual"]],
                                     "aco_id string, performance_year int, period string, benchmark_submission_id string,"
                                     " enrollment_type string, n_total double")
    assert chk.check_flat_rate_reconciles(fact, serving, inputs(1.0)).count() == 0
    flagged = chk.check_flat_rate_reconciles(fact, serving, inputs(2.0)).collect()
    assert len(flagged) == 1 and flagged[0]["ratio"] == 0.5


def test_conformed_sheet_identity(spark):
    table_1 = spark.createDataFrame([("BY1", "A"), ("Benchmark", "L")], "by_label string, section_code string")
    table_2 = spark.createDataFrame([("BY1", "E"), ("BY2", "E")], "by_label string, section_code string")
    right = {"historical_benchmark": table_1, "trend_factors": table_2}
    swapped = {"historical_benchmark": table_2, "trend_factors": table_1}
    assert chk.check_conformed_sheet_identity(right).count() == 0
    assert {r["table_name"] for r in chk.check_conformed_sheet_identity(swapped).collect()} == set(right)


def test_facts_share_projection(spark):
    quarters = spark.createDataFrame(
        [(2025, "A1", "2025Q3", "S1", True), (2025, "A1", "2025Q2", "S1", False), (2026, "A1", "2026Q1", "S2", True)],
        "performance_year int, aco_id string, period string, benchmark_submission_id string, is_serving_projection boolean")

    def member(period):
        return spark.createDataFrame([(2025, True, "A1", period, "S1"), (2024, False, None, None, None)],
                                     "year_nbr int, has_benchmark boolean, benchmark_aco_id string, benchmark_period string,"
                                     " benchmark_submission_id string")
    assert chk.check_facts_share_projection(quarters, member("2025Q3")).count() == 0
    assert [r["year_nbr"] for r in chk.check_facts_share_projection(quarters, member("2025Q2")).collect()] == [2025]
