"""Each check passes consistent rows and reports the one that is planted to break its rule."""

import pytest

from acoflow.functions.cohorts import COHORTS
from acoflow.operators import checks as chk
from acoflow.operators.settlement import SAVINGS_OUTCOMES


@pytest.fixture
def table(spark):
    return lambda schema, *rows: spark.createDataFrame(list(rows), schema)


def values(df, *columns):
    return sorted(tuple(row) for row in df.select(*columns).collect())


def test_generic_checks(table):
    rows = table("id long, kind string", (1, "a"), (2, "b"), (2, "b"), (3, None))
    assert values(chk.check_not_null(rows, ["id", "kind"]), "id") == [(3,)]
    assert values(chk.check_unique(rows, "id"), "id", "row_count") == [(2, 2)]
    assert values(chk.check_grain(rows, ["id", "kind"], rows.id < 2), "id") == []
    assert values(chk.check_accepted_values(rows, "kind", ["b"]), "id") == [(1,)]
    assert values(chk.check_references(rows, "id", table("key long", (1,), (2,)), "key"), "id") == [(3,)]
    assert values(chk.check_expression(rows, rows.id < 3), "id") == [(3,)]


REGIONAL = ("file_path string, metric string, quarter_num int, value_numeric double, is_latest_quarter boolean,"
            " period_type string")


def regional_file(path, last, flagged, metric="regional_expenditure"):
    return [(path, metric, q, 1.0 if q <= last else None, q == flagged, "quarter") for q in (1, 2, 3, 4)]


def test_latest_quarter(table):
    rows = table(REGIONAL, *regional_file("good", 2, 2), *regional_file("none", 2, 0), *regional_file("early", 3, 2),
                 *regional_file("blank", 2, 3))
    assert values(chk.check_latest_quarter(rows), "file_path", "problem") == [
        ("blank", "partly_blank"), ("early", "not_last"), ("none", "absent")]


def test_regional_sections(table):
    rows = table(REGIONAL, *regional_file("good", 2, 2), *regional_file("good", 2, 2, "national_weight"),
                 *regional_file("bad", 2, 2), *regional_file("bad", 1, 2, "national_weight"),
                 *regional_file("bare", 0, 0))
    assert {path for path, in values(chk.check_regional_quarters_agree(rows), "file_path")} == {"bad"}
    assert values(chk.check_regional_quarter_reported(rows), "file_path") == [("bare",)]


def test_assigned_months_come_from_their_own_year(table):
    rows = table("person_id string, data_source string, year_month string, is_assigned boolean, file_name string,"
                 " report_year int, delivery_year int",
                 ("good", "s", "202501", True, "f", 2025, 2025), ("unassigned", "s", "202501", False, "f", 2024, 2024),
                 ("other year", "s", "202501", True, "f", 2024, 2025), ("late package", "s", "202501", True, "f", 2025, 2026))
    pins = table("report_year int, pinned_delivery_year int", (2025, 2025))
    assert values(chk.check_assigned_own_year(rows, pins), "person_id") == [("late package",), ("other year",)]


def test_flag_decides_cohort(table):
    flag = "assignment_list_enroll_flag"
    rows = table("person_id string, data_source string, year_month string, is_assigned boolean, enroll_flag int,"
                 " enrollment_type string, enrollment_type_source string",
                 ("good", "s", "202501", True, 1, "esrd", flag), ("no flag", "s", "202501", True, 9, "esrd", "eligibility"),
                 ("source", "s", "202501", True, 1, "esrd", "eligibility"), ("cohort", "s", "202501", True, 2, "esrd", flag))
    assert values(chk.check_flag_decides_cohort(rows), "person_id") == [("cohort",), ("source",)]


def test_member_rates_reconcile(table):
    columns = ("year_nbr int, enrollment_type string, cohort_rate double, risk_score double, by3_risk_score double,"
               " cap_factor double, risk_adjusted_rate double, capped_rate double, has_benchmark boolean")
    good = [(2025, "esrd", 100.0, score, 2.0, 0.5, 50 * score, 25 * score, True) for score in (1.0, 3.0)]
    bad = (2025, "disabled", 100.0, 1.0, 2.0, 0.5, 51.0, 26.0, True)
    two_rates = (2025, "esrd", 90.0, 1.0, 2.0, 0.5, 45.0, 22.5, True)
    for check in (chk.check_risk_rate_reconciles, chk.check_capped_rate_reconciles):
        assert values(check(table(columns, *good, bad)), "enrollment_type") == [("disabled",)]
        assert values(check(table(columns, *good, two_rates)), "enrollment_type") == [("esrd",)]


MAPPED = ("table_code string, section_key string, row_kind string, column_key string, enrollment_type string,"
          " aco_id string, performance_year int, file_path string, row_num long, value_text string, value_numeric double,"
          " is_placeholder boolean, is_preferred_submission boolean")


def test_settlement_cells(table):
    book = [(*place, "A1", 2025, "book", i, "1", 1.0, False, True) for i, place in enumerate(chk._field_entries())]
    assert chk.check_settlement_present(table(MAPPED, *book)).count() == 0
    assert chk.check_settlement_mapped(table(MAPPED, *book)).count() == 0
    assert values(chk.check_settlement_present(table(MAPPED, *book[1:])), "section_key", "enrollment_type") == [
        (book[0][1], book[0][4])]
    extra = ("3", "ZZZ", "CODE", "PY", "total", "A1", 2025, "book", 999, "n.a", None, False, True)
    totals = [("3", section, "CODE", "PY", "total", *extra[5:8], row, "1", 1.0, False, True) for section, row in (("C", 997), ("E1", 998))]
    assert values(chk.check_settlement_mapped(table(MAPPED, *book, *totals, extra)), "row_num") == [(998,), (999,)]
    assert values(chk.check_settlement_numeric(table(MAPPED, *book, extra)), "row_num") == [(999,)]


def settled(table, **changed):
    """One settled organisation-year whose figures are all one, but for those named."""
    names = {source for _, source in SAVINGS_OUTCOMES} | {"t3_f", "t2_i", "t3_mm", "t3_hh", "t3_kk"}
    names |= {f"{place}_{c}" for place in ("t2_a", "t2_c", "t2_g", "t2_h", "t3_c", "t3_d") for c in COHORTS}
    figures = dict.fromkeys(sorted(names), 1.0) | {"t3_hh": 2.0} | changed
    return table("aco_id string, performance_year int, " + ", ".join(f"{n} double" for n in figures),
                 ("A1", 2025, *figures.values()))


def test_settlement_identities(table):
    keys = "aco_id string, performance_year int, enrollment_type string"
    risk = table(f"{keys}, final_risk_ratio double", *(("A1", 2025, c, 1.0) for c in COHORTS))
    history = table(f"{keys}, historical_benchmark double", *(("A1", 2025, c, 1.0) for c in COHORTS))
    assert chk.check_settlement_identities(settled(table), risk, history).count() == 0
    broken = chk.check_settlement_identities(settled(table, t2_c_esrd=1.1, t3_kk=0.5), risk, history)
    assert values(broken, "identity") == [("mm_hh_kk",), ("t2c_a1i",)]


def test_settlement_carried(table):
    outcomes = {name: 2.0 if source == "t3_hh" else 1.0 for name, source in SAVINGS_OUTCOMES}
    outcomes |= {"settlement_savings_percentage": 0.0, "settlement_savings_percentage_difference": -0.25, "r": 0.25}
    savings = table("aco_id string, performance_year int, " + ", ".join(f"{n} double" for n in outcomes),
                    ("A1", 2025, *outcomes.values()))
    benchmark = table("aco_id string, performance_year int, enrollment_type string, settlement_updated_benchmark double,"
                      " settlement_beneficiary_proportion double, settlement_per_capita_expenditure double",
                      *(("A1", 2025, c, 1.0, 1.0, 1.0) for c in COHORTS))
    assert chk.check_settlement_carried(savings, benchmark, settled(table)).count() == 0
    found = chk.check_settlement_carried(savings, benchmark, settled(table, t2_h_disabled=0.5))
    assert values(found, "fact", "column_name", "mismatch_count") == [
        ("projected_benchmark", "settlement_beneficiary_proportion", 1)]


def test_staged_sheet_identity(table):
    rows = table("sheet string, benchmark_year string, period string, submission_id string",
                 ("bnmrk_table_1", None, "D1", "D1"), ("aexpu_table_1", "2024", "D1", "D1"),
                 ("qexpu_table_1", None, "2025Q1", "D1"), ("qexpu_table_2", None, "D1", "D1"))
    assert values(chk.check_staged_sheet_identity(rows), "sheet") == [("qexpu_table_2",)]


def test_risk_scores_complete(table):
    grid = [("A1", 2025, "book", c, by, 1.0, 1.0, 1.0, True) for c in COHORTS for by in ("BY1", "BY2", "BY3")]
    schema = ("aco_id string, performance_year int, file_path string, enrollment_type string, by_label string,"
              " aco_risk_score double, risk_ratio_to_by3 double, national_mean_risk_score double, is_latest_submission boolean")
    assert chk.check_risk_scores_complete(table(schema, *grid)).count() == 0
    blank = (*grid[1][:5], None, 1.0, 1.0, True)
    assert values(chk.check_risk_scores_complete(table(schema, blank, *grid[2:])), "by_label", "problem") == [
        ("BY1", "missing"), ("BY2", "null_value")]


def test_deliveries_pair(table):
    keys = "aco_id string, performance_year int"
    deliveries = table(f"{keys}, submission_id string", ("A1", 2025, "D1"), ("A2", 2025, "D2"))
    annual = table(f"{keys}, submission_id string, benchmark_year_label string", ("A1", 2025, "D1", "BY3"), ("A2", 2025, "D2", "BY2"))
    assert values(chk.check_annual_shares_delivery(deliveries, annual), "submission_id") == [("D2",)]
    quarters = table(f"{keys}, period string, is_latest_submission boolean", ("A1", 2025, "2025Q1", True), ("A3", 2025, "2025Q2", True))
    assert values(chk.check_deliveries_pair(quarters, deliveries), "problem", "item") == [
        ("benchmark_without_quarter", "D2"), ("quarter_without_benchmark", "2025Q2")]


def test_projection_rows_complete(table):
    keys = "aco_id string, performance_year int, period string, benchmark_submission_id string"
    good, short, odd = (("A1", 2025, f"2025Q{i}", "D1") for i in (1, 2, 3))
    blended = table(f"{keys}, enrollment_type string, m double, is_calculable boolean",
                    *((*key, c, 1.0, True) for key in (good, odd) for c in COHORTS), (*short, "esrd", None, True))
    savings = table(f"{keys}, p double, r double, savings_status string, is_calculable boolean",
                    (*good, 1.0, 0.1, "above_msr", True), (*short, None, None, None, False), (*odd, None, 0.1, None, False))
    pairings = table(keys, good, short, odd)
    assert values(chk.check_pairings_complete(pairings, blended, savings), "period", "cohort_rows") == [("2025Q2", 1)]
    assert values(chk.check_calculable_flag(blended, savings), "fact", "period") == [
        ("cohort_benchmark", "2025Q2"), ("savings", "2025Q3")]


def test_settled_risk_agrees(table):
    keys = "aco_id string, performance_year int, enrollment_type string"
    members = table("settled_aco_id string, year_month string, settled_enrollment_type string,"
                    " settled_final_risk_ratio double, settled_risk_score double",
                    *(("A1", "202501", c, 1.1, 2.0) for c in COHORTS))
    cap = table(f"{keys}, final_risk_ratio double", *(("A1", 2025, c, 1.2 if c == "esrd" else 1.1) for c in COHORTS))
    ratios = table(f"{keys}, eligible_months long, mean_risk_score double",
                   *(("A1", 2025, c, 1, 2.5 if c == "disabled" else 2.0) for c in COHORTS))
    assert values(chk.check_member_settlement_agrees(members, cap, ratios), "enrollment_type") == [("disabled",), ("esrd",)]
    printed = table("enrollment_type string, settled_risk_ratio double, printed_uncapped_risk_ratio double,"
                    " settled_final_risk_ratio double, printed_final_risk_ratio double",
                    ("esrd", 1.0, 1.00001, 1.0, None), ("disabled", 1.0, 1.001, 1.0, 1.0))
    assert values(chk.check_risk_table_reproduced(printed), "enrollment_type") == [("disabled",)]
