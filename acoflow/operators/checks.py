"""Data checks: each returns the violating rows; empty means pass.

Checks run on built tables in production, so they are ordinary Spark
queries: aggregates, anti joins and filters. `ERROR` checks fail a build;
`WARN` checks stay visible without failing it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acoflow.functions.cohorts import COHORTS, cohort_of_label, flag_cohort
from acoflow.functions.maths import fixed_sum
from acoflow.functions.ordering import delivery_order
from acoflow.operators.projection import quarter_number
from acoflow.operators.settlement import SAVINGS_OUTCOMES
from acoflow.operators.settlement_fields import (HISTORY_BENCHMARK_FIELDS, HISTORY_FIELDS, RENORMALIZATION_BLOCKS,
                                                 RISK_FIELDS, TEXT_SECTIONS, UNREAD_TOTALS, result_places)

ERROR, WARN = "error", "warn"


# Generic checks declared per table.
def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)


def check_unique(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("row_count")).filter("row_count > 1")


def check_grain(df: DataFrame, cols: list[str], where: Column | None = None) -> DataFrame:
    src = df.filter(where) if where is not None else df
    return src.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count")).filter("row_count > 1")


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def check_references(df: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    return df.filter(F.col(col).isNotNull()).join(parent.select(F.col(key).alias(col)), col, "left_anti")


def check_expression(df: DataFrame, expr: Column, where: Column | None = None) -> DataFrame:
    src = df.filter(where) if where is not None else df
    return src.filter(~F.coalesce(expr, F.lit(False)))


def _rel_differs(a: Column, b: Column, tol: float, floor_one: bool = True) -> Column:
    scale = F.greatest(F.lit(1.0), F.abs(a), F.abs(b)) if floor_one else F.greatest(F.abs(a), F.abs(b))
    return F.abs(a - b) > F.lit(tol) * scale


# Report workbooks.
def check_report_cell_grain(cells: DataFrame) -> DataFrame:
    keys = ["sheet", "file_path", "row_num", "column_group_label", "column_label"]
    return check_grain(cells, keys).withColumnRenamed("row_count", "cell_count")


def check_cohorts_mapped(cells: DataFrame) -> DataFrame:
    sheet, sec = F.col("sheet"), F.col("section_code")
    with_fallback = (((sheet == "bnmrk_table_1") & sec.isin("C", "D", "L")) | sheet.isin("bnmrk_table_4", "bnmrk_table_6", "qexpu_table_2"))
    typed = sheet.isin("aexpu_table_1", "qexpu_table_1") & F.upper(F.trim("section_label")).contains("ENROLLMENT TYPE")
    cohort = (F.when(with_fallback, cohort_of_label("row_label", "section_label"))
              .when(typed, cohort_of_label("row_label", with_total_fallback=False)))
    return (cells.filter(with_fallback | typed).filter(cohort == "unmapped")
            .groupBy("sheet", "row_label").agg(F.count(F.lit(1)).alias("cell_count")))


def check_one_latest_delivery(cells: DataFrame) -> DataFrame:
    """Ranking windows without exactly one latest file, or with two files of one submission.

    Quarterly sheets have a window per period and annual workbooks one per
    benchmark year, since one delivery ships a workbook for each.
    """
    annual, quarterly = F.col("sheet") == "aexpu_table_1", F.col("sheet").startswith("qexpu")
    files = (cells.filter(~annual | ~F.coalesce(F.col("submission_id").startswith("STLMT."), F.lit(False)))
             .groupBy("sheet", "aco_id", "performance_year", "submission_id", "file_path")
             .agg(*[F.max(c).alias(c) for c in ("period", "benchmark_year", "file_date")])
             .withColumn("period", F.when(quarterly, F.col("period")))
             .withColumn("benchmark_year", F.when(annual, F.col("benchmark_year"))))
    keys = ["sheet", "aco_id", "performance_year", "period", "benchmark_year"]
    newest_first = Window.partitionBy(*keys).orderBy(*delivery_order())
    of_submission = Window.partitionBy(*keys, "submission_id").orderBy("file_path")
    ranked = (files.withColumn("_rank", F.rank().over(newest_first))
              .withColumn("_nth", F.row_number().over(of_submission)))
    return (ranked.groupBy(*keys).agg(F.count(F.when(F.col("_rank") == 1, 1)).alias("latest_file_count"),
                                      F.count(F.when(F.col("_nth") == 2, 1)).alias("shared_submission_count"))
            .filter((F.col("latest_file_count") != 1) | (F.col("shared_submission_count") > 0)))


def check_delivery_dating(ranked_files: DataFrame) -> DataFrame:
    keys = ["sheet", "aco_id", "performance_year", "period"]
    return (ranked_files.groupBy(*keys).agg(
        F.countDistinct(F.when(F.col("file_date").isNotNull(), F.col("file_path"))).alias("dated_file_count"),
        F.countDistinct(F.when(F.col("file_date").isNull(), F.col("file_path"))).alias("undated_file_count"))
        .filter((F.col("dated_file_count") > 0) & (F.col("undated_file_count") > 0)))


def check_one_file_per_base_year(annual: DataFrame) -> DataFrame:
    return (annual.filter(F.col("is_latest_submission"))
            .groupBy("aco_id", "performance_year", "benchmark_year_label")
            .agg(F.countDistinct("file_path").alias("file_count")).filter("file_count > 1"))


def check_base_ratio_is_one(risk_scores: DataFrame) -> DataFrame:
    return (risk_scores.filter((F.col("by_label") == "BY3") & F.col("enrollment_type").isin(*COHORTS)
                               & ~F.col("risk_ratio_to_by3").eqNullSafe(F.lit(1.0)))
            .select("file_path", "enrollment_type", "risk_ratio_to_by3"))


def check_risk_sheets_paired(cells: DataFrame) -> DataFrame:
    t1 = (F.col("sheet") == "bnmrk_table_1") & F.col("section_code").isin("C", "D")
    t4 = F.col("sheet") == "bnmrk_table_4"
    return (cells.filter(t1 | t4).groupBy("file_path")
            .agg(F.max(t1.cast("int")).cast("boolean").alias("has_table_1"),
                 F.max(t4.cast("int")).cast("boolean").alias("has_table_4"))
            .filter(F.col("has_table_1") != F.col("has_table_4")))


def check_latest_quarter(regional: DataFrame) -> DataFrame:
    """Regional files whose flagged latest quarter is multiple, absent, partly blank or not the last.

    One row per (file, problem) with the flagged quarters and the last
    quarter that carries a number in any section.
    """
    q = regional.filter(F.col("period_type") == "quarter")
    per_file = q.groupBy("file_path").agg(
        F.countDistinct(F.when(F.col("is_latest_quarter"), F.col("quarter_num"))).alias("flagged_quarter_count"),
        F.max(F.when(F.col("is_latest_quarter"), F.col("quarter_num"))).alias("flagged_quarter"),
        F.max(F.when(F.col("value_numeric").isNotNull(), F.col("quarter_num"))).alias("last_reported_quarter"),
        F.count(F.when(F.col("is_latest_quarter") & F.col("value_numeric").isNull()
                       & (F.col("metric") != "unmapped"), 1)).alias("blank_flagged_cells"))
    problems = F.array_compact(F.array(
        F.when(F.col("flagged_quarter_count") > 1, F.lit("multiple")),
        F.when(F.col("flagged_quarter_count") == 0, F.lit("absent")),
        F.when(F.col("blank_flagged_cells") > 0, F.lit("partly_blank")),
        F.when(F.col("last_reported_quarter") > F.col("flagged_quarter"), F.lit("not_last"))))
    return (per_file.select("*", F.explode(problems).alias("problem"))
            .select("file_path", "problem", "flagged_quarter_count", "flagged_quarter", "last_reported_quarter",
                    "blank_flagged_cells"))


# Configuration and projection.
def check_agreement_configured(pairings: DataFrame) -> DataFrame:
    return pairings.filter(F.col("is_agreement_defaulted")).select("aco_id", "performance_year").distinct()


def check_fixed_rate_present(agreements: DataFrame) -> DataFrame:
    return (agreements.filter((F.col("msr_type") == "Fixed") & F.col("fixed_msr_rate").isNull())
            .select("aco_id", "performance_year", "msr_type", "fixed_msr_rate"))


def check_bands_contiguous(bands: DataFrame) -> DataFrame:
    """Bands inverted, gapped, overlapping, stepped in rate, or without one open band at each end.

    Bands are configuration (size checked when loaded), so one ordered
    window over the whole table is small.
    """
    lo, hi = "assigned_beneficiaries_low", "assigned_beneficiaries_high"
    w = Window.orderBy(F.col(lo).asc_nulls_first(), F.col(hi).asc_nulls_last())
    b = bands.withColumn("_next_low", F.lead(lo).over(w)).withColumn("_next_rate", F.lead("msr_at_low").over(w))
    nxt = F.col("_next_low")
    probs = F.array_compact(F.array(
        F.when(F.col(lo) > F.col(hi), F.lit("inverted")),
        F.when(nxt > F.col(hi) + 1, F.lit("gap")),
        F.when(nxt < F.col(hi) + 1, F.lit("overlap")),
        F.when(F.col("_next_rate").isNotNull() & (F.col("_next_rate") != F.col("msr_at_high")), F.lit("rate_step"))))
    per_band = b.select(F.explode(probs).alias("problem"), lo, hi)
    opens = bands.agg(F.count(F.when(F.col(lo).isNull(), 1)).alias("_nl"), F.count(F.when(F.col(hi).isNull(), 1)).alias("_nh"))
    open_rows = opens.select(F.explode(F.array_compact(F.array(
        F.when(F.col("_nl") != 1, F.lit("open_low")), F.when(F.col("_nh") != 1, F.lit("open_high"))))).alias("problem"),
        F.lit(None).cast("bigint").alias(lo), F.lit(None).cast("bigint").alias(hi))
    return per_band.unionByName(open_rows)


def check_proportions_sum(blended: DataFrame) -> DataFrame:
    keys = ["aco_id", "performance_year", "period", "benchmark_submission_id"]
    g = blended.groupBy(*keys).agg(*[F.max(F.when(F.col("enrollment_type") == c, F.col("o"))).alias(f"_o_{c}")
                                     for c in COHORTS])
    s = fixed_sum([F.col(f"_o_{c}") for c in COHORTS])
    return g.select(*keys, s.alias("proportion_sum")).filter(
        F.col("proportion_sum").isNotNull() & (F.abs(F.col("proportion_sum") - 1) > 1e-4))


def check_verdicts_agree(savings: DataFrame) -> DataFrame:
    w, st = F.col("w"), F.col("savings_status")
    reason = (F.when(w.isNull() != st.isNull(), "one_populated_one_null")
              .when(F.coalesce(w, F.lit(False)) & (st != "above_msr"), "boolean_true_without_above_msr")
              .when((st == "above_msr") & ~F.coalesce(w, F.lit(False)), "above_msr_without_boolean_true"))
    return (savings.select("aco_id", "performance_year", "period", "benchmark_submission_id", "w", "savings_status",
                           reason.alias("reason")).filter(F.col("reason").isNotNull()))


def check_one_aco_per_year(current: DataFrame) -> DataFrame:
    return (current.groupBy("performance_year").agg(F.countDistinct("aco_id").alias("aco_count"))
            .filter("aco_count > 1"))


# Members.
def check_spine_covered(spine_rows: DataFrame, member_risk: DataFrame) -> DataFrame:
    keys = ["person_id", "data_source", "year_month"]
    return spine_rows.select(*keys).join(member_risk.select(*keys), keys, "left_anti")


def check_assigned_typed(member_risk: DataFrame) -> DataFrame:
    return (member_risk.filter(F.col("is_assigned") & F.col("enrollment_type").isNull())
            .select("person_id", "data_source", "year_month"))


def check_assigned_own_year(member_risk: DataFrame, pins: DataFrame) -> DataFrame:
    p = pins.select(F.col("report_year").alias("_year"), F.col("pinned_delivery_year"))
    r = member_risk.filter(F.col("is_assigned")).withColumn("_year", F.substring("year_month", 1, 4).try_cast("int"))
    # One row per reported year: bounded by the number of years.
    j = r.join(F.broadcast(p), "_year", "left")
    bad = ~F.col("report_year").eqNullSafe(F.col("_year")) | ~F.col("delivery_year").eqNullSafe(F.col("pinned_delivery_year"))
    return j.filter(bad).select("person_id", "data_source", "year_month", "file_name", "report_year", "delivery_year")


def check_flag_decides_cohort(member_risk: DataFrame) -> DataFrame:
    flagged = F.col("enroll_flag").isin(1, 2, 3, 4)
    bad = ((F.col("enrollment_type_source") != "assignment_list_enroll_flag") | F.col("enrollment_type_source").isNull()
           | ~F.col("enrollment_type").eqNullSafe(flag_cohort("enroll_flag")))
    return (member_risk.filter(F.col("is_assigned") & flagged & bad)
            .select("person_id", "data_source", "year_month", "enrollment_type", "enrollment_type_source"))


def check_member_month_id_unique(spend: DataFrame, col: str = "member_month_id") -> DataFrame:
    return check_unique(spend, col)


def check_member_fact_one_to_one(spend: DataFrame, fact: DataFrame) -> DataFrame:
    a = spend.groupBy("member_month_id").agg(F.count(F.lit(1)).alias("spend_rows"))
    b = fact.groupBy("member_month_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    j = a.join(b, "member_month_id", "full")
    s, f = F.coalesce("spend_rows", F.lit(0)).cast("bigint"), F.coalesce("fact_rows", F.lit(0)).cast("bigint")
    return j.select("member_month_id", s.alias("spend_rows"), f.alias("fact_rows")).filter(F.col("spend_rows") != F.col("fact_rows"))


def check_risk_rate_reconciles(fact: DataFrame) -> DataFrame:
    g = (fact.filter(F.col("has_benchmark") & F.col("risk_adjusted_rate").isNotNull())
         .groupBy("year_nbr", "enrollment_type")
         .agg(F.sum("risk_adjusted_rate").alias("rate_sum"), F.min("cohort_rate").alias("_cmin"),
              F.max("cohort_rate").alias("_cmax"),
              F.sum(F.col("risk_score") / F.col("by3_risk_score")).alias("_ratio_sum")))
    g = g.withColumn("expected_sum", F.col("_cmax") * F.col("_ratio_sum"))
    bad = (F.col("_cmin") != F.col("_cmax")) | _rel_differs(F.col("rate_sum"), F.col("expected_sum"), 1e-9, floor_one=False)
    return g.filter(bad).select("year_nbr", "enrollment_type", "rate_sum", "expected_sum")


# Settlement.
def check_settlement_numeric(mapped: DataFrame) -> DataFrame:
    text = (F.col("table_code") == "3") & F.col("section_key").isin(*TEXT_SECTIONS)
    return (mapped.filter(F.col("is_preferred_submission") & ~F.col("is_placeholder") & F.col("value_numeric").isNull()
                          & ~text)
            .select("table_code", "file_path", "row_num", "section_key", "column_key", "value_text"))


def _field_entries() -> list[tuple[str, str | None, str, str, str]]:
    """(table, section, row kind, column, cohort) of every mapped settlement cell."""
    out = [place[1:] for place in result_places()]
    for letter, _name in RISK_FIELDS:
        for c in COHORTS + ["weighted_average"]:
            if c == "weighted_average" and letter not in ("D", "G"):
                continue
            out.append(("A1", None, "DETAIL", letter, c))
    return out


def check_settlement_present(mapped: DataFrame) -> DataFrame:
    """Mapped settlement fields with no cell in a delivered workbook (of any delivery).

    Each delivered workbook is expanded to the fixed list of expected cells
    (a literal array exploded per workbook, not a join), then anti-joined
    with the cells it holds.
    """
    entries = F.array(*[F.struct(F.lit(t).alias("table_code"), F.lit(s).cast("string").alias("section_key"),
                                 F.lit(k).alias("row_kind"), F.lit(col).alias("column_key"),
                                 F.lit(c).alias("enrollment_type")) for t, s, k, col, c in _field_entries()])
    books = mapped.select("aco_id", "performance_year", "file_path").distinct()
    expected = books.select("aco_id", "performance_year", "file_path", F.inline(entries))
    keys = ["file_path", "table_code", "section_key", "row_kind", "column_key", "enrollment_type"]
    have = mapped.select(*keys).distinct()
    cond = [expected[k].eqNullSafe(have[k]) for k in keys]
    return expected.join(have, cond, "left_anti")


def check_settlement_identities(result: DataFrame, risk_table: DataFrame, history: DataFrame) -> DataFrame:
    keys = ["aco_id", "performance_year"]
    a1 = risk_table.groupBy(*keys).agg(*[F.max(F.when(F.col("enrollment_type") == c, F.col("final_risk_ratio"))).alias(f"a1i_{c}")
                                         for c in COHORTS])
    t1 = history.groupBy(*keys).agg(*[F.max(F.when(F.col("enrollment_type") == c, F.col("historical_benchmark"))).alias(f"t1l_{c}")
                                      for c in COHORTS])
    j = result.join(a1, keys, "left").join(t1, keys, "left")
    pairs = []
    for c in COHORTS:
        pairs.append(("t2c_a1i", c, F.col(f"t2_c_{c}"), F.col(f"a1i_{c}")))
        pairs.append(("t2a_t1l", c, F.col(f"t2_a_{c}"), F.col(f"t1l_{c}")))
        pairs.append(("t3d_t2h", c, F.col(f"t3_d_{c}"),
                      F.col(f"t2_h_{c}")))
    pairs.append(("t3f_t2i", None, F.col("t3_f"), F.col("t2_i")))
    pairs.append(("mm_hh_kk", None, F.col("t3_mm"),
                  F.col("t3_hh") - F.coalesce(F.col("t3_kk"), F.lit(0.0))))
    arr = F.array(*[F.struct(F.lit(n).alias("identity"), F.lit(c).cast("string").alias("enrollment_type"),
                             l.cast("double").alias("left_value"), r.cast("double").alias("right_value"))
                    for n, c, l, r in pairs])
    long = j.select(*keys, F.inline(arr))
    lv, rv = F.col("left_value"), F.col("right_value")
    return long.filter(lv.isNotNull() & rv.isNotNull() & _rel_differs(lv, rv, 1e-9))


def check_weighted_average(risk_table: DataFrame) -> DataFrame:
    keys = ["aco_id", "performance_year"]
    g = risk_table.groupBy(*keys).agg(
        *[F.max(F.when(F.col("enrollment_type") == c, F.col("risk_score_weight") * F.col("uncapped_risk_ratio"))).alias(f"_t_{c}")
          for c in COHORTS],
        *[F.max(F.when(F.col("enrollment_type") == c, 1)).alias(f"_h_{c}") for c in COHORTS],
        F.max(F.when(F.col("enrollment_type") == "weighted_average", F.col("uncapped_risk_ratio"))).alias("printed"))
    ws = fixed_sum([F.col(f"_t_{c}") for c in COHORTS])
    out = g.select(*keys, ws.alias("weighted_sum"), "printed")
    return out.filter(F.col("weighted_sum").isNotNull() & F.col("printed").isNotNull()
                      & _rel_differs(F.col("weighted_sum"), F.col("printed"), 1e-8))


def check_settlement_carried(savings_facts: DataFrame, benchmark_facts: DataFrame, result: DataFrame) -> DataFrame:
    """Per fact, organisation-year and column: rows whose settled copy or difference is wrong.

    The expected values are re-read from the settlement result and compared
    null-safely with what each fact carries.
    """
    keys = ["aco_id", "performance_year"]
    exp_s = result.select(*keys, *[F.col(src).alias(f"_exp_{dst}") for dst, src in SAVINGS_OUTCOMES])
    s = savings_facts.join(exp_s, keys, "left")
    pct = F.try_divide(F.col("_exp_settlement_updated_benchmark") - F.col("_exp_settlement_per_capita_expenditure"),
                       F.col("_exp_settlement_updated_benchmark"))
    checks = [(dst, ~F.col(dst).eqNullSafe(F.col(f"_exp_{dst}"))) for dst, _ in SAVINGS_OUTCOMES]
    checks.append(("settlement_savings_percentage", ~F.col("settlement_savings_percentage").eqNullSafe(pct)))
    checks.append(("settlement_savings_percentage_difference",
                   ~F.col("settlement_savings_percentage_difference").eqNullSafe(pct - F.col("r"))))
    sv = s.groupBy(*keys).agg(*[F.count(F.when(c, 1)).alias(n) for n, c in checks])
    sv_long = sv.select(*keys, F.lit("projected_savings").alias("fact"), F.inline(F.array(
        *[F.struct(F.lit(n).alias("column_name"), F.col(n).cast("bigint").alias("mismatch_count")) for n, _ in checks])))
    own = {"settlement_updated_benchmark": "t2_g", "settlement_beneficiary_proportion": "t2_h",
           "settlement_per_capita_expenditure": "t3_c"}
    exp_b = result.select(*keys, *[F.col(f"{src}_{c}").alias(f"_e_{src}_{c}") for src in own.values() for c in COHORTS])
    b = benchmark_facts.join(exp_b, keys, "left")
    bchecks = []
    for dst, src in own.items():
        expected = None
        for c in COHORTS:
            v = F.col(f"_e_{src}_{c}")
            expected = F.when(F.col("enrollment_type") == c, v) if expected is None else expected.when(F.col("enrollment_type") == c, v)
        bchecks.append((dst, ~F.col(dst).eqNullSafe(expected)))
    bv = b.groupBy(*keys).agg(*[F.count(F.when(c, 1)).alias(n) for n, c in bchecks])
    bv_long = bv.select(*keys, F.lit("projected_benchmark").alias("fact"), F.inline(F.array(
        *[F.struct(F.lit(n).alias("column_name"), F.col(n).cast("bigint").alias("mismatch_count")) for n, _ in bchecks])))
    return sv_long.unionByName(bv_long).filter("mismatch_count > 0")


# Severity of each named check; everything else is an error.
WARN_CHECKS = ["check_agreement_configured", "check_proportions_sum", "check_one_aco_per_year",
               "check_risk_sheets_paired", "check_weighted_average"]


def severity(name: str) -> str:
    return WARN if name in WARN_CHECKS or name in EXTENDED_WARN_CHECKS else ERROR


def check_report(results: dict[str, DataFrame]) -> DataFrame:
    """One row per check: its violation count, severity and status, computed in one Spark job."""
    parts = [df.agg(F.count(F.lit(1)).alias("violation_count")).select(F.lit(name).alias("check_name"),
                                                                       F.lit(severity(name)).alias("severity"),
                                                                       "violation_count")
             for name, df in results.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = (F.when(F.col("violation_count") == 0, "pass").when(F.col("severity") == WARN, "warn").otherwise("fail"))
    return out.select("check_name", "severity", "violation_count", status.alias("status"))


class DataCheckError(RuntimeError):
    """One or more error-severity checks found violations."""


def enforce(report: DataFrame) -> DataFrame:
    """Raises DataCheckError when an error check failed; returns the report otherwise.

    Collects the report only: one row per check, bounded by the check list.
    """
    rows = report.collect()
    failed = [r["check_name"] for r in rows if r["status"] == "fail"]
    if failed:
        raise DataCheckError(f"data checks failed: {', '.join(failed)}")
    return report


# Further reconciliations of the built tables.
def check_staged_sheet_identity(cells: DataFrame) -> DataFrame:
    """Non-empty sheets holding no row of their delivery family.

    Benchmark workbooks carry no benchmark year and repeat the submission id
    as period; annual workbooks carry a benchmark year; quarterly workbooks
    carry a period of their own. A sheet with rows but none of its family's
    shape was read from the wrong place.
    """
    annual = F.col("benchmark_year").isNotNull()
    benchmark = F.col("benchmark_year").isNull() & F.col("period").eqNullSafe(F.col("submission_id"))
    quarterly = F.col("benchmark_year").isNull() & ~F.col("period").eqNullSafe(F.col("submission_id"))
    family = (F.when(F.col("sheet").startswith("bnmrk_"), benchmark).when(F.col("sheet").startswith("aexpu_"), annual)
              .when(F.col("sheet").startswith("qexpu_"), quarterly))
    return (cells.groupBy("sheet").agg(F.count(F.lit(1)).alias("row_count"),
                                       F.count(F.when(family, 1)).alias("family_row_count"))
            .filter((F.col("row_count") > 0) & (F.col("family_row_count") == 0)))


def check_regional_quarters_agree(regional: DataFrame) -> DataFrame:
    """Regional files whose sections disagree on the last quarter with a number."""
    last = (regional.filter((F.col("period_type") == "quarter") & F.col("value_numeric").isNotNull())
            .groupBy("file_path", "metric").agg(F.max("quarter_num").alias("last_quarter")))
    spread = last.groupBy("file_path").agg(F.countDistinct("last_quarter").alias("_n"))
    return last.join(spread.filter("_n > 1"), "file_path", "left_semi")


def check_regional_quarter_reported(regional: DataFrame) -> DataFrame:
    """Regional sections with no number in any quarter column."""
    return (regional.filter(F.col("period_type") == "quarter").groupBy("file_path", "metric")
            .agg(F.count("value_numeric").alias("reported_cells")).filter("reported_cells = 0"))


def check_risk_scores_complete(risk_scores: DataFrame) -> DataFrame:
    """Latest benchmark workbooks missing a cell, or holding a NULL, in the 4 cohort x 3 base-year grid.

    The expected grid is a literal array exploded per latest workbook (not a join).
    """
    latest = risk_scores.filter(F.col("is_latest_submission"))
    grid = F.array(*[F.struct(F.lit(c).alias("enrollment_type"), F.lit(b).alias("by_label"))
                     for c in COHORTS for b in ("BY1", "BY2", "BY3")])
    expected = latest.select("aco_id", "performance_year", "file_path").distinct().select(
        "aco_id", "performance_year", "file_path", F.inline(grid))
    keys = ["file_path", "enrollment_type", "by_label"]
    missing = (expected.join(latest.select(*keys), keys, "left_anti")
               .select("aco_id", "performance_year", *keys, F.lit("missing").alias("problem")))
    nulls = (latest.filter(F.col("aco_risk_score").isNull() | F.col("risk_ratio_to_by3").isNull()
                           | F.col("national_mean_risk_score").isNull())
             .select("aco_id", "performance_year", *keys, F.lit("null_value").alias("problem")))
    return missing.unionByName(nulls)


def check_annual_shares_delivery(historical: DataFrame, annual: DataFrame) -> DataFrame:
    """Benchmark deliveries with no BY3 annual expenditure workbook of the same submission."""
    deliveries = historical.select("aco_id", "performance_year", "submission_id").distinct()
    by3 = annual.filter(F.col("benchmark_year_label") == "BY3").select("aco_id", "performance_year", "submission_id")
    return deliveries.join(by3, ["aco_id", "performance_year", "submission_id"], "left_anti")


def check_deliveries_pair(quarterly: DataFrame, historical: DataFrame) -> DataFrame:
    """Quarters with no benchmark delivery in their year, and benchmark deliveries with no quarter."""
    quarters = quarterly.filter(F.col("is_latest_submission")).select("aco_id", "performance_year", "period").distinct()
    deliveries = historical.select("aco_id", "performance_year", "submission_id").distinct()
    keys = ["aco_id", "performance_year"]
    lonely_q = quarters.join(deliveries, keys, "left_anti").select(
        *keys, F.lit("quarter_without_benchmark").alias("problem"), F.col("period").alias("item"))
    lonely_d = deliveries.join(quarters, keys, "left_anti").select(
        *keys, F.lit("benchmark_without_quarter").alias("problem"), F.col("submission_id").alias("item"))
    return lonely_q.unionByName(lonely_d)


def check_pairings_complete(pairings: DataFrame, blended: DataFrame, savings: DataFrame) -> DataFrame:
    """Pairings without four cohort benchmark rows and exactly one savings row."""
    keys = ["aco_id", "performance_year", "period", "benchmark_submission_id"]
    expected = pairings.select(*keys).distinct()
    cohort_rows = blended.groupBy(*keys).agg(F.countDistinct("enrollment_type").alias("cohort_rows"))
    savings_rows = savings.groupBy(*keys).agg(F.count(F.lit(1)).alias("savings_rows"))
    j = expected.join(cohort_rows, keys, "left").join(savings_rows, keys, "left")
    c, s = F.coalesce("cohort_rows", F.lit(0)), F.coalesce("savings_rows", F.lit(0))
    return j.select(*keys, c.alias("cohort_rows"), s.alias("savings_rows")).filter((F.col("cohort_rows") != 4) | (F.col("savings_rows") != 1))


def check_calculable_flag(blended: DataFrame, savings: DataFrame) -> DataFrame:
    """Rows whose calculable flag contradicts the NULLs in the chain."""
    keys = ["aco_id", "performance_year", "period", "benchmark_submission_id"]
    b = (blended.filter(F.col("is_calculable") != F.col("m").isNotNull())
         .select(*keys, "enrollment_type", F.lit("cohort_benchmark").alias("fact")))
    s = (savings.filter((F.col("is_calculable") != F.col("p").isNotNull())
                        | (~F.col("is_calculable") & (F.col("r").isNotNull() | F.col("savings_status").isNotNull())))
         .select(*keys, F.lit(None).cast("string").alias("enrollment_type"), F.lit("savings").alias("fact")))
    return b.unionByName(s)


def check_settlement_mapped(mapped: DataFrame) -> DataFrame:
    """Values of any delivery that no settlement field reads (Table 1: detail rows only), known totals aside."""
    entries = [*_field_entries(), *UNREAD_TOTALS]
    for code, _ in HISTORY_FIELDS:
        entries += [("1", code, "DETAIL", by, c) for by in ("BY1", "BY2", "BY3") for c in COHORTS]
    for code, _ in HISTORY_BENCHMARK_FIELDS:
        entries += [("1", code, "DETAIL", "BENCHMARK", c) for c in COHORTS]
    for block, _ in RENORMALIZATION_BLOCKS:
        entries += [("A2", block, "DETAIL", y, c) for y in ("BY1", "BY2", "BY3", "PY") for c in COHORTS]
    entries += [("A1", None, "DETAIL", letter, "weighted_average") for letter, _ in RISK_FIELDS if letter not in "DG"]
    read = mapped.sparkSession.createDataFrame(
        entries, "table_code string, section_key string, row_kind string, column_key string, enrollment_type string")
    cells = mapped.filter(~F.col("is_placeholder")
                          & ((F.col("table_code") != "1") | (F.col("row_kind") == "DETAIL")))
    keys = ["table_code", "section_key", "row_kind", "column_key", "enrollment_type"]
    # The map of read cells has a fixed size, so it is broadcast.
    return (cells.join(F.broadcast(read), [cells[k].eqNullSafe(read[k]) for k in keys], "left_anti")
            .select("table_code", "file_path", "row_num", "section_key", "row_kind", "column_key", "enrollment_type",
                    "value_text"))


def check_facts_share_projection(quarters_fact: DataFrame, member_fact: DataFrame) -> DataFrame:
    """Years whose member rows were priced by another projection than the organisation-quarter fact serves."""
    projection = ["aco_id", "period", "benchmark_submission_id"]
    served = (quarters_fact.filter("is_serving_projection").groupBy(F.col("performance_year").alias("year_nbr"))
              .agg(F.collect_set(F.struct(*projection)).alias("served")))
    priced = (member_fact.filter("has_benchmark").groupBy("year_nbr").agg(
        F.collect_set(F.struct(F.col("benchmark_aco_id").alias("aco_id"), F.col("benchmark_period").alias("period"),
                               "benchmark_submission_id")).alias("priced")))
    same = (F.size("served") == 1) & (F.col("served") == F.col("priced"))
    return priced.join(served, "year_nbr", "left").filter(~F.coalesce(same, F.lit(False)))


def check_capped_rate_reconciles(fact: DataFrame) -> DataFrame:
    """Groups whose summed capped rates differ from cohort rate x cap factor x summed ratios (relative 1e-9)."""
    g = (fact.filter(F.col("has_benchmark") & F.col("capped_rate").isNotNull())
         .groupBy("year_nbr", "enrollment_type")
         .agg(F.sum("capped_rate").alias("rate_sum"), F.max("cohort_rate").alias("_rate"),
              F.max("cap_factor").alias("_factor"), F.min("cap_factor").alias("_factor_min"),
              F.sum(F.col("risk_score") / F.col("by3_risk_score")).alias("_ratio_sum")))
    g = g.withColumn("expected_sum", F.col("_rate") * F.col("_factor") * F.col("_ratio_sum"))
    bad = (F.col("_factor") != F.col("_factor_min")) | _rel_differs(F.col("rate_sum"), F.col("expected_sum"), 1e-9, floor_one=False)
    return g.filter(bad).select("year_nbr", "enrollment_type", "rate_sum", "expected_sum")


def check_member_settlement_agrees(member_settlement: DataFrame, settled_cap: DataFrame,
                                   settled_ratios: DataFrame) -> DataFrame:
    """Member settled final ratios, or mean scores where coverage is complete, that differ from the organisation's."""
    keys = ["aco_id", "performance_year", "enrollment_type"]
    m = (member_settlement.filter(F.col("settled_aco_id").isNotNull())
         .withColumn("performance_year", F.substring("year_month", 1, 4).try_cast("int"))
         .groupBy(F.col("settled_aco_id").alias("aco_id"), "performance_year",
                  F.col("settled_enrollment_type").alias("enrollment_type"))
         .agg(F.min("settled_final_risk_ratio").alias("_fmin"), F.max("settled_final_risk_ratio").alias("_fmax"),
              F.count(F.lit(1)).alias("_months"), F.avg("settled_risk_score").alias("member_mean_score")))
    org = (settled_cap.select(*keys, "final_risk_ratio")
           .join(settled_ratios.select(*keys, "eligible_months", "mean_risk_score"), keys, "left"))
    j = m.join(org, keys, "left")
    ratio_bad = (~F.col("_fmin").eqNullSafe(F.col("final_risk_ratio")) | ~F.col("_fmax").eqNullSafe(F.col("final_risk_ratio")))
    complete = F.col("_months") == F.col("eligible_months")
    mean_bad = complete & _rel_differs(F.col("member_mean_score"), F.col("mean_risk_score"), 1e-9, floor_one=False)
    return j.filter(ratio_bad | F.coalesce(mean_bad, F.lit(False))).select(
        *keys, F.col("_fmax").alias("member_final_risk_ratio"), "final_risk_ratio", "member_mean_score", "mean_risk_score")


def check_risk_table_reproduced(comparison: DataFrame) -> DataFrame:
    """Recomputed settled ratios that differ from printed Table A1 by more than 1e-4 relative."""
    a, b = F.col("settled_risk_ratio"), F.col("printed_uncapped_risk_ratio")
    fa, fb = F.col("settled_final_risk_ratio"), F.col("printed_final_risk_ratio")
    bad = ((a.isNotNull() & b.isNotNull() & _rel_differs(a, b, 1e-4, floor_one=False))
           | (fa.isNotNull() & fb.isNotNull() & _rel_differs(fa, fb, 1e-4, floor_one=False)))
    return comparison.filter(bad)


# Checks beyond the core set, with their severities.
EXTENDED_WARN_CHECKS = ["check_regional_quarters_agree", "check_regional_quarter_reported",
                        "check_annual_shares_delivery", "check_deliveries_pair", "check_risk_table_reproduced",
                        "check_member_month_sk_unique", "check_flat_rate_reconciles"]


def check_flat_rate_reconciles(fact: DataFrame, serving: DataFrame, inputs: DataFrame) -> DataFrame:
    """Served years whose assigned flat-rate total does not reconcile to the report's person years.

    Observed: the flat rate summed over assigned member-months of the year up
    to the end of the serving projection's quarter. Expected: the flat rate x
    the quarterly report's total person years (annualised) x the months
    covered. A ratio that is missing or outside 0.9-1.5 is reported (warn):
    later assignment lists reaching back into the year may lift it above one.
    """
    sv = serving.select(F.col("performance_year").alias("year_nbr"), "aco_id", "period", "benchmark_submission_id",
                        quarter_number(F.col("period")).alias("quarter_num"))
    # One serving projection per year: bounded by the number of years.
    months = (fact.filter(F.col("has_benchmark") & F.coalesce(F.col("is_assigned"), F.lit(False)))
              .select("year_nbr", "year_month", "flat_rate")
              .join(F.broadcast(sv), "year_nbr")
              .filter(F.substring("year_month", 5, 2).try_cast("int") <= F.col("quarter_num") * 3))
    observed = months.groupBy("year_nbr", "aco_id", "period", "benchmark_submission_id", "quarter_num").agg(
        F.count(F.lit(1)).alias("assigned_member_months"), F.sum("flat_rate").alias("flat_total"),
        F.max("flat_rate").alias("_flat_rate"))
    person_years = (inputs.groupBy("aco_id", F.col("performance_year").alias("year_nbr"), "period",
                                   "benchmark_submission_id").agg(F.max("n_total").alias("total_person_years")))
    j = observed.join(person_years, ["aco_id", "year_nbr", "period", "benchmark_submission_id"], "left")
    expected = F.col("_flat_rate") * F.col("total_person_years") * (F.col("quarter_num") * 3).cast("double")
    ratio = F.try_divide(F.col("flat_total"), expected)
    out = j.select("year_nbr", "aco_id", "period", "benchmark_submission_id", "assigned_member_months",
                   "total_person_years", "flat_total", expected.alias("expected_flat_total"), ratio.alias("ratio"))
    return out.filter(F.col("ratio").isNull() | (F.col("ratio") < 0.9) | (F.col("ratio") > 1.5))


def check_conformed_sheet_identity(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-empty conformed report tables holding no row of their own sheet's shape.

    Each conformed table has a marker only its sheet produces: the benchmark
    column for Table 1, section E for Table 2, PY columns for Table 6, a benchmark year for annual workbooks, a quarter for
    quarterly ones, quarter columns for regional ones and a score for the
    risk grid.
    """
    markers = {
        "historical_benchmark": F.col("by_label") == "Benchmark",
        "trend_factors": F.col("section_code") == "E",
        "prospective_trend": F.col("py_label").isNotNull(),
        "annual_expenditures": F.col("benchmark_year").isNotNull(),
        "quarterly_expenditures": F.col("quarter_num").isNotNull(),
        "regional_expenditures": F.col("period_type") == "quarter",
        "benchmark_risk_scores": F.col("aco_risk_score").isNotNull() | F.col("national_mean_risk_score").isNotNull(),
    }
    parts = [tables[name].agg(F.count(F.lit(1)).alias("row_count"),
                              F.count(F.when(marker, 1)).alias("marker_row_count"))
             .select(F.lit(name).alias("table_name"), "row_count", "marker_row_count")
             for name, marker in markers.items() if name in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter((F.col("row_count") > 0) & (F.col("marker_row_count") == 0))
