"""Final settlement: ranking settlement workbooks, reading their figures, the settled risk cap.

Settled figures are read from the workbook, never recomputed. When
embargoed and unembargoed copies of a year both arrive, the unembargoed one
is preferred. Workbook data is small per organisation-year; the settled
population is unpivoted to beneficiary-months with one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acoflow.functions.cohorts import COHORTS, FLAG_COHORTS, cohort_of_label
from acoflow.functions.maths import div, sum_skipping_nulls
from acoflow.functions.parsing import four_digit_year, settlement_decimal, to_double
from acoflow.operators.members import SOURCE_DIRECT
from acoflow.operators.settlement_fields import (HISTORY_BENCHMARK_FIELDS, HISTORY_FIELDS, RENORMALIZATION_BLOCKS,
                                                 RISK_FIELDS, TEXT_SECTIONS, result_places)

EN_DASH = "–"
RISK_ROWS = COHORTS + ["weighted_average"]
DEFAULT_CAP = 0.03
YEAR_KEYS = ["aco_id", "performance_year"]


def rank_settlements(cells: DataFrame) -> DataFrame:
    """One row per settlement file in each organisation-year, unembargoed preferred."""
    files = cells.groupBy("aco_id", "performance_year", "file_path").agg(
        F.max("submission_id").alias("submission_id"), F.max("file_date").alias("file_date"),
        F.max(F.col("is_embargoed").cast("int")).alias("_emb"))
    embargo_order = F.when(F.col("_emb") == 0, 0).when(F.col("_emb").isNull(), 1).otherwise(2)
    w = Window.partitionBy("aco_id", "performance_year").orderBy(
        embargo_order.asc(), F.col("file_date").desc_nulls_last(), F.col("submission_id").desc_nulls_last(),
        F.col("file_path").desc_nulls_last())
    return (files.withColumn("submission_rank", F.dense_rank().over(w))
            .select("aco_id", "performance_year", "file_path", "submission_id", "file_date",
                    F.col("_emb").cast("boolean").alias("is_embargoed"), "submission_rank",
                    (F.col("submission_rank") == 1).alias("is_preferred_submission")))


def _column_key() -> Column:
    code = F.upper(F.trim("column_code"))
    label = F.upper(F.trim("column_label"))
    by_label = (F.when(label.isin("BY1", "BY2", "BY3"), label).when(label.isin("PY", "PERFORMANCE YEAR"), "PY")
                .when(label == "BENCHMARK PERIOD", "BENCHMARK_PERIOD").when(label == "BENCHMARK", "BENCHMARK"))
    return F.when(F.col("column_code").isNotNull(), code).otherwise(by_label)


def map_settlement_cells(cells: DataFrame, ranks: DataFrame) -> DataFrame:
    """Every settlement cell keyed by table, section, cohort and column; unmapped cells stay."""
    block = F.upper("block_label")
    a2 = F.col("table_code") == "A2"
    section_key = (F.when(a2 & block.contains("MEAN CMS-HCC RISK SCORES"), "CMS_HCC")
                   .when(a2 & block.contains("MEAN DEMOGRAPHIC RISK SCORES"), "DEMOGRAPHIC")
                   .when(a2, F.lit(None).cast("string")).otherwise(F.col("section_code")))
    label = F.upper(F.trim("row_label"))
    cohort = (F.when(F.col("row_kind").isin("CODE", "TOTAL"), "total")
              .when((F.col("table_code") == "A1") & (label == "WEIGHTED AVERAGE"), "weighted_average")
              .otherwise(cohort_of_label("row_label", with_total_fallback=False)))
    placeholder = F.trim("value_text")
    r = ranks.select("aco_id", "performance_year", "file_path", "is_preferred_submission", "is_embargoed")
    return (cells.drop("is_embargoed").join(r, ["aco_id", "performance_year", "file_path"], "left")
            .select("table_code", "aco_id", "performance_year", "file_path", "row_num",
                    section_key.alias("section_key"), "row_kind", cohort.alias("enrollment_type"),
                    _column_key().alias("column_key"), "value_text",
                    to_double(settlement_decimal("value_text")).alias("value_numeric"),
                    (placeholder.isNull() | placeholder.isin("", "-", EN_DASH)).alias("is_placeholder"),
                    "is_preferred_submission", "submission_id", "file_date", "is_embargoed"))


MAPPED_COLUMNS = ["table_code", "aco_id", "performance_year", "file_path", "row_num", "section_key", "row_kind",
                  "enrollment_type", "column_key", "value_text", "value_numeric", "is_placeholder",
                  "is_preferred_submission"]


def settlement_result(mapped: DataFrame) -> DataFrame:
    """The preferred delivery's Table 2 and Table 3 figures, one row per organisation-year.

    Cells are named by a broadcast join with the list of places (its size is
    fixed), gathered into one map per workbook and read out in a fixed order.
    Some cells of a workbook lack the date, so a workbook is known by its path
    alone. Placeholders give NULL.
    """
    places = result_places()
    texts = {name for name, table, section, *_ in places if table == "3" and section in TEXT_SECTIONS}
    counts = mapped.groupBy(*YEAR_KEYS).agg(F.countDistinct("file_path").alias("settlement_delivery_count"))
    at = ["table_code", "section_key", "row_kind", "column_key", "enrollment_type"]
    named = F.broadcast(mapped.sparkSession.createDataFrame(places, ["field", *at]))
    preferred = mapped.filter("is_preferred_submission")
    books = preferred.groupBy(*YEAR_KEYS, "file_path").agg(
        *(F.max(c).alias(c) for c in ("submission_id", "is_embargoed", "file_date")))
    values = (preferred.filter(~F.col("is_placeholder")).join(named, at).groupBy(*YEAR_KEYS, "field")
              .agg(F.max("value_numeric").alias("n"), F.max("value_text").alias("t")).groupBy(*YEAR_KEYS)
              .agg(F.map_from_entries(F.collect_list(F.struct("field", "n"))).alias("_n"),
                   F.map_from_entries(F.collect_list(F.struct("field", "t"))).alias("_t")))
    return books.join(values, YEAR_KEYS, "left").join(counts, YEAR_KEYS).select(
        "aco_id", four_digit_year("performance_year").alias("performance_year"), "submission_id", "is_embargoed",
        "file_date", "file_path", "settlement_delivery_count",
        *[F.col("_t" if name in texts else "_n")[name].alias(name) for name, *_ in places])


def _per_cohort_grid(mapped: DataFrame, table: str, rows: list[str], aggs: list[Column]) -> DataFrame:
    """Preferred cells of one table pivoted per (organisation-year, cohort) on a full cohort grid."""
    cells = mapped.filter(F.col("is_preferred_submission") & (F.col("table_code") == table))
    years = cells.select(*YEAR_KEYS).distinct().withColumn("enrollment_type", F.explode(F.array(*[F.lit(r) for r in rows])))
    values = cells.filter(F.col("enrollment_type").isin(*rows)).groupBy(*YEAR_KEYS, "enrollment_type").agg(*aggs)
    return (years.join(values, YEAR_KEYS + ["enrollment_type"], "left")
            .withColumn("performance_year", four_digit_year("performance_year")))


def _num(cond: Column, name: str) -> Column:
    return F.max(F.when(cond & ~F.col("is_placeholder"), F.col("value_numeric"))).alias(name)


def settlement_risk_table(mapped: DataFrame) -> DataFrame:
    """Table A1: nine risk-ratio columns per cohort and the weighted-average row."""
    aggs = [_num(F.col("column_key") == letter, name) for letter, name in RISK_FIELDS]
    return _per_cohort_grid(mapped, "A1", RISK_ROWS, aggs).select(
        *YEAR_KEYS, "enrollment_type", *[name for _, name in RISK_FIELDS])


def settlement_history(mapped: DataFrame) -> DataFrame:
    """Table 1: eight historical measures by base year and the benchmark column, per cohort."""
    detail = F.col("row_kind") == "DETAIL"
    aggs, names = [], []
    for code, name in HISTORY_FIELDS:
        for by in ("BY1", "BY2", "BY3"):
            n = f"{name}_{by.lower()}"
            aggs.append(_num(detail & (F.col("section_key") == code) & (F.col("column_key") == by), n))
            names.append(n)
    for code, name in HISTORY_BENCHMARK_FIELDS:
        aggs.append(_num(detail & (F.col("section_key") == code) & (F.col("column_key") == "BENCHMARK"), name))
        names.append(name)
    return _per_cohort_grid(mapped, "1", COHORTS, aggs).select(*YEAR_KEYS, "enrollment_type", *names)


def settlement_renormalization(mapped: DataFrame) -> DataFrame:
    """Table A2: national mean CMS-HCC and demographic scores by year, per cohort."""
    aggs, names = [], []
    for block, prefix in RENORMALIZATION_BLOCKS:
        for key in ("BY1", "BY2", "BY3", "PY"):
            n = f"{prefix}_national_mean_{key.lower()}"
            aggs.append(_num((F.col("section_key") == block) & (F.col("column_key") == key), n))
            names.append(n)
    return _per_cohort_grid(mapped, "A2", COHORTS, aggs).select(*YEAR_KEYS, "enrollment_type", *names)


DEMOGRAPHIC_COLUMNS = {"esrd": "dem_esrd_score", "disabled": "dem_dis_score", "aged_dual": "dem_agdu_score",
                       "aged_non_dual": "dem_agnd_score"}


def settled_population_months(population: DataFrame) -> DataFrame:
    """Latest settled population unpivoted to beneficiary-months with flags 1-4 (one scan)."""
    latest = population.filter(F.col("is_latest_delivery") & F.col("bene_mbi_id").isNotNull())
    months = F.array(*[F.struct(F.lit(f"{m:02d}").alias("mm"), F.col(f"enrollflag{m}").alias("flag"),
                                F.col(f"bene_rsk_r_scre_{m:02d}").alias("score")) for m in range(1, 13)])
    dem = None
    for flag, cohort in FLAG_COHORTS.items():
        c = F.col(DEMOGRAPHIC_COLUMNS[cohort])
        dem = F.when(F.col("flag") == flag, c) if dem is None else dem.when(F.col("flag") == flag, c)
    cohort = None
    for flag, name in FLAG_COHORTS.items():
        cohort = F.when(F.col("flag") == flag, F.lit(name)) if cohort is None else cohort.when(F.col("flag") == flag, F.lit(name))
    return (latest.select("aco_id", "performance_year", "bene_mbi_id", *DEMOGRAPHIC_COLUMNS.values(),
                          F.inline(months))
            .filter(F.col("flag").isin(*FLAG_COHORTS.keys()))
            .select("aco_id", four_digit_year("performance_year").alias("performance_year"), "bene_mbi_id",
                    F.concat("performance_year", "mm").alias("year_month"), cohort.alias("enrollment_type"),
                    F.col("score").alias("risk_score"), dem.alias("demographic_score")))


def settlement_months(population_months: DataFrame, resolved: DataFrame) -> DataFrame:
    """Settled beneficiary-months resolved to persons; unresolved months stay with NULLs."""
    return population_months.join(resolved, "bene_mbi_id", "left").select(
        "aco_id", "performance_year", "bene_mbi_id", "year_month", "enrollment_type", "risk_score",
        "demographic_score", "person_id", "mbi_crosswalk_source")


def settlement_cohort_ratios(months: DataFrame, risk_table: DataFrame, history: DataFrame) -> DataFrame:
    """Eligible and scored months, person years, mean scores and ratios per organisation-year and cohort."""
    keys = [*YEAR_KEYS, "enrollment_type"]
    stats = months.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("eligible_months"), F.count("risk_score").alias("scored_months"),
        F.avg("risk_score").alias("mean_risk_score"), F.avg("demographic_score").alias("mean_demographic_score"))
    printed = risk_table.filter(F.col("enrollment_type").isin(*COHORTS)).select(
        *keys, "by3_cms_hcc_risk_score", "by3_demographic_risk_score")
    # Cohorts that only the workbook names are kept for organisation-years with a settled population.
    populated = F.max("eligible_months").over(Window.partitionBy(*YEAR_KEYS))
    j = (stats.join(printed, keys, "full").withColumn("_populated", populated).filter("_populated is not null")
         .join(history.select(*keys, "historical_benchmark"), keys, "left"))
    em = F.coalesce(F.col("eligible_months"), F.lit(0)).cast("bigint")
    return j.select(
        *YEAR_KEYS, "enrollment_type", em.alias("eligible_months"),
        F.coalesce(F.col("scored_months"), F.lit(0)).cast("bigint").alias("scored_months"),
        (em / F.lit(12.0)).alias("person_years"), "mean_risk_score", "mean_demographic_score",
        div(F.col("mean_risk_score"), F.col("by3_cms_hcc_risk_score")).alias("risk_ratio"),
        div(F.col("mean_demographic_score"), F.col("by3_demographic_risk_score")).alias("demographic_ratio"),
        "historical_benchmark")


def _cohort_sum(values: dict[str, Column]) -> Column:
    """Fixed-order sum over the four cohorts, skipping NULL terms; NULL when all are NULL."""
    return sum_skipping_nulls([values[c] for c in COHORTS])


def settlement_risk_cap(ratios: DataFrame, cap: float = DEFAULT_CAP) -> DataFrame:
    """Settled weights, aggregate ratio, demographic-growth cap, binding flag and final ratio.

    weight = L*years / sum(L*years) within the organisation-year, all NULL if
    a cohort with years > 0 lacks L or the sum is 0. The aggregate ratio and
    cap are NULL when a cohort with weight > 0 lacks its ratio. Year-level
    sums are taken in fixed cohort order, so reruns give identical doubles.
    """
    year = Window.partitionBy(*YEAR_KEYS)  # up to four rows

    def total(expr: Column) -> Column:
        return _cohort_sum({c: F.max(F.when(F.col("enrollment_type") == c, expr)).over(year) for c in COHORTS})

    def any_row(condition: Column) -> Column:
        return F.max(F.coalesce(condition, F.lit(False))).over(year)

    years, weight = F.col("person_years"), F.col("weight")
    r = ratios.withColumn("_lw", F.col("historical_benchmark") * years)
    r = r.withColumns({"_sum": total(F.col("_lw")), "_gated": any_row((years > 0) & F.col("historical_benchmark").isNull())})
    r = r.withColumn("weight", F.when(~F.col("_gated") & (F.col("_sum") != 0), F.col("_lw") / F.col("_sum")))

    def weighted(ratio: str) -> Column:
        return F.when(any_row(weight.isNotNull()) & ~any_row((weight > 0) & F.col(ratio).isNull()), total(weight * F.col(ratio)))

    out = r.withColumns({"aggregate_ratio": weighted("risk_ratio"), "aggregate_cap": weighted("demographic_ratio") + F.lit(cap)})
    ar, ac, rr = F.col("aggregate_ratio"), F.col("aggregate_cap"), F.col("risk_ratio")
    binding = F.when(ar.isNull() | ac.isNull(), F.lit(None).cast("boolean")).otherwise(ar > ac)
    final = (F.when(ar.isNull() | ac.isNull() | rr.isNull(), F.lit(None).cast("double"))
             .when(ar > ac, F.least(rr, ac)).otherwise(rr))
    return out.select(*YEAR_KEYS, "enrollment_type", "weight", "aggregate_ratio", "aggregate_cap",
                      binding.alias("is_cap_binding"), final.alias("final_risk_ratio"))


# Settlement outcomes copied beside each projected-savings row: (output column, result column).
SAVINGS_OUTCOMES = [
    ("settlement_updated_benchmark", "t2_i"),
    ("settlement_per_capita_expenditure", "t3_e"),
    ("settlement_total_savings", "t3_j"),
    ("settlement_total_losses", "t3_k"),
    ("settlement_minimum_savings_rate", "t3_l"),
    ("settlement_savings_or_losses_realized", "t3_p"),
    ("settlement_final_sharing_rate", "t3_cc"),
    ("settlement_shared_savings", "t3_ee"),
    ("settlement_earned_performance_payment", "t3_hh"),
    ("settlement_net_earned_performance_payment", "t3_mm"),
    ("settlement_payment_due_to_cms", "t3_uu"),
]


def savings_vs_settlement(savings: DataFrame, result: DataFrame) -> DataFrame:
    """Every projected-savings row with the final settlement beside it."""
    s = result.select(*YEAR_KEYS, F.lit(True).alias("_settled"), F.col("submission_id").alias("settlement_submission_id"),
                      *[F.col(src).alias(dst) for dst, src in SAVINGS_OUTCOMES])
    j = savings.join(s, YEAR_KEYS, "left")
    pct = div(F.col("settlement_updated_benchmark") - F.col("settlement_per_capita_expenditure"),
              F.col("settlement_updated_benchmark"))
    return j.select(
        "aco_id", "performance_year", "period", "benchmark_submission_id", "r",
        F.coalesce(F.col("_settled"), F.lit(False)).alias("is_settled"), "settlement_submission_id",
        *[dst for dst, _ in SAVINGS_OUTCOMES], pct.alias("settlement_savings_percentage"),
        (pct - F.col("r")).alias("settlement_savings_percentage_difference"))


def _own_cohort(prefix: str) -> Column:
    out = None
    for c in COHORTS:
        v = F.col(f"{prefix}_{c}")
        out = F.when(F.col("enrollment_type") == c, v) if out is None else out.when(F.col("enrollment_type") == c, v)
    return out


def benchmark_vs_settlement(blended: DataFrame, result: DataFrame) -> DataFrame:
    """Every projected cohort benchmark row with the row's own settled cohort figures."""
    cols = [f"{p}_{c}" for p in ("t2_g", "t2_h", "t3_c") for c in COHORTS]
    s = result.select(*YEAR_KEYS, F.lit(True).alias("_settled"),
                      F.col("submission_id").alias("settlement_submission_id"), *cols)
    j = blended.join(s, YEAR_KEYS, "left")
    return j.select(
        "aco_id", "performance_year", "period", "benchmark_submission_id", "enrollment_type", "m",
        F.coalesce(F.col("_settled"), F.lit(False)).alias("is_settled"), "settlement_submission_id",
        _own_cohort("t2_g").alias("settlement_updated_benchmark"),
        _own_cohort("t2_h").alias("settlement_beneficiary_proportion"),
        _own_cohort("t3_c").alias("settlement_per_capita_expenditure"))
