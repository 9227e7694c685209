"""In-year risk adjustment and the reporting facts.

Member mean risk scores are compared with each benchmark's base-year (BY3)
scores. Three caps are computed per organisation quarter: a one-sided
single factor, the per-cohort clip used for settlement, and a scenario
bound from compounded national growth. The member-month fact then prices
every spend row with one shuffle join (spend to member risk) and a small,
year-bounded rate table broadcast to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acoflow.functions.cohorts import COHORTS
from acoflow.functions.maths import div, guarded_least, sum_skipping_nulls
from acoflow.operators.members import SOURCE_DIRECT

DEFAULT_CAP = 0.03
QUARTER_KEYS = ["aco_id", "performance_year", "period"]
Q_SUB_KEYS = QUARTER_KEYS + ["benchmark_submission_id"]


def base_year_scores(risk_scores: DataFrame) -> DataFrame:
    """Per benchmark submission and cohort: BY3 ACO score and national BY1/BY3 means.

    Read from the newest file of the submission (file date desc, undated
    last, then path desc).
    """
    files = risk_scores.select("aco_id", "performance_year", "submission_id", "file_path", "file_date").distinct()
    w = Window.partitionBy("aco_id", "performance_year", "submission_id").orderBy(
        F.col("file_date").desc_nulls_last(), F.col("file_path").desc_nulls_last())
    newest = files.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select("file_path")
    rs = risk_scores.join(newest, "file_path", "left_semi")
    return rs.groupBy("aco_id", "performance_year", F.col("submission_id").alias("benchmark_submission_id"),
                      "enrollment_type").agg(
        F.max(F.when(F.col("by_label") == "BY3", F.col("aco_risk_score"))).alias("by3_risk_score"),
        F.max(F.when(F.col("by_label") == "BY3", F.col("national_mean_risk_score"))).alias("national_by3"),
        F.max(F.when(F.col("by_label") == "BY1", F.col("national_mean_risk_score"))).alias("national_by1"))


def cohort_terms(df: DataFrame, keys: list[str], terms: dict[str, Column]) -> DataFrame:
    """Per key, one column `<name>_<cohort>` per term and cohort (a pivot with fixed values)."""
    aggs = [F.max(F.when(F.col("enrollment_type") == c, expr)).alias(f"{name}_{c}")
            for name, expr in terms.items() for c in COHORTS]
    return df.groupBy(*keys).agg(*aggs)


def _total(name: str) -> Column:
    return sum_skipping_nulls([F.col(f"{name}_{c}") for c in COHORTS])


def risk_ratios(current_bm: DataFrame, inputs: DataFrame, means: DataFrame, base: DataFrame,
                base_years: DataFrame) -> DataFrame:
    """Per current cohort benchmark row: mean score, BY3 score, ratio, weight and growth."""
    w = inputs.select(*Q_SUB_KEYS, "enrollment_type", (F.col("n") * F.col("l")).alias("weight"))
    m = means.select(F.col("year").alias("performance_year"), "enrollment_type", "mean_risk_score")
    by = base_years.select("aco_id", "performance_year", F.col("submission_id").alias("benchmark_submission_id"),
                           "by3_calendar_year")
    j = (current_bm.join(w, Q_SUB_KEYS + ["enrollment_type"], "left")
         .join(m, ["performance_year", "enrollment_type"], "left")
         .join(base, ["aco_id", "performance_year", "benchmark_submission_id", "enrollment_type"], "left")
         .join(by, ["aco_id", "performance_year", "benchmark_submission_id"], "left"))
    growth = F.pow(div(F.col("national_by3"), F.col("national_by1")),
                   (F.col("performance_year") - F.col("by3_calendar_year")) / F.lit(2.0))
    return (j.withColumn("risk_ratio", div(F.col("mean_risk_score"), F.col("by3_risk_score")))
            .withColumn("growth", growth))


def quarter_risk(ratios: DataFrame, cap: float = DEFAULT_CAP) -> DataFrame:
    """Per organisation quarter: aggregate ratio, completeness, the three caps and benchmarks."""
    bound = 1.0 + cap
    rr = F.col("risk_ratio")
    terms = {
        "w": F.col("weight"),
        "wr": F.col("weight") * rr,
        "wg": F.col("weight") * F.col("growth"),
        "omr": F.col("o") * F.col("m") * rr,
        "omc": F.col("o") * F.col("m") * guarded_least(rr, F.lit(bound)),
        "ok": (rr.isNotNull() & F.col("weight").isNotNull()).cast("int"),
        "okg": (F.col("growth").isNotNull() & F.col("weight").isNotNull()).cast("int"),
    }
    g = cohort_terms(ratios, Q_SUB_KEYS, terms)
    bad = ratios.groupBy(*Q_SUB_KEYS).agg(
        F.max(F.when(rr.isNull() | F.col("weight").isNull(), 1)).alias("_bad_r"),
        F.max(F.when(F.col("growth").isNull() | F.col("weight").isNull(), 1)).alias("_bad_g"))
    g = g.join(bad, Q_SUB_KEYS)
    complete = F.lit(True)
    for c in COHORTS:
        complete = complete & F.coalesce(F.col(f"ok_{c}") == 1, F.lit(False))
    agg_ratio = F.when(F.col("_bad_r").isNull(), div(_total("wr"), _total("w")))
    g = g.select(*Q_SUB_KEYS, complete.alias("is_complete"), agg_ratio.alias("aggregate_ratio"),
                 _total("w").alias("weight_total"),
                 F.when(F.col("_bad_g").isNull(), div(_total("wg"), _total("w"))).alias("national_growth"),
                 F.when(complete, _total("omr")).alias("uncapped_benchmark"),
                 F.when(complete, _total("omc")).alias("_clipped_benchmark"))
    ar = F.col("aggregate_ratio")
    binding = F.when(ar.isNull(), F.lit(None).cast("boolean")).otherwise(ar > F.lit(bound))
    factor = F.when(ar.isNull(), F.lit(None).cast("double")).when(ar > bound, div(F.lit(bound), ar)).otherwise(F.lit(1.0))
    g = g.withColumn("is_cap_binding", binding).withColumn("cap_factor", factor)
    g = g.withColumn("capped_benchmark", F.col("uncapped_benchmark") * F.col("cap_factor"))
    cms = (F.when(F.col("is_cap_binding").isNull() | ~F.col("is_complete"), F.lit(None).cast("double"))
           .when(F.col("is_cap_binding"), F.col("_clipped_benchmark")).otherwise(F.col("uncapped_benchmark")))
    sb = F.lit(cap) + F.col("national_growth")
    s_binding = F.when(ar.isNull() | sb.isNull(), F.lit(None).cast("boolean")).otherwise(ar > sb)
    s_factor = (F.when(ar.isNull() | sb.isNull(), F.lit(None).cast("double")).when(ar > sb, div(sb, ar))
                .otherwise(F.lit(1.0)))
    return g.select(
        *Q_SUB_KEYS, "is_complete", "aggregate_ratio", "weight_total", "is_cap_binding", "cap_factor",
        "uncapped_benchmark", "capped_benchmark", (F.col("capped_benchmark") / 12).alias("capped_benchmark_pmpm"),
        cms.alias("cms_capped_benchmark"), (cms / 12).alias("cms_capped_benchmark_pmpm"),
        (cms - F.col("capped_benchmark")).alias("difference_from_single_factor"),
        sb.alias("scenario_bound"), s_binding.alias("is_scenario_binding"), s_factor.alias("scenario_factor"),
        F.lit(cap).alias("risk_score_cap"), F.lit(bound).alias("cap_upper_bound"))


def aggregate_risk_ratio(ratios: DataFrame, quarters: DataFrame) -> DataFrame:
    """Per quarter and cohort: mean score, BY3 score, ratio, weight, weight share and aggregate."""
    q = quarters.select(*Q_SUB_KEYS, "aggregate_ratio", "is_complete", "weight_total")
    return ratios.join(q, Q_SUB_KEYS, "left").select(
        *QUARTER_KEYS, "enrollment_type", "mean_risk_score", "by3_risk_score", "risk_ratio", "weight",
        div(F.col("weight"), F.col("weight_total")).alias("weight_share"), "aggregate_ratio", "is_complete")


def cap_single_factor(quarters: DataFrame) -> DataFrame:
    return quarters.select(*QUARTER_KEYS, "aggregate_ratio", "is_cap_binding", "cap_factor", "uncapped_benchmark",
                           "capped_benchmark", "capped_benchmark_pmpm")


def cap_per_cohort(quarters: DataFrame) -> DataFrame:
    return quarters.select(*QUARTER_KEYS, "cms_capped_benchmark", "cms_capped_benchmark_pmpm",
                           "difference_from_single_factor")


def cap_growth_scenario(quarters: DataFrame) -> DataFrame:
    return quarters.select(*QUARTER_KEYS, "scenario_bound", "is_scenario_binding", "scenario_factor")


def risk_vs_settlement(current_bm: DataFrame, settled_ratios: DataFrame, settled_cap: DataFrame,
                       risk_table: DataFrame) -> DataFrame:
    """Per quarter and cohort (and the weighted row): recomputed settled ratios beside printed Table A1.

    The weighted row compares the recomputed aggregate ratio with the printed
    weighted sum of A1 [A] x [D] (NULL if any term is).
    """
    keys = ["aco_id", "performance_year", "enrollment_type"]
    per_cohort = (settled_ratios.select(*keys, F.col("risk_ratio").alias("settled_risk_ratio"))
                  .join(settled_cap.select(*keys, F.col("final_risk_ratio").alias("settled_final_risk_ratio"),
                                           "aggregate_ratio", "aggregate_cap"), keys, "full")
                  .join(risk_table.select(*keys, F.col("uncapped_risk_ratio").alias("printed_uncapped_risk_ratio"),
                                          F.col("final_risk_ratio").alias("printed_final_risk_ratio"),
                                          "risk_score_weight"), keys, "left"))
    printed_sum = cohort_terms(risk_table.filter(F.col("enrollment_type").isin(*COHORTS)), ["aco_id", "performance_year"],
                               {"t": F.col("risk_score_weight") * F.col("uncapped_risk_ratio")})
    total = printed_sum.select("aco_id", "performance_year",
                               F.col("t_esrd") + F.col("t_disabled") + F.col("t_aged_dual") + F.col("t_aged_non_dual"))
    total = total.toDF("aco_id", "performance_year", "printed_weighted_sum")
    settled_agg = settled_cap.groupBy("aco_id", "performance_year").agg(
        F.max("aggregate_ratio").alias("settled_risk_ratio"), F.max("aggregate_cap").alias("aggregate_cap"))
    weighted = (settled_agg.join(total, ["aco_id", "performance_year"], "full")
                .select("aco_id", "performance_year", F.lit("weighted_average").alias("enrollment_type"),
                        "settled_risk_ratio", F.lit(None).cast("double").alias("settled_final_risk_ratio"),
                        F.col("settled_risk_ratio").alias("aggregate_ratio"), "aggregate_cap",
                        F.col("printed_weighted_sum").alias("printed_uncapped_risk_ratio"),
                        F.lit(None).cast("double").alias("printed_final_risk_ratio"),
                        F.lit(None).cast("double").alias("risk_score_weight")))
    rows = per_cohort.unionByName(weighted)
    quarters = current_bm.select(*QUARTER_KEYS).distinct()
    return quarters.join(rows, ["aco_id", "performance_year"]).select(
        *QUARTER_KEYS, "enrollment_type", "settled_risk_ratio", "printed_uncapped_risk_ratio",
        (F.col("settled_risk_ratio") - F.col("printed_uncapped_risk_ratio")).alias("risk_ratio_difference"),
        "settled_final_risk_ratio", "printed_final_risk_ratio",
        (F.col("settled_final_risk_ratio") - F.col("printed_final_risk_ratio")).alias("final_risk_ratio_difference"))


def aco_quarter_fact(current: DataFrame, serving: DataFrame, quarters: DataFrame, ratios: DataFrame, pairings: DataFrame,
                     basis: DataFrame, compared: DataFrame, settled_cap: DataFrame, savings_settled: DataFrame) -> DataFrame:
    """Reporting fact per organisation quarter.

    Current savings with the serving flag and the agreement's savings-rate
    settings; per-cohort mean scores and ratios, and whose scores they rest on;
    the three caps; per-cohort settled ratios with their gap to the printed
    Table A1; and the settled outcomes. A quarter with no cohort rows keeps its
    savings columns and the cap constants.
    """
    s = serving.select(*QUARTER_KEYS, F.lit(True).alias("_serving"))
    settings = pairings.select(*Q_SUB_KEYS, "msr_type", "fixed_msr_rate", "is_agreement_defaulted").dropDuplicates(Q_SUB_KEYS)
    per_cohort = cohort_terms(ratios, Q_SUB_KEYS, {
        c: F.col(c) for c in ("mean_risk_score", "by3_risk_score", "risk_ratio", "weight")})
    settled_cohorts = cohort_terms(compared, QUARTER_KEYS, {
        "settled_risk_ratio": F.col("settled_risk_ratio"), "settled_final_risk_ratio": F.col("settled_final_risk_ratio"),
        "settled_minus_printed_risk_ratio": F.col("risk_ratio_difference")})
    printed = compared.filter("enrollment_type = 'weighted_average'").select(
        *QUARTER_KEYS, F.col("printed_uncapped_risk_ratio").alias("printed_weighted_risk_ratio"))
    settled = settled_cap.groupBy("aco_id", "performance_year").agg(
        F.max("aggregate_ratio").alias("settled_aggregate_ratio"), F.max("aggregate_cap").alias("settled_aggregate_cap"),
        F.max("is_cap_binding").alias("settled_is_cap_binding"))
    out = (current.join(s, QUARTER_KEYS, "left").join(settings, Q_SUB_KEYS, "left").join(per_cohort, Q_SUB_KEYS, "left")
           .join(quarters.drop("risk_score_cap", "cap_upper_bound"), Q_SUB_KEYS, "left")
           .join(basis, "performance_year", "left").join(settled_cohorts, QUARTER_KEYS, "left")
           .join(printed, QUARTER_KEYS, "left").join(settled, ["aco_id", "performance_year"], "left")
           .join(savings_settled.drop("r"), Q_SUB_KEYS, "left"))
    return out.select(
        "*", F.coalesce(F.col("_serving"), F.lit(False)).alias("is_serving_projection"),
        F.lit(DEFAULT_CAP).alias("risk_score_cap"), F.lit(1.0 + DEFAULT_CAP).alias("cap_upper_bound"),
        (F.col("settled_aggregate_ratio") - F.col("aggregate_ratio")).alias("settled_minus_projected_risk_ratio"),
    ).drop("_serving")


def member_rate_table(serving: DataFrame, current_bm: DataFrame, ratios: DataFrame, quarters: DataFrame) -> DataFrame:
    """Per serving year and cohort: flat rate, cohort rate, BY3 score and cap factor.

    One serving projection per year, times the four cohorts: bounded by the
    number of years, so it is broadcast to the member rows.
    """
    sv = serving.select("performance_year", "aco_id", "period", "benchmark_submission_id",
                        F.col("p_pmpm").alias("flat_rate"))
    cb = current_bm.select(*Q_SUB_KEYS, "enrollment_type", F.col("m_pmpm").alias("cohort_rate"))
    by3 = ratios.select(*Q_SUB_KEYS, "enrollment_type", "by3_risk_score")
    cf = quarters.select(*Q_SUB_KEYS, "cap_factor")
    per_cohort = (cb.join(by3, Q_SUB_KEYS + ["enrollment_type"], "left").join(cf, Q_SUB_KEYS, "left"))
    return (sv.join(per_cohort, Q_SUB_KEYS, "left")
            .select("performance_year", "enrollment_type", "flat_rate", "cohort_rate", "by3_risk_score", "cap_factor"))


def member_month_benchmark(spend: DataFrame, member_risk: DataFrame, serving: DataFrame,
                           rates: DataFrame) -> DataFrame:
    """One row per spend row: flat, cohort, risk-adjusted and capped monthly rates and variances."""
    mr = member_risk.select("person_id", "data_source", "year_month", "is_assigned", "enrollment_type", "risk_score").repartition("person_id")
    years = serving.select(F.col("performance_year").alias("year_nbr"), F.col("p_pmpm").alias("flat_rate"),
                           F.col("aco_id").alias("benchmark_aco_id"), F.col("period").alias("benchmark_period"),
                           "benchmark_submission_id")
    cohort = rates.select(F.col("performance_year").alias("year_nbr"), "enrollment_type", "cohort_rate",
                          "by3_risk_score", "cap_factor")
    j = (spend.repartition("person_id").join(mr, ["person_id", "data_source", "year_month"], "left")
         .join(F.broadcast(years), "year_nbr", "left")
         .join(F.broadcast(cohort), ["year_nbr", "enrollment_type"], "left"))
    risk_adj = F.col("cohort_rate") * div(F.col("risk_score"), F.col("by3_risk_score"))
    j = j.withColumn("risk_adjusted_rate", risk_adj).withColumn("capped_rate", F.col("risk_adjusted_rate") * F.col("cap_factor"))
    med = F.col("medical_paid")
    return j.select(
        "member_month_id", "person_id", "data_source", "year_month", "year_nbr",
        F.col("flat_rate").isNotNull().alias("has_benchmark"), "is_assigned", "enrollment_type", "risk_score",
        "flat_rate", "cohort_rate", "risk_adjusted_rate", "capped_rate", "medical_paid",
        (med - F.col("flat_rate")).alias("flat_variance"), (med - F.col("cohort_rate")).alias("cohort_variance"),
        (med - F.col("risk_adjusted_rate")).alias("risk_adjusted_variance"),
        (med - F.col("capped_rate")).alias("capped_variance"), "by3_risk_score", "cap_factor", "benchmark_aco_id",
        "benchmark_period", "benchmark_submission_id")


MEMBER_BENCHMARK_COLUMNS = ["member_month_id", "person_id", "data_source", "year_month", "year_nbr", "has_benchmark",
                            "is_assigned", "enrollment_type", "risk_score", "flat_rate", "cohort_rate",
                            "risk_adjusted_rate", "capped_rate", "medical_paid", "flat_variance", "cohort_variance",
                            "risk_adjusted_variance", "capped_variance"]


def settled_member_lookup(settled_months: DataFrame, settled_ratios: DataFrame, settled_cap: DataFrame,
                          result: DataFrame) -> DataFrame:
    """Per (person, month): the settled cohort, score, ratios and settled monthly benchmarks.

    The settled month is chosen by an aggregate (direct match first, then
    lowest organisation and id), so repeated population rows collapse
    before the join to the member fact.
    """
    best = (settled_months.filter(F.col("person_id").isNotNull())
            .groupBy("person_id", "year_month")
            .agg(F.min(F.struct((F.col("mbi_crosswalk_source") != SOURCE_DIRECT).alias("o1"),
                                F.col("aco_id").alias("o2"), F.col("bene_mbi_id").alias("o3"),
                                "aco_id", "performance_year", "enrollment_type", "risk_score")).alias("_s"))
            .select("person_id", "year_month", F.col("_s.aco_id").alias("settled_aco_id"),
                    F.col("_s.performance_year").alias("_py"), F.col("_s.enrollment_type").alias("settled_enrollment_type"),
                    F.col("_s.risk_score").alias("settled_risk_score")))
    k = ["aco_id", "performance_year", "enrollment_type"]
    ratios = settled_ratios.select(*k, F.col("risk_ratio").alias("settled_risk_ratio"))
    cap = settled_cap.select(*k, F.col("final_risk_ratio").alias("settled_final_risk_ratio"))
    cohort_g = None
    for c in COHORTS:
        v = F.col(f"t2_g_{c}")
        cohort_g = (F.when(F.col("settled_enrollment_type") == c, v) if cohort_g is None
                    else cohort_g.when(F.col("settled_enrollment_type") == c, v))
    res = result.select(F.col("aco_id").alias("settled_aco_id"), F.col("performance_year").alias("_py"),
                        "t2_i", *[f"t2_g_{c}" for c in COHORTS])
    settled = (best.join(ratios.withColumnRenamed("aco_id", "settled_aco_id").withColumnRenamed("performance_year", "_py")
                         .withColumnRenamed("enrollment_type", "settled_enrollment_type"),
                         ["settled_aco_id", "_py", "settled_enrollment_type"], "left")
               .join(cap.withColumnRenamed("aco_id", "settled_aco_id").withColumnRenamed("performance_year", "_py")
                     .withColumnRenamed("enrollment_type", "settled_enrollment_type"),
                     ["settled_aco_id", "_py", "settled_enrollment_type"], "left")
               .join(res, ["settled_aco_id", "_py"], "left")
               .select("person_id", "year_month", "settled_aco_id", "settled_enrollment_type", "settled_risk_score",
                       "settled_risk_ratio", "settled_final_risk_ratio",
                       (F.col("t2_i") / 12).alias("settled_benchmark_pmpm"),
                       (cohort_g / 12).alias("settled_cohort_benchmark_pmpm")))
    return settled


SETTLED_MEMBER_COLUMNS = ["settled_aco_id", "settled_enrollment_type", "settled_risk_score", "settled_risk_ratio",
                          "settled_final_risk_ratio", "settled_benchmark_pmpm", "settled_cohort_benchmark_pmpm"]


def member_month_settlement(fact: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each member-month fact row with its settled figures (NULL without a settled month)."""
    return fact.join(lookup, ["person_id", "year_month"], "left").select(
        "member_month_id", "year_month", "settled_aco_id", "settled_enrollment_type", "settled_risk_score",
        "settled_risk_ratio", "settled_final_risk_ratio", "settled_benchmark_pmpm", "settled_cohort_benchmark_pmpm")
