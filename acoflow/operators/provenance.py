"""Where projected figures come from, and how close they came to the settled ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acoflow.functions.cohorts import COHORTS
from acoflow.functions.parsing import four_digit_year
from acoflow.operators.members import SOURCE_DIRECT, cohort_scores
from acoflow.operators.projection import PAIR_KEYS, quarter_number

YEAR = ["aco_id", "performance_year"]


def serving_sources(serving: DataFrame, pairings: DataFrame, quarters: DataFrame) -> DataFrame:
    """Per performance year: the deliveries, agreement settings and cap behind its serving projection."""
    paired = pairings.select(*PAIR_KEYS, "quarterly_submission_id", "is_agreement_defaulted").dropDuplicates(PAIR_KEYS)
    return (serving.join(paired, PAIR_KEYS, "left").join(quarters.select(*PAIR_KEYS, "cap_factor"), PAIR_KEYS, "left")
            .select(F.col("performance_year").alias("year_nbr"), F.lit(True).alias("has_benchmark"), "aco_id",
                    F.col("period").alias("benchmark_period"), quarter_number(F.col("period")).alias("benchmark_quarter_num"),
                    "benchmark_submission_id", "quarterly_submission_id", "is_agreement_defaulted", "cap_factor"))


def member_month_provenance(spend: DataFrame, member_risk: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per spend row: what priced it, and where its cohort and risk score came from."""
    member = ["person_id", "data_source", "year_month"]
    risk = member_risk.select(*member, "is_assigned", "enrollment_type_source", "risk_score_source",
                              F.col("file_name").alias("assignment_file_name")).repartition("person_id")
    # One row per performance year.
    rows = spend.repartition("person_id").join(risk, member, "left").join(F.broadcast(sources), "year_nbr", "left")
    return rows.select("member_month_id", *member, "year_nbr",
                       *(F.coalesce(c, F.lit(False)).alias(c) if c in ("has_benchmark", "is_assigned") else c
                         for c in [*sources.columns[1:], *risk.columns[3:]]))


def score_basis(member_risk: DataFrame) -> DataFrame:
    """Per performance year: whose scores the mean risk scores rest on."""
    return basis_of_scores(cohort_scores(member_risk))


def basis_of_scores(scores: DataFrame) -> DataFrame:
    """The same from members.cohort_scores."""
    source = F.col("risk_score_source")
    only = F.when(F.min(source) == F.max(source), F.max(source))
    return (scores.groupBy(F.col("year").alias("performance_year"))
            .agg(F.when(only == "assignment_list_type_score", "by3_year_scores")
                 .when(only == "assignment_list_monthly_score", "performance_year_scores")
                 .otherwise("mixed").alias("risk_score_basis")))


def risk_projection_accuracy(ratios: DataFrame, risk_table: DataFrame, basis: DataFrame) -> DataFrame:
    """Projected risk ratios of settled quarters against the settled ones, by cohort and weighted.

    The settled weighted ratio is summed from the cohorts, as the printed average is rounded.
    """
    settled = risk_table.select(*YEAR, "enrollment_type", F.col("uncapped_risk_ratio").alias("settled_risk_ratio"))
    share = F.col("risk_score_weight") * F.col("uncapped_risk_ratio")
    total = risk_table.groupBy(*YEAR).agg(
        *(F.max(F.when(F.col("enrollment_type") == c, share)).alias(c) for c in COHORTS))
    total = total.select(*YEAR, F.lit("weighted").alias("enrollment_type"),
                         sum((F.col(c) for c in COHORTS[1:]), F.col(COHORTS[0])).alias("settled_risk_ratio"))
    key = [*YEAR, "period", "enrollment_type"]
    weighted = ratios.groupBy(*YEAR, "period").agg(F.max("aggregate_ratio").alias("projected_risk_ratio"))
    projected = ratios.select(*key, F.col("risk_ratio").alias("projected_risk_ratio")).unionByName(
        weighted.withColumn("enrollment_type", F.lit("weighted")))
    return (projected.join(total.select(*YEAR), YEAR, "left_semi")
            .join(settled.unionByName(total), [*YEAR, "enrollment_type"], "left").join(basis, "performance_year", "left")
            .select(*key, "projected_risk_ratio", "settled_risk_ratio",
                    (F.col("settled_risk_ratio") - F.col("projected_risk_ratio")).alias("difference"), "risk_score_basis"))


def attribution_accuracy(assigned: DataFrame, settled_months: DataFrame) -> DataFrame:
    """How well the assignment lists foresaw the settled population, per year and pair of cohorts.

    Covers the performance years with a settled population. A person's month that only
    one side has counts under cohort 'none' of the other. Settled months that resolve to
    the same person count once: a direct match before others, then the lowest values.
    """
    month = ["performance_year", "person_id", "year_month"]
    indirect = F.col("mbi_crosswalk_source") != SOURCE_DIRECT
    settled = (settled_months.dropna(subset=["performance_year", "person_id"]).groupBy(*month)
               .agg(F.min(F.struct(indirect, "aco_id", "bene_mbi_id", "enrollment_type", F.col("risk_score").isNull(),
                                   "risk_score")).alias("first"))
               .select(*month, F.col("first.enrollment_type").alias("settled_type"),
                       F.col("first.risk_score").alias("settled_score")))
    listed = assigned.where("is_assigned").select(
        four_digit_year(F.substring("year_month", 1, 4)).alias("performance_year"), "person_id", "year_month",
        F.coalesce("flag_type", "score_column_type", F.lit("untyped")).alias("assigned_type"),
        F.coalesce("type_score", "monthly_score").alias("list_score"))
    years = settled_months.where("person_id is not null").select("performance_year").distinct()
    both = listed.join(F.broadcast(years), "performance_year", "left_semi").join(settled, month, "full")
    scored = F.col("list_score").isNotNull() & F.col("settled_score").isNotNull()
    return (both.groupBy("performance_year", *(F.coalesce(c, F.lit("none")).alias(c) for c in ("assigned_type", "settled_type")))
            .agg(F.count("*").alias("person_months"), F.count_if(scored).alias("scored_months"),
                 F.avg(F.when(scored, F.col("list_score"))).alias("mean_list_score"),
                 F.avg(F.when(scored, F.col("settled_score"))).alias("mean_settled_score")))
