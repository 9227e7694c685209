"""Table-level jobs: each takes (spark, location) and returns a DataFrame.

`location` is a folder of Parquet inputs or a catalog schema (see
acoflow.sources.raw). Every job reads the raw tables it needs and runs the
operators over them in full; nothing is sampled or capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acoflow.operators import (audit, bundles, coverage, drivers, identifiers, participants,
                               provenance, redeliveries, rosters)
from acoflow.operators import checks as chk
from acoflow.operators import members as mem
from acoflow.operators import projection as proj
from acoflow.operators import reports as rep
from acoflow.operators import risk as rsk
from acoflow.operators import settlement as stl
from acoflow.operators import staging as stg
from acoflow.plans.frames import Frames
from acoflow.sources import config as cfg
from acoflow.sources import raw as src
from acoflow.sources.publish import new_run_id, publish, publish_root


def _fr(spark: SparkSession, location: str) -> Frames:
    return Frames(spark, location)


# Layers the member-level facts read several times: the member-month risk
# table (joined to spend and averaged into cohort means) and the small
# report-side and settlement tables (bounded by organisations, years and
# cohorts). They are computed once and stored under the checkpoint folder, so
# the final plan is one shuffle join plus broadcasts. Facts per organisation need
# only the sums of the members' scores (QUARTER_FACT_INPUTS), not their rows.
QUARTER_FACT_INPUTS = ["cohort_scores", "current_benchmark", "current_savings", "serving", "ratios", "quarters", "rates"]
SMALL_FACT_INPUTS = ["member_risk", *QUARTER_FACT_INPUTS]
SMALL_SETTLEMENT_INPUTS = ["settlement_result", "risk_table", "settled_ratios", "settled_cap"]


def _facts(spark: SparkSession, location: str, settled: bool = False, settle_ties: bool = False) -> Frames:
    fr = Frames(spark, location)
    fr = (fr.settle_ties() if settle_ties else fr).materialize(*SMALL_FACT_INPUTS)
    return fr.materialize(*SMALL_SETTLEMENT_INPUTS) if settled else fr


# Sources and staging
def ingest_raw_sources(spark: SparkSession, location: str) -> DataFrame:
    return src.ingest_raw_sources(spark, location)


def load_config_tables(spark: SparkSession, location: str) -> DataFrame:
    return cfg.config_row_counts(cfg.typed_agreements(spark, location), cfg.typed_bands(spark, location))


def stage_report_cells(spark: SparkSession, location: str) -> DataFrame:
    return stg.stage_report_cells(src.read_raw(spark, location, "report_cells"))


def type_numbers(spark: SparkSession, location: str) -> DataFrame:
    return stg.type_numbers(src.read_raw(spark, location, "report_cells"))


def type_dates(spark: SparkSession, location: str) -> DataFrame:
    return stg.type_dates(src.read_raw(spark, location, "bene_exclusions"))


def stage_exclusions(spark: SparkSession, location: str) -> DataFrame:
    return stg.stage_exclusions(src.read_raw(spark, location, "bene_exclusions"))


def stage_id_crosswalk(spark: SparkSession, location: str) -> DataFrame:
    return stg.stage_id_crosswalk(src.read_raw(spark, location, "exclusion_xref"))


def stage_settlement_cells(spark: SparkSession, location: str) -> DataFrame:
    return stg.stage_settlement_cells(src.read_raw(spark, location, "settlement_cells"))


def stage_feeds(spark: SparkSession, location: str) -> DataFrame:
    """The participant, provider, payment, bundle and utilization feeds, told apart by `feed`."""
    reports = src.read_raw(spark, location, "utilization_reports").withColumn("feed", F.lit("utilization"))
    feeds = [src.read_raw(spark, location, name) for name in ("aco_feeds", "shadow_bundles")]
    return stg.stage_feed(feeds[0].unionByName(feeds[1], True).unionByName(reports, True))


def stage_quality_measures(spark: SparkSession, location: str) -> DataFrame:
    """The quality-measure sheets with a typed file date."""
    return stg.stage_quality_measure(src.read_raw(spark, location, "quality_lists"))


# Report workbooks
def rank_deliveries(spark, location):
    return rep.rank_deliveries(_fr(spark, location).cells)


def conform_cohorts(spark, location):
    return rep.conform_cohorts(_fr(spark, location).cells)


def historical_benchmark(spark, location):
    return _fr(spark, location).historical


def trend_factors(spark, location):
    return rep.trend_factors(_fr(spark, location).cells)


def prospective_trend(spark, location):
    return _fr(spark, location).trend


def benchmark_risk_scores(spark, location):
    return rep.benchmark_risk_scores(_fr(spark, location).cells)


def annual_expenditures(spark, location):
    return _fr(spark, location).annual


def quarterly_expenditures(spark, location):
    return _fr(spark, location).quarterly


def regional_expenditures(spark, location):
    return _fr(spark, location).regional


def base_calendar_year(spark, location):
    return _fr(spark, location).base_years


# Projection
def delivery_pairings(spark, location):
    return _fr(spark, location).pairings


def benchmark_inputs(spark, location):
    return _fr(spark, location).inputs


def blended_benchmark(spark, location):
    return _fr(spark, location).blended.select(*proj.BLENDED_COLUMNS)


def mean_benchmark(spark, location):
    return _fr(spark, location).mean


def minimum_savings_rate(spark, location):
    return _fr(spark, location).msr


def projected_savings(spark, location):
    return _fr(spark, location).savings


def current_benchmark(spark, location):
    return _fr(spark, location).current_benchmark


def current_savings(spark, location):
    return _fr(spark, location).current_savings


def serving_projection(spark, location):
    return _fr(spark, location).serving


# Members
def resolve_identifiers(spark, location):
    return _fr(spark, location).resolved


def decode_assignments(spark, location):
    return _fr(spark, location).decoded.select(*mem.DECODED_COLUMNS)


def pin_deliveries(spark, location):
    return _fr(spark, location).pins


def assigned_months(spark, location):
    return _fr(spark, location).assigned.select(*mem.ASSIGNED_COLUMNS)


def covering_spans(spark, location):
    return _fr(spark, location).spans


def eligibility_cohorts(spark, location):
    return _fr(spark, location).eligibility_cohorts


def member_month_risk(spark, location):
    return _fr(spark, location).member_risk.select(*mem.MEMBER_RISK_COLUMNS)


def cohort_risk_means(spark, location):
    return _fr(spark, location).cohort_means


# Settlement
def rank_settlements(spark, location):
    return _fr(spark, location).settlement_ranks.drop("file_date")


def map_settlement_cells(spark, location):
    return _fr(spark, location).mapped.select(*stl.MAPPED_COLUMNS)


def settlement_result(spark, location):
    return _fr(spark, location).settlement_result


def settlement_risk_table(spark, location):
    return _fr(spark, location).risk_table


def settlement_history(spark, location):
    return _fr(spark, location).history


def settlement_renormalization(spark, location):
    return _fr(spark, location).renormalization


def settlement_months(spark, location):
    return _fr(spark, location).settled_months


def settlement_cohort_ratios(spark, location):
    return _fr(spark, location).settled_ratios


def settlement_risk_cap(spark, location):
    return _fr(spark, location).settled_cap


def savings_vs_settlement(spark, location):
    return _fr(spark, location).savings_settled


def benchmark_vs_settlement(spark, location):
    return _fr(spark, location).benchmark_settled


def projection_accuracy(spark, location):
    """Settled organisation quarters: projected savings percentage against the settled one."""
    fr = _fr(spark, location)
    flags = fr.savings.select(*proj.PAIR_KEYS, "savings_status", "is_calculable", "is_latest_benchmark_submission")
    return (fr.savings_settled.join(flags, proj.PAIR_KEYS)
            .filter(F.col("is_latest_benchmark_submission") & F.col("is_calculable") & F.col("is_settled"))
            .select("aco_id", "performance_year", "period", "r", "settlement_savings_percentage",
                    "settlement_savings_percentage_difference", "savings_status",
                    "settlement_savings_or_losses_realized"))


# Risk adjustment and reporting facts
def aggregate_risk_ratio(spark, location):
    return _fr(spark, location).aggregate_ratio


def cap_single_factor(spark, location):
    return rsk.cap_single_factor(_fr(spark, location).quarters)


def cap_per_cohort(spark, location):
    return rsk.cap_per_cohort(_fr(spark, location).quarters)


def cap_growth_scenario(spark, location):
    return rsk.cap_growth_scenario(_fr(spark, location).quarters)


def risk_vs_settlement(spark, location):
    return _fr(spark, location).risk_settled


def aco_quarter_fact(spark, location):
    return _fr(spark, location).materialize(*QUARTER_FACT_INPUTS, *SMALL_SETTLEMENT_INPUTS).aco_quarter


def member_month_benchmark(spark, location):
    return _facts(spark, location).member_fact.select(*rsk.MEMBER_BENCHMARK_COLUMNS)


def member_month_settlement(spark, location):
    return _facts(spark, location, settled=True).member_settlement


# Data checks
def check_report_cell_grain(spark, location):
    return chk.check_report_cell_grain(_fr(spark, location).cells)


def check_cohorts_mapped(spark, location):
    return chk.check_cohorts_mapped(_fr(spark, location).cells)


def check_one_latest_delivery(spark, location):
    return chk.check_one_latest_delivery(_fr(spark, location).cells)


def check_delivery_dating(spark, location):
    return chk.check_delivery_dating(rep.rank_deliveries(_fr(spark, location).cells))


def check_one_file_per_base_year(spark, location):
    return chk.check_one_file_per_base_year(_fr(spark, location).annual)


def check_base_ratio_is_one(spark, location):
    return chk.check_base_ratio_is_one(rep.benchmark_risk_scores(_fr(spark, location).cells))


def check_risk_sheets_paired(spark, location):
    return chk.check_risk_sheets_paired(_fr(spark, location).cells)


def check_latest_quarter(spark, location):
    return chk.check_latest_quarter(_fr(spark, location).regional)


def check_agreement_configured(spark, location):
    return chk.check_agreement_configured(_fr(spark, location).pairings)


def check_fixed_rate_present(spark, location):
    return chk.check_fixed_rate_present(_fr(spark, location).agreements)


def check_bands_contiguous(spark, location):
    return chk.check_bands_contiguous(_fr(spark, location).bands)


def check_proportions_sum(spark, location):
    return chk.check_proportions_sum(_fr(spark, location).blended)


def check_verdicts_agree(spark, location):
    return chk.check_verdicts_agree(_fr(spark, location).savings)


def check_one_aco_per_year(spark, location):
    return chk.check_one_aco_per_year(_fr(spark, location).current_savings)


def check_spine_covered(spark, location):
    fr = _fr(spark, location)
    return chk.check_spine_covered(fr.spine, fr.member_risk)


def check_assigned_typed(spark, location):
    return chk.check_assigned_typed(_fr(spark, location).member_risk)


def check_assigned_own_year(spark, location):
    fr = _fr(spark, location)
    return chk.check_assigned_own_year(fr.member_risk, fr.pins)


def check_flag_decides_cohort(spark, location):
    return chk.check_flag_decides_cohort(_fr(spark, location).member_risk)


def check_member_month_id_unique(spark, location):
    return chk.check_member_month_id_unique(src.read_raw(spark, location, "member_spend"))


def check_member_month_sk_unique(spark, location):
    return chk.check_member_month_id_unique(src.read_raw(spark, location, "member_spend"), "member_month_sk")


def check_member_fact_one_to_one(spark, location):
    fr = _facts(spark, location)
    return chk.check_member_fact_one_to_one(fr.raw("member_spend"), fr.member_fact)


def check_risk_rate_reconciles(spark, location):
    return chk.check_risk_rate_reconciles(_facts(spark, location).member_fact)


def check_settlement_numeric(spark, location):
    return chk.check_settlement_numeric(_fr(spark, location).mapped)


def check_settlement_present(spark, location):
    return chk.check_settlement_present(_fr(spark, location).mapped)


def check_settlement_identities(spark, location):
    fr = _fr(spark, location)
    return chk.check_settlement_identities(fr.settlement_result, fr.risk_table, fr.history)


def check_weighted_average(spark, location):
    return chk.check_weighted_average(_fr(spark, location).risk_table)


def check_settlement_carried(spark, location):
    fr = _fr(spark, location)
    return chk.check_settlement_carried(fr.savings_settled, fr.benchmark_settled, fr.settlement_result)


def check_staged_sheet_identity(spark, location):
    return chk.check_staged_sheet_identity(_fr(spark, location).cells)


def check_regional_quarters_agree(spark, location):
    return chk.check_regional_quarters_agree(_fr(spark, location).regional)


def check_regional_quarter_reported(spark, location):
    return chk.check_regional_quarter_reported(_fr(spark, location).regional)


def check_risk_scores_complete(spark, location):
    return chk.check_risk_scores_complete(rep.benchmark_risk_scores(_fr(spark, location).cells))


def check_annual_shares_delivery(spark, location):
    fr = _fr(spark, location)
    return chk.check_annual_shares_delivery(fr.historical, fr.annual)


def check_deliveries_pair(spark, location):
    fr = _fr(spark, location)
    return chk.check_deliveries_pair(fr.quarterly, fr.historical)


def check_pairings_complete(spark, location):
    fr = _fr(spark, location)
    return chk.check_pairings_complete(fr.pairings, fr.blended, fr.savings)


def check_calculable_flag(spark, location):
    fr = _fr(spark, location)
    return chk.check_calculable_flag(fr.blended, fr.savings)


def check_settlement_mapped(spark, location):
    return chk.check_settlement_mapped(_fr(spark, location).mapped)


def check_facts_share_projection(spark, location):
    fr = _facts(spark, location, settled=True)
    return chk.check_facts_share_projection(fr.aco_quarter, fr.member_fact)


def check_capped_rate_reconciles(spark, location):
    return chk.check_capped_rate_reconciles(_facts(spark, location).member_fact)


def check_member_settlement_agrees(spark, location):
    fr = _facts(spark, location, settled=True)
    return chk.check_member_settlement_agrees(fr.member_settlement, fr.settled_cap, fr.settled_ratios)


def check_risk_table_reproduced(spark, location):
    return chk.check_risk_table_reproduced(_fr(spark, location).risk_settled)


def check_flat_rate_reconciles(spark, location):
    fr = _facts(spark, location)
    return chk.check_flat_rate_reconciles(fr.member_fact, fr.serving, fr.inputs)


def _conformed_tables(fr: Frames) -> dict[str, DataFrame]:
    return {"historical_benchmark": fr.historical, "trend_factors": rep.trend_factors(fr.cells),
            "prospective_trend": fr.trend, "annual_expenditures": fr.annual, "quarterly_expenditures": fr.quarterly,
            "regional_expenditures": fr.regional, "benchmark_risk_scores": rep.benchmark_risk_scores(fr.cells)}


def check_conformed_sheet_identity(spark, location):
    return chk.check_conformed_sheet_identity(_conformed_tables(_fr(spark, location)))


def extended_checks(fr: Frames) -> dict[str, DataFrame]:
    """Reconciliations beyond the core checks, run by the full refresh."""
    return {
        "check_member_month_sk_unique": chk.check_member_month_id_unique(fr.raw("member_spend"), "member_month_sk"),
        "check_staged_sheet_identity": chk.check_staged_sheet_identity(fr.cells),
        "check_regional_quarters_agree": chk.check_regional_quarters_agree(fr.regional),
        "check_regional_quarter_reported": chk.check_regional_quarter_reported(fr.regional),
        "check_risk_scores_complete": chk.check_risk_scores_complete(rep.benchmark_risk_scores(fr.cells)),
        "check_annual_shares_delivery": chk.check_annual_shares_delivery(fr.historical, fr.annual),
        "check_deliveries_pair": chk.check_deliveries_pair(fr.quarterly, fr.historical),
        "check_pairings_complete": chk.check_pairings_complete(fr.pairings, fr.blended, fr.savings),
        "check_calculable_flag": chk.check_calculable_flag(fr.blended, fr.savings),
        "check_settlement_mapped": chk.check_settlement_mapped(fr.mapped),
        "check_facts_share_projection": chk.check_facts_share_projection(fr.aco_quarter, fr.member_fact),
        "check_capped_rate_reconciles": chk.check_capped_rate_reconciles(fr.member_fact),
        "check_member_settlement_agrees": chk.check_member_settlement_agrees(fr.member_settlement, fr.settled_cap,
                                                                             fr.settled_ratios),
        "check_risk_table_reproduced": chk.check_risk_table_reproduced(fr.risk_settled),
        "check_flat_rate_reconciles": chk.check_flat_rate_reconciles(fr.member_fact, fr.serving, fr.inputs),
        "check_conformed_sheet_identity": chk.check_conformed_sheet_identity(_conformed_tables(fr)),
    }


def all_checks(fr: Frames) -> dict[str, DataFrame]:
    """Every data check over one set of frames (raw or published)."""
    ranked = rep.rank_deliveries(fr.cells)
    risk_scores = rep.benchmark_risk_scores(fr.cells)
    return {
        "check_report_cell_grain": chk.check_report_cell_grain(fr.cells),
        "check_cohorts_mapped": chk.check_cohorts_mapped(fr.cells),
        "check_one_latest_delivery": chk.check_one_latest_delivery(fr.cells),
        "check_delivery_dating": chk.check_delivery_dating(ranked),
        "check_one_file_per_base_year": chk.check_one_file_per_base_year(fr.annual),
        "check_base_ratio_is_one": chk.check_base_ratio_is_one(risk_scores),
        "check_risk_sheets_paired": chk.check_risk_sheets_paired(fr.cells),
        "check_latest_quarter": chk.check_latest_quarter(fr.regional),
        "check_agreement_configured": chk.check_agreement_configured(fr.pairings),
        "check_fixed_rate_present": chk.check_fixed_rate_present(fr.agreements),
        "check_bands_contiguous": chk.check_bands_contiguous(fr.bands),
        "check_proportions_sum": chk.check_proportions_sum(fr.blended),
        "check_verdicts_agree": chk.check_verdicts_agree(fr.savings),
        "check_one_aco_per_year": chk.check_one_aco_per_year(fr.current_savings),
        "check_spine_covered": chk.check_spine_covered(fr.spine, fr.member_risk),
        "check_assigned_typed": chk.check_assigned_typed(fr.member_risk),
        "check_assigned_own_year": chk.check_assigned_own_year(fr.member_risk, fr.pins),
        "check_flag_decides_cohort": chk.check_flag_decides_cohort(fr.member_risk),
        "check_member_month_id_unique": chk.check_member_month_id_unique(fr.raw("member_spend")),
        "check_member_fact_one_to_one": chk.check_member_fact_one_to_one(fr.raw("member_spend"), fr.member_fact),
        "check_risk_rate_reconciles": chk.check_risk_rate_reconciles(fr.member_fact),
        "check_settlement_numeric": chk.check_settlement_numeric(fr.mapped),
        "check_settlement_present": chk.check_settlement_present(fr.mapped),
        "check_settlement_identities": chk.check_settlement_identities(fr.settlement_result, fr.risk_table, fr.history),
        "check_weighted_average": chk.check_weighted_average(fr.risk_table),
        "check_settlement_carried": chk.check_settlement_carried(fr.savings_settled, fr.benchmark_settled,
                                                                 fr.settlement_result),
    }


# Layers most checks read; computed once before the checks run.
SHARED_LAYERS = ["quarterly", "regional", "annual", "historical", "blended", "savings", "member_risk", "member_fact",
                 "mapped", "settlement_result", "risk_table", "history"]


def validate_build(spark, location):
    """Every data check with its violation count, severity and status (one Spark job over shared layers)."""
    fr = _fr(spark, location).materialize(*SHARED_LAYERS)
    return chk.check_report(all_checks(fr))


# Analyst reports and feeds
def bundle_episode_costs(spark, location):
    return bundles.bundle_episode_costs(src.read_raw(spark, location, "shadow_bundles"))


def membership_changes(spark, location):
    fr = _fr(spark, location)
    return rosters.membership_changes(fr.raw("assignments"), fr.resolved)


def attribution_retention(spark, location):
    fr = _fr(spark, location)
    return rosters.attribution_retention(fr.raw("assignments"), fr.resolved)


def participant_history(spark, location):
    return rosters.participant_history(src.read_raw(spark, location, "aco_feeds"))


def quality_panels(spark, location):
    return rosters.quality_panels(src.read_raw(spark, location, "quality_lists"), src.read_raw(spark, location, "aco_feeds"))


def participant_performance(spark, location):
    fr = _facts(spark, location, settle_ties=True)
    listed = participants.listed_providers(src.read_raw(spark, location, "quality_lists"))
    providers = participants.yearly_provider(listed, fr.resolve(listed))
    return participants.participant_performance(fr.member_fact, providers, src.read_raw(spark, location, "aco_feeds"))


def attribution_accuracy(spark, location):
    fr = _fr(spark, location).settle_ties()
    return provenance.attribution_accuracy(fr.assigned, fr.settled_months)


def projection_change_drivers(spark, location):
    fr = _fr(spark, location).materialize("inputs")
    return drivers.projection_change_drivers(fr.current_benchmark, fr.inputs)


def continuous_coverage(spark, location):
    return coverage.continuous_coverage(src.read_raw(spark, location, "eligibility"))


def identifier_chains(spark, location):
    fr = _fr(spark, location)
    return identifiers.identifier_chains(fr.claims_xref, fr.exclusion_xref, fr.persons)


def redelivery_changes(spark, location):
    return redeliveries.redelivery_changes(_fr(spark, location).cells)


def risk_projection_accuracy(spark, location):
    fr = _fr(spark, location).materialize("cohort_scores")
    return provenance.risk_projection_accuracy(fr.aggregate_ratio, fr.risk_table, provenance.basis_of_scores(fr.cohort_scores))


def member_month_provenance(spark, location):
    fr = _fr(spark, location).materialize("member_risk")
    sources = provenance.serving_sources(fr.serving, fr.pairings, fr.quarters)
    return provenance.member_month_provenance(fr.raw("member_spend"), fr.member_risk, sources)


def audit_raw_inputs(spark, location):
    """Counts what breaks the column rules; the offending rows are published as `set_aside_<table>`."""
    root, run_id = publish_root(spark), new_run_id()

    def set_aside(table: str, rows: DataFrame) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(publish(rows, root, f"set_aside_{table}", run_id))
    return audit.audit_raw_inputs(_fr(spark, location).raw, set_aside)
