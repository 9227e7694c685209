"""Production builds: run the layers in dependency order and publish them.

Each build writes its tables as new versions (see acoflow.sources.publish):
a rerun replaces every table in full, and a failed step leaves the previous
versions current. After a layer is published, later layers read it back
from storage, which cuts the lineage between layers and lets an executor
loss recompute only the current layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acoflow.operators import arrivals
from acoflow.operators import checks as chk
from acoflow.operators import members as mem
from acoflow.operators import projection as proj
from acoflow.operators import reports as rep
from acoflow.operators import risk as rsk
from acoflow.operators import staging as stg
from acoflow.plans.frames import Frames
from acoflow.plans.queries import all_checks, extended_checks
from acoflow.sources import config as cfg
from acoflow.sources.publish import new_run_id, publish, publish_parts, publish_root, read_published
from acoflow.sources.scratch import stored


class Publisher:
    """Publishes frames of one run and swaps the published copies back into the frames."""

    def __init__(self, fr: Frames, root: str | None = None, run_id: str | None = None):
        self.fr = fr
        self.spark = fr.spark
        self.root = root or publish_root(fr.spark)
        self.run_id = run_id or new_run_id()

    def table(self, name: str, df: DataFrame, partition_by=None) -> DataFrame:
        publish(df, self.root, name, self.run_id, partition_by)
        return read_published(self.spark, self.root, name)

    def layer(self, name: str, attr: str, partition_by=None, prepare=None) -> DataFrame:
        df = getattr(self.fr, attr)
        out = self.table(name, prepare(df) if prepare else df, partition_by)
        self.fr.__dict__[attr] = out
        return out


def _with_year(df: DataFrame, col: str = "year_month") -> DataFrame:
    return df.withColumn("year", F.substring(col, 1, 4))


def benchmark_projection_build(fr: Frames, pub: Publisher) -> DataFrame:
    """Report staging, conforming and projection; returns the published current savings."""
    pub.table("stg_report_cells", stg.stage_report_cells(fr.cells))
    pub.table("int_delivery_ranks", rep.rank_deliveries(fr.cells))
    for name, attr in [("int_benchmark_historical", "historical"), ("int_benchmark_trend", "trend"),
                       ("int_expenditures_annual", "annual"), ("int_expenditures_quarterly", "quarterly"),
                       ("int_expenditures_regional", "regional"), ("int_benchmark_risk_scores", "risk_scores_dated"),
                       ("int_base_calendar_year", "base_years")]:
        pub.layer(name, attr)
    pub.layer("fct_benchmark_inputs", "inputs")
    pub.layer("fct_projected_benchmark_by_enrollment_type", "blended")
    pub.layer("fct_projected_savings", "savings")
    pub.table("fct_projected_benchmark_settled", fr.benchmark_settled)
    pub.table("fct_projected_savings_settled", fr.savings_settled)
    pub.layer("fct_projected_benchmark_current", "current_benchmark")
    return pub.layer("fct_projected_savings_current", "current_savings")


def member_attribution_build(fr: Frames, pub: Publisher) -> DataFrame:
    """Assignment lists, spine, spans and crosswalks to the member-month risk table, by year."""
    pub.layer("int_mbi_resolved", "resolved")
    pub.layer("int_member_month_risk", "member_risk", ["year"], _with_year)
    fr.__dict__["member_risk"] = fr.member_risk.drop("year")
    pub.layer("int_cohort_risk_means", "cohort_means")
    return fr.member_risk


def settlement_facts_build(fr: Frames, pub: Publisher) -> DataFrame:
    """Settlement cells and population to the settlement facts and the settled risk cap."""
    pub.layer("int_settlement_values", "mapped")
    pub.layer("fct_settlement", "settlement_result")
    pub.layer("fct_settlement_risk", "risk_table")
    pub.layer("fct_settlement_historical_benchmark", "history")
    pub.layer("fct_settlement_renormalization", "renormalization")
    pub.layer("int_settlement_member_month_risk", "settled_months")
    pub.layer("int_settlement_cohort_ratios", "settled_ratios")
    return pub.layer("int_settlement_risk_ratio", "settled_cap")


def reporting_facts_build(fr: Frames, pub: Publisher) -> DataFrame:
    """Organisation-quarter fact and member-month fact with settled figures, by year."""
    pub.layer("int_quarter_risk", "quarters")
    pub.layer("fact_benchmark_aco_quarter", "aco_quarter")
    columns = fr.member_fact.columns
    fact = fr.member_fact.join(fr.settled_lookup, ["person_id", "year_month"], "left")
    out = pub.table("fact_member_month_benchmark", fact.withColumn("year", F.col("year_nbr")), ["year"]).drop("year")
    fr.__dict__["member_fact"] = out.select(*columns)
    return out


def build_benchmark_projection(spark: SparkSession, location: str) -> DataFrame:
    fr = Frames(spark, location)
    out = benchmark_projection_build(fr, Publisher(fr))
    return out.select("aco_id", "performance_year", "period", "benchmark_submission_id", "p", "q", "r", "u",
                      "savings_status", "p_pmpm", "q_pmpm")


def build_member_attribution(spark: SparkSession, location: str) -> DataFrame:
    fr = Frames(spark, location)
    out = member_attribution_build(fr, Publisher(fr))
    return out.select("person_id", "data_source", "year_month", "is_assigned", "enrollment_type", "risk_score")


def build_settlement_facts(spark: SparkSession, location: str) -> DataFrame:
    fr = Frames(spark, location)
    return settlement_facts_build(fr, Publisher(fr))


def build_reporting_facts(spark: SparkSession, location: str) -> DataFrame:
    """Runs the three upstream builds, then the reporting facts; returns the member fact rows."""
    fr = Frames(spark, location)
    pub = Publisher(fr)
    benchmark_projection_build(fr, pub)
    member_attribution_build(fr, pub)
    settlement_facts_build(fr, pub)
    fact = reporting_facts_build(fr, pub)
    return fact.select("member_month_id", "year_nbr", "has_benchmark", "flat_rate", "cohort_rate",
                       "risk_adjusted_rate", "capped_rate", "settled_final_risk_ratio")


def full_refresh_build(spark: SparkSession, location: str, fail_on_error: bool = False) -> DataFrame:
    """Configuration check, every layer in dependency order, then every data check.

    Returns the published check report. With fail_on_error, an error-severity
    check with violations raises DataCheckError after the report is published.
    """
    fr = Frames(spark, location)
    pub = Publisher(fr)
    pub.table("stg_beneficiary_exclusions", stg.stage_exclusions(fr.raw("bene_exclusions")))
    pub.table("stg_excluded_beneficiary_mbi_xref", stg.stage_id_crosswalk(fr.raw("exclusion_xref")))
    pub.table("stg_settlement_cells", stg.stage_settlement_cells(fr.settlement_cells))
    benchmark_projection_build(fr, pub)
    member_attribution_build(fr, pub)
    settlement_facts_build(fr, pub)
    reporting_facts_build(fr, pub)
    report = pub.table("data_check_report", chk.check_report({**all_checks(fr), **extended_checks(fr)}))
    return chk.enforce(report) if fail_on_error else report


ATTRIBUTION_TABLE = "member_month_risk_by_year"


def publish_attribution(fr: Frames, root: str, years: list[str] | None = None) -> None:
    """Publishes the member-month risk table in parts, one per year; `years` limits it to those."""
    year = arrivals.year_of()
    rows = fr.member_risk.select(*mem.MEMBER_RISK_COLUMNS)
    publish_parts(rows if years is None else rows.where(year.isin(years)), root, ATTRIBUTION_TABLE, new_run_id(), year)


def add_assignment_list(before: Frames, after: Frames, new_list: str | None, root: str) -> DataFrame:
    """Brings the published table from the lists of `before` to those of `after`, which has `new_list` as well.

    Only years that the new rows can reach are compared, and only those that change are
    written, each in full. A run that stops leaves the old parts in place.
    """
    new_rows = after.decoded.where(F.col("file_name").eqNullSafe(new_list))
    years = arrivals.reachable_years(new_rows, before.pins, after.pins)
    reachable = arrivals.year_of().isin(years)
    after.__dict__["assigned"] = stored(after.assigned.where(reachable), "assigned-after")  # compared, then published
    report = stored(arrivals.attribution_changes(after.spine, before.assigned.where(reachable), after.assigned), "attribution-changes")
    if changed := [row.year for row in report.where("changed_months > 0").collect()]:  # as many as there are years
        publish_attribution(after, root, changed)
    return report


def incremental_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Publishes the member-month risk table without the newest assignment list, then adds that list.

    One row per year: its member months, and how many of them the list changed.
    """
    root, after = publish_root(spark), Frames(spark, location)
    lists = after.raw("assignments")
    newest = arrivals.newest_list(lists)
    before = Frames(spark, location, {"assignments": lists.where(~F.col("file_name").eqNullSafe(newest))})
    before.__dict__["assigned"] = stored(before.assigned, "assigned-before")  # published, then compared
    publish_attribution(before, root)
    return add_assignment_list(before, after, newest, root)
