"""Lazily built frames of one input location.

`Frames` wires the operators together. Each property is a lazy Spark plan
built at most once per instance, so a job that needs several layers shares
their plan objects; publishing builds write and re-read layers instead, which
cuts lineage between layers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acoflow.operators import members
from acoflow.operators import projection as proj
from acoflow.operators import provenance, reports, risk, settlement
from acoflow.sources.config import typed_agreements, typed_bands
from acoflow.sources.publish import new_run_id
from acoflow.sources.raw import read_raw


# Member rows are small in files and in shuffles but take ten to twenty times the room in a task's
# memory. Tasks of these sizes sort them there; with Spark's defaults they are spilled to disk.
TASK_BYTES = {"spark.sql.files.maxPartitionBytes": 8 << 20, "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20}

# Member tables are published by year. A task writes the files of so many years side by side, and only sorts its
# rows by year if there are more.
YEARS_AT_ONCE = 16


def limit_task_sizes(spark: SparkSession) -> None:
    """Lowers the session's task sizes to TASK_BYTES; smaller ones stay."""
    in_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key, size in TASK_BYTES.items():
        if in_bytes(spark.conf.get(key)) > size:
            spark.conf.set(key, f"{size}b")


class Frames:
    def __init__(self, spark: SparkSession, location: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self._overrides = dict(overrides or {})
        self._materialized_root: str | None = None
        # Lets member rows that are dealt out by person meet on person and month without another shuffle.
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        limit_task_sizes(spark)
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", YEARS_AT_ONCE)

    def materialize(self, *attrs: str) -> "Frames":
        """Computes the named layers once and cuts their lineage.

        Each layer is written as Parquet under the session's checkpoint
        folder (`spark.checkpoint.dir`, a shared folder on a cluster) and read
        back, so later uses read the stored rows (with column pruning) and a
        lost executor re-reads rather than recomputes the whole chain. For
        jobs that reuse layers many times, such as the member-level facts and
        the check report. Without a checkpoint folder the layers stay lazy.
        The files go when the session's process ends.
        """
        folder = self.spark.sparkContext.getCheckpointDir()
        if not folder:
            return self
        if self._materialized_root is None:
            self._materialized_root = f"{folder.rstrip('/')}/acoflow-layers/{new_run_id()}"
            root = self.spark._jvm.org.apache.hadoop.fs.Path(self._materialized_root)
            root.getFileSystem(self.spark._jsc.hadoopConfiguration()).deleteOnExit(root)
        for attr in attrs:
            path = f"{self._materialized_root}/{attr}"
            getattr(self, attr).write.mode("errorifexists").parquet(path)
            self.__dict__[attr] = self.spark.read.parquet(path)
        return self

    def raw(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return read_raw(self.spark, self.location, name)

    # configuration
    @cached_property
    def agreements(self) -> DataFrame:
        return self._overrides.get("aco_agreements") or typed_agreements(self.spark, self.location)

    @cached_property
    def bands(self) -> DataFrame:
        return self._overrides.get("msr_bands") or typed_bands(self.spark, self.location)

    # report workbooks
    @cached_property
    def cells(self) -> DataFrame:
        return self.raw("report_cells")

    @cached_property
    def historical(self) -> DataFrame:
        return reports.historical_benchmark(self.cells)

    @cached_property
    def trend(self) -> DataFrame:
        return reports.prospective_trend(self.cells)

    @cached_property
    def annual(self) -> DataFrame:
        return reports.annual_expenditures(self.cells)

    @cached_property
    def quarterly(self) -> DataFrame:
        return reports.quarterly_expenditures(self.cells)

    @cached_property
    def regional(self) -> DataFrame:
        return reports.regional_expenditures(self.cells)

    @cached_property
    def risk_scores(self) -> DataFrame:
        return reports.benchmark_risk_scores(self.cells)

    @cached_property
    def base_years(self) -> DataFrame:
        return reports.base_calendar_year(self.cells)

    # projection
    @cached_property
    def deliveries(self) -> DataFrame:
        return proj.benchmark_deliveries(self.historical)

    @cached_property
    def pairings(self) -> DataFrame:
        return proj.delivery_pairings(self.quarterly, self.historical, self.agreements)

    @cached_property
    def quarter_inputs(self) -> DataFrame:
        return proj._quarter_pivot(self.quarterly)[1]

    @cached_property
    def inputs(self) -> DataFrame:
        return proj.benchmark_inputs(self.pairings, self.quarterly, self.regional, self.annual, self.trend,
                                     self.historical)

    @cached_property
    def blended(self) -> DataFrame:
        return proj.blended_benchmark(self.inputs)

    @cached_property
    def mean(self) -> DataFrame:
        return proj.mean_benchmark(self.blended)

    @cached_property
    def pairing_settings(self) -> DataFrame:
        return self.pairings.select(*proj.PAIR_KEYS, "msr_type", "fixed_msr_rate").dropDuplicates(proj.PAIR_KEYS)

    @cached_property
    def msr(self) -> DataFrame:
        return proj.minimum_savings_rate(self.quarter_inputs, self.pairing_settings, self.bands)

    @cached_property
    def savings(self) -> DataFrame:
        return proj.projected_savings(self.mean, self.msr, self.quarter_inputs, self.deliveries)

    @cached_property
    def current_benchmark(self) -> DataFrame:
        return proj.current_benchmark(self.blended, self.deliveries)

    @cached_property
    def current_savings(self) -> DataFrame:
        return proj.current_savings(self.savings)

    @cached_property
    def serving(self) -> DataFrame:
        return proj.serving_projection(self.current_savings)

    # members
    @cached_property
    def member_months(self) -> DataFrame:
        return self.raw("member_months")

    @cached_property
    def persons(self) -> DataFrame:
        return members.known_persons(self.member_months)

    @cached_property
    def claims_xref(self) -> DataFrame:
        return self.raw("claims_xref")

    @cached_property
    def exclusion_xref(self) -> DataFrame:
        return self.raw("exclusion_xref")

    @cached_property
    def decoded(self) -> DataFrame:
        return members.decode_assignments(self.raw("assignments"))

    @cached_property
    def resolved(self) -> DataFrame:
        return self.resolve(self.decoded)

    def resolve(self, ids: DataFrame) -> DataFrame:
        """The people behind the ids in column bene_mbi_id."""
        return members.resolve_identifiers(ids, self.persons, self.claims_xref, self.exclusion_xref)

    @cached_property
    def pins(self) -> DataFrame:
        return members.pin_deliveries(self.decoded)

    @cached_property
    def assigned(self) -> DataFrame:
        return members.assigned_months(self.decoded, self.pins, self.persons, self.claims_xref, self.exclusion_xref)

    def settle_ties(self) -> "Frames":
        """Makes assignment rows that tie give the same winner on every run; costs more columns in the shuffle."""
        decoded = members.decode_assignments(self.raw("assignments"), with_scores=True)
        self.__dict__["assigned"] = members.assigned_months(decoded, self.pins, self.persons, self.claims_xref,
                                                            self.exclusion_xref, settle_ties=True)
        return self

    @cached_property
    def spine(self) -> DataFrame:
        return members.spine(self.member_months)

    @cached_property
    def spans(self) -> DataFrame:
        return members.covering_spans(self.spine, self.raw("eligibility"))

    @cached_property
    def eligibility_cohorts(self) -> DataFrame:
        return members.eligibility_cohorts(self.spans)

    @cached_property
    def member_risk(self) -> DataFrame:
        spans = members.with_span(self.spine, self.raw("eligibility"))
        return members.attributed_months(spans.withColumn("eligibility_type", F.col("span.eligibility_type")), self.assigned)

    @cached_property
    def cohort_scores(self) -> DataFrame:
        return members.cohort_scores(self.member_risk)

    @cached_property
    def cohort_means(self) -> DataFrame:
        return members.mean_scores(self.cohort_scores)

    # settlement
    @cached_property
    def settlement_cells(self) -> DataFrame:
        return self.raw("settlement_cells")

    @cached_property
    def settlement_ranks(self) -> DataFrame:
        return settlement.rank_settlements(self.settlement_cells)

    @cached_property
    def mapped(self) -> DataFrame:
        return settlement.map_settlement_cells(self.settlement_cells, self.settlement_ranks)

    @cached_property
    def settlement_result(self) -> DataFrame:
        return settlement.settlement_result(self.mapped)

    @cached_property
    def risk_table(self) -> DataFrame:
        return settlement.settlement_risk_table(self.mapped)

    @cached_property
    def history(self) -> DataFrame:
        return settlement.settlement_history(self.mapped)

    @cached_property
    def renormalization(self) -> DataFrame:
        return settlement.settlement_renormalization(self.mapped)

    @cached_property
    def population_months(self) -> DataFrame:
        return settlement.settled_population_months(self.raw("settlement_population"))

    @cached_property
    def settled_resolved(self) -> DataFrame:
        return self.resolve(self.population_months)

    @cached_property
    def settled_months(self) -> DataFrame:
        return settlement.settlement_months(self.population_months, self.settled_resolved)

    @cached_property
    def settled_ratios(self) -> DataFrame:
        return settlement.settlement_cohort_ratios(self.population_months, self.risk_table, self.history)

    @cached_property
    def settled_cap(self) -> DataFrame:
        return settlement.settlement_risk_cap(self.settled_ratios)

    @cached_property
    def savings_settled(self) -> DataFrame:
        return settlement.savings_vs_settlement(self.savings, self.settlement_result)

    @cached_property
    def benchmark_settled(self) -> DataFrame:
        return settlement.benchmark_vs_settlement(self.blended, self.settlement_result)

    # risk adjustment and reporting facts
    @cached_property
    def risk_scores_dated(self) -> DataFrame:
        return reports.benchmark_risk_scores(self.cells, with_file_date=True)

    @cached_property
    def base_scores(self) -> DataFrame:
        return risk.base_year_scores(self.risk_scores_dated)

    @cached_property
    def ratios(self) -> DataFrame:
        return risk.risk_ratios(self.current_benchmark, self.inputs, self.cohort_means, self.base_scores,
                                self.base_years)

    @cached_property
    def quarters(self) -> DataFrame:
        return risk.quarter_risk(self.ratios)

    @cached_property
    def aggregate_ratio(self) -> DataFrame:
        return risk.aggregate_risk_ratio(self.ratios, self.quarters)

    @cached_property
    def risk_settled(self) -> DataFrame:
        return risk.risk_vs_settlement(self.current_benchmark, self.settled_ratios, self.settled_cap, self.risk_table)

    @cached_property
    def aco_quarter(self) -> DataFrame:
        return risk.aco_quarter_fact(self.current_savings, self.serving, self.quarters, self.ratios, self.pairings,
                                     provenance.basis_of_scores(self.cohort_scores), self.risk_settled, self.settled_cap,
                                     self.savings_settled)

    @cached_property
    def rates(self) -> DataFrame:
        return risk.member_rate_table(self.serving, self.current_benchmark, self.ratios, self.quarters)

    @cached_property
    def member_fact(self) -> DataFrame:
        return risk.member_month_benchmark(self.raw("member_spend"), self.member_risk, self.serving, self.rates)

    @cached_property
    def settled_lookup(self) -> DataFrame:
        return risk.settled_member_lookup(self.settled_months, self.settled_ratios, self.settled_cap,
                                          self.settlement_result)

    @cached_property
    def member_settlement(self) -> DataFrame:
        return risk.member_month_settlement(self.member_fact, self.settled_lookup)
