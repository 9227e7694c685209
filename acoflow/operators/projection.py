"""Benchmark and savings projection from the conformed report tables.

Each quarter's latest expenditure report is paired with every benchmark
delivery of its year, so a redelivered benchmark shows how the projection
moved. Each report source is pivoted once to the pairing grain and joined,
instead of one lookup per input. Arithmetic is 64-bit floating point in a
fixed order; a missing input keeps its row and yields NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acoflow.functions.cohorts import COHORTS
from acoflow.functions.maths import div, fixed_sum

PAIR_KEYS = ["aco_id", "performance_year", "period", "benchmark_submission_id"]
COHORT_KEYS = PAIR_KEYS + ["enrollment_type"]
DEFAULT_ACPT_LABEL = "PY1"
DEFAULT_MSR_TYPE = "Variable"
FIXED_MSR_MIN_BENEFICIARIES = 5000


def latest_quarters(quarterly: DataFrame) -> DataFrame:
    """(aco, year, period) with the id of its latest quarterly file."""
    return (quarterly.filter(F.col("is_latest_submission"))
            .groupBy("aco_id", "performance_year", "period")
            .agg(F.max("submission_id").alias("quarterly_submission_id")))


def benchmark_deliveries(historical: DataFrame) -> DataFrame:
    """Every benchmark delivery (Table 1 submission) of each organisation-year."""
    return (historical.groupBy("aco_id", "performance_year", F.col("submission_id").alias("benchmark_submission_id"))
            .agg(F.max(F.col("is_latest_submission").cast("int")).alias("_latest"))
            .select("aco_id", "performance_year", "benchmark_submission_id",
                    (F.col("_latest") == 1).alias("is_latest_benchmark_submission")))


def delivery_pairings(quarterly: DataFrame, historical: DataFrame, agreements: DataFrame) -> DataFrame:
    """Latest report of each quarter x every benchmark delivery of its year x four cohorts.

    `agreements` has one row per organisation-year.
    """
    agr = (agreements.dropDuplicates(["aco_id", "performance_year"])
           .select("aco_id", "performance_year", F.lit(True).alias("_has_agreement"),
                   "msr_type", "fixed_msr_rate", "acpt_performance_year_label"))
    pairs = (latest_quarters(quarterly)
             .join(benchmark_deliveries(historical).drop("is_latest_benchmark_submission"),
                   ["aco_id", "performance_year"])
             .withColumn("enrollment_type", F.explode(F.array(*[F.lit(c) for c in COHORTS]))))
    has = F.coalesce(F.col("_has_agreement"), F.lit(False))
    return (pairs.join(agr, ["aco_id", "performance_year"], "left")
            .select("aco_id", "performance_year", "period", "quarterly_submission_id", "benchmark_submission_id",
                    "enrollment_type",
                    F.coalesce(F.upper(F.trim("acpt_performance_year_label")), F.lit(DEFAULT_ACPT_LABEL)).alias("acpt_label"),
                    F.when(has, F.col("msr_type")).otherwise(F.lit(DEFAULT_MSR_TYPE)).alias("msr_type"),
                    F.col("fixed_msr_rate").cast("double").alias("fixed_msr_rate"),
                    (~has).alias("is_agreement_defaulted")))


def _quarter_pivot(quarterly: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest quarterly file pivoted to cohort inputs (b, n) and quarter inputs (n_total, q, s)."""
    latest = quarterly.filter(F.col("is_latest_submission"))
    qk = ["aco_id", "performance_year", "period"]
    nat = (F.col("metric") == "total_expenditures_per_capita") & (F.col("column_variant") == "national_assignable_ffs")
    aco = F.col("column_variant") == "aco_specific"
    py = (F.col("metric") == "person_years") & aco
    cohort = (latest.filter(F.col("enrollment_type").isin(*COHORTS))
              .groupBy(*qk, "enrollment_type")
              .agg(F.max(F.when(nat, F.struct(F.coalesce(F.col("column_label").contains("12-Month"), F.lit(False)),
                                              F.col("value_numeric")))).alias("_b"),
                   F.max(F.when(py, F.col("value_numeric"))).alias("n"))
              .select(*qk, "enrollment_type", F.col("_b.value_numeric").alias("b"), "n"))
    quarter = latest.groupBy(*qk).agg(
        F.max(F.when(py & (F.col("enrollment_type") == "total"), F.col("value_numeric"))).alias("n_total"),
        F.max(F.when((F.col("metric") == "total_expenditures_per_capita") & aco & (F.col("enrollment_type") == "total"),
                     F.col("value_numeric"))).alias("q"),
        F.max(F.when((F.col("metric") == "total_assigned_beneficiaries") & aco,
                     F.col("value_numeric"))).alias("s"))
    return cohort, quarter


def _regional_pivot(regional: DataFrame) -> DataFrame:
    latest = regional.filter(F.col("is_latest_submission") & F.col("enrollment_type").isin(*COHORTS))
    lq = F.col("is_latest_quarter")
    m = F.col("metric")
    return latest.groupBy("aco_id", "performance_year", "period", "enrollment_type").agg(
        F.max(F.when((m == "regional_expenditure") & (F.col("period_type") == "benchmark_year_3"),
                     F.col("value_numeric"))).alias("d"),
        F.max(F.when((m == "regional_expenditure") & lq, F.col("value_numeric"))).alias("e"),
        F.max(F.when((m == "national_weight") & lq, F.col("value_numeric"))).alias("g"),
        F.max(F.when((m == "regional_weight") & lq, F.col("value_numeric"))).alias("h"))


def _delivery_pivot(annual: DataFrame, historical: DataFrame) -> DataFrame:
    """Benchmark-delivery inputs a (annual BY3 national spend) and l (Table 1 benchmark)."""
    dk = ["aco_id", "performance_year", F.col("submission_id").alias("benchmark_submission_id"), "enrollment_type"]
    nat = ((F.col("benchmark_year_label") == "BY3") & (F.col("metric") == "total_expenditures_per_capita")
           & (F.col("column_variant") == "national_assignable_ffs") & F.col("enrollment_type").isin(*COHORTS))
    a = (annual.filter(nat).groupBy(*dk)
         .agg(F.max(F.struct(F.coalesce(F.col("column_label").contains("12-Month"), F.lit(False)),
                             F.col("value_numeric"))).alias("_a"))
         .select("aco_id", "performance_year", "benchmark_submission_id", "enrollment_type",
                 F.col("_a.value_numeric").alias("a")))
    l_ = (historical.filter((F.col("section_code") == "L") & (F.col("by_label") == "Benchmark")
                            & F.col("enrollment_type").isin(*COHORTS))
          .groupBy(*dk).agg(F.max("value_numeric").alias("l")))
    return a.join(l_, ["aco_id", "performance_year", "benchmark_submission_id", "enrollment_type"], "full")


def benchmark_inputs(pairings: DataFrame, quarterly: DataFrame, regional: DataFrame, annual: DataFrame,
                     trend: DataFrame, historical: DataFrame, keep_pairing_columns: bool = False) -> DataFrame:
    """Attaches the eight report inputs (a, b, d, e, g, h, j, l, n, n_total) to each pairing row."""
    q_cohort, q_quarter = _quarter_pivot(quarterly)
    j = (trend.filter((F.col("section_code") == "F") & F.col("enrollment_type").isin(*COHORTS))
         .groupBy("aco_id", "performance_year", F.col("submission_id").alias("benchmark_submission_id"),
                  "enrollment_type", F.col("py_label").alias("acpt_label"))
         .agg(F.max("value_numeric").alias("j")))
    ck = ["aco_id", "performance_year", "period", "enrollment_type"]
    dk = ["aco_id", "performance_year", "benchmark_submission_id", "enrollment_type"]
    out = (pairings
           .join(q_cohort, ck, "left")
           .join(q_quarter.select("aco_id", "performance_year", "period", "n_total"),
                 ["aco_id", "performance_year", "period"], "left")
           .join(_regional_pivot(regional), ck, "left")
           .join(_delivery_pivot(annual, historical), dk, "left")
           .join(j, dk + ["acpt_label"], "left"))
    inputs = ["a", "b", "d", "e", "g", "h", "j", "l", "n", "n_total"]
    if keep_pairing_columns:
        return out
    return out.select(*COHORT_KEYS, *[F.col(c).cast("double").alias(c) for c in inputs])


def blended_benchmark(inputs: DataFrame) -> DataFrame:
    """Projected benchmark per cohort: c, f, i, k, m, o and is_calculable.

    c = b/a, f = e/d, i = c*g + f*h, k = (2/3)i + (1/3)j, m = k*l,
    o = n/n_total (the printed total). Division by zero or NULL gives NULL.
    """
    c = div(F.col("b"), F.col("a"))
    f = div(F.col("e"), F.col("d"))
    out = (inputs.withColumn("c", c).withColumn("f", f)
           .withColumn("i", F.col("c") * F.col("g") + F.col("f") * F.col("h"))
           .withColumn("k", F.lit(2.0 / 3.0) * F.col("i") + F.lit(1.0 / 3.0) * F.col("j"))
           .withColumn("m", F.col("k") * F.col("l"))
           .withColumn("o", div(F.col("n"), F.col("n_total")))
           .withColumn("is_calculable", F.col("m").isNotNull()))
    return out


BLENDED_COLUMNS = COHORT_KEYS + ["c", "f", "i", "k", "m", "o", "is_calculable"]


def mean_benchmark(blended: DataFrame) -> DataFrame:
    """p = sum of o*m over the four cohorts in fixed order; NULL if any term or cohort is missing."""
    terms = [F.max(F.when(F.col("enrollment_type") == c, F.col("o") * F.col("m"))).alias(f"_om_{c}")
             for c in COHORTS]
    present = [F.max(F.when(F.col("enrollment_type") == c, F.lit(1))).alias(f"_has_{c}") for c in COHORTS]
    g = blended.groupBy(*PAIR_KEYS).agg(*terms, *present)
    return g.select(*PAIR_KEYS, fixed_sum([F.col(f"_om_{c}") for c in COHORTS]).alias("p"))


def minimum_savings_rate(quarter_inputs: DataFrame, pairing_settings: DataFrame, bands: DataFrame) -> DataFrame:
    """u per pairing: band interpolation on floor(s), or the fixed rate from 5,000 beneficiaries.

    `bands` is a published scale of a few rows; a NULL bound is open. When bands overlap the lowest
    matching band is used, so each pairing keeps exactly one row.
    """
    base = pairing_settings.join(quarter_inputs, ["aco_id", "performance_year", "period"], "left") \
        .withColumn("_n", F.floor(F.col("s")).cast("bigint"))
    b = bands.select(F.col("assigned_beneficiaries_low").alias("_lo"), F.col("assigned_beneficiaries_high").alias("_hi"),
                     F.col("msr_at_low").cast("double").alias("_rlo"), F.col("msr_at_high").cast("double").alias("_rhi"))
    cond = ((F.col("_lo").isNull() | (F.col("_lo") <= F.col("_n"))) & (F.col("_hi").isNull() | (F.col("_n") <= F.col("_hi")))
            & F.col("_n").isNotNull())
    joined = base.join(b, cond, "left")
    band = (joined.groupBy(*PAIR_KEYS)
            .agg(F.min(F.struct(F.col("_lo").isNotNull().alias("_lo_known"), "_lo", "_hi", "_rlo", "_rhi")).alias("_b"),
                 F.max("s").alias("s"), F.max("_n").alias("_n"), F.max("msr_type").alias("msr_type"),
                 F.max("fixed_msr_rate").alias("fixed_msr_rate")))
    lo, hi, rlo, rhi = (F.col(f"_b.{x}") for x in ("_lo", "_hi", "_rlo", "_rhi"))
    n = F.col("_n")
    matched = rlo.isNotNull()
    fixed = ((F.col("msr_type") == "Fixed") & F.col("fixed_msr_rate").isNotNull() & (n >= FIXED_MSR_MIN_BENEFICIARIES))
    flat = lo.isNull() | hi.isNull() | (rlo == rhi)
    interp = rlo + div(n - lo, hi - lo) * (rhi - rlo)
    u = (F.when(n.isNull() | ~matched, F.lit(None).cast("double"))
         .when(fixed, F.col("fixed_msr_rate")).when(flat, rlo).otherwise(interp))
    return band.select(*PAIR_KEYS, F.col("s").cast("double").alias("s"), u.alias("u"),
                       F.when(u.isNull(), F.lit(None).cast("string")).when(fixed & matched, F.lit("fixed"))
                       .otherwise(F.lit("variable")).alias("msr_basis_applied"))


def projected_savings(mean: DataFrame, msr: DataFrame, quarter_inputs: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Savings per quarter and benchmark delivery: q against p, r, verdicts and status."""
    df = (mean.join(msr, PAIR_KEYS, "left")
          .join(quarter_inputs.select("aco_id", "performance_year", "period", F.col("q").cast("double")),
                ["aco_id", "performance_year", "period"], "left")
          .join(deliveries, ["aco_id", "performance_year", "benchmark_submission_id"], "left"))
    p, q, u = F.col("p"), F.col("q"), F.col("u")
    r = div(p - q, p)
    nul = F.lit(None).cast("boolean")
    df = df.withColumn("r", r)
    r = F.col("r")
    return df.select(
        *PAIR_KEYS, "p", "q", "r", "s", "u",
        F.when(p.isNull() | q.isNull(), nul).otherwise(q < p).alias("v"),
        F.when(r.isNull() | u.isNull(), nul).otherwise((r > 0) & (r > u)).alias("w"),
        F.when(r.isNull() | u.isNull(), F.lit(None).cast("string")).when(r <= 0, "no_savings")
        .when(r > u, "above_msr").otherwise("below_msr").alias("savings_status"),
        p.isNotNull().alias("is_calculable"),
        F.coalesce(F.col("is_latest_benchmark_submission"), F.lit(False)).alias("is_latest_benchmark_submission"))


def current_benchmark(blended: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Calculable cohort rows on the latest benchmark delivery, with m / 12."""
    latest = deliveries.filter("is_latest_benchmark_submission").select("aco_id", "performance_year",
                                                                       "benchmark_submission_id")
    return (blended.filter(F.col("is_calculable"))
            .join(latest, ["aco_id", "performance_year", "benchmark_submission_id"], "left_semi")
            .select(*COHORT_KEYS, "m", "o", (F.col("m") / 12).alias("m_pmpm")))


def current_savings(savings: DataFrame) -> DataFrame:
    """Calculable savings rows on the latest benchmark delivery, with p / 12 and q / 12."""
    return (savings.filter(F.col("is_latest_benchmark_submission") & F.col("is_calculable"))
            .select(*PAIR_KEYS, "p", "q", "r", "u", "savings_status", (F.col("p") / 12).alias("p_pmpm"),
                    (F.col("q") / 12).alias("q_pmpm")))


def quarter_number(period: Column) -> Column:
    """The digit after 'Q' in a period such as 2025Q3."""
    return F.regexp_extract(period, r"Q([0-9])", 1).try_cast("int")


def serving_projection(current: DataFrame) -> DataFrame:
    """The one current projection serving each year: highest quarter, lowest organisation, lowest period.

    The choice is an aggregate, so each task reduces its own rows to one per year.
    """
    order = [(-quarter_number(F.col("period"))).alias("quarter"), F.col("aco_id"), F.col("period")]
    known = [x for c in order for x in (c.isNull(), c)]
    best = F.min(F.struct(*(c.alias(f"_{i}") for i, c in enumerate(known)), "benchmark_submission_id", "p_pmpm")).alias("_s")
    return (current.groupBy("performance_year").agg(best)
            .select("performance_year", F.col("_s._3").alias("aco_id"), F.col("_s._5").alias("period"),
                    "_s.benchmark_submission_id", "_s.p_pmpm"))
