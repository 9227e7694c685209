"""What the people of each participating practice cost against their benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acoflow.functions.ordering import newest_files
from acoflow.functions.parsing import four_digit_year
from acoflow.operators.care_costs import person_or_id
from acoflow.operators.rosters import billed_participants

PERSON_YEAR = ["performance_year", "person_id"]


def listed_providers(lists: DataFrame) -> DataFrame:
    """Who names a first provider in which period, by the newest file of each period."""
    newest = lists.join(newest_files(lists, ["period"]), ["period", "file_path"], "left_semi")
    return (newest.where("sheet = 'mcqm_beneficiaries'").dropna(subset=["bene_mbi_id", "provider_1_npi"])
            .select("bene_mbi_id", "period", "provider_1_npi").distinct())


def yearly_provider(listed: DataFrame, resolved: DataFrame) -> DataFrame:
    """One provider per person and year: of the latest period that names one, the greatest if several."""
    year = four_digit_year(F.substring("period", 1, 4)).alias("performance_year")
    return (person_or_id(listed, resolved).groupBy(year, "person_id")
            .agg(F.max(F.struct("period", "provider_1_npi")).alias("last"))
            .select(*PERSON_YEAR, "last.provider_1_npi"))


def participant_performance(fact: DataFrame, providers: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per year and participant: assigned people and months, capped benchmark, medical spend and the savings.

    `fact` holds the priced member months and `providers` one provider per person and
    year. People count under every participant that their provider bills for, and under
    tin NULL without one. Only months with both a benchmark and spend enter the sums.
    Months are added up per person first, so that a large practice isn't one large group.
    Rows with the same member_month_id are copies and belong to one person.
    """
    priced = F.col("capped_rate").isNotNull() & F.col("medical_paid").isNotNull()
    months = fact.where("is_assigned").select("member_month_id", "person_id", F.col("year_nbr").alias("performance_year"),
                                              "capped_rate", "medical_paid").dropDuplicates(["person_id", "member_month_id"])
    people = months.groupBy(*PERSON_YEAR).agg(
        F.count("*").alias("member_months"), F.count_if(priced).alias("benchmarked_months"),
        F.sum(F.when(priced, F.col("capped_rate"))).alias("benchmark"),
        F.sum(F.when(priced, F.col("medical_paid"))).alias("medical_paid"))
    placed = people.join(providers, PERSON_YEAR, "left").join(billed_participants(feeds), "provider_1_npi", "left")
    sums = ["member_months", "benchmarked_months", "benchmark", "medical_paid"]
    return (placed.groupBy("performance_year", "tin")
            .agg(F.count("*").alias("persons"), *(F.sum(c).alias(c) for c in sums))
            .withColumn("savings", F.col("benchmark") - F.col("medical_paid")))
