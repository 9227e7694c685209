"""Who is on a list: changes and stays on the assignment lists, participants over time, and panels for the quality measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acoflow.functions.ordering import newest_files
from acoflow.functions.parsing import text_date
from acoflow.operators.care_costs import person_or_id

# Quality measure -> the sheet listing those eligible for it.
MEASURE_SHEETS = {"dm": "mcqm_dm_001ssp", "bcs": "mcqm_bcs_112ssp", "dep": "mcqm_dep_134ssp", "htn": "mcqm_htn_236ssp"}


def listed_people(assignments: DataFrame, resolved: DataFrame) -> DataFrame:
    """One row per person and quarterly list (numbered `n`), with the quarters before and after that have one.

    Only the newest delivery of a quarter counts.
    """
    name = F.col("file_name")
    named = assignments.withColumn("quarter", F.substring(name, F.instr(name, ".QALR.") + 6, 6))
    named = named.filter(name.contains(".QALR.") & F.col("quarter").rlike(r"\A[0-9]{4}Q[1-4]\z"))
    files = newest_files(named, ["quarter"], "file_name")
    in_order = Window.orderBy("quarter")  # one row per quarter ever delivered
    lists = files.select("quarter", "file_name", F.row_number().over(in_order).alias("n"),
                         F.lag("quarter").over(in_order).alias("before"), F.lead("quarter").over(in_order).alias("after"))
    ids = (named.filter("current_bene_mbi_id is not null")
           .select(F.col("current_bene_mbi_id").alias("bene_mbi_id"), "quarter", "file_name").distinct())
    return (person_or_id(ids, resolved).join(lists, ["quarter", "file_name"])
            .select("person_id", "quarter", "n", "before", "after").distinct())


def membership_changes(assignments: DataFrame, resolved: DataFrame) -> DataFrame:
    """Everyone who joined, returned to or dropped off a quarterly assignment list since the one before."""
    people = listed_people(assignments, resolved)
    own = Window.partitionBy("person_id").orderBy("n")
    last, following = F.lag("n").over(own), F.lead("n").over(own)
    came = F.when(last.isNull(), "joined").when(last < F.col("n") - 1, "returned")
    went = F.when(following.isNull() | (following > F.col("n") + 1), "dropped")
    seen = people.select("*", came.alias("came"), went.alias("went"))
    changes = F.array(F.struct(F.col("quarter"), F.col("before").alias("previous_quarter"), F.col("came").alias("change")),
                      F.struct(F.col("after").alias("quarter"), F.col("quarter").alias("previous_quarter"),
                               F.col("went").alias("change")))
    return (seen.select("person_id", F.inline(changes)).dropna()
            .select("quarter", "previous_quarter", "person_id", "change"))


def attribution_retention(assignments: DataFrame, resolved: DataFrame) -> DataFrame:
    """How many people are still on the list after each further one, counted from the list they joined on.

    A survival estimate: people listed to the end count only for the lists they were
    seen on, and those on the first list are left out, as nobody knows when they joined.
    Each person is reduced to one row before the stays are counted.
    """
    people = listed_people(assignments, resolved)
    in_order = Window.partitionBy("person_id").orderBy("n")
    unbroken = people.select("*", F.min("n").over(in_order).alias("first"), F.row_number().over(in_order).alias("place")).where(
        F.col("n") == F.col("first") + F.col("place") - 1)
    stays = unbroken.where("first > 1").groupBy("person_id").agg(
        F.count("*").cast("int").alias("lists"), F.max_by("after", "n").isNotNull().alias("dropped"))
    # One row per length of stay, so at most as many as there are lists.
    lengths = stays.groupBy("lists").agg(F.count("*").alias("people"), F.count_if("dropped").alias("dropped"))
    every = F.explode(F.sequence(F.lit(1), "lists")).alias("lists_since_joining")
    own = F.col("lists") == F.col("lists_since_joining")
    counted = (lengths.select("*", every).groupBy("lists_since_joining")
               .agg((F.sum("people") - F.sum(F.when(own, F.col("people") - F.col("dropped")).otherwise(0))).alias("at_risk"),
                    F.sum(F.when(own, F.col("dropped")).otherwise(0)).alias("dropped")).where("at_risk > 0"))
    so_far = Window.orderBy("lists_since_joining")
    return counted.withColumn("retention", F.product(1 - F.col("dropped") / F.col("at_risk")).over(so_far))


ENTRY_COLUMNS = {"participants": ["tin", "legal_business_name", "effective_start_date", "effective_end_date"],
                 "providers": ["npi", "tin", "provider_last_name", "specialty_code"]}
ENTRY = ["npi", "tin", "legal_business_name", "effective_start_date", "effective_end_date", "provider_last_name", "specialty_code"]


def participant_history(feeds: DataFrame) -> DataFrame:
    """From when to when each entry stood on the participant or the provider list.

    Every file is a full snapshot, so an entry is valid from the first of consecutive
    snapshots that hold it to the first that doesn't. An entry that returns has a new row.
    """
    own = [F.when(F.col("feed").isin([f for f, columns in ENTRY_COLUMNS.items() if c in columns]), F.col(c)).alias(c) for c in ENTRY]
    rows = feeds.where(F.col("feed").isin(*ENTRY_COLUMNS)).select("feed", "file_path", text_date("file_date").alias("dated"), *own)
    files = rows.groupBy("feed", "file_path").agg(F.max("dated").alias("valid_from")).where("valid_from is not null")
    in_order = Window.partitionBy("feed").orderBy("valid_from")  # one row per snapshot
    snapshots = files.groupBy("feed", "valid_from").agg(F.max("file_path").alias("file_path")).select(
        "*", F.row_number().over(in_order).alias("n"), F.lead("valid_from").over(in_order).alias("next"))
    entries = rows.join(snapshots, ["feed", "file_path"]).select("feed", *ENTRY, "n", "valid_from", "next").distinct()
    place = F.row_number().over(Window.partitionBy("feed", *ENTRY).orderBy("n"))
    return (entries.withColumn("run", F.col("n") - place).groupBy("feed", *ENTRY, "run")
            .agg(F.min("valid_from").alias("valid_from"), F.max_by("next", "n").alias("valid_to")).drop("run"))


def billed_participants(feeds: DataFrame) -> DataFrame:
    """The participants that each provider bills for, by the newest provider list."""
    providers = feeds.filter("feed = 'providers'")
    return (providers.join(newest_files(providers), "file_path", "left_semi").filter("tin is not null")
            .select(F.col("npi").alias("provider_1_npi"), "tin").distinct())


def quality_panels(lists: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per period, measure and participant: beneficiaries eligible, excluded, listed, and eligible but unlisted.

    A beneficiary belongs to every participant that their first provider bills
    for, or to participant NULL when the provider list names none.
    """
    everyone = F.col("sheet") == "mcqm_beneficiaries"

    def yes(column):
        return F.coalesce(everyone & (F.upper(F.trim(column)) == "Y"), F.lit(False))
    standing = F.array(*(F.struct(F.lit(m).alias("measure"), yes(f"{m}_filter").alias("eligible"),
                                  yes(f"{m}_exclusion").alias("excluded"), (F.col("sheet") == sheet).alias("listed"))
                         for m, sheet in MEASURE_SHEETS.items()))
    rows = (lists.join(newest_files(lists, ["period"]), ["period", "file_path"], "left_semi")
            .filter("bene_mbi_id is not null").select("period", "bene_mbi_id", "provider_1_npi", F.inline(standing))
            .filter("eligible or excluded or listed").distinct())
    each = (rows.join(billed_participants(feeds), "provider_1_npi", "left").groupBy("period", "measure", "tin", "bene_mbi_id")
            .agg(*(F.max(c).alias(c) for c in ("eligible", "excluded", "listed"))))
    return each.groupBy("period", "measure", "tin").agg(
        F.count_if("eligible").alias("eligible_beneficiaries"), F.count_if("excluded").alias("excluded_beneficiaries"),
        F.count_if("listed").alias("listed_beneficiaries"),
        F.count_if(F.expr("eligible and not listed")).alias("unlisted_beneficiaries"))
