"""Follows beneficiary ids that were replaced, as often as it takes, to the one in use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acoflow.sources.scratch import stored


def replacements(claims_xref: DataFrame, exclusion_xref: DataFrame) -> DataFrame:
    """One row per replaced id: its successor, and whether the tables replace it by different ids.

    The claims crosswalk decides; without it, the newest mapping of the exclusion
    crosswalk. Mappings with a blank side, or of an id to itself, say nothing.
    """
    version = F.struct("performance_year", "report_month", "file_date", "file_path")
    none = F.lit(None).cast(exclusion_xref.select(version.alias("v")).schema["v"].dataType)
    both = (claims_xref.select(F.col("prvs_num").alias("id"), F.col("crnt_num").alias("next"), F.lit(True).alias("claims"), none.alias("version"))
            .union(exclusion_xref.select("previous_bene_mbi", "current_bene_mbi", F.lit(False), version)))
    both = both.where((F.trim("id") != "") & (F.trim("next") != "") & (F.col("id") != F.col("next")))
    return both.groupBy("id").agg(F.max(F.struct("claims", "version", "next")).alias("chosen"),
                                  (F.min("next") != F.max("next")).alias("has_conflict")).select("id", "chosen.next", "has_conflict")


def chain_ends(links: DataFrame) -> DataFrame:
    """(id, end, links) for every id of `links` (id, next); both are NULL where the chain runs in a loop.

    Pointer doubling: in each turn, every id skips to where its present target has got
    to, so the distance covered doubles. An id that is n links from its end has ids at
    all shorter distances ahead of it, so a turn that ends no chain leaves only loops.
    """
    state = links.select("id", F.col("next").alias("at"), F.lit(1).cast("bigint").alias("links"))
    ended, before = 0, None
    while ended != before:
        ahead = state.select(F.col("id").alias("at"), F.col("at").alias("then"), F.col("links").alias("more"))
        moved = stored(state.join(ahead, "at", "left"), "followed-ids")
        ended, before = moved.where("then is null").count(), ended
        state = moved.select("id", F.coalesce("then", "at").alias("at"),
                             (F.col("links") + F.coalesce("more", F.lit(0))).alias("links"))
    is_end = F.col("then").isNull()
    return moved.select("id", F.when(is_end, F.col("at")).alias("end"), F.when(is_end, F.col("links")).alias("links"))


def identifier_chains(claims_xref: DataFrame, exclusion_xref: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per replaced id: the id in use now, how many replacements lead there, and what is wrong on the way."""
    links = stored(replacements(claims_xref, exclusion_xref), "replacements")
    known = persons.select(F.col("person_id").alias("end"), F.lit(True).alias("known"))
    return (links.select("id", "has_conflict").join(chain_ends(links), "id").join(known, "end", "left")
            .select(F.col("id").alias("bene_mbi_id"), F.col("end").alias("current_id"), "links",
                    F.when(F.col("end").isNull(), "loop").otherwise("resolved").alias("status"), "has_conflict",
                    F.coalesce("known", F.lit(False)).alias("is_known_person")))
