"""Declared schemas of the raw inputs and how they are read.

A location is either a folder holding one Parquet dataset per table
(`<folder>/<table>.parquet`) or a catalog schema (`spark.table(schema.table)`).
Columns are matched by name, case-insensitively, and cast to their declared
type; extra columns are kept after the declared ones. A required table that
is absent stops the job; an absent optional table is an empty typed table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType)

S, L, I, D, B, DT = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType(), DateType()
RATE = DecimalType(38, 10)


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


_FILE = [("file_path", S), ("directory_name", S), ("file_name", S), ("file_date", DT)]
_CELL = [("row_num", L), ("group_label", S), ("section_code", S), ("section_label", S), ("row_label", S)]
_REPORT_TAIL = [("aco_id", S), ("performance_year", S), ("benchmark_year", S), ("submission_id", S),
                ("period", S)]
_MONTHS = [f"{m:02d}" for m in range(1, 13)]

RAW_SCHEMAS: dict[str, StructType] = {
    "report_cells": _schema(("sheet", S), *_CELL, ("column_group_label", S), ("column_label", S),
                            ("value_text", S), *_FILE, *_REPORT_TAIL),
    "settlement_cells": _schema(("table_code", S), ("row_num", L), ("block_label", S), ("group_label", S),
                                ("section_code", S), ("section_label", S), ("row_label", S),
                                ("row_kind", S), ("column_group_label", S), ("column_code", S),
                                ("column_label", S), ("value_text", S), *_FILE, *_REPORT_TAIL,
                                ("is_embargoed", B)),
    "assignments": _schema(("current_bene_mbi_id", S), ("bene_member_month", S), ("enroll_flag", I),
                           ("assignment_type", I), ("new_enrollee", I), ("hcc_version", S),
                           ("esrd_score", D), ("dis_score", D), ("agdu_score", D), ("agnd_score", D),
                           *[(f"bene_rsk_r_scre_{m}", D) for m in _MONTHS],
                           ("file_name", S), ("file_date", DT)),
    "member_months": _schema(("person_id", S), ("data_source", S), ("year_month", S)),
    "member_spend": _schema(("member_month_id", S), ("member_month_sk", L), ("person_id", S),
                            ("data_source", S), ("patient_source_key", S), ("year_month", S),
                            ("year_nbr", I), ("total_paid", D), ("medical_paid", D)),
    "eligibility": _schema(("person_id", S), ("data_source", S), ("enrollment_start_date", DT),
                           ("enrollment_end_date", DT), ("medicare_status_code", S),
                           ("original_reason_entitlement_code", S), ("dual_status_code", S)),
    "claims_xref": _schema(("prvs_num", S), ("crnt_num", S)),
    "exclusion_xref": _schema(("performance_year", S), ("report_month", S), ("current_bene_mbi", S),
                              ("previous_bene_mbi", S), ("previous_identifier_effective_date", S),
                              ("previous_identifier_obsolete_date", S), ("file_path", S),
                              ("directory_name", S), ("file_name", S), ("file_date", S)),
    "bene_exclusions": _schema(("mbi", S), ("hicn", S), ("firstname", S), ("middlename", S),
                               ("lastname", S), ("dob", S), ("gender", S), ("beneexcreasons", S),
                               ("headercode", S), ("filecreationdate", S), ("performanceyear", S),
                               ("reportmonth", S), ("file_path", S), ("directory_name", S),
                               ("file_name", S), ("file_date", S)),
    "settlement_population": _schema(("aco_id", S), ("performance_year", S), ("delivery_id", S),
                                     ("is_latest_delivery", B), ("bene_mbi_id", S),
                                     *[(f"enrollflag{m}", I) for m in range(1, 13)],
                                     *[(f"bene_rsk_r_scre_{m}", D) for m in _MONTHS],
                                     ("dem_esrd_score", D), ("dem_dis_score", D), ("dem_agdu_score", D),
                                     ("dem_agnd_score", D)),
    "aco_agreements": _schema(("aco_id", S), ("performance_year", I), ("msr_type", S),
                              ("fixed_msr_rate", RATE), ("aco_track", S),
                              ("acpt_performance_year_label", S)),
    "msr_bands": _schema(("assigned_beneficiaries_low", L), ("assigned_beneficiaries_high", L),
                         ("msr_at_low", RATE), ("msr_at_high", RATE)),
}

# Further feeds of one organisation, every column text. They are optional, and not part of the ingest report.
FEED_SCHEMAS: dict[str, StructType] = {name: _schema(*((c, S) for c in columns.split())) for name, columns in {
    "aco_feeds": """feed tin legal_business_name effective_start_date effective_end_date npi provider_last_name
        specialty_code bene_mbi_id bene_1st_name bene_last_name bene_sex_cd bene_birth_dt bene_death_dt adi_natrank
        bene_lis_dual_status aip_risk_factors_based_score per_bene_aip mbi hicn fname mi lname sex dob progid pymttype
        payamt pymtstdt pymtenddt pymtdt pymtfinal file_path directory_name file_name file_date""",
    "utilization_reports": """acoid prfmnc_yr_num rpt_yr_num rpt_qtr_num bene_mbi_id bene_1st_name bene_last_name
        bene_sex_cd bene_brth_dt bene_death_dt tot_frac esrd_frac dsbl_frac agdu_frac agnd_frac tot_cap_ann_exp
        esrd_cap_ann_exp dsbl_cap_ann_exp agdu_cap_ann_exp agnd_cap_ann_exp file_path directory_name file_name
        file_date""",
    "shadow_bundles": """feed episode_id line_id bene_mbi_id bundle_code service_date target_price paid_amount
        file_path directory_name file_name file_date""",
    "quality_lists": """sheet bene_mbi_id dm_exclusion dm_filter bcs_exclusion bcs_filter dep_exclusion dep_filter
        htn_exclusion htn_filter provider_1_npi file_path directory_name file_name file_date period""",
}.items()}

REQUIRED = ("report_cells", "assignments", "member_months", "eligibility", "aco_agreements", "msr_bands")


class MissingInputError(RuntimeError):
    """A required raw input is absent from the location."""


def _is_folder(location: str) -> bool:
    return "/" in location or "\\" in location or ":" in location


def _read_any(spark: SparkSession, location: str, name: str) -> DataFrame | None:
    try:
        if _is_folder(location):
            return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")
        if spark.catalog.tableExists(f"{location}.{name}"):
            return spark.table(f"{location}.{name}")
        return None
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def apply_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Declared columns first, by case-insensitive name and cast; extras kept."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"{name}: declared columns missing from the input: {missing}")
    declared = {f.name.lower() for f in schema.fields}
    cols = [F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    extras = [F.col(f"`{c}`") for c in df.columns if c.lower() not in declared]
    return df.select(*cols, *extras)


def read_raw(spark: SparkSession, location: str, name: str, required: bool | None = None) -> DataFrame:
    """One raw table with its declared schema; empty typed table when absent and optional."""
    schema = RAW_SCHEMAS.get(name) or FEED_SCHEMAS[name]
    df = _read_any(spark, location, name)
    if df is None:
        if (name in REQUIRED) if required is None else required:
            raise MissingInputError(f"required input '{name}' is absent from {location}")
        return spark.createDataFrame([], schema)
    return apply_schema(df, schema, name)


def ingest_raw_sources(spark: SparkSession, location: str) -> DataFrame:
    """One row per raw table: whether it is present and how many rows were read.

    Fails naming the first absent required input. Row counts are computed by
    one Spark job that unions per-table counts, so no data reaches the driver.
    """
    present, parts = {}, []
    for name in RAW_SCHEMAS:
        df = _read_any(spark, location, name)
        present[name] = df is not None
        if df is None and name in REQUIRED:
            raise MissingInputError(f"required input '{name}' is absent from {location}")
        typed = apply_schema(df, RAW_SCHEMAS[name], name) if df is not None else None
        if typed is not None:
            parts.append(typed.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), F.lit(True).alias("is_present"),
                                 "row_count"))
        else:
            parts.append(spark.range(1).select(F.lit(name).alias("table_name"),
                                               F.lit(False).alias("is_present"),
                                               F.lit(0).cast("bigint").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
