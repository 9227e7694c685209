"""Configuration tables: organisation agreements and savings-rate bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acoflow.sources.raw import read_raw


def typed_agreements(spark: SparkSession, location: str) -> DataFrame:
    return read_raw(spark, location, "aco_agreements").select(
        "aco_id", F.col("performance_year").cast("int"), "msr_type",
        F.col("fixed_msr_rate").cast("decimal(38,10)"), "aco_track", "acpt_performance_year_label")


def typed_bands(spark: SparkSession, location: str) -> DataFrame:
    return read_raw(spark, location, "msr_bands").select(
        F.col("assigned_beneficiaries_low").cast("bigint"), F.col("assigned_beneficiaries_high").cast("bigint"),
        F.col("msr_at_low").cast("decimal(38,10)"), F.col("msr_at_high").cast("decimal(38,10)"))


def config_row_counts(agreements: DataFrame, bands: DataFrame) -> DataFrame:
    """One row per configuration table with its row count."""
    return (agreements.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("aco_agreements").alias("config_table"), "row_count")
            .unionByName(bands.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit("msr_bands").alias("config_table"), "row_count")))
