"""Publishing built tables so that a rerun replaces them in full.

Each publication writes a fresh version folder `<root>/<table>/run_id=<id>`
and, only after the data job commits, appends one line to the table's
manifest `<root>/_manifest/<table>`. Readers take the newest version named in
the manifest, so an interrupted run never exposes a partial table: the
previous version stays current until the new one is complete. Nothing is
deleted; old versions are left for retention tooling.

A table published in parts has a version for each value of one column. A run
replaces the parts it writes, all at once, and leaves the others as they are.

The root is a shared folder. By default it is `spark.acoflow.publish.dir` from the
session, else `<spark.sql.warehouse.dir>/acoflow`.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

MANIFEST_SCHEMA = "table_name string, run_id string, path string"
PARTS_SCHEMA = f"{MANIFEST_SCHEMA}, part string"


def publish_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.acoflow.publish.dir", None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/acoflow"


def new_run_id() -> str:
    """Sortable by time, unique across concurrent runs."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "_" + uuid.uuid4().hex[:8]


def publish(df: DataFrame, root: str, table: str, run_id: str, partition_by=None) -> str:
    """Writes `df` as a new version of `table` and records it in the manifest."""
    path = f"{root}/{table}/run_id={run_id}"
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    spark = df.sparkSession
    (spark.createDataFrame([(table, run_id, path)], MANIFEST_SCHEMA)
     .coalesce(1).write.mode("append").json(f"{root}/_manifest/{table}"))
    return path


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The newest complete version of a published table."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).json(f"{root}/_manifest/{table}")
    latest = manifest.agg(F.max(F.struct("run_id", "path")).alias("v")).first()["v"]
    if latest is None:
        raise FileNotFoundError(f"{table} has not been published under {root}")
    return spark.read.parquet(latest["path"])


def publish_parts(df: DataFrame, root: str, table: str, run_id: str, part: Column) -> None:
    """Writes new versions of those parts of `table` that `df` has rows of, each in full."""
    spark = df.sparkSession
    path = f"{root}/{table}/run_id={run_id}"
    df.withColumn("part", part).write.mode("overwrite").partitionBy("part").parquet(path)
    if not (written := _parts_of(spark, df, path)).isEmpty():
        (written.select(F.lit(table).alias("table_name"), F.lit(run_id).alias("run_id"), F.lit(path).alias("path"), "part").distinct()
         .coalesce(1).write.mode("append").json(f"{root}/_manifest/{table}"))


def _parts_of(spark: SparkSession, like: DataFrame, path: str) -> DataFrame:
    return spark.read.schema(StructType([*like.schema.fields, StructField("part", StringType())])).parquet(path)


def read_parts(like: DataFrame, root: str, table: str) -> DataFrame:
    """The newest version of every part of `table`, whose columns are those of `like`."""
    spark = like.sparkSession
    manifest = spark.read.schema(PARTS_SCHEMA).json(f"{root}/_manifest/{table}")
    newest = manifest.groupBy("part").agg(F.max(F.struct("run_id", "path")).alias("v")).groupBy("v.path").agg(F.collect_list("part"))
    result = like.limit(0)
    for path, parts in newest.collect():
        result = result.union(_parts_of(spark, like, path).where(F.col("part").isin(parts)).drop("part"))
    return result
