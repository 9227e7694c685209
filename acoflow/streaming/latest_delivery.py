"""Latest delivery per report window, kept current as report cells stream in.

Cells arrive as Parquet files in any order and batches. A Structured
Streaming aggregate keeps, per (sheet, organisation, year, period), the
greatest delivery-order struct (file date, undated last; submission id;
path) and the set of file paths seen. Both are order-independent, so the
result equals ranking all cells at once. Progress and state live in the
checkpoint folder: a restarted query resumes without losing or
double-counting files (the set is idempotent under replay).

Each micro-batch writes the complete current table to its own epoch folder
(`<output>/epoch=<n>`); readers take the highest epoch. A replayed epoch
rewrites the same folder with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from acoflow.sources.raw import RAW_SCHEMAS

KEYS = ["sheet", "aco_id", "performance_year", "period"]


def latest_delivery(cells: DataFrame) -> DataFrame:
    """Per window: the first-ranked file and the number of distinct files (batch or stream)."""
    best = F.max(F.struct(F.col("file_date").alias("d"), F.col("submission_id").alias("s"),
                          F.col("file_path").alias("p")))
    return (cells.groupBy(*KEYS)
            .agg(best.alias("_b"), F.collect_set("file_path").alias("_files"))
            .select(*KEYS, F.col("_b.p").alias("latest_file_path"), F.col("_b.s").alias("latest_submission_id"),
                    F.col("_b.d").alias("latest_file_date"), F.size("_files").cast("bigint").alias("file_count")))


def start(spark: SparkSession, source: str, checkpoint_dir: str, output_dir: str,
          available_now: bool = True, max_files_per_trigger: int | None = None,
          base_path: str | None = None) -> StreamingQuery:
    """Starts the tracker over Parquet report-cell files matching `source` (a folder or a glob)."""
    reader = spark.readStream.schema(RAW_SCHEMAS["report_cells"]).format("parquet")
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    cells = reader.load(source).select(*KEYS, "file_path", "submission_id", "file_date")

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/epoch={epoch_id:012d}")

    writer = (latest_delivery(cells).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(write_epoch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest complete snapshot written by the tracker."""
    snaps = spark.read.parquet(output_dir)
    latest = snaps.agg(F.max("epoch").alias("e"))
    return snaps.join(latest, snaps["epoch"] == latest["e"], "left_semi").drop("epoch")


def latest_delivery_stream(spark: SparkSession, location: str) -> DataFrame:
    """Runs the tracker over the report cells at `location` until caught up; returns its snapshot.

    State and output go to fresh folders under the session's checkpoint
    folder (`spark.checkpoint.dir`) and publish root, named for this run.
    """
    from acoflow.sources.publish import new_run_id, publish_root
    run = new_run_id()
    ckpt_root = spark.conf.get("spark.checkpoint.dir", None) or (publish_root(spark) + "/_checkpoints")
    folder = location.rstrip("/")
    # Cell files arrive as report_cells*.parquet (single files or folders of parts).
    source = f"{folder}/report_cells*.parquet"
    out = f"{publish_root(spark)}/latest_delivery_stream/run_id={run}"
    q = start(spark, source, f"{ckpt_root.rstrip('/')}/latest_delivery_stream/{run}", out, base_path=folder)
    q.awaitTermination()
    return read_current(spark, out)
