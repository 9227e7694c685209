"""Payments outside claims, kept up to date while payment files arrive late and repeat each other.

A payment may arrive at any time after its month and again in later files, so no
watermark can tell when it is safe to forget one. What is known of each payment is
therefore kept in storage, by month, and not in the stream's state: a batch looks up
only the months that it touches and adds the payments that are new.

Each batch writes its own folder and compares itself with earlier ones only. A batch
that is run again after a stop thus writes the same rows to the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from acoflow.operators.care_costs import counted_payments, payment_columns
from acoflow.sources.publish import new_run_id, publish_root
from acoflow.sources.raw import FEED_SCHEMAS

LEDGER = "payment string, mbi string, pymttype string, amount double, year_month string, batch long"


def ledger(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every payment seen so far, once."""
    return spark.read.schema(LEDGER).parquet(output_dir)


def add_payments(rows: DataFrame, batch: int, output_dir: str) -> None:
    """Adds those payments among `rows` that no earlier batch has brought."""
    spark = rows.sparkSession
    paid = counted_payments(rows)
    told_apart = F.to_json(F.struct(*payment_columns(paid)), {"ignoreNullFields": "false"})
    new = paid.select(F.sha2(told_apart, 256).alias("payment"), "mbi", "pymttype", "amount", "year_month").dropDuplicates(["payment"])
    if batch:
        known = ledger(spark, output_dir).where(F.col("batch") < batch).select("payment", "year_month")
        new = new.join(known, ["year_month", "payment"], "left_anti")
    new.write.mode("overwrite").partitionBy("year_month").parquet(f"{output_dir}/batch={batch}")


def start(spark: SparkSession, source: str, checkpoint_dir: str, output_dir: str, max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Reads all feed files that match `source` and have not been read yet, then stops."""
    files = (spark.readStream.schema(FEED_SCHEMAS["aco_feeds"]).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    return (files.writeStream.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
            .foreachBatch(lambda rows, batch: add_payments(rows, batch, output_dir)).start())


def monthly_payments(payments: DataFrame) -> DataFrame:
    """Per month and payment type: the payments, the people paid for and the amount."""
    return payments.groupBy("year_month", "pymttype").agg(
        F.count("*").alias("payments"), F.countDistinct("mbi").alias("beneficiaries"), F.sum("amount").alias("amount"))


def payment_stream(spark: SparkSession, location: str) -> DataFrame:
    """Runs the stream over the feeds at `location` until caught up; returns the payments per month and type."""
    run = new_run_id()
    checkpoints = spark.conf.get("spark.checkpoint.dir", None) or f"{publish_root(spark)}/_checkpoints"
    output = f"{publish_root(spark)}/payment_stream/run_id={run}"
    start(spark, f"{location.rstrip('/')}/aco_feeds*.parquet", f"{checkpoints.rstrip('/')}/payment_stream/{run}", output).awaitTermination()
    return monthly_payments(ledger(spark, output))
