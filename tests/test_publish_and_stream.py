"""Publishing replaces tables in full and survives failed runs; the stream tracker resumes exactly."""

import tempfile

import pytest
from pyspark.sql import functions as F

from acoflow.plans import builds, queries
from acoflow.plans.frames import Frames
from acoflow.sources.publish import new_run_id, publish, read_published
from acoflow.streaming import latest_delivery


def test_rerun_replaces_and_failure_keeps_previous(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    publish(spark.range(3), root, "t", new_run_id())
    publish(spark.range(5), root, "t", new_run_id())
    assert read_published(spark, root, "t").count() == 5
    failing = spark.range(7).select(F.when(F.col("id") == 6, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        publish(failing, root, "t", new_run_id())
    assert read_published(spark, root, "t").count() == 5


def test_stream_restart_neither_loses_nor_double_counts(spark, data_dir):
    cells = spark.read.parquet(f"{data_dir}/sf0.001/report_cells.parquet")
    work = tempfile.mkdtemp(prefix="stream-")
    src, ckpt, out = f"{work}/src", f"{work}/ckpt", f"{work}/out"
    first, second = cells.randomSplit([0.5, 0.5], seed=7)
    first.repartition(3).write.parquet(f"{src}/batch=1")
    q = latest_delivery.start(spark, f"{src}/*", ckpt, out, max_files_per_trigger=1)
    q.awaitTermination()
    second.repartition(3).write.parquet(f"{src}/batch=2")
    first.limit(50).write.parquet(f"{src}/batch=3")
    q = latest_delivery.start(spark, f"{src}/*", ckpt, out, max_files_per_trigger=2)
    q.awaitTermination()
    got = latest_delivery.read_current(spark, out)
    expected = latest_delivery.latest_delivery(cells)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_projection_build_returns_current_savings(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    spark.conf.set("spark.acoflow.publish.dir", tempfile.mkdtemp(prefix="builds-"))
    built = builds.build_benchmark_projection(spark, folder)
    direct = queries.current_savings(spark, folder)
    assert built.exceptAll(direct).count() == 0 and direct.exceptAll(built).count() == 0
    again = builds.build_benchmark_projection(spark, folder)
    assert again.exceptAll(built).count() == 0 and built.exceptAll(again).count() == 0


def test_member_build_is_partitioned_by_year(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    root = tempfile.mkdtemp(prefix="builds-")
    spark.conf.set("spark.acoflow.publish.dir", root)
    out = builds.build_member_attribution(spark, folder)
    assert out.count() == queries.member_month_risk(spark, folder).count()
    table = read_published(spark, root, "int_member_month_risk")
    assert "year" in table.columns
