"""The whole production run over the smallest tables."""

from acoflow.plans import builds


def test_every_check_reports_a_status(spark, data_dir, tmp_path):
    spark.conf.set("spark.acoflow.publish.dir", str(tmp_path))
    try:
        report = builds.full_refresh_build(spark, f"{data_dir}/sf0.001").collect()
    finally:
        spark.conf.unset("spark.acoflow.publish.dir")
    assert len({row.check_name for row in report}) == len(report) == 42
    assert {row.status for row in report} <= {"pass", "warn", "fail"}
