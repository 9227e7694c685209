"""Member attribution rules on small hand-built rows."""

import datetime
import re

from pyspark.sql import functions as F

from acoflow.operators import members as mem
from acoflow.plans.frames import TASK_BYTES, YEARS_AT_ONCE, Frames

ELIG = ("person_id string, data_source string, year_month string, enrollment_start_date date,"
        " enrollment_end_date date, medicare_status_code string, original_reason_entitlement_code string,"
        " dual_status_code string")


def test_dual_codes_and_cohorts(spark):
    d = datetime.date(2025, 1, 1)
    codes = [("10", "0", c) for c in ["01", "02", "04", "08", "0.5", "1", "00", "03", "05", "06", "09", "99", "NA", None]]
    codes += [("11", "0", "00"), ("20", "0", "01"), (None, "2", None), (None, "1", "01"), (None, "0", "02"),
              (None, None, None)]
    rows = [(f"p{i}", "ds", "202501", d, None, s, o, c) for i, (s, o, c) in enumerate(codes)]
    got = [r["eligibility_type"] for r in
           mem.eligibility_cohorts(spark.createDataFrame(rows, ELIG)).orderBy("person_id").collect()]
    by_person = {f"p{i}": None for i in range(len(codes))}
    for r in mem.eligibility_cohorts(spark.createDataFrame(rows, ELIG)).collect():
        by_person[r["person_id"]] = r["eligibility_type"]
    expected = ["aged_dual"] * 6 + ["aged_non_dual"] * 8 + ["esrd", "disabled", "esrd", "disabled", "aged_dual",
                                                              "aged_non_dual"]
    assert [by_person[f"p{i}"] for i in range(len(codes))] == expected
    assert len(got) == len(codes)


ASSIGN = ("current_bene_mbi_id string, bene_member_month string, enroll_flag int, assignment_type int,"
          " new_enrollee int, hcc_version string, esrd_score double, dis_score double, agdu_score double,"
          " agnd_score double, " + ", ".join(f"bene_rsk_r_scre_{m:02d} double" for m in range(1, 13)) +
          ", file_name string, file_date date")


def _row(mbi, month, flag, agdu, file_name, file_date, monthly=None):
    scores = [monthly] * 12
    return (mbi, month, flag, 1, 0, "V24", None, None, agdu, None, *scores, file_name, file_date)


def _no_crosswalks(spark, spine):
    """The people of the spine and two empty crosswalks."""
    return (mem.known_persons(spine), spark.createDataFrame([], "prvs_num string, crnt_num string"),
            spark.createDataFrame([], "performance_year string, report_month string, current_bene_mbi string,"
                                      " previous_bene_mbi string, file_date string, file_path string"))


def test_flag_wins_and_keeps_score_column_score(spark):
    # Ids and file names below are made up for the test.
    rows = [_row("MBI00000001", "202503", 2, 1.25, "P.A1.ACO.QALR.2025Q1.D259999.T1", datetime.date(2025, 4, 1))]
    a = spark.createDataFrame(rows, ASSIGN)
    spine = spark.createDataFrame([("MBI00000001", "ds", "202503")], "person_id string, data_source string, year_month string")
    decoded = mem.decode_assignments(a)
    lookups = _no_crosswalks(spark, spine)
    assigned = mem.assigned_months(decoded, mem.pin_deliveries(decoded), *lookups)
    empty_cohorts = spark.createDataFrame([], "person_id string, data_source string, year_month string,"
                                              " is_dual boolean, eligibility_type string")
    r = mem.member_month_risk(spine, assigned, empty_cohorts).first()
    assert r["is_assigned"] is True
    assert r["enrollment_type"] == "disabled" and r["enrollment_type_source"] == "assignment_list_enroll_flag"
    assert r["risk_score"] == 1.25 and r["risk_score_source"] == "assignment_list_type_score"


def test_month_known_only_to_later_package_is_unassigned(spark):
    # Made-up ids and file names: 2025 months appear only in a 2026 package.
    rows = [_row("MBI00000002", "202506", 4, None, "P.A1.ACO.AALR.Y2025.D269999.T1", datetime.date(2026, 2, 1), 0.9),
            _row("MBI00000003", "202506", 4, None, "P.A1.ACO.QALR.2025Q2.D259999.T1", datetime.date(2025, 7, 1), 0.8)]
    a = spark.createDataFrame(rows, ASSIGN)
    decoded = mem.decode_assignments(a)
    pins = {r["report_year"]: r["pinned_delivery_year"] for r in mem.pin_deliveries(decoded).collect()}
    assert pins == {2025: 2025}
    spine = spark.createDataFrame([("MBI00000002", "ds", "202506"), ("MBI00000003", "ds", "202506")],
                                  "person_id string, data_source string, year_month string")
    lookups = _no_crosswalks(spark, spine)
    assigned = {r["person_id"]: r for r in mem.assigned_months(decoded, mem.pin_deliveries(decoded), *lookups).collect()}
    assert assigned["MBI00000002"]["is_assigned"] is False
    assert assigned["MBI00000003"]["is_assigned"] is True
    empty_cohorts = spark.createDataFrame([], "person_id string, data_source string, year_month string,"
                                              " is_dual boolean, eligibility_type string")
    risk = {r["person_id"]: r for r in mem.member_month_risk(spine, mem.assigned_months(
        decoded, mem.pin_deliveries(decoded), *lookups), empty_cohorts).collect()}
    assert risk["MBI00000002"]["risk_score"] is None
    assert risk["MBI00000002"]["enrollment_type"] == "aged_non_dual"
    assert risk["MBI00000003"]["risk_score"] == 0.8


def test_winner_is_independent_of_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    a = Frames(spark, folder).assigned
    fr = Frames(spark, folder, overrides={"assignments": Frames(spark, folder).raw("assignments").repartition(7)})
    b = fr.assigned
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rows_are_dealt_out_by_person_and_not_again_by_month(spark):
    # Made-up id and file name.
    a = spark.createDataFrame([_row("MBI00000004", "202503", 2, 1.25, "P.A1.ACO.QALR.2025Q1.D259999.T1", None)], ASSIGN)
    months = mem.spine(spark.createDataFrame([("MBI00000004", "ds", "202503")], "person_id string, data_source string, year_month string"))
    decoded = mem.decode_assignments(a)
    assigned = mem.assigned_months(decoded, mem.pin_deliveries(decoded), *_no_crosswalks(spark, months))
    plan = assigned._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(person_id" in plan
    assert not re.search(r"hashpartitioning\([^)]*year_month", plan)
    assert [tuple(r) for r in assigned.select("person_id", "is_assigned", "file_name", "file_date", "report_year").collect()] == [
        ("MBI00000004", True, "P.A1.ACO.QALR.2025Q1.D259999.T1", None, 2025)]


def test_tied_rows_without_a_cohort_score_take_the_lowest_score_of_a_month(spark):
    # Made-up ids and file name; rows of one id, month and file tie.
    name = "P.A1.ACO.QALR.2025Q1.D259999.T1"
    rows = [_row("a", "202503", 4, None, name, None, score) for score in (0.9, 0.4, None, 0.7)]
    rows += [_row("b", "202503", flag, score, name, None, 0.1) for flag, score in ((3, 0.5), (2, 0.8), (2, 0.6), (None, 0.1))]
    decoded = mem.decode_assignments(spark.createDataFrame(rows, ASSIGN), with_scores=True)
    months = spark.createDataFrame([("a", "ds", "202503"), ("b", "ds", "202503")], "person_id string, data_source string, year_month string")
    best = mem.assigned_months(decoded, mem.pin_deliveries(decoded), *_no_crosswalks(spark, months), settle_ties=True)
    assert {r.person_id: (r.enroll_flag, r.type_score or r.monthly_score) for r in best.collect()} == {"a": (4, 0.4), "b": (2, 0.6)}


def test_months_of_a_frequent_id_are_dealt_out_apart(spark):
    # Ids are made up for the test: one holds half of all rows, as a placeholder id does.
    rows = spark.range(6000).select(
        F.when(F.col("id") % 2 == 0, "PLACEHOLDER").otherwise(F.concat(F.lit("MBI"), F.col("id") % 500)).alias("bene_mbi_id"),
        F.concat(F.lit("2025"), F.lpad((F.col("id") / 500 % 12 + 1).cast("int").cast("string"), 2, "0")).alias("year_month"))
    merging = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        dealt = mem.dealt_by_id(rows, rows).withColumn("place", F.spark_partition_id())
        counts = dealt.groupBy("bene_mbi_id").agg(F.countDistinct("place").alias("partitions"), F.countDistinct("year_month").alias("months"))
        places = {r.bene_mbi_id: (r.partitions, r.months) for r in counts.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merging)
    partitions, months = places.pop("PLACEHOLDER")
    assert partitions > 1 and months == 12
    assert len(places) == 250
    assert sum(partitions == 1 for partitions, _ in places.values()) > 125  # the rest are not needed as frequent


def test_each_month_takes_the_first_covering_span(spark):
    day = datetime.date
    spine = spark.createDataFrame([("p", "ds", m) for m in ("202501", "202503", "202506", "2025-1", None)],
                                  "person_id string, data_source string, year_month string")
    spans = [("p", "ds", day(2025, 1, 20), None, "10", None, "00"), ("p", "ds", day(2025, 1, 20), day(2025, 4, 1), "20", None, None),
             ("p", "ds", day(2025, 1, 20), day(2025, 4, 1), "20", "1", "02"), ("p", "other", day(2025, 6, 1), None, "11", None, None),
             ("p", "ds", None, None, "31", None, None)]
    eligibility = spark.createDataFrame(spans, "person_id string, data_source string, enrollment_start_date date, enrollment_end_date date,"
                                               " medicare_status_code string, original_reason_entitlement_code string, dual_status_code string")
    got = {r.year_month: r.span and (r.span.medicare_status_code, r.span.dual_status_code, r.span.eligibility_type)
           for r in mem.with_span(spine, eligibility).collect()}
    assert got == {"202501": ("20", "02", "disabled"), "202503": ("20", "02", "disabled"),
                   "202506": ("10", "00", "aged_non_dual"), "2025-1": None, None: None}


def test_large_tasks_are_made_smaller_and_small_ones_stay(spark, tmp_path):
    session = spark.newSession()  # has settings of its own
    for key, size in TASK_BYTES.items():
        session.conf.set(key, "1g")
        Frames(session, str(tmp_path))
        assert session.conf.get(key) == f"{size}b"
        session.conf.set(key, "1m")
        Frames(session, str(tmp_path))
        assert session.conf.get(key) == "1m"


def test_years_are_written_side_by_side(spark, tmp_path):
    session = spark.newSession()
    Frames(session, str(tmp_path))
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters") == str(YEARS_AT_ONCE)


def test_means_follow_from_few_sums(spark):
    rows = [(True, "esrd", score, month, source) for score, month, source in
            [(1.0, "202501", "a"), (2.0, "202501", "a"), (6.0, "202502", "b")] * 50] + [(True, "esrd", None, "202501", "a")]
    scores = mem.cohort_scores(spark.createDataFrame(rows, "is_assigned boolean, enrollment_type string, risk_score double,"
                                                           " year_month string, risk_score_source string"))
    assert scores.count() == 2
    assert [tuple(r) for r in mem.mean_scores(scores).collect()] == [(2025, "esrd", 150, 3.0, "202501", "202502")]
