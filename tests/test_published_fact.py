"""Checks that follow a build read the published member fact instead of pricing every month again."""

from types import SimpleNamespace

from acoflow.plans import builds


def test_the_published_fact_takes_the_place_of_the_computed_one(spark, tmp_path):
    one = spark.createDataFrame([(2025,)], "performance_year int")
    fact = spark.createDataFrame([("m1", "p", "202501", 2025, 1.5), ("m2", "q", "202601", 2026, None)],
                                 "member_month_id string, person_id string, year_month string, year_nbr int, flat_rate double")
    settled = spark.createDataFrame([("p", "202501", 1.1)], "person_id string, year_month string, settled_risk_score double")
    fr = SimpleNamespace(spark=spark, quarters=one, aco_quarter=one, member_fact=fact, settled_lookup=settled)
    out = builds.reporting_facts_build(fr, builds.Publisher(fr, str(tmp_path)))
    assert {r.member_month_id: r.settled_risk_score for r in out.collect()} == {"m1": 1.1, "m2": None}
    assert fr.member_fact.columns == fact.columns and sorted(fr.member_fact.collect()) == sorted(fact.collect())
    assert all(str(tmp_path) in name for name in fr.member_fact.inputFiles()) and fr.member_fact.inputFiles()
