"""Practice results against adding up person by person, on made-up rows."""

from collections import defaultdict
from random import Random

from acoflow.operators import participants

FACT = "member_month_id string, person_id string, year_nbr int, is_assigned boolean, capped_rate double, medical_paid double"
FEEDS = "feed string, file_path string, file_date string, npi string, tin string"
LISTS = "sheet string, period string, file_path string, file_date string, bene_mbi_id string, provider_1_npi string"


def test_participants_equal_adding_up_person_by_person(spark):
    rng = Random(8)
    amounts = [None, -5.0, 0.0, 12.5, 100.0]
    fact = [(f"m{i}", f"p{rng.randint(0, 9)}", rng.choice([2025, 2026]), rng.choice([True, True, False, None]),
             rng.choice(amounts), rng.choice(amounts)) for i in range(150)]
    npis = {(year, f"p{i}"): f"n{i % 4}" for year in (2025, 2026) for i in range(8)}
    tins = {"n0": ["t0"], "n1": ["t0", "t1"], "n2": ["t2"]}  # n3 bills for nobody
    feeds = [("providers", "new", "2025-06-01", n, t) for n, own in tins.items() for t in own]
    feeds += [feeds[0], ("providers", "new", "2025-06-01", "n3", None), ("providers", "old", "2025-01-01", "n3", "t9"),
              ("participants", "other", "2025-09-01", "n3", "t9")]
    providers = spark.createDataFrame([(*key, n) for key, n in npis.items()],
                                      "performance_year int, person_id string, provider_1_npi string")
    expected = defaultdict(lambda: [set(), 0, 0, 0.0, 0.0])
    for _, person, year, assigned, rate, paid in fact:
        for tin in tins.get(npis.get((year, person)), [None]) if assigned else []:
            row = expected[year, tin]
            row[0].add(person)
            row[1] += 1
            if rate is not None and paid is not None:
                row[2:] = row[2] + 1, row[3] + rate, row[4] + paid
    found = participants.participant_performance(spark.createDataFrame(fact + fact[:30], FACT), providers,
                                                 spark.createDataFrame(feeds, FEEDS)).collect()
    assert {(r.performance_year, r.tin): (r.persons, r.member_months, r.benchmarked_months, r.benchmark, r.medical_paid, r.savings)
            for r in found} == {k: (len(p), n, b, rate, paid, rate - paid) for k, (p, n, b, rate, paid) in expected.items()}
    assert len(found) == len(expected)


def test_sums_are_missing_without_a_priced_month(spark):
    fact = spark.createDataFrame([("m1", "p", 2025, True, None, 7.0), ("m2", "p", 2025, True, 7.0, None)], FACT)
    none = spark.createDataFrame([], "performance_year int, person_id string, provider_1_npi string")
    rows = participants.participant_performance(fact, none, spark.createDataFrame([], FEEDS)).collect()
    assert [tuple(r) for r in rows] == [(2025, None, 1, 2, 0, None, None, None)]


def test_the_latest_period_that_names_a_provider_counts(spark):
    everyone = "mcqm_beneficiaries"
    lists = spark.createDataFrame([
        (everyone, "2025Q1", "a", "2025-04-01", "p", "n9"),
        (everyone, "2025Q2", "b", "2025-07-01", "p", "n1"), (everyone, "2025Q2", "b", "2025-07-01", "retired", "n2"),
        (everyone, "2025Q2", "undated", None, "p", "n8"),  # delivered again, undated
        (everyone, "2025Q3", "c", "2025-10-01", "p", None), ("mcqm_dm_001ssp", "2025Q3", "c", "2025-10-01", "p", "n7"),
        (everyone, "2026Q1", "d", "2026-04-01", "unknown", "n3"), (everyone, "2026Q1", "d", "2026-04-01", None, "n3")], LISTS)
    resolved = spark.createDataFrame([("p", "p"), ("retired", "p"), ("unknown", None)], "bene_mbi_id string, person_id string")
    rows = participants.yearly_provider(participants.listed_providers(lists), resolved).collect()
    assert sorted(tuple(r) for r in rows) == [(2025, "p", "n2"), (2026, "unknown", "n3")]


def test_copies_are_dropped_where_the_rows_of_their_person_are(spark):
    fact = spark.createDataFrame([("m1", "p", 2025, True, 1.0, 7.0)], FACT)
    none = spark.createDataFrame([], "performance_year int, person_id string, provider_1_npi string")
    result = participants.participant_performance(fact.repartition("person_id"), none, spark.createDataFrame([], FEEDS))
    assert "hashpartitioning(member_month_id" not in result._jdf.queryExecution().executedPlan().toString()
