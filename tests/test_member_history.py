"""Coverage stretches and replaced ids, on small made-up rows."""

from datetime import date, timedelta
from random import Random

from acoflow.operators.coverage import continuous_coverage
from acoflow.operators.identifiers import identifier_chains

SPANS = "person_id string, data_source string, enrollment_start_date date, enrollment_end_date date"
EXCLUSIONS = ("previous_bene_mbi string, current_bene_mbi string, performance_year string, report_month string,"
              " file_date string, file_path string")


def test_coverage_equals_counting_days(spark):
    rng, first = Random(4), date(2024, 1, 1)
    spans = [(f"p{i % 9}", "s", first + timedelta(a), first + timedelta(a + rng.randint(-2, 25)))
             for i in range(80) for a in [rng.randint(0, 300)]]
    found = {}
    for row in continuous_coverage(spark.createDataFrame(spans + spans[:20], SPANS)).collect():
        days = [row.coverage_start + timedelta(i) for i in range(row.covered_days)]
        assert days[-1] == row.coverage_end
        if row.gap_days is not None:
            assert row.gap_days > 0 and row.coverage_start - timedelta(row.gap_days + 1) in found[row.person_id] | set()
        found.setdefault(row.person_id, set()).update(days)
    for person in {p for p, *_ in spans}:
        assert found[person] == {a + timedelta(i) for p, _, a, b in spans if p == person for i in range((b - a).days + 1)}


def test_open_and_adjoining_spans(spark):
    rows = [("a", "s", date(2024, 1, 1), date(2024, 1, 31)), ("a", "t", date(2024, 1, 10), date(2024, 1, 20)),
            ("a", "s", date(2024, 2, 1), date(2024, 2, 28)), ("b", "s", date(2024, 3, 1), None), ("b", "s", date(2025, 1, 1), date(2025, 2, 1))]
    assert {tuple(r) for r in continuous_coverage(spark.createDataFrame(rows, SPANS)).collect()} == {
        ("a", date(2024, 1, 1), date(2024, 2, 28), 59, None), ("b", date(2024, 3, 1), None, None, None)}


def test_long_chains_loops_and_conflicts(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(21)]
    claims = chain + [("x", "y"), ("y", "z"), ("z", "x"), ("into", "x"), ("self", "self"), ("blank", " "), (None, "c1")]
    exclusions = [("c3", "other", "2025", "3", None, "f"), ("e", "old", "2024", "9", None, "f"), ("e", "new", "2025", "1", None, "f")]
    rows = identifier_chains(spark.createDataFrame(claims, "prvs_num string, crnt_num string"), spark.createDataFrame(exclusions, EXCLUSIONS),
                             spark.createDataFrame([("c21",), ("x",)], "person_id string")).collect()
    expected = {f"c{i}": ("c21", 21 - i, "resolved", i == 3, True) for i in range(21)}
    expected |= {i: (None, None, "loop", False, False) for i in ("x", "y", "z", "into")} | {"e": ("new", 1, "resolved", True, False)}
    assert {r[0]: tuple(r[1:]) for r in rows} == expected
