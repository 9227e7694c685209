"""Places of the settlement workbook's figures.

Tables 2 and 3 label each section with a letter (A to Z, then AA, BB, ...). A
figure's column is named after its place: `t3_cc` is Table 3 section CC, and
`t2_g_esrd` the ESRD row of Table 2 section G.
"""

from __future__ import annotations

from string import ascii_uppercase

from acoflow.functions.cohorts import COHORTS

# Table 3 sections whose values are text flags or results, not numbers.
TEXT_SECTIONS = ["P", "T", "W", "Z", "AA", "BB", "II"]


def result_places() -> list[tuple[str, str, str, str, str, str]]:
    """(column name, table, section, row kind, column key, cohort) of every figure in Tables 2 and 3."""
    def by_cohort(table, section, key, name):
        return [(f"{name}_{c}", table, section, "DETAIL", key, c) for c in COHORTS]

    # Table 2: one row per cohort in A to H; A and B have base-period figures, A also a total; I is one figure.
    places = by_cohort("2", "A", "BENCHMARK_PERIOD", "t2_a") + by_cohort("2", "B", "BENCHMARK_PERIOD", "t2_b_base")
    places.append(("t2_a", "2", "A", "TOTAL", "BENCHMARK_PERIOD", "total"))
    for section in "BCDEFGH":
        places += by_cohort("2", section, "PY", f"t2_{section.lower()}")
    places.append(("t2_i", "2", "I", "CODE", "PY", "total"))
    # Table 3: sections A to UU, of which C and D have a row per cohort.
    for section in [*ascii_uppercase, *(2 * x for x in ascii_uppercase[:21])]:
        name = f"t3_{section.lower()}"
        places += by_cohort("3", section, "PY", name) if section in "CD" else [(name, "3", section, "CODE", "PY", "total")]
    return places


# Figures that every workbook prints and nothing reads: the totals of Table 3 C and D, whose cohort rows are read.
UNREAD_TOTALS = [("3", section, "CODE", "PY", "total") for section in "CD"]

# Table A1 (risk ratios): one column per letter, per cohort and the weighted-average row.
RISK_FIELDS = [
    ("A", "risk_score_weight"),
    ("B", "by3_cms_hcc_risk_score"),
    ("C", "py_cms_hcc_risk_score"),
    ("D", "uncapped_risk_ratio"),
    ("E", "by3_demographic_risk_score"),
    ("F", "py_demographic_risk_score"),
    ("G", "demographic_risk_ratio"),
    ("H", "aggregate_cap"),
    ("I", "final_risk_ratio"),
]

# Table 1 (historical benchmark) detail codes, read for BY1-BY3.
HISTORY_FIELDS = [
    ("A2", "person_years"),
    ("B", "per_capita_expenditures"),
    ("C", "cms_hcc_risk_score"),
    ("D", "cms_hcc_risk_ratio"),
    ("E", "national_regional_trend_factor"),
    ("F", "trended_per_capita_expenditures"),
    ("G", "historical_benchmark_before_adjustment"),
    ("H", "assigned_beneficiary_proportion"),
]
# Table 1 codes read in the Benchmark column.
HISTORY_BENCHMARK_FIELDS = [
    ("G", "historical_benchmark_before_adjustment"),
    ("K", "adjustment"),
    ("L", "historical_benchmark"),
]

# Table A2 (renormalisation) blocks.
RENORMALIZATION_BLOCKS = [("CMS_HCC", "cms_hcc"), ("DEMOGRAPHIC", "demographic")]
