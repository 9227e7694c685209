"""Spark jobs for Medicare shared-savings analytics.

The package turns delivered report cells, settlement workbooks, assignment
lists and eligibility spans into typed, ranked tables; projects spending
benchmarks and savings; attributes a cohort and risk score to every
member-month; applies the in-year and settled risk caps; sets final
settlements beside projections; and checks that the results reconcile.

Layout:
  functions/  column-level rules (parsing, cohorts, ordering, safe maths)
  sources/    raw-table schemas, configuration tables, publishing
  operators/  DataFrame -> DataFrame jobs, one module per subject
  plans/      table-level jobs of (spark, location) and whole builds
  streaming/  the incremental latest-delivery tracker
"""

__version__ = "0.1.0"
