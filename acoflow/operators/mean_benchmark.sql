-- The four cohort benchmarks collapsed to one enrollment-weighted mean per pairing.
-- follows: projection
select aco_id, py as performance_year, period, benchmark_submission_id, p from mean
