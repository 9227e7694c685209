-- Projected benchmark per cohort: the three-way blend times the historical benchmark.
-- follows: projection
select aco_id, py as performance_year, period, benchmark_submission_id, enrollment_type, c, f, i, k, m, o, is_calculable from blended
