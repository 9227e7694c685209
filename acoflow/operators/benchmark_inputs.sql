-- Every pairing row with the report inputs of the projection.
-- follows: projection
select aco_id, py as performance_year, period, benchmark_submission_id, enrollment_type, a, b, d, e, g, h, j, l, n, n_total from inputs
