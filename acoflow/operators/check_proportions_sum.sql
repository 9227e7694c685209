-- Fully populated cohort proportions that do not sum to one.
-- follows: projection
select aco_id, performance_year, period, benchmark_submission_id, proportion_sum from (select aco_id, py as performance_year, period, benchmark_submission_id, max(o) filter (where enrollment_type = 'esrd') + max(o) filter (where enrollment_type = 'disabled') + max(o) filter (where enrollment_type = 'aged_dual') + max(o) filter (where enrollment_type = 'aged_non_dual') as proportion_sum from blended group by all) where proportion_sum is not null and abs(proportion_sum - 1) > 1e-4
