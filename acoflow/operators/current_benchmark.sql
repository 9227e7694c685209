-- Calculable cohort benchmarks on the latest benchmark delivery, with a monthly rate.
-- follows: projection
select b.aco_id, b.py as performance_year, b.period, b.benchmark_submission_id, b.enrollment_type, b.m, b.o, b.m / 12 as m_pmpm from blended b join deliveries d on d.aco_id = b.aco_id and d.py = b.py and d.benchmark_submission_id = b.benchmark_submission_id where d.is_latest and b.is_calculable
