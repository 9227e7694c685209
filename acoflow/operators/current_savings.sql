-- Calculable savings on the latest benchmark delivery, with monthly benchmark and spend.
-- follows: projection
select aco_id, py as performance_year, period, benchmark_submission_id, p, q, r, u, savings_status, p / 12 as p_pmpm, q / 12 as q_pmpm from verdicts where is_latest_benchmark_submission and is_calculable
