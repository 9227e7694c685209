-- Projected savings per quarter and benchmark delivery with verdicts and status.
-- follows: projection
select aco_id, py as performance_year, period, benchmark_submission_id, p, q, r, s, u, v, w, savings_status, is_calculable, is_latest_benchmark_submission from verdicts
