-- Performance years for which several organisations have current projections.
-- follows: projection
select py as performance_year, count(distinct aco_id) as aco_count from verdicts where is_latest_benchmark_submission and is_calculable group by py having count(distinct aco_id) > 1
