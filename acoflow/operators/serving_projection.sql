-- The one current projection serving each year: highest quarter, then lowest organisation and period.
-- follows: projection
select performance_year, aco_id, period, benchmark_submission_id, p_pmpm from (
    select py as performance_year, aco_id, period, benchmark_submission_id, p / 12 as p_pmpm,
           row_number() over (partition by py order by try_cast(regexp_extract(period, 'Q([0-9])', 1) as integer) desc nulls last,
                                                    aco_id asc nulls last, period asc nulls last) as rn
    from verdicts where is_latest_benchmark_submission and is_calculable)
where rn = 1
