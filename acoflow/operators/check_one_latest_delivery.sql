-- Ranking windows without exactly one latest file, or with two files sharing a submission id.
with files as (
    select sheet, aco_id, performance_year, file_path, max(submission_id) as submission_id, max(file_date) as fd,
           case when sheet like 'qexpu%' then max(period) end as period,
           case when sheet = 'aexpu_table_1' then max(benchmark_year) end as benchmark_year
    from report_cells
    where sheet <> 'aexpu_table_1' or coalesce(submission_id, '') not like 'STLMT.%'
    group by sheet, aco_id, performance_year, file_path
),
ranked as (
    select *, rank() over (partition by sheet, aco_id, performance_year, period, benchmark_year
                           order by fd desc nulls last, submission_id desc nulls last, file_path desc nulls last) as rk
    from files
),
submissions as (
    select sheet, aco_id, performance_year, period, benchmark_year, submission_id,
           count(*) as files, count(*) filter (where rk = 1) as latest
    from ranked group by all
)
select sheet, aco_id, performance_year, period, benchmark_year, cast(sum(latest) as bigint) as latest_file_count,
       count(*) filter (where files > 1) as shared_submission_count
from submissions group by all
having sum(latest) <> 1 or count(*) filter (where files > 1) > 0
