-- Every report file ranked within its (sheet, organisation, year, period) window.
with files as (
    select sheet, aco_id, performance_year, period, file_path,
           max(submission_id) as submission_id, max(file_date) as file_date
    from report_cells
    group by sheet, aco_id, performance_year, period, file_path
)
select sheet, aco_id, performance_year, period, file_path, submission_id, file_date,
       cast(dense_rank() over w as integer) as submission_rank,
       dense_rank() over w = 1 as is_latest_submission
from files
window w as (partition by sheet, aco_id, performance_year, period
             order by file_date desc nulls last, submission_id desc nulls last, file_path desc nulls last)
