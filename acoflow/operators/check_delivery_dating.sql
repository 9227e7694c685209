-- Ranking windows that mix dated and undated files (a file's date is its own, taken per file).
with files as (
    select sheet, aco_id, performance_year, period, file_path, max(file_date) as file_date
    from report_cells
    group by sheet, aco_id, performance_year, period, file_path
)
select sheet, aco_id, performance_year, period,
       count(distinct case when file_date is not null then file_path end) as dated_file_count,
       count(distinct case when file_date is null then file_path end) as undated_file_count
from files
group by sheet, aco_id, performance_year, period
having count(distinct case when file_date is not null then file_path end) > 0
   and count(distinct case when file_date is null then file_path end) > 0
