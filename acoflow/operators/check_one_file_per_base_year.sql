-- Base-year labels served by more than one latest annual workbook.
with a as (
    select *, case when regexp_full_match(benchmark_year, '[0-9]{4}') then cast(benchmark_year as integer) end as by_num
    from report_cells where sheet = 'aexpu_table_1' and coalesce(submission_id, '') not like 'STLMT.%'
),
files as (
    select aco_id, performance_year, benchmark_year, file_path, max(file_date) as fd, max(submission_id) as fs
    from a group by aco_id, performance_year, benchmark_year, file_path
),
ranked as (
    select *, dense_rank() over (partition by aco_id, performance_year, benchmark_year
                                 order by fd desc nulls last, fs desc nulls last, file_path desc nulls last) as rk
    from files
),
labelled as (
    select a.*, case when by_num is not null then 'BY' || cast(4 - dense_rank() over (
                    partition by aco_id, performance_year, submission_id order by by_num desc nulls last) as varchar) end as by_label
    from a
)
select l.aco_id, case when regexp_full_match(l.performance_year, '[0-9]{4}') then cast(l.performance_year as integer) end as performance_year,
       l.by_label as benchmark_year_label, count(distinct l.file_path) as file_count
from labelled l
join ranked r on r.aco_id is not distinct from l.aco_id and r.performance_year is not distinct from l.performance_year
             and r.benchmark_year is not distinct from l.benchmark_year and r.file_path = l.file_path
where r.rk = 1
group by 1, 2, 3
having count(distinct l.file_path) > 1
