-- Regional expenditure and weight cells, with each file's latest reported quarter marked.
with r as (
    select *,
           case upper(trim(section_label)) when 'REGIONAL EXPENDITURES ($)' then 'regional_expenditure'
               when 'NATIONAL WEIGHT' then 'national_weight' when 'REGIONAL WEIGHT' then 'regional_weight'
               else 'unmapped' end as metric,
           case when upper(trim(column_label)) = 'BENCHMARK YEAR 3' then 'benchmark_year_3'
                when upper(trim(column_label)) in ('Q1', 'Q2', 'Q3', 'Q4') then 'quarter' else 'unmapped' end as period_type,
           case when upper(trim(column_label)) in ('Q1', 'Q2', 'Q3', 'Q4') then cast(right(upper(trim(column_label)), 1) as integer) end as quarter_num,
           case when regexp_full_match(trim(translate(value_text, chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '     ')),
                                       '[+-]?([0-9]{1,14}([.][0-9]*)?|[.][0-9]+)')
                then cast(trim(translate(value_text, chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '     ')) as double)
           end as value
    from report_cells where sheet = 'qexpu_table_2'
),
latest as (
    select file_path, max(quarter_num) as lq from r
    where metric = 'regional_expenditure' and period_type = 'quarter' and value is not null
    group by file_path
),
files as (
    select aco_id, performance_year, period, file_path, max(file_date) as fd, max(submission_id) as fs
    from r group by aco_id, performance_year, period, file_path
),
ranked as (
    select *, dense_rank() over (partition by aco_id, performance_year, period
                                 order by fd desc nulls last, fs desc nulls last, file_path desc nulls last) as rk
    from files
)
select r.aco_id,
       case when regexp_full_match(r.performance_year, '[0-9]{4}') then cast(r.performance_year as integer) end as performance_year,
       r.period, r.submission_id, r.file_path, r.metric,
       case upper(trim(r.row_label))
           when 'ESRD' then 'esrd' when 'END STAGE RENAL DISEASE' then 'esrd'
           when 'DISABLED' then 'disabled' when 'AGED/DUAL' then 'aged_dual'
           when 'AGED/NON-DUAL' then 'aged_non_dual' when 'AGED/DISABLED' then 'aged_disabled'
           when 'TOTAL' then 'total'
           else case when r.row_label = r.section_label then 'total' else 'unmapped' end
       end as enrollment_type,
       r.period_type, r.quarter_num, r.value as value_numeric,
       coalesce(r.period_type = 'quarter' and r.quarter_num = latest.lq, false) as is_latest_quarter,
       cast(ranked.rk as integer) as submission_rank, ranked.rk = 1 as is_latest_submission
from r
left join latest on latest.file_path = r.file_path
join ranked on ranked.aco_id is not distinct from r.aco_id and ranked.performance_year is not distinct from r.performance_year
           and ranked.period is not distinct from r.period and ranked.file_path = r.file_path
