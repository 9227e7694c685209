-- Benchmark Table 1 cells with cohort, parsed value and rank within (organisation, year).
with t1 as (
    select * from report_cells where sheet = 'bnmrk_table_1'
),
files as (
    select aco_id, performance_year, file_path, max(file_date) as file_date, max(submission_id) as submission_id
    from t1 group by aco_id, performance_year, file_path
),
ranked as (
    select aco_id, performance_year, file_path,
           dense_rank() over (partition by aco_id, performance_year
                              order by file_date desc nulls last, submission_id desc nulls last,
                                       file_path desc nulls last) as submission_rank
    from files
),
typed as (
    select t1.*,
           trim(translate(value_text, chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '     ')) as v,
           case upper(trim(row_label))
               when 'ESRD' then 'esrd' when 'END STAGE RENAL DISEASE' then 'esrd'
               when 'DISABLED' then 'disabled' when 'AGED/DUAL' then 'aged_dual'
               when 'AGED/NON-DUAL' then 'aged_non_dual' when 'AGED/DISABLED' then 'aged_disabled'
               when 'TOTAL' then 'total'
               else case when row_label = section_label then 'total' else 'unmapped' end
           end as enrollment_type
    from t1
)
select typed.aco_id,
       case when regexp_full_match(typed.performance_year, '[0-9]{4}') then cast(typed.performance_year as integer) end as performance_year,
       typed.submission_id, typed.file_path, typed.section_code, typed.row_label, typed.enrollment_type,
       typed.column_label as by_label,
       case when regexp_full_match(v, '[+-]?([0-9]{1,14}([.][0-9]*)?|[.][0-9]+)') then cast(v as double) end as value_numeric,
       cast(ranked.submission_rank as integer) as submission_rank,
       ranked.submission_rank = 1 as is_latest_submission
from typed
join ranked on ranked.aco_id = typed.aco_id and ranked.performance_year = typed.performance_year
           and ranked.file_path = typed.file_path
