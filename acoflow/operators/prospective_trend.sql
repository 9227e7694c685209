-- Benchmark Table 6 factors for PY1-PY5 columns, ranked within (organisation, year).
with t6 as (
    select * from report_cells
    where sheet = 'bnmrk_table_6' and upper(trim(column_label)) in ('PY1', 'PY2', 'PY3', 'PY4', 'PY5')
),
files as (
    select aco_id, performance_year, file_path, max(file_date) as file_date, max(submission_id) as submission_id
    from t6 group by aco_id, performance_year, file_path
),
ranked as (
    select aco_id, performance_year, file_path,
           dense_rank() over (partition by aco_id, performance_year
                              order by file_date desc nulls last, submission_id desc nulls last,
                                       file_path desc nulls last) as submission_rank
    from files
)
select t6.aco_id,
       case when regexp_full_match(t6.performance_year, '[0-9]{4}') then cast(t6.performance_year as integer) end as performance_year,
       t6.submission_id, t6.file_path, t6.section_code,
       case upper(trim(row_label))
           when 'ESRD' then 'esrd' when 'END STAGE RENAL DISEASE' then 'esrd'
           when 'DISABLED' then 'disabled' when 'AGED/DUAL' then 'aged_dual'
           when 'AGED/NON-DUAL' then 'aged_non_dual' when 'AGED/DISABLED' then 'aged_disabled'
           when 'TOTAL' then 'total'
           else case when row_label = section_label then 'total' else 'unmapped' end
       end as enrollment_type,
       upper(trim(column_label)) as py_label,
       cast(substring(upper(trim(column_label)), 3, 1) as integer) as py_number,
       case when regexp_full_match(trim(translate(value_text, chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '     ')),
                                   '[+-]?([0-9]{1,14}([.][0-9]*)?|[.][0-9]+)')
            then cast(trim(translate(value_text, chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '     ')) as double)
       end as value_numeric,
       cast(ranked.submission_rank as integer) as submission_rank,
       ranked.submission_rank = 1 as is_latest_submission
from t6
join ranked on ranked.aco_id = t6.aco_id and ranked.performance_year = t6.performance_year
           and ranked.file_path = t6.file_path
