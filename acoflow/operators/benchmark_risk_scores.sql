-- Per benchmark workbook, cohort and base year: ACO score (Table 1 C), ratio (Table 1 D), national mean (Table 4).
with cells as (
    select *, upper(trim(column_label)) as by_label,
           case upper(trim(row_label))
               when 'ESRD' then 'esrd' when 'END STAGE RENAL DISEASE' then 'esrd'
               when 'DISABLED' then 'disabled' when 'AGED/DUAL' then 'aged_dual'
               when 'AGED/NON-DUAL' then 'aged_non_dual' when 'AGED/DISABLED' then 'aged_disabled'
               when 'TOTAL' then 'total'
               else case when row_label = section_label then 'total' else 'unmapped' end
           end as enrollment_type,
           case when regexp_full_match(trim(translate(value_text, chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '     ')),
                                       '[+-]?([0-9]{1,14}([.][0-9]*)?|[.][0-9]+)')
                then cast(trim(translate(value_text, chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '     ')) as double)
           end as value
    from report_cells
    where ((sheet = 'bnmrk_table_1' and section_code in ('C', 'D')) or sheet = 'bnmrk_table_4')
      and upper(trim(column_label)) in ('BY1', 'BY2', 'BY3')
),
typed as (select * from cells where enrollment_type in ('esrd', 'disabled', 'aged_dual', 'aged_non_dual')),
grid as (
    select file_path, enrollment_type, by_label,
           max(case when sheet = 'bnmrk_table_1' and section_code = 'C' then value end) as aco_risk_score,
           max(case when sheet = 'bnmrk_table_1' and section_code = 'D' then value end) as risk_ratio_to_by3,
           max(case when sheet = 'bnmrk_table_4' then value end) as national_mean_risk_score
    from typed group by file_path, enrollment_type, by_label
),
files as (
    select file_path, max(aco_id) as aco_id, max(performance_year) as performance_year,
           max(submission_id) as submission_id, max(file_date) as file_date
    from typed group by file_path
),
ranked as (
    select *, dense_rank() over (partition by aco_id, performance_year
                                 order by file_date desc nulls last, submission_id desc nulls last,
                                          file_path desc nulls last) as rk
    from files
)
select ranked.aco_id,
       case when regexp_full_match(ranked.performance_year, '[0-9]{4}') then cast(ranked.performance_year as integer) end as performance_year,
       ranked.submission_id, grid.file_path, grid.enrollment_type, grid.by_label, grid.aco_risk_score,
       grid.risk_ratio_to_by3, grid.national_mean_risk_score,
       cast(ranked.rk as integer) as submission_rank, ranked.rk = 1 as is_latest_submission
from grid join ranked on ranked.file_path = grid.file_path
