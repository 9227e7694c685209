-- Quarterly expenditure cells classified, ranked per (organisation, year, period).
with q as (select * from report_cells where sheet = 'qexpu_table_1'),
files as (
    select aco_id, performance_year, period, file_path, max(file_date) as fd, max(submission_id) as fs
    from q group by aco_id, performance_year, period, file_path
),
ranked as (
    select *, dense_rank() over (partition by aco_id, performance_year, period
                                 order by fd desc nulls last, fs desc nulls last, file_path desc nulls last) as rk
    from files
)
select q.aco_id,
       case when regexp_full_match(q.performance_year, '[0-9]{4}') then cast(q.performance_year as integer) end as performance_year,
       q.period,
       case when regexp_full_match(q.period, '.{4}Q[1-4]') then cast(right(q.period, 1) as integer) end as quarter_num,
       q.submission_id, q.file_path,
       case when nullif(trim(q.section_label), '') is null and upper(trim(q.row_label)) = 'TOTAL ASSIGNED BENEFICIARIES' then 'total_assigned_beneficiaries'
            when nullif(trim(q.section_label), '') is null and upper(trim(q.row_label)) = 'NUMBER OF ACOS' then 'number_of_acos'
            when upper(trim(q.section_label)) = 'TOTAL EXPENDITURES BY ASSIGNED BENEFICIARY MEDICARE ENROLLMENT TYPE' then 'total_expenditures_per_capita'
            when upper(trim(q.section_label)) = 'PERSON YEARS BY ASSIGNED BENEFICIARY MEDICARE ENROLLMENT TYPE' then 'person_years'
            else 'unmapped' end as metric,
       case when upper(trim(q.section_label)) like '%ENROLLMENT TYPE%' then
            case upper(trim(q.row_label))
                when 'ESRD' then 'esrd' when 'END STAGE RENAL DISEASE' then 'esrd'
                when 'DISABLED' then 'disabled' when 'AGED/DUAL' then 'aged_dual'
                when 'AGED/NON-DUAL' then 'aged_non_dual' when 'AGED/DISABLED' then 'aged_disabled'
                when 'TOTAL' then 'total' else 'unmapped' end
       end as enrollment_type,
       case when upper(trim(q.column_label)) = 'ACO-SPECIFIC' then 'aco_specific'
            when upper(trim(q.column_label)) = 'ALL MSSP ACOS' then 'all_mssp_acos'
            when upper(trim(q.column_label)) like 'NATIONAL ASSIGNABLE FFS%' then 'national_assignable_ffs'
            else 'unmapped' end as column_variant,
       q.column_label,
       case when regexp_full_match(trim(translate(q.value_text, chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '     ')),
                                   '[+-]?([0-9]{1,14}([.][0-9]*)?|[.][0-9]+)')
            then cast(trim(translate(q.value_text, chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '     ')) as double)
       end as value_numeric,
       cast(ranked.rk as integer) as submission_rank, ranked.rk = 1 as is_latest_submission
from q
join ranked on ranked.aco_id is not distinct from q.aco_id and ranked.performance_year is not distinct from q.performance_year
           and ranked.period is not distinct from q.period and ranked.file_path = q.file_path
