-- Annual expenditure cells classified, with base-year labels and per-year ranks.
with a as (
    select *, case when regexp_full_match(benchmark_year, '[0-9]{4}') then cast(benchmark_year as integer) end as by_num
    from report_cells
    where sheet = 'aexpu_table_1' and coalesce(submission_id, '') not like 'STLMT.%'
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
    select a.*, dense_rank() over (partition by aco_id, performance_year, submission_id order by by_num desc nulls last) as yr
    from a
)
select l.aco_id,
       case when regexp_full_match(l.performance_year, '[0-9]{4}') then cast(l.performance_year as integer) end as performance_year,
       l.by_num as benchmark_year,
       case when l.by_num is not null then 'BY' || cast(4 - l.yr as varchar) end as benchmark_year_label,
       l.submission_id, l.file_path,
       case when nullif(trim(l.section_label), '') is null and upper(trim(l.row_label)) = 'TOTAL ASSIGNED BENEFICIARIES' then 'total_assigned_beneficiaries'
            when nullif(trim(l.section_label), '') is null and upper(trim(l.row_label)) = 'NUMBER OF ACOS' then 'number_of_acos'
            when upper(trim(l.section_label)) = 'TOTAL EXPENDITURES BY ASSIGNED BENEFICIARY MEDICARE ENROLLMENT TYPE' then 'total_expenditures_per_capita'
            when upper(trim(l.section_label)) = 'PERSON YEARS BY ASSIGNED BENEFICIARY MEDICARE ENROLLMENT TYPE' then 'person_years'
            else 'unmapped' end as metric,
       case when upper(trim(l.section_label)) like '%ENROLLMENT TYPE%' then
            case upper(trim(l.row_label))
                when 'ESRD' then 'esrd' when 'END STAGE RENAL DISEASE' then 'esrd'
                when 'DISABLED' then 'disabled' when 'AGED/DUAL' then 'aged_dual'
                when 'AGED/NON-DUAL' then 'aged_non_dual' when 'AGED/DISABLED' then 'aged_disabled'
                when 'TOTAL' then 'total' else 'unmapped' end
       end as enrollment_type,
       case when upper(trim(l.column_label)) = 'ACO-SPECIFIC' then 'aco_specific'
            when upper(trim(l.column_label)) = 'ALL MSSP ACOS' then 'all_mssp_acos'
            when upper(trim(l.column_label)) like 'NATIONAL ASSIGNABLE FFS%' then 'national_assignable_ffs'
            else 'unmapped' end as column_variant,
       l.column_label,
       case when regexp_full_match(trim(translate(l.value_text, chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '     ')),
                                   '[+-]?([0-9]{1,14}([.][0-9]*)?|[.][0-9]+)')
            then cast(trim(translate(l.value_text, chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '     ')) as double)
       end as value_numeric,
       cast(r.rk as integer) as submission_rank, r.rk = 1 as is_latest_submission
from labelled l
join ranked r on r.aco_id is not distinct from l.aco_id and r.performance_year is not distinct from l.performance_year
             and r.benchmark_year is not distinct from l.benchmark_year and r.file_path = l.file_path
