-- Dual status and cohort for each covered spine month, from the covering span's codes.
with spine as (
    select distinct person_id, data_source, year_month from member_months
),
months as (
    select *, try_strptime(year_month || '01', '%Y%m%d')::date as m0
    from spine where regexp_full_match(year_month, '[0-9]{6}')
),
matched as (
    select m.person_id, m.data_source, m.year_month, e.medicare_status_code as status,
           e.original_reason_entitlement_code as orec, trim(e.dual_status_code) as dual,
           row_number() over (partition by m.person_id, m.data_source, m.year_month
                              order by e.enrollment_start_date desc nulls last, e.enrollment_end_date desc nulls last,
                                       e.medicare_status_code asc nulls last,
                                       e.original_reason_entitlement_code asc nulls last,
                                       e.dual_status_code asc nulls last) as rn
    from months m
    join eligibility e
      on e.person_id = m.person_id and e.data_source = m.data_source
     and e.enrollment_start_date <= last_day(m.m0)
     and (e.enrollment_end_date is null or e.enrollment_end_date >= m.m0)
    where m.m0 is not null
),
flagged as (
    select person_id, data_source, year_month, status, orec,
           coalesce(dual in ('01', '02', '04', '08')
                    or (regexp_full_match(dual, '[+-]?([0-9]{1,14}([.][0-9]*)?|[.][0-9]+)')
                        and try_cast(dual as decimal(38, 24)) between 0.5 and 1), false) as is_dual
    from matched where rn = 1
)
select person_id, data_source, year_month, is_dual,
       case when status in ('11', '21', '31') then 'esrd'
            when status = '20' then 'disabled'
            when status = '10' then case when is_dual then 'aged_dual' else 'aged_non_dual' end
            when orec in ('2', '3') then 'esrd'
            when orec = '1' then 'disabled'
            when is_dual then 'aged_dual'
            else 'aged_non_dual' end as eligibility_type
from flagged
