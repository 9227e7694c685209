-- The eligibility span covering each distinct spine month.
with spine as (
    select distinct person_id, data_source, year_month from member_months
),
months as (
    select *, try_strptime(year_month || '01', '%Y%m%d')::date as m0
    from spine where regexp_full_match(year_month, '[0-9]{6}')
),
matched as (
    select m.person_id, m.data_source, m.year_month, e.enrollment_start_date, e.enrollment_end_date,
           e.medicare_status_code, e.original_reason_entitlement_code, e.dual_status_code,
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
)
select person_id, data_source, year_month, enrollment_start_date, enrollment_end_date, medicare_status_code,
       original_reason_entitlement_code, dual_status_code
from matched where rn = 1
