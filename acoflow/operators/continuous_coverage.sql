-- Runs of covered days per person: a run starts on a first day that no other span reaches, and ends on a last day that none goes past.
with spans as (
    select distinct person_id, enrollment_start_date as a, coalesce(enrollment_end_date, date '9999-12-30') as b
    from eligibility where enrollment_end_date is null or enrollment_end_date >= enrollment_start_date
),
firsts as (
    select distinct person_id, a from spans s
    where not exists (select 1 from spans o where o.person_id = s.person_id and o.a < s.a and o.b >= s.a - 1)
),
lasts as (
    select distinct person_id, b from spans s
    where not exists (select 1 from spans o where o.person_id = s.person_id and o.b > s.b and o.a <= s.b + 1)
),
runs as (
    select f.person_id, f.a, (select min(b) from lasts l where l.person_id = f.person_id and l.b >= f.a) as b from firsts f
)
select person_id, a as coverage_start, case when b < date '9999-12-30' then b end as coverage_end,
       case when b < date '9999-12-30' then b - a + 1 end as covered_days,
       a - lag(b) over (partition by person_id order by a) - 1 as gap_days
from runs
