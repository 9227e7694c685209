-- The share of people still on the assignment list after each further list since they joined.
-- reads: resolve_identifiers
, named as (
    select *, substring(file_name, instr(file_name, '.QALR.') + 6, 6) as quarter from assignments
    where file_name like '%.QALR.%' and regexp_full_match(substring(file_name, instr(file_name, '.QALR.') + 6, 6), '[0-9]{4}Q[1-4]')
),
lists as (
    select quarter, file_name from named group by quarter, file_name
    qualify row_number() over (partition by quarter order by max(file_date) desc nulls last, file_name desc) = 1
),
numbered as (select *, row_number() over (order by quarter) as n from lists),
people as (
    select distinct n, coalesce(r.person_id, a.current_bene_mbi_id) as person_id
    from named a join numbered l on l.quarter = a.quarter and l.file_name = a.file_name
    left join resolve_identifiers r on r.bene_mbi_id = a.current_bene_mbi_id
    where a.current_bene_mbi_id is not null
),
joined as (select person_id, min(n) as first from people group by person_id having min(n) > 1),
turns as (select range as t from range(1, (select max(n) from numbered) + 1)),
risk as (
    select t, person_id,
           not exists (select 1 from people p where p.person_id = j.person_id and p.n = first + t) as gone
    from joined j join turns on first + t <= (select max(n) from numbered)
    where (select count(*) from people p where p.person_id = j.person_id and p.n between first and first + t - 1) = t
),
counted as (select t, count(*) as at_risk, count(*) filter (gone) as dropped from risk group by t)
select t as lists_since_joining, at_risk, dropped,
       (select product(1 - c.dropped / c.at_risk) from counted c where c.t <= counted.t) as retention
from counted
