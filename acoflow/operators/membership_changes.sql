-- Everyone who joined, returned to or dropped off a quarterly assignment list since the one before.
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
pairs as (select b.n, b.quarter, a.quarter as previous_quarter from numbered a join numbered b on b.n = a.n + 1)
select quarter, previous_quarter, person_id,
       case when exists (select 1 from people q where q.person_id = p.person_id and q.n < pairs.n) then 'returned' else 'joined' end as change
from people p join pairs on pairs.n = p.n
where not exists (select 1 from people q where q.person_id = p.person_id and q.n = pairs.n - 1)
union all
select quarter, previous_quarter, person_id, 'dropped'
from people p join pairs on pairs.n = p.n + 1
where not exists (select 1 from people q where q.person_id = p.person_id and q.n = pairs.n)
