-- Every replaced beneficiary id followed link by link to the id in use.
with recursive given as (
    select prvs_num as id, crnt_num as next, 1 as claims, null::varchar as y, null::varchar as m, null::varchar as d, null::varchar as f from claims_xref
    union all
    select previous_bene_mbi, current_bene_mbi, 0, performance_year, report_month, file_date, file_path from exclusion_xref
),
usable as (select * from given where trim(id) <> '' and trim(next) <> '' and id <> next),
links as (
    select id, next from usable
    qualify row_number() over (partition by id order by claims desc, y desc nulls last, m desc nulls last, d desc nulls last,
                                                        f desc nulls last, next desc) = 1
),
steps as (
    select id, next as at, 1 as n from links
    union all
    select s.id, l.next, n + 1 from steps s join links l on l.id = s.at where n <= 1000
),
ends as (select * from steps s where not exists (select 1 from links l where l.id = s.at))
select l.id as bene_mbi_id, e.at as current_id, e.n as links, case when e.at is null then 'loop' else 'resolved' end as status,
       (select count(distinct next) > 1 from usable u where u.id = l.id) as has_conflict,
       e.at is not null and e.at in (select person_id from member_months) as is_known_person
from links l left join ends e on e.id = l.id
