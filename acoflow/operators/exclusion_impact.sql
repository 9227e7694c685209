-- Per performance year and reason: people excluded, and their assigned months and medical spend.
-- reads: assigned_months
, persons as (select distinct person_id from member_months),
newest as (
    select previous_bene_mbi as id, current_bene_mbi as target from exclusion_xref
    where previous_bene_mbi is not null and current_bene_mbi is not null
    qualify row_number() over (partition by previous_bene_mbi
                               order by performance_year desc nulls last, report_month desc nulls last,
                                        file_date desc nulls last, file_path desc nulls last, current_bene_mbi desc) = 1
),
listed as (
    select mbi, cast(performanceyear as integer) as performance_year, trim(unnest(string_split(beneexcreasons, '|'))) as reason
    from bene_exclusions where mbi is not null and regexp_full_match(performanceyear, '[0-9]{4}')
),
people as (
    select distinct performance_year, reason,
           case when mbi in (select person_id from persons) then mbi
                else coalesce((select max(crnt_num) from claims_xref where prvs_num = mbi
                                and crnt_num in (select person_id from persons)),
                              (select max(target) from newest where id = mbi and target in (select person_id from persons)),
                              mbi) end as person_id
    from listed where reason <> ''
),
spend as (
    select person_id, year_month, sum(medical) as medical
    from (select distinct on (member_month_id) person_id, year_month, coalesce(medical_paid, 0) as medical from member_spend)
    group by all
)
select p.performance_year, p.reason, count(distinct p.person_id) as excluded_persons,
       count(distinct a.person_id) as assigned_persons, count(a.person_id) as assigned_months,
       coalesce(sum(s.medical), 0) as medical_paid
from people p
left join assigned_months a on a.is_assigned and a.person_id = p.person_id and try_cast(left(a.year_month, 4) as integer) = p.performance_year
left join spend s on s.person_id = a.person_id and s.year_month = a.year_month
group by all
