-- Validity periods of the entries on the participant and provider lists, by comparing neighbouring snapshots.
with typed as (
    select *, coalesce(try_strptime(trim(file_date), '%Y-%m-%d'), try_strptime(trim(file_date), '%Y%m%d'))::date as dated
    from aco_feeds where feed in ('participants', 'providers')
),
files as (select feed, file_path, max(dated) as day from typed group by all having max(dated) is not null),
snapshots as (
    select * from files qualify row_number() over (partition by feed, day order by file_path desc) = 1
),
numbered as (select *, row_number() over (partition by feed order by day) as n from snapshots),
entries as (
    select distinct feed, n, case when feed = 'providers' then npi end as npi, tin,
           case when feed = 'participants' then legal_business_name end as legal_business_name,
           case when feed = 'participants' then effective_start_date end as effective_start_date,
           case when feed = 'participants' then effective_end_date end as effective_end_date,
           case when feed = 'providers' then provider_last_name end as provider_last_name,
           case when feed = 'providers' then specialty_code end as specialty_code
    from typed join numbered using (feed, file_path)
),
keyed as (select *, to_json(struct_pack(feed, npi, tin, legal_business_name, effective_start_date, effective_end_date,
                                        provider_last_name, specialty_code)) as entry from entries),
starts as (select * from keyed k where not exists (select 1 from keyed o where o.entry = k.entry and o.n = k.n - 1)),
ends as (select entry, n from keyed k where not exists (select 1 from keyed o where o.entry = k.entry and o.n = k.n + 1))
select s.feed, npi, tin, legal_business_name, effective_start_date, effective_end_date, provider_last_name, specialty_code,
       (select day from numbered d where d.feed = s.feed and d.n = s.n) as valid_from,
       (select day from numbered d where d.feed = s.feed
        and d.n = 1 + (select min(e.n) from ends e where e.entry = s.entry and e.n >= s.n)) as valid_to
from starts s
