-- Per period, measure and participant: beneficiaries eligible, excluded, listed, and eligible but unlisted.
with files as (
    select period, file_path, row_number() over (partition by period order by max(file_date) desc nulls last, file_path desc) as rn
    from quality_lists group by period, file_path
),
providers as (
    select distinct npi, tin from aco_feeds
    where feed = 'providers' and tin is not null and file_path = (
        select file_path from aco_feeds where feed = 'providers' group by file_path
        order by max(file_date) desc nulls last, file_path desc limit 1)
),
rows as (
    select l.*, p.tin from quality_lists l
    join files f on f.period = l.period and f.file_path = l.file_path and f.rn = 1
    left join providers p on p.npi = l.provider_1_npi
    where l.bene_mbi_id is not null
),
flags as (
    select period, 'dm' as measure, tin, bene_mbi_id, sheet, dm_filter as f, dm_exclusion as x, 'mcqm_dm_001ssp' as own from rows
    union all select period, 'bcs', tin, bene_mbi_id, sheet, bcs_filter, bcs_exclusion, 'mcqm_bcs_112ssp' from rows
    union all select period, 'dep', tin, bene_mbi_id, sheet, dep_filter, dep_exclusion, 'mcqm_dep_134ssp' from rows
    union all select period, 'htn', tin, bene_mbi_id, sheet, htn_filter, htn_exclusion, 'mcqm_htn_236ssp' from rows
),
people as (
    select period, measure, tin, bene_mbi_id,
           coalesce(bool_or(sheet = 'mcqm_beneficiaries' and upper(trim(f)) = 'Y'), false) as eligible,
           coalesce(bool_or(sheet = 'mcqm_beneficiaries' and upper(trim(x)) = 'Y'), false) as excluded,
           bool_or(sheet = own) as listed
    from flags group by all
)
select period, measure, tin, count(*) filter (eligible) as eligible_beneficiaries,
       count(*) filter (excluded) as excluded_beneficiaries, count(*) filter (listed) as listed_beneficiaries,
       count(*) filter (eligible and not listed) as unlisted_beneficiaries
from people where eligible or excluded or listed group by all
