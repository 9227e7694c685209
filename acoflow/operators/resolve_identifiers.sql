-- Each assignment-list id resolved to a known person: direct, claims crosswalk, newest exclusion mapping.
with ids as (
    select distinct current_bene_mbi_id as bene_mbi_id from assignments where current_bene_mbi_id is not null
),
persons as (select distinct person_id from member_months),
claims as (
    select prvs_num, max(crnt_num) as crnt_num
    from claims_xref
    where prvs_num is not null and crnt_num is not null and crnt_num in (select person_id from persons)
    group by prvs_num
),
excl_ranked as (
    select previous_bene_mbi, current_bene_mbi,
           row_number() over (partition by previous_bene_mbi
                              order by performance_year desc nulls last, report_month desc nulls last,
                                       file_date desc nulls last, file_path desc nulls last,
                                       current_bene_mbi desc nulls last) as rn
    from exclusion_xref
    where previous_bene_mbi is not null and current_bene_mbi is not null
),
excl as (
    select previous_bene_mbi, current_bene_mbi from excl_ranked
    where rn = 1 and current_bene_mbi in (select person_id from persons)
)
select ids.bene_mbi_id,
       coalesce(p.person_id, claims.crnt_num, excl.current_bene_mbi) as person_id,
       case when p.person_id is not null then 'direct'
            when claims.crnt_num is not null then 'cclf_beneficiary_xref'
            when excl.current_bene_mbi is not null then 'excluded_beneficiary_mbi_xref' end as mbi_crosswalk_source
from ids
left join persons p on p.person_id = ids.bene_mbi_id
left join claims on claims.prvs_num = ids.bene_mbi_id
left join excl on excl.previous_bene_mbi = ids.bene_mbi_id
