-- Medical spend plus final payments outside claims, per person and month.
with persons as (select distinct person_id from member_months),
payments as (
    select distinct * exclude (file_path, directory_name, file_name, file_date) from aco_feeds
    where feed = 'non_claims_payments' and upper(trim(pymtfinal)) = 'Y' and mbi is not null
),
newest as (
    select previous_bene_mbi as id, current_bene_mbi as target from exclusion_xref
    where previous_bene_mbi is not null and current_bene_mbi is not null
    qualify row_number() over (partition by previous_bene_mbi
                               order by performance_year desc nulls last, report_month desc nulls last,
                                        file_date desc nulls last, file_path desc nulls last, current_bene_mbi desc) = 1
),
paid as (
    select case when mbi in (select person_id from persons) then mbi
                else coalesce((select max(crnt_num) from claims_xref where prvs_num = mbi
                                and crnt_num in (select person_id from persons)),
                              (select max(target) from newest where id = mbi and target in (select person_id from persons)),
                              mbi) end as person_id,
           strftime(coalesce(try_strptime(trim(pymtstdt), '%Y%m%d'), try_strptime(trim(pymtstdt), '%Y-%m-%d')), '%Y%m') as year_month,
           try_cast(payamt as double) as amount
    from payments
),
spend as (select distinct on (member_month_id) person_id, year_month, coalesce(medical_paid, 0) as medical from member_spend),
both_sides as (
    select person_id, year_month, medical, 0 as amount from spend
    union all select person_id, year_month, 0, amount from paid where year_month is not null and amount is not null
)
select person_id, year_month, sum(medical) as medical_paid, sum(amount) as non_claims_paid,
       sum(medical) + sum(amount) as total_cost
from both_sides group by all
