-- Per settled year and pair of cohorts: person-months on the assignment lists and in the settled population.
-- reads: assigned_months, settlement_months
, settled as (
    select * from settlement_months where person_id is not null
    qualify row_number() over (partition by person_id, year_month
                               order by mbi_crosswalk_source = 'direct' desc, aco_id, bene_mbi_id, enrollment_type,
                                        risk_score nulls last) = 1
),
winning as (
    -- Rows of one id, month and file may tie: the lowest flag and then the lowest scores win.
    select m.person_id, m.year_month, try_cast(left(m.year_month, 4) as integer) as year, a.*
    from assigned_months m
    join assignments a on a.current_bene_mbi_id = m.bene_mbi_id and a.bene_member_month = m.year_month
                      and a.file_name = m.file_name and a.file_date is not distinct from m.file_date
    where m.is_assigned and try_cast(left(m.year_month, 4) as integer) in (select performance_year from settled)
    qualify row_number() over (partition by m.person_id, m.year_month
                               order by a.enroll_flag nulls last, a.esrd_score nulls last, a.dis_score nulls last,
                                        a.agdu_score nulls last, a.agnd_score nulls last,
                                        a.bene_rsk_r_scre_01 nulls last, a.bene_rsk_r_scre_02 nulls last, a.bene_rsk_r_scre_03 nulls last, a.bene_rsk_r_scre_04 nulls last,
                                        a.bene_rsk_r_scre_05 nulls last, a.bene_rsk_r_scre_06 nulls last, a.bene_rsk_r_scre_07 nulls last, a.bene_rsk_r_scre_08 nulls last,
                                        a.bene_rsk_r_scre_09 nulls last, a.bene_rsk_r_scre_10 nulls last, a.bene_rsk_r_scre_11 nulls last, a.bene_rsk_r_scre_12 nulls last) = 1
),
listed as (
    select person_id, year_month, year,
           case when enroll_flag = 1 then 'esrd' when enroll_flag = 2 then 'disabled' when enroll_flag = 3 then 'aged_dual'
                when enroll_flag = 4 then 'aged_non_dual' when esrd_score is not null then 'esrd'
                when dis_score is not null then 'disabled' when agdu_score is not null then 'aged_dual'
                when agnd_score is not null then 'aged_non_dual' else 'untyped' end as assigned_type,
           coalesce(esrd_score, dis_score, agdu_score, agnd_score, case substring(year_month, 5, 2)
               when '01' then bene_rsk_r_scre_01 when '02' then bene_rsk_r_scre_02 when '03' then bene_rsk_r_scre_03
               when '04' then bene_rsk_r_scre_04 when '05' then bene_rsk_r_scre_05 when '06' then bene_rsk_r_scre_06
               when '07' then bene_rsk_r_scre_07 when '08' then bene_rsk_r_scre_08 when '09' then bene_rsk_r_scre_09
               when '10' then bene_rsk_r_scre_10 when '11' then bene_rsk_r_scre_11 when '12' then bene_rsk_r_scre_12 end) as score
    from winning
)
select coalesce(l.year, s.performance_year) as performance_year,
       coalesce(l.assigned_type, 'none') as assigned_type,
       coalesce(s.enrollment_type, 'none') as settled_type, count(*) as person_months,
       count(l.score + s.risk_score) as scored_months,
       avg(l.score) filter (s.risk_score is not null) as mean_list_score,
       avg(s.risk_score) filter (l.score is not null) as mean_settled_score
from listed l full join settled s on s.person_id = l.person_id and s.year_month = l.year_month
group by all
