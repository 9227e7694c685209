-- Latest quarterly report of each quarter x every benchmark delivery of its year x four cohorts.
with q as (
    select aco_id, performance_year, period, file_path, max(file_date) as fd, max(submission_id) as fs
    from report_cells where sheet = 'qexpu_table_1'
    group by aco_id, performance_year, period, file_path
),
q_ranked as (
    select *, dense_rank() over (partition by aco_id, performance_year, period
                                 order by fd desc nulls last, fs desc nulls last, file_path desc nulls last) as rk
    from q
),
quarters as (
    select aco_id, case when regexp_full_match(performance_year, '[0-9]{4}') then cast(performance_year as integer) end as py,
           period, max(fs) as quarterly_submission_id
    from q_ranked
    where rk = 1
    group by 1, 2, 3
),
deliveries as (
    select distinct aco_id, case when regexp_full_match(performance_year, '[0-9]{4}') then cast(performance_year as integer) end as py,
           submission_id as benchmark_submission_id
    from report_cells where sheet = 'bnmrk_table_1'
),
agreements as (
    select aco_id, performance_year, max(msr_type) as msr_type, max(fixed_msr_rate) as fixed_msr_rate,
           max(acpt_performance_year_label) as acpt_performance_year_label
    from aco_agreements group by aco_id, performance_year
),
cohorts as (select unnest(['esrd', 'disabled', 'aged_dual', 'aged_non_dual']) as enrollment_type)
select quarters.aco_id, quarters.py as performance_year, quarters.period, quarters.quarterly_submission_id,
       deliveries.benchmark_submission_id, cohorts.enrollment_type,
       coalesce(upper(trim(a.acpt_performance_year_label)), 'PY1') as acpt_label,
       case when a.aco_id is null then 'Variable' else a.msr_type end as msr_type,
       cast(a.fixed_msr_rate as double) as fixed_msr_rate,
       a.aco_id is null as is_agreement_defaulted
from quarters
join deliveries on deliveries.aco_id = quarters.aco_id and deliveries.py = quarters.py
cross join cohorts
left join agreements a on a.aco_id = quarters.aco_id and a.performance_year = quarters.py
