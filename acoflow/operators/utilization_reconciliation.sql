-- Per-capita spend rebuilt from the utilization report, beside the quarterly workbook's figure.
-- reads: quarterly_expenditures
, files as (
    select acoid, rpt_yr_num, rpt_qtr_num, file_path from utilization_reports group by acoid, rpt_yr_num, rpt_qtr_num, file_path
    qualify row_number() over (partition by acoid, rpt_yr_num, rpt_qtr_num order by max(file_date) desc nulls last, file_path desc) = 1
),
rows as (select distinct u.* from utilization_reports u join files using (acoid, rpt_yr_num, rpt_qtr_num, file_path)),
cohorts as (
    select acoid, rpt_yr_num, rpt_qtr_num, 'esrd' as cohort, try_cast(esrd_frac as double) as share, try_cast(esrd_cap_ann_exp as double) as spend from rows
    union all select acoid, rpt_yr_num, rpt_qtr_num, 'disabled', try_cast(dsbl_frac as double), try_cast(dsbl_cap_ann_exp as double) from rows
    union all select acoid, rpt_yr_num, rpt_qtr_num, 'aged_dual', try_cast(agdu_frac as double), try_cast(agdu_cap_ann_exp as double) from rows
    union all select acoid, rpt_yr_num, rpt_qtr_num, 'aged_non_dual', try_cast(agnd_frac as double), try_cast(agnd_cap_ann_exp as double) from rows
    union all select acoid, rpt_yr_num, rpt_qtr_num, 'total', try_cast(tot_frac as double), try_cast(tot_cap_ann_exp as double) from rows
),
rebuilt as (
    select acoid, cast(rpt_yr_num as integer) as year, rpt_yr_num || 'Q' || rpt_qtr_num as period, cohort,
           coalesce(sum(share) filter (spend is not null), 0) as person_years, sum(share * spend) as paid
    from cohorts group by all
),
reported as (
    select aco_id, performance_year, period, enrollment_type, max(value_numeric) as reported_per_capita
    from quarterly_expenditures
    where is_latest_submission and column_variant = 'aco_specific' and metric = 'total_expenditures_per_capita' group by all
)
select acoid as aco_id, year as performance_year, r.period, cohort as enrollment_type, person_years,
       paid / nullif(person_years, 0) as per_capita, reported_per_capita,
       paid / nullif(person_years, 0) - reported_per_capita as difference
from rebuilt r left join reported q
  on q.aco_id = acoid and q.performance_year = year and q.period = r.period and q.enrollment_type = cohort
