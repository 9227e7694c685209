-- Count and mean score of assigned, scored, typed months per year and cohort.
-- reads: member_month_risk
select try_cast(substring(year_month, 1, 4) as integer) as year, enrollment_type, count(*) as member_months,
       avg(risk_score) as mean_risk_score, min(year_month) as min_year_month, max(year_month) as max_year_month
from member_month_risk
where is_assigned and enrollment_type in ('esrd', 'disabled', 'aged_dual', 'aged_non_dual') and risk_score is not null
group by 1, 2
