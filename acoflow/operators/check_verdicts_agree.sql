-- Savings rows whose boolean verdict contradicts the savings status.
-- follows: projection
select aco_id, py as performance_year, period, benchmark_submission_id, w, savings_status, case when (w is null) <> (savings_status is null) then 'one_populated_one_null' when coalesce(w, false) and savings_status <> 'above_msr' then 'boolean_true_without_above_msr' when savings_status = 'above_msr' and not coalesce(w, false) then 'above_msr_without_boolean_true' end as reason from verdicts where ((w is null) <> (savings_status is null)) or (coalesce(w, false) and savings_status <> 'above_msr') or (savings_status = 'above_msr' and not coalesce(w, false))
