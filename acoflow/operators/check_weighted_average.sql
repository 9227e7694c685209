-- Settlement years whose printed weighted-average ratio is not the weighted sum of cohort ratios.
-- follows: settlement
select aco_id, performance_year, weighted_sum, printed from (select aco_id, performance_year, max(risk_score_weight * uncapped_risk_ratio) filter (where enrollment_type = 'esrd') + max(risk_score_weight * uncapped_risk_ratio) filter (where enrollment_type = 'disabled') + max(risk_score_weight * uncapped_risk_ratio) filter (where enrollment_type = 'aged_dual') + max(risk_score_weight * uncapped_risk_ratio) filter (where enrollment_type = 'aged_non_dual') as weighted_sum, max(uncapped_risk_ratio) filter (where enrollment_type = 'weighted_average') as printed from risk_table group by aco_id, performance_year) where weighted_sum is not null and printed is not null and abs(weighted_sum - printed) > 1e-8 * greatest(1, abs(weighted_sum), abs(printed))
