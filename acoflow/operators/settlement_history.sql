-- Settlement Table 1 per organisation, year and cohort.
-- follows: settlement
select aco_id, performance_year, enrollment_type, person_years_by1, person_years_by2, person_years_by3, per_capita_expenditures_by1, per_capita_expenditures_by2, per_capita_expenditures_by3, cms_hcc_risk_score_by1, cms_hcc_risk_score_by2, cms_hcc_risk_score_by3, cms_hcc_risk_ratio_by1, cms_hcc_risk_ratio_by2, cms_hcc_risk_ratio_by3, national_regional_trend_factor_by1, national_regional_trend_factor_by2, national_regional_trend_factor_by3, trended_per_capita_expenditures_by1, trended_per_capita_expenditures_by2, trended_per_capita_expenditures_by3, historical_benchmark_before_adjustment_by1, historical_benchmark_before_adjustment_by2, historical_benchmark_before_adjustment_by3, assigned_beneficiary_proportion_by1, assigned_beneficiary_proportion_by2, assigned_beneficiary_proportion_by3, historical_benchmark_before_adjustment, adjustment, historical_benchmark from history
