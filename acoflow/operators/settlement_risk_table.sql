-- Settlement Table A1 per organisation, year and cohort (and the weighted-average row).
-- follows: settlement
select * from risk_table
