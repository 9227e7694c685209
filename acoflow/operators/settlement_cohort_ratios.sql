-- Settled months, person years, mean scores and ratios per organisation, year and cohort.
-- follows: settlement
select * from ratios
