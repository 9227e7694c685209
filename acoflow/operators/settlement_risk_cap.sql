-- Settled weights, aggregate ratio, demographic-growth cap and final ratios.
-- follows: settlement
select * from capped
