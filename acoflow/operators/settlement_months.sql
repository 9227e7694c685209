-- The latest settled population unpivoted to beneficiary-months, resolved to persons.
-- follows: settlement
select * from months
