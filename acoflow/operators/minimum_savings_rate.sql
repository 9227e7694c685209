-- Minimum savings rate per pairing from assigned beneficiaries, bands and a fixed election.
-- follows: projection
select aco_id, py as performance_year, period, benchmark_submission_id, s, u, msr_basis_applied from msr
