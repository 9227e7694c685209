-- Savings-rate bands inverted, gapped, overlapping, stepped in rate, or without one open band at each end.
with ordered as (
    select *, lead(assigned_beneficiaries_low) over w as next_low, lead(msr_at_low) over w as next_rate
    from msr_bands
    window w as (order by assigned_beneficiaries_low asc nulls first, assigned_beneficiaries_high asc nulls last)
)
select 'inverted' as problem, assigned_beneficiaries_low, assigned_beneficiaries_high from ordered
where assigned_beneficiaries_low > assigned_beneficiaries_high
union all
select 'gap', assigned_beneficiaries_low, assigned_beneficiaries_high from ordered where next_low > assigned_beneficiaries_high + 1
union all
select 'overlap', assigned_beneficiaries_low, assigned_beneficiaries_high from ordered where next_low < assigned_beneficiaries_high + 1
union all
select 'rate_step', assigned_beneficiaries_low, assigned_beneficiaries_high from ordered
where next_rate is not null and next_rate <> msr_at_high
union all
select 'open_low', null, null from msr_bands having count(*) filter (where assigned_beneficiaries_low is null) <> 1
union all
select 'open_high', null, null from msr_bands having count(*) filter (where assigned_beneficiaries_high is null) <> 1
