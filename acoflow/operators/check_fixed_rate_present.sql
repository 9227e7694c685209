-- Agreements electing a fixed savings rate without giving it.
select aco_id, performance_year, msr_type, fixed_msr_rate
from aco_agreements
where msr_type = 'Fixed' and fixed_msr_rate is null
