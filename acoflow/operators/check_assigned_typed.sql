-- Assigned member-months that ended up with no cohort.
-- reads: member_month_risk
select person_id, data_source, year_month from member_month_risk where is_assigned and enrollment_type is null
