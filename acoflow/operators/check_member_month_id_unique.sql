-- Member-month ids on more than one spend row.
select member_month_id, count(*) as row_count from member_spend group by member_month_id having count(*) > 1
