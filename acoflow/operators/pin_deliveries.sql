-- The earliest assignment package reporting each year.
with decoded as (
    select
        case when position('.D' in file_name) > 0
                  and regexp_full_match('20' || substring(file_name, position('.D' in file_name) + 2, 2), '[0-9]{4}')
             then cast('20' || substring(file_name, position('.D' in file_name) + 2, 2) as integer) end as delivery_year,
        case when position('.AALR.Y' in file_name) > 0
             then case when regexp_full_match(substring(file_name, position('.AALR.Y' in file_name) + 7, 4), '[0-9]{4}')
                       then cast(substring(file_name, position('.AALR.Y' in file_name) + 7, 4) as integer) end
             when position('.QALR.' in file_name) > 0
             then case when regexp_full_match(substring(file_name, position('.QALR.' in file_name) + 6, 4), '[0-9]{4}')
                       then cast(substring(file_name, position('.QALR.' in file_name) + 6, 4) as integer) end
        end as file_report_year
    from assignments
    where current_bene_mbi_id is not null
)
select coalesce(file_report_year, delivery_year) as report_year, min(delivery_year) as pinned_delivery_year
from decoded
where coalesce(file_report_year, delivery_year) is not null and delivery_year is not null
group by 1
