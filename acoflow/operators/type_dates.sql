-- Exclusion-feed text dates read in one of four whole-string layouts.
with d as (
    select mbi, file_path, dob, trim(dob) as a, trim(filecreationdate) as b, trim(file_date) as c from bene_exclusions
)
select mbi, file_path, dob,
       case when regexp_full_match(a, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_strptime(a, '%Y-%m-%d')::date
            when regexp_full_match(a, '[0-9]{8}') then try_strptime(a, '%Y%m%d')::date
            when regexp_full_match(a, '[0-9]{2}/[0-9]{2}/[0-9]{4}') then try_strptime(a, '%m/%d/%Y')::date
            when regexp_full_match(a, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') then try_strptime(a, '%Y-%m-%d %H:%M:%S')::date
       end as dob_date,
       case when regexp_full_match(b, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_strptime(b, '%Y-%m-%d')::date
            when regexp_full_match(b, '[0-9]{8}') then try_strptime(b, '%Y%m%d')::date
            when regexp_full_match(b, '[0-9]{2}/[0-9]{2}/[0-9]{4}') then try_strptime(b, '%m/%d/%Y')::date
            when regexp_full_match(b, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') then try_strptime(b, '%Y-%m-%d %H:%M:%S')::date
       end as file_creation_date,
       case when regexp_full_match(c, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_strptime(c, '%Y-%m-%d')::date
            when regexp_full_match(c, '[0-9]{8}') then try_strptime(c, '%Y%m%d')::date
            when regexp_full_match(c, '[0-9]{2}/[0-9]{2}/[0-9]{4}') then try_strptime(c, '%m/%d/%Y')::date
            when regexp_full_match(c, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') then try_strptime(c, '%Y-%m-%d %H:%M:%S')::date
       end as file_date_parsed
from d
