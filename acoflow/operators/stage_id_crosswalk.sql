-- Excluded-beneficiary id crosswalk with strict YYYYMMDD identifier dates.
select performance_year, report_month, current_bene_mbi, previous_bene_mbi,
       case when regexp_full_match(previous_identifier_effective_date, '[0-9]{8}')
            then try_strptime(previous_identifier_effective_date, '%Y%m%d')::date end as previous_identifier_effective_date,
       case when regexp_full_match(previous_identifier_obsolete_date, '[0-9]{8}')
            then try_strptime(previous_identifier_obsolete_date, '%Y%m%d')::date end as previous_identifier_obsolete_date,
       file_path, file_name,
       case when regexp_full_match(trim(file_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_strptime(trim(file_date), '%Y-%m-%d')::date
            when regexp_full_match(trim(file_date), '[0-9]{8}') then try_strptime(trim(file_date), '%Y%m%d')::date
            when regexp_full_match(trim(file_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') then try_strptime(trim(file_date), '%m/%d/%Y')::date
            when regexp_full_match(trim(file_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                then try_strptime(trim(file_date), '%Y-%m-%d %H:%M:%S')::date
       end as file_date
from exclusion_xref
