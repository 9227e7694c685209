-- Beneficiary exclusions: text columns unchanged, file date parsed by the four layouts.
select mbi, hicn, firstname, middlename, lastname, dob, gender, beneexcreasons, headercode, filecreationdate,
       performanceyear, reportmonth, file_path, directory_name, file_name,
       case when regexp_full_match(trim(file_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_strptime(trim(file_date), '%Y-%m-%d')::date
            when regexp_full_match(trim(file_date), '[0-9]{8}') then try_strptime(trim(file_date), '%Y%m%d')::date
            when regexp_full_match(trim(file_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') then try_strptime(trim(file_date), '%m/%d/%Y')::date
            when regexp_full_match(trim(file_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                then try_strptime(trim(file_date), '%Y-%m-%d %H:%M:%S')::date
       end as file_date
from bene_exclusions
