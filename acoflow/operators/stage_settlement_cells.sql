-- Settlement cells with numbers parsed after removing commas; exponents allowed.
with t as (select *, trim(replace(value_text, ',', '')) as v from settlement_cells)
select table_code, row_num, section_code, row_label, row_kind, column_code, column_label, value_text,
       case when regexp_full_match(v, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
            then try_cast(v as decimal(38, 24)) end as value_numeric,
       file_path, aco_id,
       case when regexp_full_match(performance_year, '[0-9]{4}') then cast(performance_year as integer) end as performance_year_num,
       submission_id, is_embargoed
from t
