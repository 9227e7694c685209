-- Cell text typed as plain decimal, comma-grouped decimal, four-digit year and double.
with t as (
    select *, trim(translate(value_text, chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '     ')) as v
    from report_cells
)
select file_path, sheet, row_num, column_label, value_text,
       case when regexp_full_match(v, '[+-]?([0-9]{1,14}([.][0-9]*)?|[.][0-9]+)') then try_cast(v as decimal(38, 24)) end as value_decimal,
       case when regexp_full_match(v, '[+-]?([0-9]{1,14}([.][0-9]*)?|[.][0-9]+)')
                 or regexp_full_match(v, '[+-]?[0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?')
            then try_cast(replace(v, ',', '') as decimal(38, 24)) end as value_grouped,
       case when regexp_full_match(v, '[0-9]{4}') then cast(v as integer) end as value_year,
       case when regexp_full_match(v, '[+-]?([0-9]{1,14}([.][0-9]*)?|[.][0-9]+)') then cast(v as double) end as value_double
from t
