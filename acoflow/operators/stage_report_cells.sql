-- Typed report cells: the text kept, a plain number parsed, four-digit years parsed.
select
    sheet, row_num, section_code, section_label, row_label, column_label, value_text,
    case when regexp_full_match(trim(translate(value_text, chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '     ')),
                                '[+-]?([0-9]{1,14}([.][0-9]*)?|[.][0-9]+)')
         then cast(trim(translate(value_text, chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '     ')) as decimal(38, 24))
    end as value_numeric,
    file_path, file_name, file_date, aco_id,
    case when regexp_full_match(performance_year, '[0-9]{4}') then cast(performance_year as integer) end as performance_year_num,
    case when regexp_full_match(benchmark_year, '[0-9]{4}') then cast(benchmark_year as integer) end as benchmark_year_num,
    submission_id, period
from report_cells
