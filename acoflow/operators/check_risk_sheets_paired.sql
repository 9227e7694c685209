-- Benchmark workbooks holding only one of the two risk-score sheets.
select file_path,
       bool_or(sheet = 'bnmrk_table_1' and section_code in ('C', 'D')) as has_table_1,
       bool_or(sheet = 'bnmrk_table_4') as has_table_4
from report_cells
where (sheet = 'bnmrk_table_1' and section_code in ('C', 'D')) or sheet = 'bnmrk_table_4'
group by file_path
having bool_or(sheet = 'bnmrk_table_1' and section_code in ('C', 'D')) <> bool_or(sheet = 'bnmrk_table_4')
