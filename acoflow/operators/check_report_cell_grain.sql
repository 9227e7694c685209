-- Report cells whose declared cell key repeats within a sheet.
select sheet, file_path, row_num, column_group_label, column_label, count(*) as cell_count
from report_cells
group by sheet, file_path, row_num, column_group_label, column_label
having count(*) > 1
