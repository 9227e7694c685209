-- Row labels mapped to cohort key, display label and sort order.
with labelled as (
    select sheet, file_path, row_num, column_label, row_label, section_label,
           case upper(trim(row_label))
               when 'ESRD' then 'esrd' when 'END STAGE RENAL DISEASE' then 'esrd'
               when 'DISABLED' then 'disabled' when 'AGED/DUAL' then 'aged_dual'
               when 'AGED/NON-DUAL' then 'aged_non_dual' when 'AGED/DISABLED' then 'aged_disabled'
               when 'TOTAL' then 'total'
           end as vocab
    from report_cells
)
select sheet, file_path, row_num, column_label, row_label,
       coalesce(vocab, case when row_label = section_label then 'total' else 'unmapped' end) as enrollment_type,
       case coalesce(vocab, case when row_label = section_label then 'total' else 'unmapped' end)
           when 'esrd' then 'ESRD' when 'disabled' then 'Disabled' when 'aged_dual' then 'Aged/Dual'
           when 'aged_non_dual' then 'Aged/Non-Dual' when 'aged_disabled' then 'Aged/Disabled'
           when 'total' then 'Total' else 'Unmapped' end as enrollment_type_label,
       case coalesce(vocab, case when row_label = section_label then 'total' else 'unmapped' end)
           when 'esrd' then 1 when 'disabled' then 2 when 'aged_dual' then 3 when 'aged_non_dual' then 4
           when 'aged_disabled' then 5 when 'total' then 9 else 99 end as enrollment_type_sort
from labelled
