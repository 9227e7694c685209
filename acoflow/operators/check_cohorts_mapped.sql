-- Cohort row labels that fall through to unmapped in the conformed report tables.
with considered as (
    select sheet, row_label,
           case upper(trim(row_label))
               when 'ESRD' then 'esrd' when 'END STAGE RENAL DISEASE' then 'esrd'
               when 'DISABLED' then 'disabled' when 'AGED/DUAL' then 'aged_dual'
               when 'AGED/NON-DUAL' then 'aged_non_dual' when 'AGED/DISABLED' then 'aged_disabled'
               when 'TOTAL' then 'total'
           end as vocab,
           (sheet = 'bnmrk_table_1' and section_code in ('C', 'D', 'L'))
           or sheet in ('bnmrk_table_4', 'bnmrk_table_6', 'qexpu_table_2') as with_fallback,
           row_label = section_label as equals_section
    from report_cells
    where (sheet = 'bnmrk_table_1' and section_code in ('C', 'D', 'L'))
       or sheet in ('bnmrk_table_4', 'bnmrk_table_6', 'qexpu_table_2')
       or (sheet in ('aexpu_table_1', 'qexpu_table_1') and upper(trim(section_label)) like '%ENROLLMENT TYPE%')
)
select sheet, row_label, count(*) as cell_count
from considered
where vocab is null and not (with_fallback and coalesce(equals_section, false))
group by sheet, row_label
