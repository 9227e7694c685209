-- Benchmark workbooks whose BY3 risk ratio to BY3 is missing or not exactly one.
with cells as (
    select file_path, upper(trim(column_label)) as by_label,
           case upper(trim(row_label))
               when 'ESRD' then 'esrd' when 'END STAGE RENAL DISEASE' then 'esrd'
               when 'DISABLED' then 'disabled' when 'AGED/DUAL' then 'aged_dual'
               when 'AGED/NON-DUAL' then 'aged_non_dual' when 'AGED/DISABLED' then 'aged_disabled'
               when 'TOTAL' then 'total'
               else case when row_label = section_label then 'total' else 'unmapped' end
           end as enrollment_type,
           sheet, section_code,
           case when regexp_full_match(trim(translate(value_text, chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '     ')),
                                       '[+-]?([0-9]{1,14}([.][0-9]*)?|[.][0-9]+)')
                then cast(trim(translate(value_text, chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '     ')) as double)
           end as value
    from report_cells
    where ((sheet = 'bnmrk_table_1' and section_code in ('C', 'D')) or sheet = 'bnmrk_table_4')
      and upper(trim(column_label)) in ('BY1', 'BY2', 'BY3')
),
grid as (
    select file_path, enrollment_type, by_label,
           max(case when sheet = 'bnmrk_table_1' and section_code = 'D' then value end) as risk_ratio_to_by3
    from cells where enrollment_type in ('esrd', 'disabled', 'aged_dual', 'aged_non_dual')
    group by file_path, enrollment_type, by_label
)
select file_path, enrollment_type, risk_ratio_to_by3 from grid
where by_label = 'BY3' and (risk_ratio_to_by3 is null or risk_ratio_to_by3 <> 1)
