-- Every report cell added, removed or altered against the delivery that its file replaces.
-- reads: stage_report_cells
, cells as (select * from report_cells where submission_id not like 'STLMT.%'),
files as (
    select sheet, aco_id, performance_year, file_path, max(submission_id) as sub, max(file_date) as dated,
           case when sheet = 'aexpu_table_1' then max(benchmark_year) when sheet like 'qexpu%' then max(period) end as part
    from cells group by sheet, aco_id, performance_year, file_path
),
pairs as (
    select *, lag(file_path) over (partition by sheet, aco_id, performance_year, part
                                   order by dated nulls first, sub, file_path) as older
    from files
),
numbers as (
    select sheet, file_path, row_num, column_label, value_text, max(value_numeric) as number
    from stage_report_cells group by all
),
newer_cells as (select c.*, p.older from cells c join pairs p on p.sheet = c.sheet and p.file_path = c.file_path where p.older is not null),
older_cells as (select c.*, p.file_path as newer from cells c join pairs p on p.sheet = c.sheet and p.older = c.file_path),
compared as (
    select coalesce(n.sheet, o.sheet) as sheet, coalesce(n.aco_id, o.aco_id) as aco_id,
           coalesce(n.performance_year, o.performance_year) as performance_year,
           coalesce(n.older, o.file_path) as previous_file_path, coalesce(n.file_path, o.newer) as file_path,
           coalesce(n.row_num, o.row_num) as row_num, coalesce(n.column_group_label, o.column_group_label) as column_group_label,
           coalesce(n.column_label, o.column_label) as column_label,
           case when o.sheet is null then 'added' when n.sheet is null then 'removed'
                when nullif(trim(n.value_text), '') is distinct from nullif(trim(o.value_text), '') then 'changed' end as change,
           o.value_text as previous_value_text, n.value_text as value_text
    from newer_cells n full join older_cells o
      on o.sheet = n.sheet and o.newer = n.file_path and o.row_num = n.row_num
     and coalesce(o.column_group_label, chr(1)) = coalesce(n.column_group_label, chr(1))
     and coalesce(o.column_label, chr(1)) = coalesce(n.column_label, chr(1))
)
select distinct c.*, cast(a.number as double) - cast(b.number as double) as numeric_difference
from compared c
left join numbers a on a.sheet = c.sheet and a.file_path = c.file_path and a.row_num = c.row_num
     and a.column_label is not distinct from c.column_label and a.value_text = c.value_text
left join numbers b on b.sheet = c.sheet and b.file_path = c.previous_file_path and b.row_num = c.row_num
     and b.column_label is not distinct from c.column_label and b.value_text = c.previous_value_text
where c.change is not null
