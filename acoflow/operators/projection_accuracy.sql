-- Settled organisation quarters: projected savings percentage against the settled one and the gap.
-- follows: projection
, s_files as (
    select aco_id, performance_year, file_path, max(submission_id) as submission_id, max(file_date) as file_date,
           max(cast(is_embargoed as integer)) as emb
    from settlement_cells group by aco_id, performance_year, file_path
),
s_preferred as (
    select aco_id, performance_year, file_path from (
        select *, dense_rank() over (partition by aco_id, performance_year
                                     order by case when emb = 0 then 0 when emb is null then 1 else 2 end,
                                              file_date desc nulls last, submission_id desc nulls last,
                                              file_path desc nulls last) as rk
        from s_files) where rk = 1
),
s_cells as (
    select c.aco_id, case when regexp_full_match(c.performance_year, '[0-9]{4}') then cast(c.performance_year as integer) end as py,
           c.table_code, c.section_code, c.row_kind, c.value_text,
           case when c.column_code is not null then upper(trim(c.column_code))
                when upper(trim(c.column_label)) in ('PY', 'PERFORMANCE YEAR') then 'PY' end as column_key,
           case when regexp_full_match(trim(replace(c.value_text, ',', '')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                     and try_cast(trim(replace(c.value_text, ',', '')) as decimal(38, 24)) is not null
                then try_cast(trim(replace(c.value_text, ',', '')) as double) end as value,
           trim(c.value_text) is null or trim(c.value_text) in ('', '-', '–') as placeholder
    from settlement_cells c
    join s_preferred p on p.aco_id = c.aco_id and p.performance_year = c.performance_year and p.file_path = c.file_path
),
settled as (
    select aco_id, py,
           max(value) filter (where table_code = '2' and section_code = 'I' and row_kind = 'CODE' and column_key = 'PY' and not placeholder) as updated_benchmark,
           max(value) filter (where table_code = '3' and section_code = 'E' and row_kind = 'CODE' and column_key = 'PY' and not placeholder) as per_capita,
           max(value_text) filter (where table_code = '3' and section_code = 'P' and row_kind = 'CODE' and column_key = 'PY' and not placeholder) as realized
    from s_cells group by aco_id, py
)
select v.aco_id, v.py as performance_year, v.period, v.r,
       case when s.updated_benchmark <> 0 then (s.updated_benchmark - s.per_capita) / s.updated_benchmark end as settlement_savings_percentage,
       case when s.updated_benchmark <> 0 then (s.updated_benchmark - s.per_capita) / s.updated_benchmark end - v.r as settlement_savings_percentage_difference,
       v.savings_status, s.realized as settlement_savings_or_losses_realized
from verdicts v
join settled s on s.aco_id = v.aco_id and s.py = v.py
where v.is_latest_benchmark_submission and v.is_calculable
