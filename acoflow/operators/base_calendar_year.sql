-- BY3 calendar year per benchmark submission, newest qualifying file of the submission.
with params as (
    select aco_id, performance_year, submission_id, file_date, file_path, row_num, value_text,
           row_number() over (partition by aco_id, performance_year, submission_id
                              order by file_date desc nulls last, file_path desc nulls last,
                                       row_num desc nulls last, value_text desc nulls last) as rn
    from report_cells
    where sheet = 'bnmrk_parameters' and group_label = 'Expenditure & Risk Score Period'
      and row_label = 'Benchmark Year 3 (BY3)'
)
select aco_id,
       case when regexp_full_match(performance_year, '[0-9]{4}') then cast(performance_year as integer) end as performance_year,
       submission_id,
       case when regexp_full_match(right(trim(value_text), 4), '[0-9]{4}') then cast(right(trim(value_text), 4) as integer) end as by3_calendar_year
from params where rn = 1
