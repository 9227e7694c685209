-- Settlement files ranked per organisation-year: unembargoed, unknown, then embargoed.
with files as (
    select aco_id, performance_year, file_path, max(submission_id) as submission_id, max(file_date) as file_date,
           cast(max(cast(is_embargoed as integer)) as boolean) as is_embargoed
    from settlement_cells group by aco_id, performance_year, file_path
)
select aco_id, performance_year, file_path, submission_id, is_embargoed,
       cast(dense_rank() over w as integer) as submission_rank,
       dense_rank() over w = 1 as is_preferred_submission
from files
window w as (partition by aco_id, performance_year
             order by case when is_embargoed = false then 0 when is_embargoed is null then 1 else 2 end,
                      file_date desc nulls last, submission_id desc nulls last, file_path desc nulls last)
