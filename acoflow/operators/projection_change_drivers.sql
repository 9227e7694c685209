-- The part of each input in the change of the projected benchmark, from the benchmark of every subset of switched inputs.
-- reads: current_benchmark, benchmark_inputs
, quarters as (
    select i.*, c.m from current_benchmark c
    join benchmark_inputs i using (aco_id, performance_year, period, benchmark_submission_id, enrollment_type)
),
pairs as (
    select *, lag(period) over w as p_period, lag(m) over w as p_m, lag(a) over w as p_a, lag(b) over w as p_b,
           lag(d) over w as p_d, lag(e) over w as p_e, lag(g) over w as p_g, lag(h) over w as p_h, lag(j) over w as p_j,
           lag(l) over w as p_l
    from quarters window w as (partition by aco_id, enrollment_type order by performance_year, period)
),
switched as (
    select pairs.*, s.range as subset,
           case when s.range & 1 > 0 then a else p_a end as xa, case when s.range & 2 > 0 then b else p_b end as xb,
           case when s.range & 4 > 0 then d else p_d end as xd, case when s.range & 8 > 0 then e else p_e end as xe,
           case when s.range & 16 > 0 then g else p_g end as xg, case when s.range & 32 > 0 then h else p_h end as xh,
           case when s.range & 64 > 0 then j else p_j end as xj, case when s.range & 128 > 0 then l else p_l end as xl
    from pairs cross join range(256) s where p_period is not null
),
valued as (select *, (2.0 / 3 * (xb / xa * xg + xe / xd * xh) + 1.0 / 3 * xj) * xl as benchmark from switched),
names as (select unnest(['a', 'b', 'd', 'e', 'g', 'h', 'j', 'l']) as input, unnest(range(8)) as place)
select aco_id, performance_year, period, enrollment_type, p_period as previous_period, input,
       max(list_value(p_a, p_b, p_d, p_e, p_g, p_h, p_j, p_l)[place + 1]) as previous_value,
       max(list_value(a, b, d, e, g, h, j, l)[place + 1]) as value,
       case when previous_value = value then 0 else
           sum(benchmark * case when subset & (1 << place) > 0
                                then factorial(bit_count(subset::int) - 1) * factorial(8 - bit_count(subset::int))
                                else -factorial(bit_count(subset::int)) * factorial(7 - bit_count(subset::int)) end) / factorial(8)
           end as contribution,
       max(m - p_m) as benchmark_change
from valued cross join names group by all
