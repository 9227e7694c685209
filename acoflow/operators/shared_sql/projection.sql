with cells as (
    select *,
           case when regexp_full_match(performance_year, '[0-9]{4}') then cast(performance_year as integer) end as py,
           case when regexp_full_match(trim(translate(value_text, chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '     ')),
                                       '[+-]?([0-9]{1,14}([.][0-9]*)?|[.][0-9]+)')
                then cast(trim(translate(value_text, chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '     ')) as double)
           end as value,
           case upper(trim(row_label))
               when 'ESRD' then 'esrd' when 'END STAGE RENAL DISEASE' then 'esrd'
               when 'DISABLED' then 'disabled' when 'AGED/DUAL' then 'aged_dual'
               when 'AGED/NON-DUAL' then 'aged_non_dual' when 'AGED/DISABLED' then 'aged_disabled'
               when 'TOTAL' then 'total'
           end as vocab
    from report_cells
),
classified as (
    select *,
           coalesce(vocab, case when row_label = section_label then 'total' else 'unmapped' end) as cohort_fb,
           case when upper(trim(section_label)) like '%ENROLLMENT TYPE%' then coalesce(vocab, 'unmapped') end as cohort_nf,
           case when nullif(trim(section_label), '') is null and upper(trim(row_label)) = 'TOTAL ASSIGNED BENEFICIARIES' then 'total_assigned_beneficiaries'
                when nullif(trim(section_label), '') is null and upper(trim(row_label)) = 'NUMBER OF ACOS' then 'number_of_acos'
                when upper(trim(section_label)) = 'TOTAL EXPENDITURES BY ASSIGNED BENEFICIARY MEDICARE ENROLLMENT TYPE' then 'total_expenditures_per_capita'
                when upper(trim(section_label)) = 'PERSON YEARS BY ASSIGNED BENEFICIARY MEDICARE ENROLLMENT TYPE' then 'person_years'
                else 'unmapped' end as metric,
           case when upper(trim(column_label)) = 'ACO-SPECIFIC' then 'aco_specific'
                when upper(trim(column_label)) = 'ALL MSSP ACOS' then 'all_mssp_acos'
                when upper(trim(column_label)) like 'NATIONAL ASSIGNABLE FFS%' then 'national_assignable_ffs'
                else 'unmapped' end as variant,
           coalesce(contains(column_label, '12-Month'), false) as is12
    from cells
),
q_files as (
    select aco_id, performance_year, period, file_path, max(file_date) as fd, max(submission_id) as fs
    from classified where sheet = 'qexpu_table_1' group by aco_id, performance_year, period, file_path
),
q_latest_files as (
    select aco_id, performance_year, period, file_path from (
        select *, dense_rank() over (partition by aco_id, performance_year, period
                                     order by fd desc nulls last, fs desc nulls last, file_path desc nulls last) as rk
        from q_files) where rk = 1
),
ql as (
    select c.* from classified c
    join q_latest_files f on f.file_path = c.file_path and f.aco_id is not distinct from c.aco_id
     and f.performance_year is not distinct from c.performance_year and f.period is not distinct from c.period
    where c.sheet = 'qexpu_table_1'
),
quarters as (
    select aco_id, py, period, max(submission_id) as quarterly_submission_id from ql group by aco_id, py, period
),
q_cohort as (
    select aco_id, py, period, cohort_nf as enrollment_type,
           case when count(*) filter (where metric = 'total_expenditures_per_capita' and variant = 'national_assignable_ffs' and is12) > 0
                then max(value) filter (where metric = 'total_expenditures_per_capita' and variant = 'national_assignable_ffs' and is12)
                else max(value) filter (where metric = 'total_expenditures_per_capita' and variant = 'national_assignable_ffs') end as b,
           max(value) filter (where metric = 'person_years' and variant = 'aco_specific') as n
    from ql where cohort_nf in ('esrd', 'disabled', 'aged_dual', 'aged_non_dual')
    group by aco_id, py, period, cohort_nf
),
q_quarter as (
    select aco_id, py, period,
           max(value) filter (where metric = 'person_years' and variant = 'aco_specific' and cohort_nf = 'total') as n_total,
           max(value) filter (where metric = 'total_expenditures_per_capita' and variant = 'aco_specific' and cohort_nf = 'total') as q,
           max(value) filter (where metric = 'total_assigned_beneficiaries' and variant = 'aco_specific') as s
    from ql group by aco_id, py, period
),
r_cells as (
    select *,
           case upper(trim(section_label)) when 'REGIONAL EXPENDITURES ($)' then 'regional_expenditure'
               when 'NATIONAL WEIGHT' then 'national_weight' when 'REGIONAL WEIGHT' then 'regional_weight'
               else 'unmapped' end as r_metric,
           case when upper(trim(column_label)) = 'BENCHMARK YEAR 3' then 'benchmark_year_3'
                when upper(trim(column_label)) in ('Q1', 'Q2', 'Q3', 'Q4') then 'quarter' else 'unmapped' end as period_type,
           case when upper(trim(column_label)) in ('Q1', 'Q2', 'Q3', 'Q4') then cast(right(upper(trim(column_label)), 1) as integer) end as quarter_num
    from classified where sheet = 'qexpu_table_2'
),
r_latest_q as (
    select file_path, max(quarter_num) as lq from r_cells
    where r_metric = 'regional_expenditure' and period_type = 'quarter' and value is not null group by file_path
),
r_files as (
    select aco_id, performance_year, period, file_path, max(file_date) as fd, max(submission_id) as fs
    from r_cells group by aco_id, performance_year, period, file_path
),
r_latest_files as (
    select aco_id, performance_year, period, file_path from (
        select *, dense_rank() over (partition by aco_id, performance_year, period
                                     order by fd desc nulls last, fs desc nulls last, file_path desc nulls last) as rk
        from r_files) where rk = 1
),
regional as (
    select r.aco_id, r.py, r.period, r.cohort_fb as enrollment_type,
           max(value) filter (where r_metric = 'regional_expenditure' and period_type = 'benchmark_year_3') as d,
           max(value) filter (where r_metric = 'regional_expenditure' and period_type = 'quarter' and quarter_num = lq.lq) as e,
           max(value) filter (where r_metric = 'national_weight' and period_type = 'quarter' and quarter_num = lq.lq) as g,
           max(value) filter (where r_metric = 'regional_weight' and period_type = 'quarter' and quarter_num = lq.lq) as h
    from r_cells r
    join r_latest_files f on f.file_path = r.file_path and f.aco_id is not distinct from r.aco_id
     and f.performance_year is not distinct from r.performance_year and f.period is not distinct from r.period
    left join r_latest_q lq on lq.file_path = r.file_path
    where r.cohort_fb in ('esrd', 'disabled', 'aged_dual', 'aged_non_dual')
    group by r.aco_id, r.py, r.period, r.cohort_fb
),
annual_cells as (
    select *, case when regexp_full_match(benchmark_year, '[0-9]{4}') then cast(benchmark_year as integer) end as by_num
    from classified where sheet = 'aexpu_table_1' and coalesce(submission_id, '') not like 'STLMT.%'
),
annual_labelled as (
    select *, case when by_num is not null
                   then 'BY' || cast(4 - dense_rank() over (partition by aco_id, performance_year, submission_id
                                                            order by by_num desc nulls last) as varchar) end as by_label
    from annual_cells
),
annual as (
    select aco_id, py, submission_id as benchmark_submission_id, cohort_nf as enrollment_type,
           case when count(*) filter (where is12) > 0 then max(value) filter (where is12) else max(value) end as a
    from annual_labelled
    where by_label = 'BY3' and metric = 'total_expenditures_per_capita' and variant = 'national_assignable_ffs'
      and cohort_nf in ('esrd', 'disabled', 'aged_dual', 'aged_non_dual')
    group by aco_id, py, submission_id, cohort_nf
),
hist as (
    select aco_id, py, submission_id as benchmark_submission_id, cohort_fb as enrollment_type, max(value) as l
    from classified
    where sheet = 'bnmrk_table_1' and section_code = 'L' and column_label = 'Benchmark'
      and cohort_fb in ('esrd', 'disabled', 'aged_dual', 'aged_non_dual')
    group by aco_id, py, submission_id, cohort_fb
),
trend as (
    select aco_id, py, submission_id as benchmark_submission_id, cohort_fb as enrollment_type,
           upper(trim(column_label)) as py_label, max(value) as j
    from classified
    where sheet = 'bnmrk_table_6' and section_code = 'F' and upper(trim(column_label)) in ('PY1', 'PY2', 'PY3', 'PY4', 'PY5')
      and cohort_fb in ('esrd', 'disabled', 'aged_dual', 'aged_non_dual')
    group by aco_id, py, submission_id, cohort_fb, upper(trim(column_label))
),
b_files as (
    select aco_id, performance_year, file_path, max(file_date) as fd, max(submission_id) as fs
    from classified where sheet = 'bnmrk_table_1' group by aco_id, performance_year, file_path
),
b_ranked as (
    select *, dense_rank() over (partition by aco_id, performance_year
                                 order by fd desc nulls last, fs desc nulls last, file_path desc nulls last) as rk
    from b_files
),
deliveries as (
    select c.aco_id, c.py, c.submission_id as benchmark_submission_id, bool_or(r.rk = 1) as is_latest
    from classified c join b_ranked r on r.file_path = c.file_path and r.aco_id is not distinct from c.aco_id
     and r.performance_year is not distinct from c.performance_year
    where c.sheet = 'bnmrk_table_1'
    group by c.aco_id, c.py, c.submission_id
),
agreements as (
    select aco_id, performance_year, max(msr_type) as msr_type, max(fixed_msr_rate) as fixed_msr_rate,
           max(acpt_performance_year_label) as acpt_performance_year_label
    from aco_agreements group by aco_id, performance_year
),
pairings as (
    select qu.aco_id, qu.py, qu.period, qu.quarterly_submission_id, d.benchmark_submission_id, c.enrollment_type,
           coalesce(upper(trim(ag.acpt_performance_year_label)), 'PY1') as acpt_label,
           case when ag.aco_id is null then 'Variable' else ag.msr_type end as msr_type,
           cast(ag.fixed_msr_rate as double) as fixed_msr_rate
    from quarters qu
    join deliveries d on d.aco_id = qu.aco_id and d.py = qu.py
    cross join (select unnest(['esrd', 'disabled', 'aged_dual', 'aged_non_dual']) as enrollment_type) c
    left join agreements ag on ag.aco_id = qu.aco_id and ag.performance_year = qu.py
),
inputs as (
    select p.*, an.a, qc.b, rg.d, rg.e, rg.g, rg.h, tr.j, hi.l, qc.n, qq.n_total
    from pairings p
    left join q_cohort qc on qc.aco_id = p.aco_id and qc.py = p.py and qc.period = p.period and qc.enrollment_type = p.enrollment_type
    left join q_quarter qq on qq.aco_id = p.aco_id and qq.py = p.py and qq.period = p.period
    left join regional rg on rg.aco_id = p.aco_id and rg.py = p.py and rg.period = p.period and rg.enrollment_type = p.enrollment_type
    left join annual an on an.aco_id = p.aco_id and an.py = p.py and an.benchmark_submission_id = p.benchmark_submission_id
                       and an.enrollment_type = p.enrollment_type
    left join hist hi on hi.aco_id = p.aco_id and hi.py = p.py and hi.benchmark_submission_id = p.benchmark_submission_id
                     and hi.enrollment_type = p.enrollment_type
    left join trend tr on tr.aco_id = p.aco_id and tr.py = p.py and tr.benchmark_submission_id = p.benchmark_submission_id
                      and tr.enrollment_type = p.enrollment_type and tr.py_label = p.acpt_label
),
step1 as (
    select *, case when a <> 0 then b / a end as c, case when d <> 0 then e / d end as f,
           case when n_total <> 0 then n / n_total end as o
    from inputs
),
step2 as (select *, c * g + f * h as i from step1),
step3 as (select *, (cast(2 as double) / 3) * i + (cast(1 as double) / 3) * j as k from step2),
blended as (select *, k * l as m, k * l is not null as is_calculable from step3),
mean as (
    select aco_id, py, period, benchmark_submission_id,
           max(o * m) filter (where enrollment_type = 'esrd') + max(o * m) filter (where enrollment_type = 'disabled')
           + max(o * m) filter (where enrollment_type = 'aged_dual') + max(o * m) filter (where enrollment_type = 'aged_non_dual') as p
    from blended group by aco_id, py, period, benchmark_submission_id
),
settings as (
    select distinct aco_id, py, period, benchmark_submission_id, msr_type, fixed_msr_rate from pairings
),
with_n as (
    select st.*, qq.s, cast(floor(qq.s) as bigint) as nb from settings st
    left join q_quarter qq on qq.aco_id = st.aco_id and qq.py = st.py and qq.period = st.period
),
banded as (
    select w.*, b.assigned_beneficiaries_low as lo, b.assigned_beneficiaries_high as hi,
           cast(b.msr_at_low as double) as rlo, cast(b.msr_at_high as double) as rhi,
           row_number() over (partition by w.aco_id, w.py, w.period, w.benchmark_submission_id
                              order by b.assigned_beneficiaries_low asc nulls first, b.assigned_beneficiaries_high asc nulls first) as rn
    from with_n w
    left join msr_bands b on w.nb is not null
     and (b.assigned_beneficiaries_low is null or b.assigned_beneficiaries_low <= w.nb)
     and (b.assigned_beneficiaries_high is null or w.nb <= b.assigned_beneficiaries_high)
),
msr as (
    select aco_id, py, period, benchmark_submission_id, s,
           case when nb is null or rlo is null then null
                when msr_type = 'Fixed' and fixed_msr_rate is not null and nb >= 5000 then fixed_msr_rate
                when lo is null or hi is null or rlo = rhi then rlo
                else rlo + (cast(nb - lo as double) / cast(hi - lo as double)) * (rhi - rlo) end as u,
           case when nb is null or rlo is null then null
                when msr_type = 'Fixed' and fixed_msr_rate is not null and nb >= 5000 then 'fixed'
                else 'variable' end as msr_basis_applied
    from banded where rn = 1
),
savings as (
    select mn.aco_id, mn.py, mn.period, mn.benchmark_submission_id, mn.p, qq.q,
           case when mn.p <> 0 then (mn.p - qq.q) / mn.p end as r, ms.s, ms.u,
           coalesce(d.is_latest, false) as is_latest_benchmark_submission
    from mean mn
    left join msr ms on ms.aco_id = mn.aco_id and ms.py = mn.py and ms.period = mn.period
                    and ms.benchmark_submission_id = mn.benchmark_submission_id
    left join q_quarter qq on qq.aco_id = mn.aco_id and qq.py = mn.py and qq.period = mn.period
    left join deliveries d on d.aco_id = mn.aco_id and d.py = mn.py and d.benchmark_submission_id = mn.benchmark_submission_id
),
verdicts as (
    select *, case when p is null or q is null then null else q < p end as v,
           case when r is null or u is null then null else r > 0 and r > u end as w,
           case when r is null or u is null then null when r <= 0 then 'no_savings' when r > u then 'above_msr'
                else 'below_msr' end as savings_status,
           p is not null as is_calculable
    from savings
)
