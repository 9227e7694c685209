-- Organisation-years whose projection runs on default agreement settings.
-- follows: projection
select distinct p.aco_id, p.py as performance_year from pairings p left join agreements a on a.aco_id = p.aco_id and a.performance_year = p.py where a.aco_id is null
