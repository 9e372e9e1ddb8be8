-- check_unique_point_versions
with
per_run as (
    select distinct run_id, loaded_at as t, match_url, point_number, server, sets, games, points, point_description from point_batches
),
numbered as (
    select *, false as is_failed,
        (select count(*) from per_run e where e.match_url = per_run.match_url and e.point_number = per_run.point_number and e.run_id < per_run.run_id) as earlier
    from per_run
),
kept as (
    select * from numbered where not (is_failed and earlier > 0)
),
chain as (
    select c.*, (select max(p2.run_id) from kept p2 where p2.match_url = c.match_url and p2.point_number = c.point_number and p2.run_id < c.run_id) as prev_run
    from kept c
),
versions as (
    select c.* from chain c left join kept p on c.match_url = p.match_url and c.point_number = p.point_number and p.run_id = c.prev_run
    where c.prev_run is null or c.server is distinct from p.server or c.sets is distinct from p.sets or c.games is distinct from p.games or c.points is distinct from p.points or c.point_description is distinct from p.point_description
),
history as (
    select match_url, point_number, server, sets, games, points, point_description,
        lead(t) over w is null as is_active,
        case when prev_run is null then 'insert' else 'update' end as record_type,
        t as start_at, lead(t) over w as end_at, t as inserted_at, lead(t) over w as updated_at,
        cast(null as timestamp) as deleted_at, cast(run_id as bigint) as run_id
    from versions
    window w as (partition by match_url, point_number order by run_id)
),
sp as (select match_url, (case when regexp_full_match(point_number, '\s*[+-]?[0-9]+\s*') then try_cast(point_number as integer) end) as point_number_in_match, is_active as is_record_active, start_at as loaded_at from history)
select match_url, point_number_in_match, is_record_active, loaded_at, count(*) as occurrences from sp group by all having count(*) > 1
