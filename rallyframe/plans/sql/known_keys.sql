-- known_keys
with
per_run as (
    select distinct run_id, loaded_at as t, match_url, match_date, match_gender, match_tournament, match_round, match_player_one, match_player_two, match_title, match_result from match_batches
),
numbered as (
    select *, false as is_failed,
        (select count(*) from per_run e where e.match_url = per_run.match_url and e.run_id < per_run.run_id) as earlier
    from per_run
),
kept as (
    select * from numbered where not (is_failed and earlier > 0)
),
chain as (
    select c.*, (select max(p2.run_id) from kept p2 where p2.match_url = c.match_url and p2.run_id < c.run_id) as prev_run
    from kept c
),
versions as (
    select c.* from chain c left join kept p on c.match_url = p.match_url and p.run_id = c.prev_run
    where c.prev_run is null or c.match_date is distinct from p.match_date or c.match_gender is distinct from p.match_gender or c.match_tournament is distinct from p.match_tournament or c.match_round is distinct from p.match_round or c.match_player_one is distinct from p.match_player_one or c.match_player_two is distinct from p.match_player_two or c.match_title is distinct from p.match_title or c.match_result is distinct from p.match_result
),
history as (
    select match_url, match_date, match_gender, match_tournament, match_round, match_player_one, match_player_two, match_title, match_result,
        lead(t) over w is null as is_active,
        case when prev_run is null then 'insert' else 'update' end as record_type,
        t as start_at, lead(t) over w as end_at, t as inserted_at, lead(t) over w as updated_at,
        cast(null as timestamp) as deleted_at, cast(run_id as bigint) as run_id
    from versions
    window w as (partition by match_url order by run_id)
)
select distinct match_url from history where is_active
