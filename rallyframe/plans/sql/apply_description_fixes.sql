-- apply_description_fixes
with
active_points as (
    select distinct b.match_url, b.point_number, b.server, b.sets, b.games, b.points, b.point_description
    from point_batches b
    where b.run_id = (select max(x.run_id) from point_batches x
                      where x.match_url = b.match_url and x.point_number = b.point_number)
),
staged_points as (
    select match_url, (case when regexp_full_match(point_number, '\s*[+-]?[0-9]+\s*') then try_cast(point_number as integer) end) as point_number_in_match,
        replace(server, chr(160), ' ') as point_server,
        replace(sets, chr(8209), '-') as set_score_in_match,
        replace(games, chr(8209), '-') as game_score_in_set,
        replace(points, chr(8209), '-') as point_score_in_game,
        point_description
    from active_points
)
select p.match_url, p.point_number_in_match, f.point_description_old, f.point_description_new
from staged_points p join point_description_fixes f on p.match_url = f.match_url and p.point_number_in_match = f.point_number_in_match
    and p.point_server = f.point_server and p.set_score_in_match = f.set_score_in_match
    and p.game_score_in_set = f.game_score_in_set and p.point_score_in_game = f.point_score_in_game
    and p.point_description = f.point_description_old
