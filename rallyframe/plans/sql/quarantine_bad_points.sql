-- quarantine_bad_points
with
rows as (select distinct run_id, match_url, point_number, sets, games, points, point_description from point_batches),
marked as (select *,
    case when not coalesce(regexp_full_match(point_number, '[0-9]+') and try_cast(point_number as bigint) > 0, false) then 1
         when not (coalesce(regexp_full_match(replace(sets, chr(8209), '-'), '[^-]+-[^-]+'), false)
               and coalesce(regexp_full_match(replace(games, chr(8209), '-'), '[^-]+-[^-]+'), false)
               and coalesce(regexp_full_match(replace(points, chr(8209), '-'), '[^-]+-[^-]+'), false)) then 2
         when point_description in ('Point penalty.', 'Unknown.') or point_description ilike '%challenge was incorrect%'
              or not (point_description ilike '%ace%' or point_description ilike '%double fault%'
                  or point_description ilike '%forced error%' or point_description ilike '%unforced error%'
                  or point_description ilike '%service winner%' or point_description ilike '%winner%') then 3
    end as reason_rank from rows)
select cast(run_id as bigint) as run_id, match_url, point_number,
    case min(reason_rank) when 1 then 'bad_number' when 2 then 'bad_score' else 'unusable_description' end as reason
from marked where reason_rank is not null group by run_id, match_url, point_number
