-- check_unique_match_url
with
active_matches as (
    select distinct b.match_url, b.match_date, b.match_gender,
        replace(b.match_tournament, '_', ' ') as match_tournament, b.match_round,
        replace(b.match_player_one, '_', ' ') as match_player_one,
        replace(b.match_player_two, '_', ' ') as match_player_two,
        b.match_title, b.match_result
    from match_batches b
    where b.run_id = (select max(x.run_id) from match_batches x where x.match_url = b.match_url)
),
date_fixes as (
    select match_url, cast(try_strptime(cast(valid_match_date as varchar), '%Y%m%d') as date) as fix_date
    from match_date_fixes
),
matches_dated as (
    select a.*,
        coalesce(f.fix_date, case when regexp_full_match(a.match_date, '[0-9]{8}')
            then cast(try_strptime(a.match_date, '%Y%m%d') as date) end) as d,
        split_part(a.match_result, ' d. ', 1) as winner
    from active_matches a left join date_fixes f on a.match_url = f.match_url
),
matches_named as (
    select *,
        case when winner = match_player_one then match_player_two
             when winner = match_player_two then match_player_one end as loser,
        cast(year(d) as integer) as yr
    from matches_dated
),
matches as (
    select match_url, match_gender, match_tournament, d as match_date, yr as match_year, match_round,
        match_player_one, match_player_two,
        case when match_title is null or match_title = '404 Not Found'
            then concat(yr, ' ', match_tournament, ' ', match_round, ': ', match_player_one, ' vs ', match_player_two)
            else match_title end as match_title,
        match_result, winner as match_winner, loser as match_loser,
        case when match_result is null or loser is null then null
            else split_part(match_result, loser || ' ', 2) end as match_score
    from matches_named
)
select match_url, count(*) as occurrences from matches where match_url is not null group by match_url having count(*) > 1
