-- check_required_columns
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
),
set_tokens as (
    select match_url, match_winner, match_loser, i as set_number_in_match, parts[i] as tok
    from (select *, string_split(match_score, ' ') as parts from matches
          where match_score is not null and match_score <> '') s,
         range(1, len(parts) + 1) r(i)
),
set_parsed as (
    select match_url, cast(set_number_in_match as integer) as set_number_in_match, match_winner, match_loser,
        cast(regexp_extract(tok, '^([0-9]+)-([0-9]+)(\(([0-9]+)\))?$', 1) as integer) as a,
        cast(regexp_extract(tok, '^([0-9]+)-([0-9]+)(\(([0-9]+)\))?$', 2) as integer) as b,
        cast(nullif(regexp_extract(tok, '^([0-9]+)-([0-9]+)(\(([0-9]+)\))?$', 4), '') as integer) as t
    from set_tokens
    where regexp_full_match(tok, '([0-9]+)-([0-9]+)(\(([0-9]+)\))?')
),
match_sets as (
    select match_url, set_number_in_match,
        case when a > b then a || '-' || b when b > a then b || '-' || a end as set_score,
        t as set_tiebreaker_score,
        case when a > b then match_winner when b > a then match_loser end as set_winner,
        case when a > b then a when b > a then b end as set_winner_score,
        case when a > b then match_loser when b > a then match_winner end as set_loser,
        case when a > b then b when b > a then a end as set_loser_score
    from set_parsed
)
select 'matches' as model, 'match_url' as column_name, count(*) filter (where match_url is null) as failures from matches
union all select 'matches', 'match_gender', count(*) filter (where match_gender is null) from matches
union all select 'matches', 'match_tournament', count(*) filter (where match_tournament is null) from matches
union all select 'matches', 'match_date', count(*) filter (where match_date is null) from matches
union all select 'matches', 'match_year', count(*) filter (where match_year is null) from matches
union all select 'matches', 'match_round', count(*) filter (where match_round is null) from matches
union all select 'matches', 'match_player_one', count(*) filter (where match_player_one is null) from matches
union all select 'matches', 'match_player_two', count(*) filter (where match_player_two is null) from matches
union all select 'matches', 'match_title', count(*) filter (where match_title is null) from matches
union all select 'match_sets', 'match_url', count(*) filter (where match_url is null) from match_sets
union all select 'match_sets', 'set_number_in_match', count(*) filter (where set_number_in_match is null) from match_sets
