-- match_url_fields
with
urls as (select match_url from match_batches union select match_url from point_batches),
parts as (select match_url, string_split(replace(split_part(match_url, 'charting/', 2), '.html', ''), '-') as f from urls where contains(match_url, 'charting/'))
select match_url, f[1] as match_date, f[2] as match_gender, f[3] as match_tournament, f[4] as match_round, f[5] as match_player_one, f[6] as match_player_two from parts where len(f) >= 6
