-- check_player_values
with
per_run as (
    select distinct run_id, loaded_at as t, player_url, player_gender, nameparam, fullname, lastname, currentrank, peakrank, peakfirst, peaklast, dob, ht, hand, backhand, country, shortlist, careerjs, active, lastdate, twitter, current_dubs, peak_dubs, peakfirst_dubs, liverank, chartagg, photog, photog_credit, photog_link, itf_id, atp_id, dc_id, wiki_id from player_batches
),
numbered as (
    select *, (nameparam is null and fullname is null and lastname is null and currentrank is null and peakrank is null and peakfirst is null and peaklast is null and dob is null and ht is null and hand is null and backhand is null and country is null and shortlist is null and careerjs is null and active is null and lastdate is null and twitter is null and current_dubs is null and peak_dubs is null and peakfirst_dubs is null and liverank is null and chartagg is null and photog is null and photog_credit is null and photog_link is null and itf_id is null and atp_id is null and dc_id is null and wiki_id is null) as is_failed,
        (select count(*) from per_run e where e.player_url = per_run.player_url and e.run_id < per_run.run_id) as earlier
    from per_run
),
kept as (
    select * from numbered where not (is_failed and earlier > 0)
),
chain as (
    select c.*, (select max(p2.run_id) from kept p2 where p2.player_url = c.player_url and p2.run_id < c.run_id) as prev_run
    from kept c
),
versions as (
    select c.* from chain c left join kept p on c.player_url = p.player_url and p.run_id = c.prev_run
    where c.prev_run is null or c.player_gender is distinct from p.player_gender or c.nameparam is distinct from p.nameparam or c.fullname is distinct from p.fullname or c.lastname is distinct from p.lastname or c.currentrank is distinct from p.currentrank or c.peakrank is distinct from p.peakrank or c.peakfirst is distinct from p.peakfirst or c.peaklast is distinct from p.peaklast or c.dob is distinct from p.dob or c.ht is distinct from p.ht or c.hand is distinct from p.hand or c.backhand is distinct from p.backhand or c.country is distinct from p.country or c.shortlist is distinct from p.shortlist or c.careerjs is distinct from p.careerjs or c.active is distinct from p.active or c.lastdate is distinct from p.lastdate or c.twitter is distinct from p.twitter or c.current_dubs is distinct from p.current_dubs or c.peak_dubs is distinct from p.peak_dubs or c.peakfirst_dubs is distinct from p.peakfirst_dubs or c.liverank is distinct from p.liverank or c.chartagg is distinct from p.chartagg or c.photog is distinct from p.photog or c.photog_credit is distinct from p.photog_credit or c.photog_link is distinct from p.photog_link or c.itf_id is distinct from p.itf_id or c.atp_id is distinct from p.atp_id or c.dc_id is distinct from p.dc_id or c.wiki_id is distinct from p.wiki_id
),
history as (
    select player_url, player_gender, nameparam, fullname, lastname, currentrank, peakrank, peakfirst, peaklast, dob, ht, hand, backhand, country, shortlist, careerjs, active, lastdate, twitter, current_dubs, peak_dubs, peakfirst_dubs, liverank, chartagg, photog, photog_credit, photog_link, itf_id, atp_id, dc_id, wiki_id,
        lead(t) over w is null as is_active,
        case when prev_run is null then 'insert' else 'update' end as record_type,
        t as start_at, lead(t) over w as end_at, t as inserted_at, lead(t) over w as updated_at,
        cast(null as timestamp) as deleted_at, cast(run_id as bigint) as run_id
    from versions
    window w as (partition by player_url order by run_id)
),
sp as (select player_gender, nullif(replace(hand, '''', ''), '') as handedness, nullif(replace(backhand, '''', ''), '') as backhand_type,
    case player_gender when 'M' then 'atp_id' when 'W' then 'wta_id' end as tour_id_type,
    case player_gender when 'M' then 'dc_id' when 'W' then 'bjkc_id' end as team_cup_id_type from history)
select 'player_gender' as column_name, player_gender as value, count(*) as occurrences from sp where player_gender not in ('M', 'W') group by all
union all select 'handedness', handedness, count(*) from sp where handedness not in ('L', 'R') group by all
union all select 'backhand_type', backhand_type, count(*) from sp where backhand_type not in ('1', '2') group by all
union all select 'tour_id_type', tour_id_type, count(*) from sp where tour_id_type not in ('atp_id', 'wta_id') group by all
union all select 'team_cup_id_type', team_cup_id_type, count(*) from sp where team_cup_id_type not in ('dc_id', 'bjkc_id') group by all
