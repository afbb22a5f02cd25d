select trim(campaign_id, ' ') as campaign_id, count(*) as rows, count(distinct player_id) as players
from raw_registrations
where trim(campaign_id, ' ') <> ''
  and trim(campaign_id, ' ') not in (select campaign_id from campaigns)
group by 1
