select platform, count(*) as rows, count(distinct player_id) as players
from raw_registrations
where platform is null
   or lower(trim(platform, ' ')) not in (
       'pc', 'windows', 'steam', 'epic', 'ps5', 'playstation', 'playstation 5',
       'xbox', 'xsx', 'xss', 'xbox series x', 'switch', 'nintendo switch',
       'ios', 'iphone', 'ipad', 'android')
group by platform
