select country_code, count(*) as rows, count(distinct player_id) as players
from raw_registrations r
where not exists (
    select 1 from country_codes c
    where upper(trim(r.country_code, ' ')) = c.country_code
       or upper(trim(r.country_code, ' ')) = c.alpha3
)
group by country_code
