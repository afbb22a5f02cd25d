select r.ingest_date,
       count(*) filter (where c2.country_code is not null) as alpha2_rows,
       count(*) filter (where c2.country_code is null and c3.country_code is not null) as alpha3_rows,
       count(*) filter (where c2.country_code is null and c3.country_code is null and r.country_code is not null) as unresolved_rows,
       count(*) filter (where r.country_code is null) as missing_rows
from raw_registrations r
left join country_codes c2 on upper(trim(r.country_code, ' ')) = c2.country_code
left join country_codes c3 on upper(trim(r.country_code, ' ')) = c3.alpha3
group by r.ingest_date
