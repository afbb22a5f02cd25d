select ingest_date, count(*) as rows,
       count(*) filter (where referral_code is not null and trim(referral_code, ' ') <> '') as with_referral,
       (count(*) filter (where referral_code is not null and trim(referral_code, ' ') <> '')) / count(*) as share
from raw_registrations
group by ingest_date
