select md5(country_code) as country_key, country_code, country_name, region
from country_codes
