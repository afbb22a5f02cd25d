select md5(age_band_label) as age_band_key, age_band_label, min_age, max_age, is_minor, sort_order
from age_bands
