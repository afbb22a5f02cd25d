select md5(platform_code) as platform_key, platform_code, platform_name, platform_family
from platforms
