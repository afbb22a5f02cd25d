"""Column expressions: text standardisation, surrogate and salted keys, calendar."""

from rollcall.functions.dates import age_at_event, calendar_attributes, date_key, date_spine
from rollcall.functions.keys import salted_hash, surrogate_key
from rollcall.functions.text import PLATFORM_ALIASES, alias_map, normalize_text

__all__ = [
    "PLATFORM_ALIASES",
    "age_at_event",
    "alias_map",
    "calendar_attributes",
    "date_key",
    "date_spine",
    "normalize_text",
    "salted_hash",
    "surrogate_key",
]
