"""Text standardisation of free-text source columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Platform spellings accepted for each platform code, after lower-casing and
# trimming ASCII spaces. Anything else, NULL included, is 'unknown'.
PLATFORM_ALIASES: dict[str, tuple[str, ...]] = {
    "pc": ("pc", "windows", "steam", "epic"),
    "ps5": ("ps5", "playstation", "playstation 5"),
    "xbox": ("xbox", "xsx", "xss", "xbox series x"),
    "switch": ("switch", "nintendo switch"),
    "ios": ("ios", "iphone", "ipad"),
    "android": ("android",),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(
    col: Column | str,
    *,
    trim: bool = False,
    lower: bool = False,
    upper: bool = False,
    blank_to_null: bool = False,
    default: str | None = None,
) -> Column:
    """Standardise a text column.

    ``trim`` removes ASCII spaces only (tabs, no-break and zero-width spaces
    stay), ``blank_to_null`` turns '' (after trimming) into NULL and ``default``
    replaces NULL.
    """
    c = _col(col)
    if trim:
        c = F.trim(c)
    if lower:
        c = F.lower(c)
    if upper:
        c = F.upper(c)
    if blank_to_null:
        c = F.nullif(c, F.lit(""))
    if default is not None:
        c = F.coalesce(c, F.lit(default))
    return c


def alias_map(
    col: Column | str,
    aliases: Mapping[str, Sequence[str]] = PLATFORM_ALIASES,
    default: str = "unknown",
) -> Column:
    """Map spellings to codes after ``lower(trim())``; unmatched values get ``default``."""
    key = F.lower(F.trim(_col(col)))
    expr = None
    for code, spellings in aliases.items():
        cond = key.isin(*spellings)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
