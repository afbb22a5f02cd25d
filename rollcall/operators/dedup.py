"""Keep one row per key by an explicit order (top-1 per group)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An ordering term: a column name and 'asc' or 'desc'. Ascending puts NULLs
# first and descending puts them last, as Spark SQL does by default.
Order = tuple[str, str]


def _term(name: str, direction: str) -> Column:
    if direction == "asc":
        return F.col(name).asc_nulls_first()
    if direction == "desc":
        return F.col(name).desc_nulls_last()
    raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")


def first_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Order],
    tie_break_all: bool = True,
) -> DataFrame:
    """The first row of each key under ``order``.

    With ``tie_break_all`` the remaining columns (ascending) order rows that
    tie on ``order``, so the kept row never depends on input order. Spark plans
    the ``row_number() = 1`` filter as a partial top-1 before the shuffle, so a
    hot key sends at most one row per map task across the network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    terms = [_term(n, d) for n, d in order]
    if tie_break_all:
        used = set(keys) | {n for n, _ in order}
        terms += [_term(c, "asc") for c in df.columns if c not in used]
    w = Window.partitionBy(*keys).orderBy(*terms)
    rn = "__row_in_key"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def dedup_first(
    df: DataFrame,
    key: str | Sequence[str] = "player_id",
    order_by: Sequence[str] = ("created_at", "_ingested_at", "_source_file"),
) -> DataFrame:
    """Keep the earliest row per key, ascending by ``order_by``."""
    return first_per_key(df, key, [(c, "asc") for c in order_by])


def latest_snapshot(
    df: DataFrame,
    key: str | Sequence[str],
    version_cols: Sequence[str] = ("_ingested_at",),
) -> DataFrame:
    """Keep the most recent row per key, descending by ``version_cols``."""
    return first_per_key(df, key, [(c, "desc") for c in version_cols])
