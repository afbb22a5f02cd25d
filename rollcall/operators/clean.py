"""Row validation, quarantine routing and value-range cleaning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _all_present(required: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])


def valid_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows where every required column is non-NULL (an empty string is a value)."""
    return df.where(_all_present(required))


def quarantine_rows(
    df: DataFrame,
    rules: Sequence[tuple[str, str]],
    since: datetime | None = None,
    ingested_col: str = "_ingested_at",
    reason_col: str = "quarantine_reason",
) -> DataFrame:
    """Rows failing any ``(column, reason)`` rule, labelled with the first failed rule.

    ``rules`` is ordered: a row missing several columns gets the reason of the
    first. With ``since``, only rows ingested at or after it are kept. Rows are
    not deduplicated; the reason column comes first, then every input column.
    """
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c, _ in rules])
    reason = None
    for c, label in rules:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    out = df.where(missing)
    if since is not None:
        out = out.where(F.col(ingested_col) >= F.lit(since))
    return out.select(reason.alias(reason_col), *[F.col(c) for c in df.columns])


def null_out_of_range(col: Column | str, lo: Column | int, hi: Column | int) -> Column:
    """The value as int when ``lo <= value <= hi``, otherwise NULL (the row is kept)."""
    c = _col(col)
    return F.when(c.between(lo, hi), c.cast("int"))


def exclude_flagged(df: DataFrame, flag: str) -> DataFrame:
    """Drop rows whose flag is true; a NULL flag counts as false."""
    return df.where(~F.coalesce(F.col(flag), F.lit(False)))
