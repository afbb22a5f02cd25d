"""Counting operators: cells, daily counts, suppression and the status row."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cell_counts(df: DataFrame, dims: Sequence[str], count_col: str = "n") -> DataFrame:
    """Rows per distinct combination of ``dims``; empty cells are absent."""
    return df.groupBy(*dims).agg(F.count(F.lit(1)).alias(count_col))


def sum_cells(df: DataFrame, dims: Sequence[str], count_col: str = "n") -> DataFrame:
    """Re-aggregate pre-counted cells to coarser ``dims``."""
    return df.groupBy(*dims).agg(F.sum(count_col).cast("bigint").alias(count_col))


def suppress_small_cells(
    df: DataFrame,
    count_col: str,
    k: int,
    out_col: str = "registration_count",
    flag_col: str = "is_suppressed",
) -> DataFrame:
    """Hide counts under ``k``: the count becomes NULL and the flag true.

    The row stays, and a count of exactly ``k`` is shown.
    """
    n = F.col(count_col)
    others = [F.col(c) for c in df.columns if c != count_col]
    return df.select(
        *others,
        F.when(n >= k, n).cast("bigint").alias(out_col),
        (n < k).alias(flag_col),
    )


def daily_counts(df: DataFrame, date_col: str, out_col: str) -> DataFrame:
    """Rows per date."""
    return df.groupBy(date_col).agg(F.count(F.lit(1)).alias(out_col))


def add_sentinel_members(dim: DataFrame, rows: Sequence[tuple]) -> DataFrame:
    """Append fixed member rows (same column order as ``dim``) to a dimension.

    The rows are generated from a one-row range, so the optimizer knows the
    dimension stays small and can broadcast it.
    """
    fields = dim.schema.fields
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)]) for row in rows
    ]
    extra = dim.sparkSession.range(1).select(F.inline(F.array(*structs)))
    return dim.unionByName(extra)


def pipeline_status(
    fact: DataFrame,
    silver: DataFrame,
    as_of: datetime,
    fact_date: str = "registration_date",
    silver_ts: str = "registered_at",
) -> DataFrame:
    """Exactly one row: the fact's latest date and row count, silver's latest time, build time.

    Both inputs feed one global aggregate over their union, so the row exists
    even when the fact is empty and no join is needed.
    """
    f = fact.select(F.col(fact_date).alias("_d"), F.lit(None).cast("timestamp").alias("_t"), F.lit(True).alias("_is_fact"))
    s = silver.select(F.lit(None).cast("date").alias("_d"), F.col(silver_ts).alias("_t"), F.lit(False).alias("_is_fact"))
    return f.unionByName(s).agg(
        F.max("_d").alias("data_as_of_date"),
        F.max("_t").alias("latest_registration_at"),
        F.count_if(F.col("_is_fact")).cast("bigint").alias("total_players"),
        F.lit(as_of).cast("timestamp").alias("built_at"),
    )
