"""Deterministic surrogate keys and salted identifier hashes."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Stands in for NULL parts of a multi-column natural key.
_NULL_PART = "␀null"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: Column | str) -> Column:
    """Lowercase hex MD5 of a natural key.

    A single non-NULL value hashes as its own UTF-8 text, so a dimension and
    a fact that both hash the same code agree without a lookup join. Several
    columns are joined with '-' and NULL parts are replaced by a marker.
    """
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    if len(cols) == 1:
        return F.md5(F.coalesce(_col(cols[0]).cast("string"), F.lit(_NULL_PART)))
    parts = [F.coalesce(_col(c).cast("string"), F.lit(_NULL_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def salted_hash(col: Column | str, salt: str, spark: SparkSession | None = None) -> Column:
    """Lowercase hex SHA-256 of the value followed directly by ``salt``.

    The salt reaches the expression as data, through a scalar subquery over a
    one-row table. Plans, explain output and event logs name the subquery, and
    never hold the salt.
    """
    if not salt:
        raise ValueError("a non-empty salt is required")
    session = spark or SparkSession.active()
    secret = session.createDataFrame([(salt,)], "salt string").scalar()
    return F.sha2(F.concat(_col(col).cast("string"), secret), 256)
