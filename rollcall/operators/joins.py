"""Lookup joins: code resolution, membership with sentinels, range bands, star joins.

Lookups are small tables. The equi-joins carry no broadcast hint: Catalyst
compares each side's estimated size with ``spark.sql.autoBroadcastJoinThreshold``
and adaptive execution re-checks the real size at run time, so a lookup that
grows falls back to a shuffle join on its own. The range join broadcasts its
band table only after counting it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _replace(df: DataFrame, name: str, value: Column, drop: Sequence[str]) -> DataFrame:
    """Select ``df`` with ``name`` set to ``value`` (in place, else last) and ``drop`` removed."""
    cols, placed = [], False
    for c in df.columns:
        if c == name and c not in drop:
            cols.append(value.alias(name))
            placed = True
        elif c not in drop:
            cols.append(F.col(c))
    if not placed:
        cols.append(value.alias(name))
    return df.select(*cols)


def code_mapping(
    lookup: DataFrame, match_cols: Sequence[str], result_col: str
) -> DataFrame:
    """(code, resolved, matched-by) rows: every spelling in ``match_cols`` mapped to ``result_col``.

    An earlier match column wins when the same code appears in several;
    ``_matched_by`` is the winning column's position in ``match_cols``.
    """
    parts = [
        lookup.select(
            F.col(m).alias("_code"),
            F.struct(F.lit(i).alias("prio"), F.col(result_col).alias("value")).alias("_pick"),
        )
        for i, m in enumerate(match_cols)
    ]
    candidates = reduce(lambda a, b: a.unionByName(b), parts).where(F.col("_code").isNotNull())
    best = candidates.groupBy("_code").agg(F.min("_pick").alias("_best"))
    return best.select(
        "_code",
        F.col("_best.value").alias("_resolved"),
        F.col("_best.prio").alias("_matched_by"),
    )


def resolve_code(
    df: DataFrame,
    col: str,
    lookup: DataFrame,
    match_cols: Sequence[str] = ("country_code", "alpha3"),
    result_col: str = "country_code",
    default: str = "XX",
    out_col: str | None = None,
) -> DataFrame:
    """Resolve a free-text code to the lookup's canonical code.

    ``upper(trim(code))`` is matched against each of ``match_cols`` in order
    (alpha-2 before alpha-3); no match, NULL included, gives ``default``. One
    left join against a (spelling -> code) mapping replaces a join per column.
    """
    mapping = code_mapping(lookup, match_cols, result_col)
    norm = F.upper(F.trim(F.col(col)))
    joined = df.join(mapping, norm == F.col("_code"), "left")
    value = F.coalesce(F.col("_resolved"), F.lit(default))
    return _replace(joined, out_col or col, value, drop=["_code", "_resolved", "_matched_by"])


def resolve_member(
    df: DataFrame,
    col: str,
    lookup: DataFrame,
    key: str,
    if_null: str,
    if_missing: str,
    out_col: str | None = None,
) -> DataFrame:
    """Keep a listed value, map NULL to ``if_null`` and unlisted values to ``if_missing``.

    Matching is exact and case-sensitive.
    """
    members = lookup.select(F.col(key).alias("_member")).where(F.col("_member").isNotNull()).distinct()
    joined = df.join(members, F.col(col) == F.col("_member"), "left")
    value = (
        F.when(F.col(col).isNull(), F.lit(if_null))
        .when(F.col("_member").isNull(), F.lit(if_missing))
        .otherwise(F.col(col))
    )
    return _replace(joined, out_col or col, value, drop=["_member"])


# Width of the value bins used by the binned range join.
BAND_BIN_WIDTH = 16


def band_join(
    df: DataFrame,
    value_col: str,
    bands: DataFrame,
    lo: str = "min_age",
    hi: str = "max_age",
    label: str = "age_band_label",
    default: str = "Unknown",
    out_col: str = "age_band_label",
) -> DataFrame:
    """Left range join: the band whose inclusive [lo, hi] holds the value.

    Bands with a NULL bound (and the ``default`` band) are left out first, so a
    NULL value or one outside every band gets ``default``. Overlapping bands
    would repeat a row, once per matching band.

    Bands are spread over fixed-width bins of values and joined on the bin, then
    filtered on the bounds: an equi-join, which Spark broadcasts or shuffles by
    the size of the band table.
    """
    b = bands.where(
        F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(label) != F.lit(default))
    ).select(F.col(lo).alias("_lo"), F.col(hi).alias("_hi"), F.col(label).alias("_band"))
    v = F.col(value_col)
    inside = v.between(F.col("_lo"), F.col("_hi"))
    w = F.lit(BAND_BIN_WIDTH)
    binned = b.withColumn("_bin", F.explode(F.sequence(F.floor(F.col("_lo") / w), F.floor(F.col("_hi") / w))))
    joined = df.withColumn("_vbin", F.floor(v / w)).join(binned, (F.col("_vbin") == F.col("_bin")) & inside, "left")
    drop = ["_lo", "_hi", "_band", "_bin", "_vbin"]
    value = F.coalesce(F.col("_band"), F.lit(default))
    return _replace(joined, out_col, value, drop=drop)


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Inner equi-join of a fact to each ``(dimension, key)``; unmatched fact rows drop."""
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, "inner")
    return out


def align_counts(
    source: DataFrame,
    warehouse: DataFrame,
    key: str,
    warehouse_col: str,
) -> DataFrame:
    """Left join of two count tables on ``key``; a missing warehouse count is 0."""
    joined = source.join(warehouse, key, "left")
    cols = [
        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c == warehouse_col else F.col(c)
        for c in joined.columns
    ]
    return joined.select(*cols)
