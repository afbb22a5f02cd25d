"""Disclosure control for published count tables.

Primary suppression hides cells under a minimum size. A hidden cell can still
be recovered when it is the only hidden cell of a group whose total is known
(a day, or a day and region): total minus the shown cells. Complementary
suppression hides more cells until every group with a hidden cell has at
least two, or none shown.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.aggregates import suppress_small_cells
from rollcall.sources.storage import read_back, write_table


def single_hidden_cells(cells: DataFrame, group: Sequence[str], key: Sequence[str], count_col: str = "n") -> DataFrame:
    """Groups with exactly one hidden cell: the group, that cell's key and its true count."""
    hidden = F.col("is_suppressed")
    per_group = cells.groupBy(*group).agg(
        F.count_if(hidden).alias("_hidden"),
        F.max(F.when(hidden, F.struct(*key, F.col(count_col).alias("hidden_count")))).alias("_cell"),
    )
    return per_group.where(F.col("_hidden") == 1).select(*group, *[F.col(f"_cell.{k}").alias(k) for k in key if k not in group], F.col("_cell.hidden_count").cast("bigint").alias("hidden_count"))


def _next_marks(cells: DataFrame, groups: Sequence[Sequence[str]], key: Sequence[str], count_col: str) -> DataFrame:
    """Cells to hide next: in every group with exactly one hidden cell and at least one shown
    cell, the shown cell with the smallest count (ties: smallest key in binary order)."""
    hidden = F.col("is_suppressed")
    marks = []
    for group in groups:
        per_group = cells.groupBy(*group).agg(
            F.count_if(hidden).alias("_hidden"),
            F.min(F.when(~hidden, F.struct(F.col(count_col).alias("_n"), *key))).alias("_pick"),
        )
        picked = per_group.where((F.col("_hidden") == 1) & F.col("_pick").isNotNull())
        marks.append(picked.select(*[F.col(f"_pick.{k}").alias(k) for k in key]))
    out = marks[0]
    for m in marks[1:]:
        out = out.unionByName(m)
    return out.distinct()


def complementary_suppression(
    cells: DataFrame,
    groups: Sequence[Sequence[str]],
    key: Sequence[str],
    work_dir: str,
    count_col: str = "n",
) -> DataFrame:
    """Hide more cells, round by round, until no group has exactly one hidden and a shown cell.

    ``cells`` carries ``key``, the group columns, the true ``count_col`` and
    ``is_suppressed`` (primary suppression). Every qualifying group acts in
    the same round. Each round's table is written under ``work_dir`` and read
    back, so the plan does not grow with the number of rounds. Each round hides
    at least one more cell, so the rounds end.
    """
    spark = cells.sparkSession
    write_table(cells, f"{work_dir}/cells")  # each round reads its table several times
    current = read_back(spark, f"{work_dir}/cells", cells)
    for round_no in count():
        marks = _next_marks(current, groups, key, count_col).withColumn("_mark", F.lit(True))
        if len(marks.take(1)) == 0:
            return current
        updated = current.join(marks, list(key), "left").select(
            *[F.col(c) for c in current.columns if c != "is_suppressed"],
            (F.col("is_suppressed") | F.coalesce(F.col("_mark"), F.lit(False))).alias("is_suppressed"),
        )
        path = f"{work_dir}/round_{round_no:04d}"
        write_table(updated, path)
        current = read_back(spark, path, updated)


def coarsen_small_cells(cells: DataFrame, levels: Sequence[Sequence[str]], k: int, count_col: str = "n") -> DataFrame:
    """Merge cells with fewer than ``k`` rows into coarser ones, level by level.

    ``levels`` lists the attributes of each level, the finest first; each level's
    attributes are among those of the one before. A cell that is large enough
    stays at its level. The rows of the others move to the next, where only moved
    rows are counted. What is still small at the last level has its count hidden.

    Returns ``level``, the finest level's attributes, NULL where a row's level has
    dropped them, ``registration_count`` and ``is_suppressed``. Levels are worked
    out over counted cells, so the rows behind them are read once.
    """
    level = F.col("level")
    out = cells.groupBy(*levels[0]).agg(F.sum(count_col).alias("n")).withColumn("level", F.lit(None).cast("int"))
    for i, attributes in enumerate(levels):
        moved = F.sum(F.when(level.isNull(), F.col("n"))).over(Window.partitionBy(*attributes))
        enough = (moved >= k) | F.lit(i == len(levels) - 1)
        out = out.withColumn("level", F.when(level.isNull() & enough, F.lit(i)).otherwise(level))
    last = {name: max(i for i, attributes in enumerate(levels) if name in attributes) for name in levels[0]}
    kept = [F.when(level <= i, F.col(name)).alias(name) for name, i in last.items()]
    merged = out.select("level", *kept, "n").groupBy("level", *levels[0]).agg(F.sum("n").alias("n"))
    return suppress_small_cells(merged, "n", k)


def group_size_profile(df: DataFrame, group: Sequence[str], max_size: int) -> DataFrame:
    """How many groups of ``group`` have each size from 1 to ``max_size``, and their players."""
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_s"))
    return (
        sizes.where(F.col("_s") <= max_size)
        .groupBy(F.col("_s").cast("int").alias("group_size"))
        .agg(F.count(F.lit(1)).alias("groups"))
        .withColumn("players", (F.col("group_size") * F.col("groups")).cast("bigint"))
    )
