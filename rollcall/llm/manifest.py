"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Every row is a leaf. The leaves of a group form a tree, in order of their id,
and the roots of all groups form the tree above. A node is labelled with the
interval of leaf ranks that it covers. Nodes of one level have intervals of one
width, so that width is the bucket in which a node finds its parent: the one
interval that contains its own. What the parent covers besides the node's own
interval are the node's siblings.

All steps are joins and groups of at most ``FANOUT`` children, however large a
group is. Texts are read once, to hash them; afterwards only digests move.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.shipping import stage

FANOUT = 16


def digest(parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text."""
    return F.sha2(parts.cast("binary"), 256)


def leaf_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and the value, and null as a dash."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _rank(leaves: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add each leaf's ``lo``, its rank within its group from 0, and the group's number of ``leaves``.

    Rows are dealt to tasks by ranges of their order, so a large group is spread.
    """
    ranges = leaves.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = stage(ranges.withColumn("at", F.monotonically_increasing_id()).withColumn("block", F.shiftright("at", 33)), "ranked-leaves")
    parts = placed.groupBy("block", group).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy(group)  # at most one row for each task
    before = F.sum("rows").over(whole.orderBy("block")) - F.col("rows")
    parts = parts.select(F.col("block").alias("of_block"), F.col(group).alias("of_group"), (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("leaves"))
    found = placed.join(parts, (F.col("block") == F.col("of_block")) & F.col(group).eqNullSafe(F.col("of_group")))
    return found.select(*leaves.columns, (F.col("at") + F.col("shift")).alias("lo"), "leaves")


def _parents(nodes: DataFrame, group: str, width: int) -> DataFrame:
    """The nodes above ``nodes``, whose intervals are ``width`` wide, each with its ``children`` in order."""
    wide = width * FANOUT
    within = nodes.where(F.col("leaves") > width).groupBy(group, (F.floor(F.col("lo") / wide) * wide).alias("lo"))
    child = F.struct("lo", "digest", *[c for c in ("row",) if c in nodes.columns])
    return within.agg(F.sort_array(F.collect_list(child)).alias("children"), F.first("leaves").alias("leaves")).withColumn("digest", digest(F.array_join("children.digest", "")))


def build_forest(leaves: DataFrame, group: str, order: Sequence[str]) -> tuple[list[DataFrame], DataFrame]:
    """The levels of each group's tree, from the ranked leaves up, and each group's root.

    ``leaves`` has the group, a ``digest`` and ``row``, which stays with the leaf.
    """
    levels = [stage(_rank(leaves, group, order), "manifest-leaves")]
    most, width = levels[0].agg(F.max("leaves")).first()[0] or 0, 1
    while width < most:
        levels.append(stage(_parents(levels[-1], group, width), "manifest-nodes"))
        width *= FANOUT
    return levels, reduce(DataFrame.unionAll, [_roots(level, k).select(group, "digest") for k, level in enumerate(levels)])


def _roots(level: DataFrame, k: int) -> DataFrame:
    """The nodes of level ``k`` that cover their whole group."""
    return level.where((F.col("leaves") <= FANOUT**k) & (F.col("leaves") > (FANOUT ** (k - 1) if k else 0)))


def attach_paths(levels: list[DataFrame], group: str, above: DataFrame) -> DataFrame:
    """Each leaf's ``digest`` and ``row`` with ``path``, its siblings at every level from its own up, and the columns of ``above``.

    ``above`` holds for each group the ``path`` of its root and further columns.
    Paths are handed down from a parent to the nodes whose intervals lie in its
    own; the leaves' paths are never shuffled.
    """
    given = [c for c in above.columns if c not in (group, "path")]
    above = above.withColumnRenamed(group, "of_group")
    handed = None  # children that wait for their own node, with their path
    for k in range(len(levels) - 1, -1, -1):
        held = ["digest", "row"] if k == 0 else ["lo", "children"]
        nodes = _roots(levels[k], k)
        nodes = nodes.join(above, nodes[group].eqNullSafe(above["of_group"])).select(group, *held, "path", *given)
        if handed is not None and k:
            own = levels[k].select(F.col(group).alias("of_group"), F.col("lo").alias("of_lo"), "children")
            handed = handed.join(own, handed[group].eqNullSafe(own["of_group"]) & (handed["lo"] == own["of_lo"]))
        nodes = nodes if handed is None else nodes.unionByName(handed.select(group, *held, "path", *given))
        if k == 0:
            return nodes
        children = stage(nodes, "manifest-paths").select(group, "children", "path", *given, F.explode("children").alias("child"))
        # What the parent covers before and after the child's own interval.
        side = lambda keep: F.array_join(F.transform(F.filter("children", keep), lambda c: c["digest"]), "")
        siblings = F.struct(side(lambda c: c["lo"] < F.col("child.lo")).alias("left"), side(lambda c: c["lo"] > F.col("child.lo")).alias("right"))
        handed = children.select(group, "child.*", F.concat(F.array(siblings), "path").alias("path"), *given)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its siblings give."""
    return F.aggregate(path, leaf, lambda node, siblings: digest(F.concat(siblings["left"], node, siblings["right"])))


def build_manifest(rows: DataFrame, group_col: str, id_col: str, columns: Sequence[str], carry: dict[str, Column] | None = None) -> DataFrame:
    """The manifest of a table: per row its id, ``leaf``, ``subroot``, ``root`` and ``path``.

    A row's leaf is the digest of ``columns``. ``path`` lists, from the leaf to
    the root, the digests before and after its node. ``carry`` adds columns that
    are worked out in the same reading, such as the digest of a copy to check.

    Groups are ordered by their name's bytes, the null group first; rows by id,
    null first. Rows with the same id are ordered by their digest, so repeated
    rows have leaves of their own. An empty table gives no rows.
    """
    kept = F.struct(F.col(id_col).alias("id"), *[c.alias(f"carry_{n}") for n, c in (carry or {}).items()])
    leaves = stage(rows.select(F.col(group_col).alias("tree"), leaf_digest([F.col(c) for c in columns]).alias("digest"), kept.alias("row")), "manifest-digests")
    levels, subroots = build_forest(leaves, "tree", ["row.id", "digest"])
    # The groups' roots are the leaves of one more tree.
    upper, roots = build_forest(subroots.select(F.lit(0).alias("forest"), "digest", F.struct("tree").alias("row")), "forest", ["row.tree"])
    start = roots.select("forest", F.col("digest").alias("root"), F.expr("cast(array() as array<struct<left:string,right:string>>)").alias("path"))
    above = attach_paths(upper, "forest", start).select("row.tree", F.col("digest").alias("subroot"), "root", "path")
    found = attach_paths(levels, "tree", stage(above, "manifest-groups"))
    return found.select(F.col("row.id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "path", *[F.col(f"row.carry_{n}").alias(n) for n in carry or {}])
