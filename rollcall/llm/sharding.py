"""A uniform shuffle of rows into shards of exact sizes.

How many rows of each partition go to each shard is drawn first, from the
hypergeometric distribution that a uniform permutation of all rows would give.
Each partition is then permuted where it lies and dealt by these counts, rows
are exchanged once, and each shard is permuted again. Sizes are exact because they
are an input of the draw.

Rows are only handled by DataFrame operations. The driver sees one count for
each partition and draws one number for each partition and shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.shipping import stage
from rollcall.session import literal_rows


def draw_counts(partitions: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows of each partition for each shard; shard totals differ by one at most."""
    random = np.random.default_rng(seed)
    total = sum(partitions)
    room = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    # Each row picks a shard by itself. Then random rows of shards that are too large move to those that are too small.
    # No row is favoured in either step, so every way to fill the shards to their sizes is equally likely: the counts
    # are hypergeometric. Only about as many rows move as the root of their number.
    drawn = random.multinomial(np.array(partitions, dtype=np.int64), np.full(shards, 1 / shards)).reshape(-1, shards)
    over, moved = drawn.sum(axis=0) - room, [np.zeros(0, dtype=np.int64)]
    for shard in np.flatnonzero(over > 0):
        ends, picks = np.cumsum(drawn[:, shard]), np.zeros(0, dtype=np.int64)
        while len(picks) < over[shard]:  # different rows
            picks = np.union1d(picks, random.integers(0, ends[-1], over[shard] - len(picks)))
        moved.append(np.searchsorted(ends, picks, side="right"))
        np.subtract.at(drawn[:, shard], moved[-1], 1)
    short = np.flatnonzero(over < 0)
    np.add.at(drawn, (random.permutation(np.concatenate(moved)), np.repeat(short, -over[short])), 1)
    return drawn


def shuffle_into_shards(rows: DataFrame, shards: int = 8, seed: int = 17, block_rows: int = 50_000) -> DataFrame:
    """Deal all rows to ``shards`` shards, uniformly at random.

    Returns the rows with ``shard`` (from 0) and ``slot``, the place in the
    shard, gapless from 0. Shards hold equally many rows, up to one. Columns may
    hold nulls and rows may repeat: every row gets a slot of its own. Columns
    named shard or slot are replaced. An empty table gives no rows. A seed gives
    the same result again for the same files.
    """
    rows = rows.drop("shard", "slot")
    spark, columns = rows.sparkSession, rows.columns
    # Written once, so that partitions and the order within them hold from here on. Each task sorts its rows by a random
    # key, so their order in it is the first permutation, and whole rows needn't move for it.
    numbered = rows.select(F.struct(*columns).alias("row"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("number"))
    local = numbered.sortWithinPartitions(F.xxhash64("number", F.lit(seed)), "number")
    placed = stage(local.withColumn("rank", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1), "shard-rows")
    counts = {r["part"]: r["count"] for r in placed.groupBy("part").count().collect()}
    parts = sorted(counts)
    limits = draw_counts([counts[p] for p in parts], shards, seed).cumsum(axis=1).tolist()
    dealt_by = stage(literal_rows(spark, list(zip(parts, limits)), "part int, limits array<bigint>"), "shard-limits")
    # The second permutation sorts by a random key; blocks of that key bound what one task sorts.
    blocks = max(1, -(-sum(counts.values()) // (shards * block_rows)))
    dealt = (
        placed.join(dealt_by, "part")
        .withColumn("shard", F.size(F.filter("limits", lambda limit: limit < F.col("rank"))))
        .withColumn("key", F.xxhash64("number", F.lit(seed + 1)))
        .select("row", "number", "shard", "key", F.pmod(F.shiftright("key", 20), F.lit(blocks)).alias("block"))
    )
    sizes = dealt.groupBy("shard", "block").count()
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("shard", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key", "number"))
    return dealt.withColumn("within", within).join(sizes, ["shard", "block"]).select("row.*", "shard", (F.col("before") + F.col("within") - 1).alias("slot"))
