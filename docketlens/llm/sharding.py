"""Resharding that moves the fewest bytes, found as a minimum-cost flow.

Old shards send bytes, new shards take as many as their capacity, and a byte that
stays where it is costs nothing.  The flow says how much goes from where to where.
The rows of an old shard form blocks; blocks are dealt out until the flow is met, and
only shards that gain or lose blocks are rewritten.

What the driver holds does not grow with the table: sizes of at most
`BLOCKS` blocks of each old shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketlens.session import scratch_folder

BLOCKS = 4096


def reshard(rows: DataFrame, old_shard: Column, size: Column, key: Column, new_shards: int) -> DataFrame:
    """Deals `rows` over shards 0 to `new_shards` - 1 of near equal sizes.

    Returns `row` (all given columns, whatever their names), `size`, `shard`, and
    `slot`, the row's place in its shard, without gaps from 0.  Rows of rewritten
    shards are read from their new files, one folder a shard, below the shared
    checkpoint folder; the others come from where they were.

    `old_shard` counts from 0; null, or a shard that is no longer there, is a shard
    whose rows must all move.  `size` is in bytes.  Rows of one key share a block, so
    `key` should be close to unique; a null key is one like any other.
    """
    placed = rows.select(
        F.struct("*").alias("row"),
        size.cast("long").alias("size"),
        F.coalesce(old_shard.cast("int"), F.lit(-1)).alias("old"),
        F.xxhash64(key).alias("key"),
    )
    placed = placed.withColumn("block", F.pmod("key", F.lit(BLOCKS)).cast("int"))
    blocks = placed.groupBy("old", "block").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).toPandas()
    blocks = blocks.sort_values(["old", "block"], ignore_index=True)
    blocks["shard"] = place_blocks(blocks["old"].to_numpy(), blocks["size"].to_numpy(), new_shards)
    blocks["first"] = blocks.groupby("shard")["rows"].cumsum() - blocks["rows"]
    moved = blocks[blocks["old"] != blocks["shard"]]
    blocks["rewritten"] = blocks["shard"].isin([*moved["old"], *moved["shard"]])

    plan = rows.sparkSession.createDataFrame(blocks[["old", "block", "shard", "first", "rewritten"]], "old int, block int, shard int, first long, rewritten boolean")
    place = F.row_number().over(Window.partitionBy("old", "block").orderBy("key", "size")) - 1
    placed = placed.withColumn("place", place).join(F.broadcast(plan), ["old", "block"])
    placed = placed.select("row", "size", (F.col("first") + F.col("place")).alias("slot"), "rewritten", "shard")
    folder = scratch_folder(rows.sparkSession, "shards")
    placed.where("rewritten").drop("rewritten").write.partitionBy("shard").parquet(folder)
    fresh = rows.sparkSession.read.schema(placed.drop("rewritten").schema).parquet(folder)
    return fresh.unionByName(placed.where("not rewritten").drop("rewritten"))


def place_blocks(old: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
    """The new shard of each block."""
    names = np.unique(old)
    supply = np.array([sizes[old == name].sum() for name in names], np.int64)
    capacity = np.full(count, supply.sum() // count)
    capacity[: supply.sum() % count] += 1
    cost = (names[:, None] != np.arange(count)).astype(np.int64)
    left = cheapest_flow(supply, capacity, cost)
    shard = np.zeros(len(old), np.int64)
    for i in np.argsort(-sizes, kind="stable"):
        flow = left[np.searchsorted(names, old[i])]
        shard[i] = np.argmax(flow)
        flow[shard[i]] -= sizes[i]
    return _even_out(shard, sizes, capacity)


def cheapest_flow(supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Units to send from each source to each target, at the least total cost.

    Sends along a cheapest path with room until all supply is used; a path may take
    back what was sent before.  Total supply must not exceed total capacity.
    """
    flow = np.zeros(cost.shape, np.int64)
    supply, capacity, far = supply.copy(), capacity.copy(), np.iinfo(np.int64).max // 4
    while supply.any():
        source_cost, target_cost = np.where(supply > 0, 0, far), np.full(len(capacity), far)
        came_from, took_back = np.full(len(capacity), -1), np.full(len(supply), -1)
        shorter = True
        while shorter:
            shorter = False
            for i, j in np.ndindex(*cost.shape):
                if source_cost[i] < far and source_cost[i] + cost[i, j] < target_cost[j]:
                    target_cost[j], came_from[j], shorter = source_cost[i] + cost[i, j], i, True
                elif flow[i, j] and target_cost[j] - cost[i, j] < source_cost[i]:
                    source_cost[i], took_back[i], shorter = target_cost[j] - cost[i, j], j, True
        end = target = int(np.argmin(np.where(capacity > 0, target_cost, far)))
        path = []
        while target >= 0:
            source = int(came_from[target])
            path.append((source, target, 1))
            target = int(took_back[source])
            if target >= 0:
                path.append((source, target, -1))
        amount = min([supply[source], capacity[end], *(flow[i, j] for i, j, way in path if way < 0)])
        for i, j, way in path:
            flow[i, j] += way * amount
        supply[source] -= amount
        capacity[end] -= amount
    return flow


def _even_out(shard: np.ndarray, sizes: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Moves single blocks from the fullest to the emptiest shard while that helps."""
    over = np.bincount(shard, sizes, len(capacity)) - capacity
    for _ in range(10 * len(capacity)):
        high, low = int(np.argmax(over)), int(np.argmin(over))
        mine = np.flatnonzero(shard == high)
        gap = over[high] - over[low]
        if not len(mine) or gap <= 1:
            break
        best = mine[np.argmin(np.abs(sizes[mine] - gap / 2))]
        if not 0 < sizes[best] < gap:
            break
        shard[best] = low
        over[high] -= sizes[best]
        over[low] += sizes[best]
    return shard
