"""Sharding by consistent hashing with bounded loads.

Shards hold many virtual nodes each on a ring of hash cells. A row belongs to
the first node clockwise of its key; once that node's shard is full, it goes on
to the next node whose shard has room. Every shard so gets its exact share of
the rows, while a further shard moves few of them.

The ring is walked over the cells' row counts, a table of at most 65,536 rows,
never over the rows. These are numbered in ring order by a distributed sort, and
a row's number tells which side of a full shard it falls on. A key with many
rows fills the shards that follow it, one after the other.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattaudit.functions.sequence import with_sequence
from wattaudit.llm.storage import shared_folder

CELL_BITS = 16


def _cell(value: int) -> int:
    """The ring cell of a signed 64-bit hash: its leading bits."""
    return value >> (64 - CELL_BITS)


def ring_nodes(shards: int, nodes_per_shard: int) -> list[tuple[int, int, int]]:
    """The virtual nodes in ring order, as (cell, tie breaker, shard). A shard's nodes don't depend on the number of shards."""
    nodes = []
    for shard in range(shards):
        for replica in range(nodes_per_shard):
            digest = hashlib.sha256(f"{shard}/{replica}".encode()).digest()
            value = int.from_bytes(digest[:8], "big", signed=True)
            nodes.append((_cell(value), value, shard))
    return sorted(nodes)


def fill_shards(cells: list[tuple[int, int]], shards: int, nodes_per_shard: int, slack: float) -> list[tuple[int, int, int, int, int]]:
    """Deal the rows of each cell to shards: (cell, first row, last row, shard, slot of the first row), rows numbered from 0 in ring order.

    ``cells`` holds (cell, number of rows) in ring order. A shard takes its even
    share of all rows, plus ``slack`` of it.
    """
    total = sum(rows for _, rows in cells)
    room = [total // shards + (shard < total % shards) + int(slack * total / shards) for shard in range(shards)]
    slots = [0] * shards
    nodes = ring_nodes(shards, nodes_per_shard)
    dealt, at = [], 0
    for cell, rows in cells:
        while rows:
            shard = nodes[bisect_left(nodes, (cell,)) % len(nodes)][2]
            taken = min(rows, room[shard])
            if taken:
                dealt.append((cell, at, at + taken - 1, shard, slots[shard]))
            at, rows, room[shard], slots[shard] = at + taken, rows - taken, room[shard] - taken, slots[shard] + taken
            if not room[shard]:
                nodes = [node for node in nodes if node[2] != shard]
    return dealt


def assign_shards(rows: DataFrame, key: Column, order: Column, shards: int = 16, nodes_per_shard: int = 256, slack: float = 0.0) -> DataFrame:
    """(row, shard, slot): every row in a struct, its shard from 0, and its place in that shard, from 0 without gaps.

    With no slack, the shards' row counts differ by one at most; with slack,
    fewer rows move when a shard is added. Rows with equal ``key`` share a shard
    unless it is full; ``order`` arranges them, so that reruns agree where it
    tells them apart. Null keys are a key of their own. An empty table gives an
    empty one.
    """
    shared_folder(rows.sparkSession)
    point = F.xxhash64(key)
    hashed = rows.select(F.struct(*rows.columns).alias("row"), point.alias("point"), order.alias("place"))
    numbered = with_sequence(hashed, [F.col("point"), F.col("place")], "number").withColumn("cell", F.shiftright("point", 64 - CELL_BITS))
    counts = numbered.groupBy("cell").count().collect()
    dealt = fill_shards(sorted((r["cell"], r["count"]) for r in counts), shards, nodes_per_shard, slack)
    plan = rows.sparkSession.createDataFrame(dealt, "cell long, first long, last long, shard int, slot long")
    # At most one row per cell and full shard.
    joined = numbered.join(F.broadcast(plan), "cell").where((F.col("number") - 1).between(F.col("first"), F.col("last")))
    return joined.select("row", "shard", (F.col("slot") + F.col("number") - 1 - F.col("first")).alias("slot"))
