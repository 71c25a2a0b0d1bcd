"""Consistent-hash sharding with virtual nodes and bounded loads.

The hash ring has ``RING_CELLS`` cells.  Every shard owns virtual nodes on it,
and a key belongs to the first virtual node clockwise from its cell.  Shards
have fixed capacities that add up to the number of rows; keys that overflow a
full shard continue clockwise to the next shard with room.  Shards therefore
differ by at most one row, and a key leaves its home shard only when that
shard is full.

Only the row count of each cell reaches the driver: ``RING_CELLS`` numbers
whatever the table's size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RING_BITS = 14
RING_CELLS = 1 << RING_BITS

PLAN_SCHEMA = "ring_cell int, segments array<struct<first: bigint, shard: int, slot: bigint>>"


def ring_nodes(n_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Cell and shard of every virtual node, clockwise."""
    nodes = []
    for shard in range(n_shards):
        for replica in range(virtual_nodes):
            digest = hashlib.md5(f"{shard}/{replica}".encode()).digest()
            nodes.append((int.from_bytes(digest[:8], "big") >> (64 - RING_BITS), shard))
    return sorted(nodes)


def fill_ring(counts: Mapping[int, int], n_shards: int, virtual_nodes: int) -> dict[int, list[tuple[int, int, int]]]:
    """Split each cell's rows into segments ``(first rank, shard, first slot)``.

    Every shard first takes the rows at home on it, as far as it has room.
    The rest of a cell goes on clockwise until it finds room.
    """
    nodes = ring_nodes(n_shards, virtual_nodes)
    total = sum(counts.values())
    room = [total // n_shards + (shard < total % n_shards) for shard in range(n_shards)]
    used = [0] * n_shards
    plan: dict[int, list[tuple[int, int, int]]] = {}
    overflow = []

    def place(cell: int, first: int, rows: int, shard: int) -> int:
        taken = min(rows, room[shard] - used[shard])
        if taken:
            plan.setdefault(cell, []).append((first, shard, used[shard]))
            used[shard] += taken
        return taken

    node = 0
    for cell in sorted(counts):
        while node < len(nodes) and nodes[node][0] < cell:
            node += 1
        taken = place(cell, 0, counts[cell], nodes[node % len(nodes)][1])
        if taken < counts[cell]:
            overflow.append((cell, taken, node))
    for cell, first, node in overflow:
        while first < counts[cell]:
            node += 1
            first += place(cell, first, counts[cell] - first, nodes[node % len(nodes)][1])
    return plan


def assign_shards(rows: DataFrame, key: str, n_shards: int = 16, virtual_nodes: int = 64) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's gapless place in its shard).

    Rows with a null or repeated key are placed like any others; an empty
    table stays empty.  Existing columns of those names are replaced.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    position = F.xxhash64(key)
    placed = rows.select(
        F.struct(*names).alias("row"),
        position.alias("ring_position"),
        F.shiftrightunsigned(position, 64 - RING_BITS).cast("int").alias("ring_cell"),
    )
    counts = {r["ring_cell"]: r["count"] for r in placed.groupBy("ring_cell").count().collect()}
    plan = rows.sparkSession.createDataFrame(list(fill_ring(counts, n_shards, virtual_nodes).items()), PLAN_SCHEMA)
    in_cell = Window.partitionBy("ring_cell").orderBy("ring_position", F.col(f"row.`{key}`"))
    segment = F.element_at(F.filter("segments", lambda s: s["first"] <= F.col("rank")), -1)
    return (
        placed.withColumn("rank", F.row_number().over(in_cell).cast("bigint") - 1)
        .join(F.broadcast(plan), "ring_cell")
        .withColumn("segment", segment)
        .select("row.*", "segment.shard", (F.col("segment.slot") + F.col("rank") - F.col("segment.first")).alias("slot"))
    )
