"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into a fixed number of cells. A row's hash names its cell, and the next virtual
node clockwise names the cell's shard. No shard takes more than its bound, a little over the
mean: what its cells hold beyond that continues clockwise to the next shard with room. Adding a
shard therefore moves the cells that the new virtual nodes take over, and overflow, but no more.

Only the bytes per cell reach Spark's driver, a table of at most `CELLS` rows at any corpus size.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 14
CELLS = 1 << CELL_BITS


def ring_nodes(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Sorted (cell, shard) of every virtual node; a shard's nodes don't depend on the others."""
    place = lambda shard, node: int.from_bytes(hashlib.sha256(f"{shard}:{node}".encode()).digest()[:8], "big") % CELLS
    return sorted((place(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def fill_ring(load: dict[int, int], shards: int, virtual_nodes: int = 128, slack: float = 0.005) -> list[tuple[int, list[tuple[int, int]]]]:
    """For each loaded cell, its pieces as (first byte, shard).

    Each shard first fills with its own cells in ring order, up to (1 + slack) times the mean;
    the rest of a cell then goes to the next shards clockwise that have room.
    """
    nodes = ring_nodes(shards, virtual_nodes)
    cells = [c for c, _ in nodes]
    room = [int(sum(load.values()) * (1 + slack) / shards) + 1] * shards
    pieces: dict[int, list[tuple[int, int]]] = {}
    overflow = []
    for cell in sorted(load):
        at = bisect.bisect_left(cells, cell) % len(nodes)
        shard = nodes[at][1]
        own = min(load[cell], room[shard])
        room[shard] -= own
        pieces[cell] = [(0, shard)] if own else []
        if own < load[cell]:
            overflow.append((cell, own, at))
    for cell, start, at in overflow:
        while start < load[cell]:
            at = (at + 1) % len(nodes)
            shard = nodes[at][1]
            part = min(load[cell] - start, room[shard])
            if part:
                pieces[cell].append((start, shard))
                room[shard] -= part
                start += part
    return sorted(pieces.items())


def assign_shards(
    rows: DataFrame, shards: int, size_column: str, key_columns: list[str], virtual_nodes: int = 128, slack: float = 0.005
) -> DataFrame:
    """`rows` with the columns shard (from 0) and slot (the row's place in its shard, gapless from 0).

    `size_column` holds a row's bytes, at least 1; `key_columns` place it on the ring and order it
    within its cell. Shard sizes differ by the slack and by at most a few rows. Rows with equal
    keys share a cell, yet the bound can still part them. Null keys hash like any value. An
    existing shard or slot column is replaced. An empty table stays empty.
    """
    spark = rows.sparkSession
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    placed = rows.select(*names, F.shiftrightunsigned(F.xxhash64(*key_columns), 64 - CELL_BITS).cast("int").alias("_cell"))
    narrow = placed.select(*dict.fromkeys([*key_columns, size_column]), "_cell")

    load = {r[0]: int(r[1]) for r in narrow.groupBy("_cell").agg(F.sum(size_column)).collect()}
    ring = spark.createDataFrame(fill_ring(load, shards, virtual_nodes, slack), "_cell int, _pieces array<struct<start:long,shard:int>>")
    order = [F.xxhash64(F.lit(1), *key_columns), *key_columns, size_column]

    def sharded(df: DataFrame) -> DataFrame:
        upto = F.sum(size_column).over(Window.partitionBy("_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
        middle = F.col("_upto") - F.col(size_column) / 2
        piece = F.element_at(F.filter("_pieces", lambda p: p["start"] <= middle), -1)
        return df.withColumn("_upto", upto).join(F.broadcast(ring), "_cell").withColumn("shard", piece["shard"]).drop("_upto", "_pieces")

    # One row per cell and shard, so its size is bounded by the ring as well.
    counts = sharded(narrow).groupBy("shard", "_cell").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("shard", "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    place = F.row_number().over(Window.partitionBy("_cell", "shard").orderBy(*order))
    return (
        sharded(placed)
        .withColumn("_place", place)
        .join(F.broadcast(bases), ["shard", "_cell"])
        .select(*names, "shard", (F.col("_base") + F.col("_place") - 1).alias("slot"))
    )
