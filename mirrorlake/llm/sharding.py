"""Dealing rows out to shards by a consistent-hash ring with bounded loads.

Every shard owns several points on a ring, and a row goes to the owner of the
next point clockwise from its own hash. A shard takes as many rows as an even
split gives it; rows that find it full continue clockwise to the next shard
with room. So row counts differ by one at most, and most rows stay where they
are when shards are added.

Rows between two points of the ring share their way, so the overflow is
worked out on counts for each such arc: a table as long as the ring, whatever
the number of rows. Places inside an arc come from prefix sums over
partitions, so rows with one key are never brought together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorlake.llm.tasks import map_batches
from mirrorlake.session import cut_lineage


def ring(shards: int, points: int) -> tuple[np.ndarray, np.ndarray]:
    """Places on the ring, sorted, and the shard that owns each."""
    at = np.array([int.from_bytes(hashlib.blake2b(f"{s}/{p}".encode(), digest_size=8).digest(), "little") >> 1 for s in range(shards) for p in range(points)])
    order = np.argsort(at, kind="stable")
    return at[order], np.repeat(np.arange(shards), points)[order]


def fill(arcs: dict[int, int], owners: np.ndarray, shards: int) -> list[tuple[int, int, int, int, int]]:
    """Split arcs among shards: (arc, first rank, end rank, shard, first slot).

    Shards first take the rows of their own arcs, then what others could not
    hold, in ring order. `arcs` has the number of rows by arc."""
    total = sum(arcs.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, parts, over = [0] * shards, [], []

    def take(arc: int, first: int, end: int, s: int) -> int:
        n = min(end - first, room[s] - used[s])
        if n:
            parts.append((arc, first, first + n, s, used[s]))
            used[s] += n
        return first + n

    for arc in sorted(arcs):
        if (left := take(arc, 0, arcs[arc], int(owners[arc]))) < arcs[arc]:
            over.append((arc, left))
    for arc, first in over:
        step = arc
        while first < arcs[arc]:
            step = (step + 1) % len(owners)
            first = take(arc, first, arcs[arc], int(owners[step]))
    return parts


def assign_shards(rows: DataFrame, key: str, shards: int = 24, points: int = 64) -> DataFrame:
    """rows with two more columns, shard (from 0) and slot (from 0, without
    gaps in each shard). Columns of rows that are named so are replaced.

    A null key has a place on the ring like any other; equal keys and repeated
    rows share a place and are split where a shard is full. No rows give no
    rows."""
    places, owners = ring(shards, points)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(len(places), np.int64)
        for b in batches:
            if not b.num_rows:
                continue
            arc = np.searchsorted(places, b.column("_place").to_numpy(zero_copy_only=False)) % len(places)
            order = np.argsort(arc, kind="stable")
            ordered = arc[order]
            rank = np.empty(len(arc), np.int64)
            rank[order] = np.arange(len(arc)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(arc, minlength=len(places))
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(np.full(len(arc), part)), pa.array(arc), pa.array(rank)], names=[*b.schema.names[:-1], "_part", "_arc", "_rank"])

    rows = rows.drop("shard", "slot")
    placed = rows.withColumn("_place", F.expr("shiftrightunsigned(xxhash64(`" + key.replace("`", "``") + "`), 1)"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", _part long, _arc long, _rank long"
    table = cut_lineage(map_batches(placed, locate, schema), "ring")
    counts = table.groupBy("_part", "_arc").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("_arc").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_part", "_arc", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_base"))
    arcs = {r._arc: r.n for r in table.groupBy("_arc").agg(F.count("*").alias("n")).toLocalIterator()}
    plan = rows.sparkSession.createDataFrame(fill(arcs, owners, shards), "_arc long, _first long, _end long, shard int, _slot long")
    rank = F.col("_base") + F.col("_rank")
    # The plan has at most one row for each point of the ring and each shard.
    return (table.join(bases, ["_part", "_arc"]).withColumn("_rank", rank)
            .join(F.broadcast(plan.withColumnRenamed("_arc", "_of")), (F.col("_arc") == F.col("_of")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end")))
            .select(*rows.columns, "shard", (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot")))
