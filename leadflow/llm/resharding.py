"""Moves a sharded corpus to new shard capacities while rewriting as little as possible.

How many bytes go from which old shard to which new one is a minimum-cost flow: staying is free, moving
costs one per byte. It has one node per shard, whatever the size of the corpus. Rows are then cut to the
flow: each old shard is laid out as a line of small blocks of rows, a running sum gives every row its
place on the line, and each transfer takes a stretch. Sizes meet the capacities to within one row.

A null text has no bytes; every row counts one byte more, for its end.
"""

from __future__ import annotations

import math
import uuid
from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.columns import read_documents
from leadflow.session import materialize, work_path

SHARDS = 16
BLOCK_ROWS = 2000


def cheapest_transfers(sizes: dict[int, int], capacities: Sequence[int]) -> dict[tuple[int, int], int]:
    """Bytes from old shard to new shard, by successive cheapest paths. The capacities sum up to the sizes
    at least; old shard k stays new shard k where that exists."""
    if sum(sizes.values()) > sum(capacities):
        raise ValueError("the capacities are too small")
    moved: dict[tuple[int, int], int] = {}
    left, room = dict(sizes), list(capacities)
    for k in sizes:  # paths of cost zero
        if 0 <= k < len(room) and (n := min(left[k], room[k])):
            moved[k, k] = n
            left[k] -= n
            room[k] -= n
    while any(left.values()):
        source = next(k for k, n in left.items() if n)
        path = _cheapest_path(source, list(sizes), room, moved)
        amount = min(left[source], room[path[-1][1]], *(moved[e] for e in path[1::2]))
        for step, edge in enumerate(path):
            moved[edge] = moved.get(edge, 0) + (-amount if step % 2 else amount)
        left[source] -= amount
        room[path[-1][1]] -= amount
    return {e: n for e, n in moved.items() if n}


def _cheapest_path(source: int, old: list[int], room: list[int], moved: dict) -> list[tuple[int, int]]:
    """Edges (old, new), taken forward and backward in turn, to a new shard with room."""
    cost, via = {("old", source): 0}, {}
    queue = deque([("old", source)])
    while queue:
        side, at = node = queue.popleft()
        if side == "old":
            steps = [(("new", j), int(j != at), (at, j)) for j in range(len(room))]
        else:
            steps = [(("old", i), -int(i != at), (i, at)) for i in old if moved.get((i, at))]
        for after, price, edge in steps:
            if cost[node] + price < cost.get(after, math.inf):
                cost[after], via[after] = cost[node] + price, (node, edge)
                queue.append(after)
    node = min((n for n in cost if n[0] == "new" and room[n[1]]), key=cost.get)
    path = []
    while node in via:
        node, edge = via[node]
        path.append(edge)
    return path[::-1]


def _on_line(rows: DataFrame) -> DataFrame:
    """``rows`` (with the columns of ``_marked`` and the ``_start`` of their block) with their byte ``_at`` on the line of
    their old shard, and their number ``_n`` in the block. Rows that are equal in the order are equal in size."""
    inside = Window.partitionBy("_old", "_block").orderBy("_tie", "_size")
    up_to_here = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns({"_at": F.col("_start") + F.sum("_size").over(up_to_here) - F.col("_size"), "_n": F.row_number().over(inside)})


def _marked(rows: DataFrame, size: Column, blocks: int) -> DataFrame:
    tie = F.xxhash64(*[f"`{c}`" for c in rows.columns])
    return rows.select("*", F.col("old_shard").alias("_old"), size.alias("_size"), tie.alias("_tie"),
                       F.pmod(tie, F.lit(blocks)).alias("_block"))


def plan_moves(rows: DataFrame, size: Column, weights: Sequence[float], block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, set[int]]:
    """Works out from sizes alone where every row goes: ``rows`` with marks, among them the ``_places`` of their block, and
    the shards that gain or lose rows. New shards get bytes in proportion to ``weights``."""
    blocks = max(1, math.ceil(rows.count() / block_rows))
    marked = _marked(rows, size, blocks)
    sizes = materialize(marked.select("_old", "_size", "_tie", "_block"), "row_sizes")
    shards = {r["_old"]: r["bytes"] for r in sizes.groupBy("_old").agg(F.sum("_size").alias("bytes")).collect()}
    total, parts = sum(shards.values()), sum(weights)
    ends = [round(total * sum(weights[:k + 1]) / parts) for k in range(len(weights))]
    transfers = cheapest_transfers(shards, [b - a for a, b in zip([0, *ends], ends)])
    cuts, at = [], dict.fromkeys(shards, 0)
    for (i, j), n in sorted(transfers.items(), key=lambda x: (x[0][0], x[0][0] != x[0][1], x[0][1])):
        cuts.append((i, at[i], at[i] + n, j))
        at[i] += n
    # One row per transfer, fewer than old and new shards together.
    cuts = F.broadcast(rows.sparkSession.createDataFrame(cuts, "_old int, first long, last long, shard int"))
    before = Window.partitionBy("_old").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.groupBy("_old", "_block").agg(F.sum("_size").alias("bytes")).select(
        "_old", "_block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_start"))
    placed = _on_line(sizes.join(starts, ["_old", "_block"])).join(cuts, "_old").where("_at >= first and _at < last")
    # A transfer takes a stretch of neighbours, so one number per block and new shard leads from _n to the slot.
    stretches = placed.groupBy("shard", "_old", "_block", "_start").agg(F.count("*").alias("n"), F.min("_n").alias("first_n"))
    before = Window.partitionBy("shard").orderBy("_old", "_block").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.withColumn("slot", F.coalesce(F.sum("n").over(before), F.lit(0)))
    places = materialize(stretches.groupBy("_old", "_block", "_start").agg(F.sort_array(F.collect_list(
        F.struct("first_n", "shard", "slot"))).alias("_places")), "block_places")
    return marked.join(places, ["_old", "_block"]), {k for i, j in transfers if i != j for k in (i, j)}


def placed_rows(planned: DataFrame) -> DataFrame:
    """Rows planned by ``plan_moves`` with their new ``shard`` and ``slot``, the place in it from 0 on. Each row is shuffled
    once, with its block."""
    mine = F.element_at(F.filter("_places", lambda p: p["first_n"] <= F.col("_n")), -1)
    kept = [c for c in planned.columns if not c.startswith("_") and c.lower() not in ("shard", "slot")]
    return _on_line(planned).withColumn("_place", mine).select(
        *[f"`{c}`" for c in kept], F.col("_place.shard").alias("shard"), (F.col("_place.slot") + F.col("_n") - F.col("_place.first_n")).alias("slot"))


def reshard(rows: DataFrame, weights: Sequence[float], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` (``size``, ``old_shard`` and what else is to stay) with ``shard`` and ``slot``."""
    return placed_rows(plan_moves(rows, F.col("size"), weights, block_rows)[0])


def text_size(text: str = "text") -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def move_rows(docs: DataFrame, weights: Sequence[float], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``docs`` has ``text`` and ``old_shard``. Writes the new files of those shards that gain or lose rows under the shared
    checkpoint folder; other shards keep theirs. Returns all rows as they now lie in files, with ``shard`` and ``slot``, which
    replace columns of that name."""
    names = [f"c{k}" for k in range(len(docs.columns))]  # safe for any name that the work needs
    text, old = (names[docs.columns.index(c)] for c in ("text", "old_shard"))
    planned, affected = plan_moves(docs.toDF(*names).withColumnRenamed(old, "old_shard"), text_size(text), weights, block_rows)
    back = [F.col("old_shard" if n == old else n).alias(c) for n, c in zip(names, docs.columns) if c.lower() not in ("shard", "slot")]
    changed = F.col("_old").isin(*affected)
    rows = placed_rows(planned.where(changed)).select(*back, "shard", "slot")
    folder = work_path(docs.sparkSession, "leadflow-tables", uuid.uuid4().hex, "shards")
    rows.write.partitionBy("shard").parquet(folder)
    written = docs.sparkSession.read.schema(rows.schema).parquet(folder)
    return written.unionByName(placed_rows(planned.where(~changed)).select(*back, "shard", "slot"))


def even_out_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that lie in shards by source, which differ widely in size, go to as many even shards."""
    docs = read_documents(spark, data_dir).withColumn(
        "old_shard", F.coalesce(F.crc32("source") % SHARDS, F.lit(0)).cast("int"))
    return move_rows(docs, [1] * SHARDS).select(
        "doc_id", text_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")
