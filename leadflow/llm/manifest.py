"""A Merkle manifest of a dataset: one digest for all of it, and for each row a proof that it is part of it.

Each row is a leaf. The leaves of a group (here a language), in the order of their ids, form a binary tree: every two
neighbours become the SHA-256 of their digests, and a last one without neighbour that of its own. The groups' roots form
a tree in the same way. A row's proof is the other digest of each pair on its way to the root.

Trees are worked on in superblocks of 4096 neighbours (two to the power of ``height``), whatever their size. On the way up each superblock comes down to one
digest, and these form the next, far smaller level. On the way down each superblock meets the outer nodes
that its rows need: both are cogrouped, and one pass finishes the reduction, joins the proofs and folds them. No task
holds more than a superblock, and only digests are shuffled.

Groups and ids can be null; null comes first. Rows with the same id follow their digest, so that the order never
depends on how the table is stored.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.session import materialize

#: The fields of a leaf, in order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
HEIGHT = 12
OUTER = "tree string, block long, siblings string, subroot string, root string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(fields: Mapping[str, Column]) -> Column:
    """Each field as its length in bytes and its value, or ``-`` if null, so that no two rows look alike."""
    texts = [fields[name].cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(nodes: DataFrame, order: list[str], name: str) -> DataFrame:
    """``nodes`` with ``position`` in their ``tree``, from 0, and the tree's ``width``. Sorted in ranges; only the rows per
    range and tree are added up."""
    spread = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = materialize(spread.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()), name)
    counts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("n").over(Window.partitionBy("tree")).alias("width"))
    return rows.join(starts, ["tree", "part"]).withColumn("position", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def reduction(digests: list[str], width: int, height: int = HEIGHT) -> list[list[str]]:
    """The levels of a superblock, from ``digests`` up to one root. The tree has ``width`` nodes at this level; in a
    larger tree than one superblock, also the last and shorter one rises to full height."""
    levels = [digests]
    for _ in range(min(height, (width - 1).bit_length())):
        below = levels[-1]
        levels.append([digest(*below[k:k + 2]) for k in range(0, len(below), 2)])
    return levels


def path(levels: list[list[str]], k: int) -> list[str]:
    """The way up from node ``k``: per level the other digest with its side, or a mere mark where there is none."""
    steps = []
    for level in levels[:-1]:
        other = k ^ 1
        steps.append(("<" if k & 1 else ">") + (level[other] if other < len(level) else ""))
        k >>= 1
    return steps


def fold(leaf: str, steps: list[str]) -> str:
    """The root that a leaf leads to."""
    for step in steps:
        leaf = digest(step[1:], leaf) if step[0] == "<" else digest(leaf, step[1:])
    return leaf


def _superblocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.call_function("shiftright", F.col("position"), F.lit(height)))


def _raised(nodes: DataFrame, height: int) -> DataFrame:
    """The next level: one node per superblock."""

    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        rows, width = rows.sort_values("position"), int(rows["width"].iloc[0])
        return pd.DataFrame({"tree": rows["tree"].iloc[:1].array, "position": rows["block"].iloc[:1].array,
                             "width": [-(-width >> height)], "digest": [reduction(rows["digest"].tolist(), width, height)[-1][0]]})

    return _superblocks(nodes, height).select("tree", "block", "position", "width", "digest").groupBy("tree", "block").applyInPandas(
        reduce, "tree string, position long, width long, digest string")


def _outer_nodes(nodes: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """What the superblocks below ``nodes`` need: the way from each node to the root."""

    def join(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, above = rows.sort_values("position"), above.iloc[0]
        levels = reduction(rows["digest"].tolist(), int(rows["width"].iloc[0]), height)
        ways = [" ".join([*path(levels, k), *above["siblings"].split()]) for k in range(len(rows))]
        return pd.DataFrame({"tree": rows["tree"].array, "block": rows["position"].array, "siblings": ways,
                             "subroot": above["subroot"], "root": above["root"]})

    return _superblocks(nodes, height).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(join, OUTER)


def _levels(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The leaves and the levels above them, up to one node per tree."""
    levels, width = [leaves], leaves.agg(F.max("width")).first()[0] or 1
    while width > 1 or len(levels) == 1:
        levels.append(materialize(_raised(levels[-1], height), "tree_level"))
        width = -(-width >> height)
    return levels


def _top(roots: DataFrame, height: int) -> DataFrame:
    """Joins the trees' roots, one row each, to the root of all, and gives each tree its way there."""
    joined = _numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"], "subroots")
    levels = _levels(joined, height)
    outer = levels[-1].select("tree", F.col("position").alias("block"), F.lit("").alias("siblings"),
                              F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for level in levels[-2:0:-1]:
        outer = _outer_nodes(level, outer, height)
    ways = _outer_nodes(joined, outer, height).withColumnRenamed("block", "position").drop("subroot")
    return joined.join(ways, ["tree", "position"]).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), "siblings", F.col("digest").alias("subroot"), "root")


def prove(rows: DataFrame, height: int = HEIGHT) -> DataFrame:
    """``rows`` has ``doc_id``, ``tree`` (the group, never null), ``leaf`` and ``received``, the digest of the row as it
    arrived. Returns ``doc_id``, ``leaf``, the group's ``subroot``, the ``root``, ``proof_sha256`` (of the joined proof),
    ``folded_root``, to which the received row leads, and ``verified``: whether that is the root."""
    leaves = materialize(_numbered(rows.withColumn("digest", F.col("leaf")), ["doc_id", "leaf"], "leaves"), "numbered_leaves")
    levels = _levels(leaves, height)
    outer = _top(levels[-1], height)
    for level in levels[-2:0:-1]:
        outer = _outer_nodes(level, outer, height)

    def finish(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, above = rows.sort_values("position"), above.iloc[0]
        levels = reduction(rows["digest"].tolist(), int(rows["width"].iloc[0]), height)
        higher = above["siblings"].split()
        ways = [path(levels, k) + higher for k in range(len(rows))]
        return pd.DataFrame({
            "id_text": rows["id_text"].array, "leaf": rows["leaf"].array, "subroot": above["subroot"], "root": above["root"],
            "proof_sha256": [digest(*[step[1:] for step in way]) for way in ways],
            "folded_root": [fold(leaf, way) for leaf, way in zip(rows["received"], ways)]})

    # Ids travel as text: pandas would turn whole numbers next to a null into floating-point ones.
    leaves = leaves.select("tree", "position", "width", "digest", "leaf", "received", F.col("doc_id").cast("string").alias("id_text"))
    proofs = _superblocks(leaves, height).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(
        finish, "id_text string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proofs.select(F.col("id_text").cast(rows.schema["doc_id"].dataType).alias("doc_id"), "leaf", "subroot", "root",
                         "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def verify_documents(docs: DataFrame, received: Mapping[str, Column] | None = None, height: int = HEIGHT) -> DataFrame:
    """Puts ``docs`` (with FIELDS) under one manifest by language, and checks against it the same rows as they were
    received: ``received`` names the columns that may differ, with their values. See ``prove`` for the result."""
    stored = {name: F.col(name) for name in FIELDS}
    leaf, arrived = leaf_digest(stored), stored | dict(received or {})
    changed = F.lit(False)
    for name in received or {}:
        changed = changed | ~arrived[name].eqNullSafe(stored[name])
    # A mark before the name keeps the null group apart from the empty one, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    rows = docs.select("doc_id", tree.alias("tree"), leaf.alias("leaf"), F.when(changed, leaf_digest(arrived)).alias("received"))
    rows = materialize(rows, "leaf_digests")
    return prove(rows.withColumn("received", F.coalesce("received", "leaf")), height)
