"""Packs documents into training sequences of fixed length, best fit first.

Two documents of the same source, or of the same cluster of duplicates, never share a sequence. Each open
sequence carries what it holds as two bitmaps, and the open ones are kept in the order of the room left.
For a document, largest first, the search starts at the least room that suffices and goes on through its
successors to the first compatible one, which is the tightest. Without any, a new sequence opens.

Documents are packed in groups of about ``group_size`` pieces, drawn by hash, so that no task grows with
the data or with one source; each group leaves a few half-empty sequences. Longer documents are cut into
pieces, of which all but the last fill a sequence each. Nothing is left out but documents of size zero
or null, which have nothing to pack. A null source or cluster conflicts with nothing.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.columns import read_documents
from leadflow.llm.copies import with_copy_cluster

SEQUENCE_LENGTH = 8192
GROUP_SIZE = 4096


def best_fit(pieces: Iterable[tuple[int, int, int]], capacity: int) -> Iterator[tuple[int, int]]:
    """For each piece (size, source bit, cluster bit), which come by falling size: sequence and offset."""
    room: list[tuple[int, int]] = []  # (room left, sequence), ascending
    held: list[tuple[int, int]] = []  # by sequence: sources, clusters
    for size, source, cluster in pieces:
        for at in range(bisect_left(room, (size, -1)), len(room)):
            left, k = room[at]
            if not (held[k][0] & source or held[k][1] & cluster):
                del room[at]
                break
        else:
            left, k = capacity, len(held)
            held.append((0, 0))
        held[k] = held[k][0] | source, held[k][1] | cluster
        if left > size:
            insort(room, (left - size, k))
        yield k, capacity - left


def _bits(values: pd.Series) -> list[int]:
    """A bit for each value that occurs more than once; others conflict with nothing."""
    codes = pd.factorize(values.where(values.duplicated(keep=False)))[0]
    return [1 << c if c >= 0 else 0 for c in codes.tolist()]


def pack(docs: DataFrame, capacity: int = SEQUENCE_LENGTH, group_size: int = GROUP_SIZE) -> DataFrame:
    """``docs`` has ``doc_id``, ``size``, ``source`` and ``cluster`` (hashes of either do). Returns for each piece
    ``doc_id``, ``start`` and ``size`` in the document, and ``sequence`` (group and number) and ``offset``."""
    docs = docs.where("size > 0").select("doc_id", F.col("size").cast("long"), "source", "cluster")
    pieces = docs.agg(F.sum(F.ceil(F.col("size") / capacity))).first()[0] or 0
    groups = max(1, math.ceil(pieces / group_size))
    cut = docs.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(capacity).cast("long"))).alias("start"))
    cut = cut.select("doc_id", "start", F.least(F.col("size") - F.col("start"), F.lit(capacity)).alias("size"),
                     F.xxhash64("source").alias("source"), F.xxhash64("cluster").alias("cluster"),
                     F.col("source").isNull().alias("any_source"), F.col("cluster").isNull().alias("any_cluster"),
                     F.pmod(F.xxhash64("doc_id", "start", "cluster"), F.lit(groups)).alias("group"))

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id", "start", "source", "cluster"], ascending=[False, True, True, True, True])
        sources = _bits(rows["source"].astype("Int64").mask(rows["any_source"]))
        clusters = _bits(rows["cluster"].astype("Int64").mask(rows["any_cluster"]))
        placed = list(best_fit(zip(rows["size"].tolist(), sources, clusters), capacity))
        group = rows["group"].iloc[0]
        return pd.DataFrame({"sequence": [f"{group}-{k}" for k, _ in placed], "offset": [o for _, o in placed],
                             "doc_id": rows["doc_id"].array, "start": rows["start"].array, "size": rows["size"].array})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return cut.groupBy("group").applyInPandas(
        pack_group, f"sequence string, offset long, doc_id {kind}, start long, size long")


def with_packing_keys(docs: DataFrame) -> DataFrame:
    """Size in characters, and as the duplicate cluster the texts that share most of their shingles."""
    rows = docs.select("doc_id", F.length("text").alias("size"), "source", "text")
    return with_copy_cluster(rows, keep=["doc_id", "size", "source"])


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the training sequences, piece by piece."""
    return pack(with_packing_keys(read_documents(spark, data_dir, "doc_id", "text", "source")))
