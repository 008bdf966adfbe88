"""Clusters of documents that share most of their text, however their fingerprints differ.

Each text's five-word shingles are reduced to 120 minimum hashes, of which two texts share as large a part, on
average, as of their shingles. The hashes form 20 bands of six; texts that agree in a whole band are linked, and
linked texts form a cluster. Of two texts that share 0.8 of their shingles, 998 in 1,000 pairs are linked; at 0.5 it is
one in four, at 0.3 one in seventy.

Every text of a band is linked to one of them only, so a passage that very many texts share costs no more than
their number. Texts with the same hashes are one node from the start.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.columns import with_text_columns
from leadflow.operators.components import connected_components
from leadflow.session import materialize

SHINGLE_WORDS = 5
BANDS, BAND_SIZE = 20, 6
#: An odd factor for each minimum hash; the first ones also serve the words of a shingle.
FACTORS = np.random.default_rng(42).integers(1 << 63, size=BANDS * BAND_SIZE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def shingle_hashes(text: str) -> np.ndarray:
    """Without regard to case and spacing; a shorter text is one shingle, a blank one has none."""
    digest = xxhash.xxh64_intdigest
    words = np.array([digest(w) for w in text.lower().encode("utf-8", "surrogatepass").split()], np.uint64)
    size = min(SHINGLE_WORDS, len(words))
    return np.unique(_mixed(sum(words[k:len(words) - size + 1 + k] * FACTORS[k] for k in range(size)))) if size else words


def band_hashes(text: str) -> np.ndarray:
    """One hash per band; equal in two texts if all minimum hashes of the band are."""
    shingles, least = shingle_hashes(text), np.full(len(FACTORS), np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[k:k + 1024, None] * FACTORS).min(0), out=least)
    bands = _mixed(least).reshape(BANDS, BAND_SIZE) * FACTORS[:BAND_SIZE]
    return _mixed(bands.sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def with_copy_cluster(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs``, or its columns ``keep``, with ``cluster``, a number that copies and near copies share."""
    rows = materialize(with_text_columns(
        docs, "bands array<long>", lambda: lambda texts: [[band_hashes(t) for t in texts]], text_col, keep).withColumn(
        "node", F.xxhash64("bands")), "text_bands")
    bands = rows.groupBy("node").agg(F.first("bands").alias("bands")).select("node", F.explode("bands").alias("band"))
    bands = materialize(bands, "bands")
    shared = bands.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    roots = connected_components(bands.join(shared, "band").select(F.col("node").alias("a"), F.col("least").alias("b")))
    return rows.join(roots, "node", "left").withColumn("cluster", F.coalesce("root", "node")).drop("node", "root", "bands")
