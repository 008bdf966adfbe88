"""Near-duplicate documents by SimHash.

Fingerprints (64 bits, from three-word shingles) link when they differ in few bits. Finding the links
without comparing all pairs uses an embedding: each fingerprint becomes the vector of bit counts of its
32 two-bit segments. The Manhattan distance of two such vectors never exceeds the number of differing
bits, so a join of nearby grid cells finds every link, and an exact comparison drops the rest.

With at most three differing bits, one half of the vector is at most one step apart. The grid cell of a
half is therefore joined with itself and with the cells one step above it in one dimension.

Equal fingerprints are one node from the start, so copies cost nothing however many they are. A null or
empty text has fingerprint zero and links like any other.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.columns import read_documents, with_text_columns
from leadflow.operators.components import connected_components
from leadflow.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
EVEN_BITS = 0x5555555555555555


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if more than half of the shingles' hashes have it. Words are split at ASCII white
    space, letters A to Z lose their case, and repeated shingles count each time."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) > shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in map(b" ".join, shingles)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_col: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``simhash``, the fingerprint as a signed 64-bit integer."""
    return with_text_columns(
        docs, "simhash long",
        lambda: lambda texts: [np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64)],
        text_col, keep)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct values of ``simhash`` that differ in 1 to ``max_bits`` bits.

    The grid is laid out for three bits; it finds fewer bits as well."""
    if not 0 < max_bits <= 3:
        raise ValueError("the grid join covers distances of one to three bits")
    f, half_of = F.col("simhash"), lambda v, k: F.shiftrightunsigned(v, 32 * k).bitwiseAND(F.lit(0xFFFFFFFF))
    first, second = f.bitwiseAND(F.lit(EVEN_BITS)), F.shiftrightunsigned(f, 1).bitwiseAND(F.lit(EVEN_BITS))
    # Two bits per segment, now holding its count: 0, 1 or 2.
    vector = first.bitwiseXOR(second).bitwiseOR(F.shiftleft(first.bitwiseAND(second), 1))
    cells = prints.select(f, vector.alias("vector")).select(
        "simhash", F.posexplode(F.array(half_of(F.col("vector"), 0), half_of(F.col("vector"), 1))).alias("half", "cell"))
    steps = F.filter(F.transform(F.sequence(F.lit(0), F.lit(15)), lambda k: F.when(
        F.call_function("shiftright", F.col("cell"), 2 * k).bitwiseAND(F.lit(3)) < 2,
        F.col("cell") + F.call_function("shiftleft", F.lit(1).cast("long"), 2 * k))), lambda c: c.isNotNull())
    around = cells.select(F.col("simhash").alias("a"), "half",
                          F.explode(F.concat(F.array("cell"), steps)).alias("cell"))
    x, y = F.col("a"), F.col("simhash")
    return around.join(cells, ["half", "cell"]).where(
        (x != y) & (F.bit_count(x.bitwiseXOR(y)) <= max_bits)).select(
        F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct()


def _grouped_fingerprints(prints: DataFrame, id_col: str, max_bits: int) -> DataFrame:
    """One row per distinct ``simhash``: ``root``, which names its group, and the ``least_id`` that has it."""
    nodes = materialize(prints.groupBy("simhash").agg(F.min(id_col).alias("least_id")), "simhash_nodes")
    groups = connected_components(fingerprint_links(nodes, max_bits))
    return nodes.join(groups.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn(
        "root", F.coalesce("root", "simhash"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """Per row ``id_col``, ``simhash`` and ``component_id``: the smallest id that links reach from it. A null id
    never names a group, unless all ids in it are null."""
    prints = materialize(with_simhash(docs.select(id_col, "text"), shingle_words, keep=[id_col]), "simhashes")
    named = _grouped_fingerprints(prints, id_col, max_bits)
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return prints.join(named.select("simhash", "root").join(least, "root").drop("root"), "simhash")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with the smallest ``doc_id``. Where
    rows share that id and fingerprint, one of them stays."""
    names = [f"c{k}" for k in range(len(docs.columns))]  # safe for columns named like those added here
    id_col, text_col = (names[docs.columns.index(c)] for c in ("doc_id", "text"))
    rows = materialize(with_simhash(docs.toDF(*names), shingle_words, text_col), "documents_with_simhash")
    named = _grouped_fingerprints(rows, id_col, max_bits)
    chosen = named.groupBy("root").agg(
        F.min(F.struct(F.col("least_id").isNull(), "least_id", F.col("simhash").alias("print"))).alias("first")).select("first.*")
    mine = (rows[id_col].eqNullSafe(chosen["least_id"])) & (rows["simhash"] == chosen["print"])
    return rows.join(chosen, mine, "left_semi").dropDuplicates([id_col, "simhash"]).select(*names).toDF(*docs.columns)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near duplicates that it belongs to."""
    groups = near_duplicate_groups(read_documents(spark, data_dir, "doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
