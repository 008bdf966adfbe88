"""Near-duplicate documents by b-bit MinHash.

Two texts link when their sets of three-word shingles overlap enough (Jaccard similarity, 0.85 here). Each set is
reduced to 252 minimum hashes. Sets that agree in a whole band of seven are candidates; a pair right at 0.85 shares none
of the 36 bands once in a million times. Of each minimum only the two lowest bits are kept, packed as bit planes:
the share of equal ones, corrected for those that are equal by chance, estimates the similarity and drops most
candidates. The rest is confirmed on the full sets.

Only groups are wanted, so most pairs within a band need no look. First all texts of a band are compared with two of
them. What links belongs together from then on, and only pairs across the groups so found are compared, if they share one
of the shingles that tell them apart from the rest of the band. Equal sets are one node from the start, however many
copies there are.

Words are runs of anything but ASCII white space, and letters A to Z lose their case. A text of one or two words is one
shingle. One without words has an empty set and links with nothing.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.columns import read_documents, with_text_columns
from leadflow.operators.components import connected_components
from leadflow.session import materialize

SHINGLE_WORDS = 3
LEAST_PERCENT = 85
BANDS, BAND_SIZE = 36, 7
MINIMA = BANDS * BAND_SIZE
#: Estimates that are lower than the wanted similarity by this many standard deviations rule a pair out.
MARGIN = 5.5
BLOCK_TEXTS = 1000
#: An odd factor for each minimum hash; the first ones also serve the words of a shingle.
FACTORS = np.random.default_rng(7).integers(1 << 63, size=MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLANES = 2
PLANE_LONGS = -(-MINIMA // 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


def shingle_set(text: str) -> np.ndarray:
    """The distinct shingles as ascending 64-bit hashes."""
    digest = xxhash.xxh64_intdigest
    words = np.array([digest(w) for w in text.encode("utf-8", "surrogatepass").lower().split()], np.uint64)
    size = min(SHINGLE_WORDS, len(words))
    return np.unique(_mixed(sum(words[k:len(words) - size + 1 + k] * FACTORS[k] for k in range(size)))) if size else words


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per band, and the lowest bits of the minima as PLANES bit planes of PLANE_LONGS numbers each."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), 512):
        np.minimum(least, (shingles[k:k + 512, None] * FACTORS).min(0), out=least)
    least = _mixed(least)
    bands = (least.reshape(BANDS, BAND_SIZE) * FACTORS[:BAND_SIZE]).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    bits = np.zeros((PLANES, PLANE_LONGS * 64), np.uint8)
    bits[:, :MINIMA] = least >> np.arange(PLANES, dtype=np.uint64)[:, None] & np.uint64(1)
    return _mixed(bands).view(np.int64), np.packbits(bits, axis=1).view(np.int64).ravel()


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63)


def _signatures(texts: list[str]) -> list[list]:
    sets = [shingle_set(t) for t in texts]
    bands, planes = zip(*map(signature, sets)) if sets else ((), ())
    return [[len(s) for s in sets], [_set_id(s) for s in sets], list(bands), list(planes)]


def _sets(texts: list[str]) -> list[list]:
    sets = [shingle_set(t) for t in texts]
    return [[_set_id(s) for s in sets], [s.view(np.int64) for s in sets]]


def estimated_similarity(a: str, b: str) -> Column:
    """From two columns of bit planes. Unequal minima have equal low bits once in two to the power of PLANES."""
    bits = lambda plane, k: F.get(a, F.lit(plane * PLANE_LONGS + k)).bitwiseXOR(F.get(b, F.lit(plane * PLANE_LONGS + k)))
    unequal = F.lit(0)
    for k in range(PLANE_LONGS):
        differs = bits(0, k)
        for plane in range(1, PLANES):
            differs = differs.bitwiseOR(bits(plane, k))
        unequal += F.bit_count(differs)
    return 1 - unequal / MINIMA / (1 - 0.5 ** PLANES)


def _may_link(a: str, b: str, percent: int) -> Column:
    """False only for pairs of nodes that are surely less alike, by their sizes or by the estimate."""
    chance, wanted = 0.5 ** PLANES, percent / 100
    equal = wanted + (1 - wanted) * chance
    spread = (equal * (1 - equal) / MINIMA) ** 0.5 / (1 - chance)
    sizes = F.least(f"{a}.n_shingles", f"{b}.n_shingles") * 100 >= F.greatest(f"{a}.n_shingles", f"{b}.n_shingles") * percent
    return sizes & (estimated_similarity(f"{a}.planes", f"{b}.planes") >= wanted - MARGIN * spread)


def _linked(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs of nodes ``a``, ``b`` that link: first by the estimate, then by their full sets."""
    marks = F.struct("node", "n_shingles", "planes")
    pairs = pairs.join(nodes.select(F.col("node").alias("a"), marks.alias("x")), "a").join(
        nodes.select(F.col("node").alias("b"), marks.alias("y")), "b").where(_may_link("x", "y", percent)).select("a", "b")
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.withColumn("shared", shared).where(
        F.col("shared") * 100 >= (F.size("set_a") + F.size("set_b") - F.col("shared")) * percent).select("a", "b")


def _early_shingles(texts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``texts`` (``node``, ``root``, ``centre``) with the ``size`` of their sets and, row by row, the shingles that come early
    in them, with their ``place``. Texts with the same centre share one order: first the shingles that the centre lacks, from
    rare to frequent ones, then the rest. A shingle that no other such text has takes its place but is left out."""
    both = texts.join(sets.toDF("node", "own"), "node").join(sets.toDF("centre", "first"), "centre")
    both = materialize(both.select("node", "root", "centre", F.size("own").alias("size"),
                                   F.array_except("own", "first").alias("extra"), F.array_intersect("own", "first").alias("usual")),
                       "shingles_by_centre")
    extra = both.select("node", "centre", F.explode("extra").alias("shingle"))
    often = extra.groupBy("centre", "shingle").agg(F.count("*").alias("n")).where("n > 1")
    often = extra.join(often, ["centre", "shingle"]).groupBy("node", "centre").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle")))["shingle"].alias("often"))
    ordered = F.concat(F.coalesce("often", F.array().cast("array<long>")), "usual")
    alone = F.col("size") - F.size("ordered")
    most = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1 - alone
    return both.join(often, ["node", "centre"], "left").withColumn("ordered", ordered).select(
        "node", "root", "centre", "size", alone.alias("alone"),
        F.posexplode(F.slice("ordered", 1, F.greatest(most, F.lit(0)).cast("int"))).alias("place", "shingle")).withColumn(
        "place", F.col("place") + F.col("alone")).drop("alone")


def _across_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs ``a``, ``b`` whose texts share a band but are in different groups (``root``) so far.

    Two texts that link lack few of each other's shingles. In whatever order both put theirs, the first one that they
    share therefore comes early in both, and only texts that share such an early shingle are compared. With rare
    shingles first, few others do. In bands of up to three texts all pairs are known already."""
    mixed = members.groupBy("band").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.count("*").alias("n")).where(
        "x < y and n > 3").select("band")
    texts = members.join(mixed, "band").select("node", "root", "centre").distinct()
    early = materialize(_early_shingles(texts, sets, percent), "early_shingles")
    shared = early.groupBy("centre", "shingle").agg(
        F.min(F.struct("node", "root"))["root"].alias("home"), F.min("root").alias("x"), F.max("root").alias("y"),
        F.count("*").alias("n")).where("x < y").select("centre", "shingle", "home", F.ceil(F.col("n") / BLOCK_TEXTS).alias("blocks"))
    rows = early.join(shared, ["centre", "shingle"])
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    # Texts outside one of the groups are compared with all, in blocks that bound a task.
    x = rows.where("root != home").select("*", block.alias("i")).select("*", blocks.alias("j")).alias("x")
    y = rows.select("*", block.alias("j")).select("*", blocks.alias("i")).alias("y")
    once = (F.col("y.root") == F.col("y.home")) | (F.col("x.node") < F.col("y.node"))
    common = F.ceil((F.col("x.size") + F.col("y.size")) * percent / (100 + percent))
    near = [F.col(f"{t}.place") <= F.col(f"{t}.size") - common for t in "xy"]
    same_block = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("centre", "shingle", "i", "j")]
    return x.join(y, [*same_block, F.col("x.root") != F.col("y.root"), once, *near]).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def _linked_nodes(docs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``root``, which names its group, for the nodes with a link."""
    bands = nodes.select("node", F.explode("bands").alias("band"))
    sizes = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(bands.join(sizes, "band"), "minhash_bands")
    # The text that shares most is likely the one that the others were made from.
    ranked = shared.join(shared.groupBy("node").agg(F.sum("n").alias("weight")), "node").groupBy("band").agg(
        F.max(F.struct("weight", "node"))["node"].alias("centre"), F.min(F.struct("weight", "node"))["node"].alias("edge"))
    shared = materialize(shared.join(ranked, "band"), "band_centres")
    wanted = nodes.join(shared.select("node").distinct(), "node", "left_semi").select("first.*")
    texts = docs.join(wanted, docs["text_key"].eqNullSafe(wanted["text_key"]) & docs["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi")
    sets = materialize(with_text_columns(texts, "node long, shingles array<long>", lambda: _sets, keep=[]), "shingle_sets")

    pairs = shared.select(F.col("node").alias("a"), F.explode(F.array("centre", "edge")).alias("b")).where("a != b").distinct()
    roots = materialize(connected_components(_linked(pairs, nodes, sets, percent)), "first_groups")
    members = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    more = materialize(_linked(_across_groups(members, sets, percent), nodes, sets, percent), "further_links")
    if more.isEmpty():
        return roots
    return connected_components(more.union(roots.select("node", "root")))


def near_duplicate_groups(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    links reach from it. A null id never names a group, unless all ids in it are null."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    prints = materialize(with_text_columns(
        docs, "n_shingles long, node long, bands array<long>, planes array<long>", lambda: _signatures,
        keep=["doc_id", "text_key"]), "minhashes")
    nodes = materialize(prints.where("n_shingles > 0").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first"),
        *[F.first(c).alias(c) for c in ("n_shingles", "bands", "planes")]), "minhash_nodes")
    named = nodes.select("node", F.col("first.doc_id").alias("least_id")).join(
        _linked_nodes(docs, nodes, least_percent), "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = materialize(named, "named_nodes")
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    # Written first, so that Spark can split the join where very many documents share a node.
    named = materialize(named.join(least, "root").select("node", "component_id"), "node_groups")
    rows = prints.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
    return rows.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, of which the one with the smallest id is kept."""
    return near_duplicate_groups(read_documents(spark, data_dir, "doc_id", "text")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
