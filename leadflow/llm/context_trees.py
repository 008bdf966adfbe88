"""Scores texts with a language model by context-tree weighting, and with a plain word model beside it.

A byte is coded as eight binary decisions. For each decision, every context of zero to DEPTH bytes has a
Krichevsky-Trofimov estimate, and the estimates of all depths are mixed with the weights that the training
text itself gives them. The result is a probability for each byte, so the model gives whole texts a code
length. Where a context has not been seen, the estimate of the next shorter one takes its place.

All contexts of the training text count, so the model grows with the corpus. It is a table with a
probability for each window of DEPTH + 1 bytes that occurs anywhere. Spark deals the windows by the last two
bytes of their context: each such subtree is weighed on its own, and only its root (65,536 at most for each
decision) goes to the driver, which mixes the two top levels.

The word model counts all words and the ends of texts, and adds one to each count. Words are told apart by
64-bit hashes. Of both models the most frequent entries, MOST_WORDS and MOST_WINDOWS at most, travel to the
tasks; the rest of each text's words and windows meets the models in a join. Texts are in lower case for A
to Z; a null text is empty, and an empty text still has its end.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.columns import in_chunks, read_documents, with_text_columns
from leadflow.llm.language import is_held_out
from leadflow.session import materialize

DEPTH = 5
TOP = 2  # levels that the driver mixes
MOST_WORDS = 1 << 19
MOST_WINDOWS = 1 << 21
WORDS, BYTES = 0, 1
#: Windows that a task weighs at once, besides those of one subtree.
AT_ONCE = 1 << 20


def lowered(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass").lower()


def word_hashes(data: bytes) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.array([digest(w) for w in data.split()], np.uint64)


def byte_windows(data: bytes) -> np.ndarray:
    """For each byte and the end (a zero), it and the DEPTH bytes before it in one integer, itself lowest.
    Before the text lie zeros."""
    padded = np.zeros(len(data) + DEPTH + 1, np.uint64)
    padded[DEPTH:-1] = np.frombuffer(data, np.uint8)
    n = len(data) + 1
    out = padded[DEPTH:DEPTH + n].copy()
    for k in range(1, DEPTH + 1):
        out |= padded[DEPTH - k:DEPTH - k + n] << np.uint64(8 * k)
    return out


def corpus_counts(docs: DataFrame) -> DataFrame:
    """``kind`` (WORDS or BYTES), ``key`` and ``n``: how often each word and each window of bytes occurs in
    texts not held out. Windows that only the others have are there with zero."""
    def count(batches):
        for batch in batches:
            texts, held = (c.to_pylist() for c in batch.columns)
            for learn in (True, False):
                for chunk in in_chunks([lowered(t or "") for t, h in zip(texts, held) if (h is False) == learn]):
                    for kind, split in ((WORDS, word_hashes), (BYTES, byte_windows))[not learn:]:
                        keys, n = np.unique(np.concatenate([split(t) for t in chunk]), return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)),
                             pa.array(n * learn)], names=["kind", "key", "n"])

    return docs.select("text", "held_out").mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(
        F.sum("n").alias("n"))


# --- the mixture over context trees ---

def _log_gamma(x: np.ndarray) -> np.ndarray:
    """For x of one half and more: Stirling's series, eight steps up."""
    y, product = x + 8, x.copy()
    for k in range(1, 8):
        product *= x + k
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(product)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of so many zeros and ones under Krichevsky and Trofimov's estimator."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def _climb(keys, zeros, ones, logs, levels: int):
    """Merges sorted nodes into those whose context is a byte shorter, ``levels`` times. Returns the last
    nodes, and for each level the number of children, the weight of a node's own estimate, and its counts."""
    steps = []
    for _ in range(levels):
        keys = keys >> np.uint64(8)
        at = _starts(keys)
        sizes, keys = np.diff(at, append=len(keys)), keys[at]
        zeros, ones, split = (np.add.reduceat(x, at) for x in (zeros, ones, logs))
        alone = _log_estimate(zeros, ones)
        logs = np.logaddexp(alone, split) - math.log(2)
        steps.append((sizes, np.exp(alone - math.log(2) - logs), zeros, ones))
    return (keys, zeros, ones, logs), steps


def _chance(zeros, ones, shorter):
    """Of a one; a node that has seen nothing takes the estimate of the shorter context."""
    return np.where(zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1), shorter)


def _descend(done, left, shorter, steps):
    """From the first nodes of ``steps`` to their last children: the probability mixed so far, the weight
    left for longer contexts, and the last estimate."""
    for sizes, own, zeros, ones in reversed(steps):
        shorter = _chance(zeros, ones, shorter)
        done, left = done + left * own * shorter, left * (1 - own)
        done, left, shorter = (np.repeat(x, sizes) for x in (done, left, shorter))
    return done, left, shorter


def _decisions(keys: np.ndarray, n: np.ndarray) -> Iterator[tuple]:
    """For each of a byte's eight bits: the order in which windows belong to leaves, the size of each leaf,
    the bit by window, and the leaves with their counts and logs. A leaf's key is the byte's earlier bits behind
    a one, then the context, the newest byte first."""
    path = np.zeros(len(keys), np.uint64)
    for k in range(1, DEPTH + 1):
        path |= (keys >> np.uint64(8 * k) & np.uint64(255)) << np.uint64(8 * (DEPTH - k))
    by_path = np.argsort(path)
    for b in range(8):
        byte = (keys[by_path] & np.uint64(255)).astype(np.int64)
        earlier = (byte >> 8 - b | 1 << b).astype(np.uint8)
        order = by_path[np.argsort(earlier, kind="stable")]
        byte = (keys[order] & np.uint64(255)).astype(np.int64)
        leaf = (byte >> 8 - b | 1 << b).astype(np.uint64) << np.uint64(8 * DEPTH) | path[order]
        bit, at = byte >> 7 - b & 1, _starts(leaf)
        zeros, ones = (np.add.reduceat(n[order] * x, at).astype(float) for x in (1 - bit, bit))
        yield order, np.diff(at, append=len(leaf)), bit, (leaf[at], zeros, ones, _log_estimate(zeros, ones))


def subtree_roots(keys: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
    """Key, zeros, ones and log probability of all nodes with a context of TOP bytes."""
    return [np.concatenate(x) for x in zip(*[_climb(*leaves, DEPTH - TOP)[0] for *_, leaves in _decisions(keys, n)])]


def mix_top(keys, zeros, ones, logs) -> tuple[np.ndarray, ...]:
    """For the subtrees' roots, sorted: their keys, and what ``_descend`` brings to them."""
    if not len(keys):
        return keys, zeros, zeros, zeros
    (top, *_), steps = _climb(keys, zeros, ones, logs, TOP)
    return keys, *_descend(np.zeros(len(top)), np.ones(len(top)), np.full(len(top), 0.5), steps)


def window_logs(keys: np.ndarray, n: np.ndarray, top: tuple[np.ndarray, ...]) -> np.ndarray:
    """Log10 probability of each window's last byte after the others."""
    out = np.zeros(len(keys))
    for order, sizes, bit, leaves in _decisions(keys, n):
        (roots, *_), steps = _climb(*leaves, DEPTH - TOP)
        at = np.searchsorted(top[0], roots)
        done, left, shorter = _descend(*[x[at] for x in top[1:]], steps)
        one = np.repeat(done + left * _chance(leaves[1], leaves[2], shorter), sizes)
        out[order] += np.log10(np.where(bit, one, 1 - one))
    return out


def _by_subtree(windows: DataFrame, schema: str, work: Callable[[np.ndarray, np.ndarray], list]) -> DataFrame:
    """``work`` gets ``key`` and ``n`` of whole subtrees and returns the columns of ``schema``."""
    root = F.shiftrightunsigned("key", 8).bitwiseAND(F.lit((1 << 8 * TOP) - 1))
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches):
        held, size = [], 0

        def weigh(rows):
            if len(rows[0]):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in work(rows[0].view(np.uint64), rows[1])], names=names)

        for batch in batches:
            held.append([c.to_numpy() for c in batch.columns])
            size += batch.num_rows
            if size >= AT_ONCE:
                rows = [np.concatenate(x) for x in zip(*held)]
                cut = np.searchsorted(rows[2], rows[2][-1])  # the last subtree may go on
                yield from weigh([x[:cut] for x in rows])
                held, size = [[x[cut:] for x in rows]], 0
        if held:
            yield from weigh([np.concatenate(x) for x in zip(*held)])

    return windows.select("key", "n", root.alias("root")).repartition("root").sortWithinPartitions("root").mapInArrow(
        run, schema)


def fit_context_trees(windows: DataFrame) -> DataFrame:
    """From ``key`` and ``n`` of byte windows to ``key``, ``n`` and ``value``, the log10 probability."""
    roots = _by_subtree(windows, "key long, zeros double, ones double, logs double", lambda keys, n: [
        x.view(np.int64) if x.dtype == np.uint64 else x for x in subtree_roots(keys, n)]).toArrow()
    key, *rest = (c.to_numpy() for c in roots.columns)
    order = np.argsort(key)
    top = windows.sparkSession.sparkContext.broadcast(mix_top(key.view(np.uint64)[order], *[x[order] for x in rest]))
    return _by_subtree(windows, "key long, n long, value double",
                       lambda keys, n: [keys.view(np.int64), n, window_logs(keys, n, top.value)])


# --- both models over a table ---

class Lookup:
    """Values by 64-bit key. Each key has one slot; those that find it taken are in a further table."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        """Later keys are found faster."""
        self.shift = np.uint64(63 - max(1, len(keys)).bit_length())
        self.keys = np.full(1 << 64 - int(self.shift), ~np.uint64(0))
        self.values = np.zeros(len(self.keys), np.float64)
        slots = self._slots(keys)
        self.keys[slots] = keys
        won = self.keys[slots] == keys
        self.values[slots[won]] = values[won]
        self.more = None if won.all() else Lookup(keys[~won], values[~won])

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def total(self, keys: np.ndarray) -> tuple[float, np.ndarray]:
        """The sum of the values of the keys that are here, and the other keys."""
        slots = self._slots(keys)
        here = self.keys[slots] == keys
        found, others = float(self.values[slots[here]].sum()), keys[~here]
        if self.more is None or not len(others):
            return found, others
        more, others = self.more.total(others)
        return found + more, others


#: Entries are told apart by how often they occur, in powers of two.
SIZE = "floor(log2(n + 1))"


def _frequent(model: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys and values of the entries of at least a certain SIZE (third), ``most`` at most, the rarest first."""
    sizes = model.groupBy(F.expr(SIZE).alias("size")).count().collect()
    least, room = 64, most
    for size, count in sorted(((r["size"], r["count"]) for r in sizes), reverse=True):
        if (room := room - count) < 0:
            break
        least = size
    found = model.where(F.expr(SIZE) >= least).select("key", "n", "value").toArrow()
    order = np.argsort(found["n"].to_numpy())
    return found["key"].to_numpy().view(np.uint64)[order], found["value"].to_numpy()[order], least


def score_texts(docs: DataFrame, most_words: int = MOST_WORDS, most_windows: int = MOST_WINDOWS) -> DataFrame:
    """``docs`` has ``doc_id``, ``text`` and ``held_out``; both models learn from the rows not held out."""
    counts = materialize(corpus_counts(docs), "corpus_counts")
    words = counts.where(F.col("kind") == WORDS).select("key", "n", F.log10(F.col("n") + 1).alias("value"))
    ends = docs.where("not held_out").count()
    n_words, n_kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = n_words + ends, n_kinds + (ends > 0)
    windows = materialize(fit_context_trees(counts.where(F.col("kind") == BYTES)), "context_trees")
    *word_values, least_word = _frequent(words, most_words)
    *window_values, least_window = _frequent(windows, most_windows)
    shared = docs.sparkSession.sparkContext.broadcast((word_values, window_values))

    def prepare():
        words, windows = (Lookup(*x) for x in shared.value)

        def compute(texts):
            rows = []
            for data in map(lowered, texts):
                own = word_hashes(data)
                (logs, other_words), (score, other_windows) = words.total(own), windows.total(byte_windows(data))
                rows.append((len(own) + 1, len(own) - len(other_words), logs, score, other_words.view(np.int64),
                             other_windows.view(np.int64)))
            return list(zip(*rows)) or [[]] * 6
        return compute

    scored = materialize(with_text_columns(
        docs, "n_tokens long, n_known long, word_logs double, score double, words array<long>, windows array<long>",
        prepare, keep=["doc_id", "held_out"]).withColumn("row", F.monotonically_increasing_id()), "scored_texts")
    rare = words.where(F.expr(SIZE) < least_word).select(F.lit(WORDS).alias("kind"), "key", "value").unionAll(
        windows.where(F.expr(SIZE) < least_window).select(F.lit(BYTES), "key", "value"))
    is_word = F.col("kind") == WORDS
    others = scored.select("row", F.lit(WORDS).alias("kind"), F.explode("words").alias("key")).unionAll(
        scored.select("row", F.lit(BYTES), F.explode("windows"))).join(rare, ["kind", "key"]).groupBy("row").agg(
        F.count_if(is_word).alias("more_known"), F.sum(F.when(is_word, F.col("value"))).alias("more_logs"),
        F.sum(F.when(~is_word, F.col("value"))).alias("more_score"))
    none = F.lit(0.0)
    return scored.drop("words", "windows").join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("word_logs") + F.coalesce("more_logs", none) + math.log10(ends + 1)
         - F.col("n_tokens") * math.log10(total + kinds + 1)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", none)).alias("score"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under both models; a seventh is kept from them."""
    docs = read_documents(spark, data_dir, "doc_id", "text")
    return score_texts(docs.withColumn("held_out", is_held_out("doc_id", 7, 2)))
