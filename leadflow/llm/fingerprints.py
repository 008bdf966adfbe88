"""Document fingerprints by context-triggered piecewise hashing.

A hash of the last seven bytes decides where a text is cut, so an insertion moves the cuts near it and
no others. Each piece gives two base-64 characters; the string of pieces is the signature. Cuts are
nested: those of block size 2^(k+1) are some of those of 2^k. A fingerprint names the smallest block
size with at most 64 cuts and carries the signatures of it and the next two sizes, so that texts of up
to about four times the length stay comparable. Likeness is one minus the edit distance (insertions and
deletions) over the total length, at the finest block size that both carry.

An empty or null text has the fingerprint ``2:::``; it is like other empty texts (1) and no others (0).
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.columns import read_documents, with_text_columns
from leadflow.session import materialize

WINDOW = 7
SMALLEST = 2  # block sizes are powers of two, from 4 bytes
MOST_CUTS = 64
SIZES = 3
ROLL = np.array([pow(0x2C1B3C6D, k + 1, 1 << 32) for k in range(WINDOW)], np.uint32)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
DIGITS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


@lru_cache(maxsize=64)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _cut_levels(data: np.ndarray) -> np.ndarray:
    """For each byte, the largest k for which a block of size 2^k ends there."""
    padded = np.zeros(len(data) + WINDOW - 1, np.uint32)
    padded[WINDOW - 1:] = data
    h = np.zeros(len(data), np.uint32)
    for k in range(WINDOW):
        h += padded[k:k + len(data)] * ROLL[k]
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x85EBCA6B)
    h ^= h >> np.uint32(13)
    return np.bitwise_count((h & -h) - np.uint32(1))


def fingerprint(text: str) -> str:
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return f"{SMALLEST}" + ":" * SIZES
    levels = _cut_levels(data)
    cuts = np.bincount(levels, minlength=34)[::-1].cumsum()[::-1]
    first = SMALLEST + int((cuts[SMALLEST:] > MOST_CUTS).sum())
    room = 1 << max(12, (len(data) + 1).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers(BASE, room)[:len(data)], out=sums[1:])
    parts = [str(first)]
    for level in range(first, first + SIZES):
        ends = np.flatnonzero(levels >= level) + 1
        if not len(ends) or ends[-1] != len(data):
            ends = np.append(ends, len(data))
        starts = np.concatenate(([0], ends[:-1]))
        piece = (sums[ends] - sums[starts]) * _powers(INVERSE, room)[starts]
        piece ^= piece >> np.uint64(29)
        piece *= np.uint64(0xBF58476D1CE4E5B9)
        digits = np.stack([piece >> np.uint64(58), (piece >> np.uint64(52)) & np.uint64(63)], axis=1)
        parts.append(DIGITS[digits.ravel().astype(np.int64)].tobytes().decode())
    return ":".join(parts)


def _common(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, one machine word or big integer per step."""
    where: dict[str, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for y in b:
        if hit := row & where.get(y, 0):
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def likeness(a: str, b: str) -> float:
    """0 to 1; 0 as well where the block sizes are too far apart to compare."""
    if a == b:
        return 1.0
    (x, *left), (y, *right) = a.split(":"), b.split(":")
    at = max(int(x), int(y))
    if at - min(int(x), int(y)) >= SIZES:
        return 0.0
    one, two = left[at - int(x)], right[at - int(y)]
    pieces = [[s[i:i + 2] for i in range(0, len(s), 2)] for s in (one, two)]
    total = len(pieces[0]) + len(pieces[1])
    return 2 * _common(*pieces) / total if total else 1.0


def with_fingerprints(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a ``fingerprint`` column."""
    return with_text_columns(docs, "fingerprint string", lambda: lambda texts: [[fingerprint(x) for x in texts]],
                             text_col)


# --- robustness of the fingerprints against a half-replaced text ---

RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")
NAMES = [f.split()[0] for f in RESULT.split(", ")]


def _compared(doc_id: int | None, text: str, own: str, after: str, after_print: str) -> tuple:
    half = len(text) // 2
    edited = text[:len(text) - half] + after[:half]
    edited_print = fingerprint(edited)
    sha = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return doc_id, len(text), sha, own, edited_print, likeness(own, edited_print), likeness(own, after_print)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints each text and an edited form of it, whose second half gives way to the start of the
    next document by ascending ``doc_id`` (after the last: the first).

    Texts are dealt out once, by ranges of ``doc_id``, and each task compares neighbours as it reads
    them. What it can't see, the document after its last, is one row per task: those rows go through
    a written table and are finished by a join on the task's number. Null ids come first; rows of
    equal id follow by text.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(f"{RESULT}, part int, first_text string, last_text string"))
    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id")

    def run(batches):
        from pyspark import TaskContext

        part, last, first = TaskContext.get().partitionId(), None, None
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = fingerprint(text)
                if last:
                    rows.append((*_compared(*last, text, own), part, first, None))
                    first = None
                else:
                    first = text
                last = doc_id, text, own
                if len(rows) == 1000:
                    yield _batch(rows, schema)
                    rows = []
            if rows:
                yield _batch(rows, schema)
        if last:
            yield _batch([(last[0], None, None, last[2], None, None, None, part, first, last[1])], schema)

    done = materialize(ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        run, f"{RESULT}, part int, first_text string, last_text string"), "compared_fingerprints")
    heads = done.where("first_text is not null").select("part", F.col("first_text").alias("next_text"))
    # One narrow row per task.
    order = Window.orderBy("part")
    ends = done.where("last_text is not null").select("part").withColumn(
        "next_part", F.coalesce(F.lead("part").over(order), F.first("part").over(order)))
    open_rows = done.where("last_text is not null").select("doc_id", "last_text", "part").join(ends, "part").join(
        heads.withColumnRenamed("part", "next_part"), "next_part").select("doc_id", "last_text", "next_text")

    def finish(batches):
        short = pa.schema(list(schema)[:len(NAMES)])
        for batch in batches:
            for doc_id, text, after in zip(*(c.to_pylist() for c in batch.columns)):
                yield _batch([_compared(doc_id, text, fingerprint(text), after, fingerprint(after))], short)

    return done.where("last_text is null").select(*NAMES).unionByName(open_rows.mapInArrow(finish, RESULT))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint, that of its edited text, and how alike they are."""
    return compare_with_edits(read_documents(spark, data_dir, "doc_id", "text"))
