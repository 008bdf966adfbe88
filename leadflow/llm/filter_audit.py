"""How five text filters interact: what each removes, in every order in which they can run.

A text fails a fixed set of the filters, so a corpus comes down to one row of counts per part and set of failures. In
a given order the text is removed at the least position among the filters that it fails. That is a product of two
matrices in which minimum takes the place of the sum: failures by filter, with the positions of each filter by order.
The resulting step says where to add a text's weight, for all 120 orders at once.

Filters, on words that are runs of anything but ASCII white space:

* A: under 200 words
* B: less than half of the words are distinct
* C: over 2 % of the characters are letters A to Z
* D: holds one of ``#$%&*|``
* E: another document with a smaller id has the same text

A null text counts as empty. A null id is neither smaller nor larger than another, so such a row never fails E.
"""

from __future__ import annotations

import hashlib
import re
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.columns import read_documents, with_text_columns
from leadflow.session import materialize

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
LEAST_WORDS = 200
LEAST_DISTINCT = 50  # per cent of the words
MOST_CAPITALS = 2  # per cent of the characters
MARKS = re.compile(r"[#$%&*|]")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def failures(text: str) -> int:
    """The filters A to D that a text fails, one bit each."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    fails = (len(words) < LEAST_WORDS, 100 * len(set(words)) < LEAST_DISTINCT * len(words),
             100 * capitals > MOST_CAPITALS * len(text), MARKS.search(text) is not None)
    return sum(1 << k for k, failed in enumerate(fails) if failed)


def _judge(texts: list[str]) -> list[list]:
    return [[failures(t) for t in texts],
            [hashlib.blake2b(t.encode("utf-8", "surrogatepass"), digest_size=16).digest() for t in texts]]


ORDERS = np.array(list(permutations(range(len(FILTERS)))))
#: By order and filter: the step at which the filter runs.
POSITIONS = np.argsort(ORDERS, axis=1)
#: By set of failures and filter.
FAILS = np.arange(1 << len(FILTERS))[:, None] >> np.arange(len(FILTERS)) & 1 == 1
#: By set of failures and order: the step that removes the text, one after the last if none does.
REMOVED_AT = np.where(FAILS[:, None], POSITIONS, len(FILTERS)).min(2)


def tally(weights: np.ndarray) -> dict[str, np.ndarray]:
    """Counts by order and step, from ``weights``: by set of failures, the documents, good and toxic ones."""
    orders, steps = np.arange(len(ORDERS)), len(FILTERS)
    removed = np.zeros((len(ORDERS), steps + 1, weights.shape[1]), np.int64)
    np.add.at(removed, (np.broadcast_to(orders, REMOVED_AT.shape), REMOVED_AT), weights[:, None])
    removed, n = removed[:, :steps], weights[:, 0]
    earlier = FAILS[:, ORDERS] & (REMOVED_AT[:, :, None] < np.arange(steps))
    by_filter = removed[orders[:, None], POSITIONS, 0].sum(0)
    return {
        "kept": n.sum() - removed[:, :, 0].cumsum(1), "removed": removed[:, :, 0],
        "redundant": np.tensordot(n, earlier, 1), "unique_fails": n[1 << ORDERS],
        "good_lost": removed[:, :, 1], "toxic_lost": removed[:, :, 2], "shapley": by_filter[ORDERS],
    }


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``part`` (``source``, null as empty) and set of failures ``fails``: documents ``n``, and how many are labelled
    ``good`` (quality 1) and ``toxic``. Of several labels of a document, one such is enough."""
    judged = with_text_columns(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text"),
                               "fails int, text_hash binary", lambda: _judge, keep=["doc_id", "part"])
    judged = materialize(judged, "judged_texts")
    marked = labels.groupBy("doc_id").agg(*[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name)
                                            for c, name in (("quality", "good"), ("toxic", "toxic"))])
    first = judged.groupBy("text_hash").agg(F.min("doc_id").alias("first_id")).where("first_id is not null")
    # The id is part of the key, so that a text with very many copies doesn't end up in one task.
    firsts = first.select("text_hash", F.col("first_id").alias("doc_id"), F.lit(0).alias("copy"))
    rows = judged.join(firsts, ["text_hash", "doc_id"], "left").join(marked, "doc_id", "left")
    copy = F.when(F.col("copy").isNull() & F.col("doc_id").isNotNull(), COPY).otherwise(0)
    return rows.groupBy("part", (F.col("fails") + copy).alias("fails")).agg(
        F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order and step, 600 rows a part: ``kept`` after the step and ``removed`` in it, ``redundant`` (fail its
    filter but are gone already), ``unique_fails`` (fail its filter only), ``good_lost`` and ``toxic_lost`` (removed
    here), and ``shapley`` (removed by its filter, summed over all orders)."""
    names = ["".join(FILTERS[k] for k in order) for order in ORDERS]

    def audit(counts: pd.DataFrame) -> pd.DataFrame:
        weights = np.zeros((len(FAILS), 3), np.int64)
        weights[counts["fails"]] = counts[["n", "good", "toxic"]]
        return pd.DataFrame({"part": counts["part"].iloc[0], "filter_order": np.repeat(names, len(FILTERS)),
                             "step": np.tile(np.arange(1, len(FILTERS) + 1), len(names)),
                             **{name: values.ravel() for name, values in tally(weights).items()}})

    return failure_counts(docs, labels).groupBy("part").applyInPandas(
        audit, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
               "good_lost long, toxic_lost long, shapley long")


def audit_document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents, by source."""
    return audit_filters(read_documents(spark, data_dir, "doc_id", "source", "text"),
                         spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
