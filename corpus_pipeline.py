"""Prepares a corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, data folder) and returns the documents that remain, with their columns; the
last returns each document's place in the training sequences. Stages are written as Parquet under the
shared checkpoint folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.columns import read_documents
from leadflow.llm.language import fit_language_models, with_language
from leadflow.llm.packing import pack, with_packing_keys
from leadflow.llm.quality import keep_good_documents
from leadflow.llm.secrets import redact_secrets
from leadflow.llm.simhash import keep_one_per_group
from leadflow.session import materialize


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts that are too short, repetitive, or probably bad by the votes of all rules."""
    return keep_good_documents(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts that no language's model accepts; ``lang`` becomes the language found."""
    names = [f"c{k}" for k in range(len(docs.columns))]  # safe for columns named like those added here
    text = names[docs.columns.index("text")]
    found = with_language(docs.toDF(*names), fit_language_models(docs), text).where("accepted")
    return found.select(*[F.col("lang_pred" if c == "lang" else n).alias(c) for n, c in zip(names, docs.columns)])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets in the texts."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places the documents in training sequences."""
    return pack(with_packing_keys(docs))


STAGES = [
    ("quality rules", keep_quality),
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
