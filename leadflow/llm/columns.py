"""Adds columns computed from a text column, in Arrow batches, next to whatever the table holds."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: From the texts of one batch to one list or array per new column.
Compute = Callable[[list[str]], Sequence]


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table of a data folder, or the named columns of it."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    return docs.select(*columns) if columns else docs


def in_chunks(texts: Sequence, most: int = 1 << 22) -> Iterator[list]:
    """The texts in turn, in lists of about ``most`` characters or bytes, for work that needs many times
    the memory of the text."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= most:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def with_text_columns(docs: DataFrame, schema: str, prepare: Callable[[], Compute], text_col: str = "text",
                      keep: Sequence[str] | None = None) -> DataFrame:
    """``docs``, or its columns ``keep``, with the columns of ``schema`` computed from ``text_col``.

    ``prepare`` runs once per task and returns the function for its batches, so that tables and
    compiled patterns are built once. A null text reaches it as the empty string. ``schema`` may name
    ``text_col`` itself, to rewrite the text.
    """
    added = StructType.fromDDL(schema)
    taken = {f.name.lower() for f in added.fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    read = kept + [text_col] * (text_col not in kept)
    rows = docs.select(*[f"`{c}`" for c in read])
    out = StructType([rows.schema[c] for c in kept] + added.fields)
    at = read.index(text_col)

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in added.fields]
        compute = prepare()
        for batch in batches:
            texts = [x or "" for x in batch.column(at).to_pylist()]
            new = [pa.array(v, type=t) for v, t in zip(compute(texts), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *new], names=out.names)

    return rows.mapInArrow(run, out)
