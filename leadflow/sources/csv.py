"""Raw CSV scan: every cell is text, headers are trimmed, empty cells are null, and rows that are
entirely empty are dropped. An absent optional source is an empty table with the contract's
columns, so downstream jobs never special-case it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.sources.tables import TableContract, conform


def scan_raw_csv(
    spark: SparkSession,
    paths: list[str] | str | None,
    contract: TableContract | None = None,
    rename: dict[str, str] | None = None,
    with_file_name: bool = False,
) -> DataFrame:
    """Read CSV files as all-string columns.

    ``rename`` maps source headers (after trimming) to our column names. ``with_file_name`` adds
    the source file name, which file-drop ingest needs to tell exports apart.
    """
    if not paths:
        if contract is None:
            raise ValueError("an absent source needs a contract to give it columns")
        cols = list(contract.required) + [c for c, _ in contract.optional]
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in cols]))
    df = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )
    trimmed = {c: c.strip() for c in df.columns}
    rename = rename or {}
    df = df.select([F.col(f"`{c}`").alias(rename.get(t, t)) for c, t in trimmed.items()])
    data_cols = df.columns
    if with_file_name:
        df = df.withColumn("file_name", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1))
    for c in data_cols:
        df = df.withColumn(c, F.when(F.col(c) != F.lit(""), F.col(c)))
    df = df.dropna(how="all", subset=data_cols)
    return conform(df, contract) if contract else df
