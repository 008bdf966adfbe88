"""Invoice drops as a stream.

The drop manifest is read with Structured Streaming in arrival order; each micro-batch runs the
same triage and append-if-unseen rules as the batch job against the state left by earlier
micro-batches. State lives in written tables, one partition per micro-batch id:

* ``manifest/batch_id=N``: the triage of batch N, with content hashes (duplicates across batches);
* ``store/batch_id=N``: lines first added by batch N (the append-only store is their union);
* ``ingest_log/batch_id=N``: month totals reported by batch N's loaded files.

A replayed micro-batch overwrites its own partitions and reads only earlier ones, so a restart
after a stop neither loses nor doubles a line. No watermark is used: a late file is processed
whenever it arrives.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import invoices as I
from leadflow.session import path_exists, work_path
from leadflow.settings import DEFAULT_SETTINGS, Settings
from leadflow.sources.tables import empty_table, read_table

MANIFEST_SCHEMA = "file_name string, dropped_at timestamp_ntz, mime_type string, size_bytes bigint, header_line string"


def _earlier(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """What earlier micro-batches wrote. State that is there but can't be read stops the batch."""
    if not path_exists(spark, path):
        return empty_table(spark, schema + ", batch_id bigint")
    return spark.read.parquet(path).filter(F.col("batch_id") < batch_id)


def process_drop_batch(drops: DataFrame, batch_id: int, lines: DataFrame, state_root: str,
                       s: Settings = DEFAULT_SETTINGS) -> None:
    """Triage one micro-batch of drops and append its unseen lines to the store."""
    spark = drops.sparkSession
    root = state_root.rstrip("/")
    seen = _earlier(spark, f"{root}/manifest", batch_id, "content_hash string, status string").filter(
        F.col("status") == "loaded")
    contents = I.file_contents(lines.join(drops.select("file_name").distinct(), "file_name", "left_semi"))
    triage = I.triage_drop_files(drops, contents, seen_hashes=seen)
    triage.write.mode("overwrite").parquet(f"{root}/manifest/batch_id={batch_id}")
    triage = spark.read.parquet(f"{root}/manifest/batch_id={batch_id}")
    loaded = I.loaded_lines(triage, contents, s)
    stored_keys = _earlier(spark, f"{root}/store", batch_id, "invoice_id string, item_code string").select(
        "invoice_id", "item_code")
    new = I.invoice_store(loaded).join(stored_keys, ["invoice_id", "item_code"], "left_anti")
    new.write.mode("overwrite").parquet(f"{root}/store/batch_id={batch_id}")
    I.drop_month_totals(loaded).write.mode("overwrite").parquet(f"{root}/ingest_log/batch_id={batch_id}")


def land_manifest(spark: SparkSession, data_dir: str, landing: str) -> None:
    """Write the drop manifest as source files in arrival order, one file per drop month, so the
    stream sees it as files arriving over time."""
    drops = I.unique_drops(read_table(spark, data_dir, "drop_files")).select(
        "file_name", "dropped_at", "mime_type", "size_bytes", "header_line").withColumn(
        "_m", F.date_format("dropped_at", "yyyy-MM"))
    months = sorted(r["_m"] for r in drops.select("_m").distinct().collect())  # calendar-bounded
    for i, m in enumerate(months):
        drops.filter(F.col("_m") == m).drop("_m").coalesce(1).write.mode("overwrite").parquet(
            f"{landing}/part={i:05d}")


def run_stream(spark: SparkSession, source_dir: str, data_dir: str, state_root: str, checkpoint: str,
               s: Settings = DEFAULT_SETTINGS, files_per_batch: int = 4) -> None:
    """Process every manifest file available now, one micro-batch per ``files_per_batch`` files."""
    lines = read_table(spark, data_dir, "invoice_lines")
    stream = (spark.readStream.schema(MANIFEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(source_dir))
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: process_drop_batch(df, bid, lines, state_root, s))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def stream_invoice_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drop stream over the manifest of a data folder and return the final store."""
    root = work_path(spark, "leadflow-stream", uuid.uuid4().hex)
    land_manifest(spark, data_dir, f"{root}/landing")
    run_stream(spark, f"{root}/landing", data_dir, f"{root}/state", f"{root}/checkpoint")
    store = spark.read.parquet(f"{root}/state/store")
    return store.select("invoice_id", "item_code", "file_name", "line_no", "loaded_on")
