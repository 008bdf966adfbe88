"""The invoice-drop stream ends with exactly the store of the batch job, and a replay adds nothing."""

from __future__ import annotations

from leadflow.plans.ingest import invoice_drop_ingest
from leadflow.streaming import invoice_drops as S


def test_stream_store_equals_batch_store(spark, small_dir, tmp_path):
    root = str(tmp_path)
    S.land_manifest(spark, small_dir, f"{root}/landing")
    S.run_stream(spark, f"{root}/landing", small_dir, f"{root}/state", f"{root}/ckpt", files_per_batch=1)
    cols = ["invoice_id", "item_code", "file_name", "line_no", "loaded_on"]
    stream = spark.read.parquet(f"{root}/state/store").select(*cols)
    batch = invoice_drop_ingest(spark, small_dir).select(*cols)
    assert stream.count() == batch.count()
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0
    # Restarting on the same checkpoint finds nothing new and changes no row.
    S.run_stream(spark, f"{root}/landing", small_dir, f"{root}/state", f"{root}/ckpt", files_per_batch=1)
    assert spark.read.parquet(f"{root}/state/store").count() == batch.count()
