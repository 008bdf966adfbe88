"""What the lead sync writes is what it acknowledges."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from leadflow.functions.dates import parse_date
from leadflow.functions.text import slug
from leadflow.operators import revisions as R
from leadflow.plans.revisions import LEDGER, SyncLockError, lead_sync, one_writer, run_lead_sync


def test_next_edit_of_an_updated_lead_is_no_conflict(spark, mid_dir):
    sync = lead_sync(spark, mid_dir)
    updated = sync.decisions.where("outcome = 'UPDATE' or outcome = 'IGNORE' and s_checksum is not null").select("row_id")
    acks = R.acknowledgements(sync.decisions).join(updated, "row_id").select("lead_id", "base_checksum", "synced_revision")
    stored = R.stored_rows(sync.snapshot)
    pairs = R.with_stored(acks.withColumn("revision", F.col("synced_revision") + 1), stored)
    assert {r["action"] for r in pairs.select(R.action_expr().alias("action")).collect()} == {"UPDATE"}


def test_later_runs_build_on_earlier_ones(spark, small_dir, tmp_path):
    """A repeated run changes nothing; a corrected row is merged into what the first run left and closes its error."""
    day = tmp_path / "day2"
    day.mkdir()
    for table in os.listdir(small_dir):
        if table != "lead_submissions.parquet":
            (day / table).symlink_to(os.path.join(small_dir, table))
    root = str(tmp_path / "sync")
    tables = run_lead_sync(spark, small_dir, root)
    first = tables.newest("leads")
    assert len(run_lead_sync(spark, small_dir, root).commits()) == 1

    failed = R.open_errors(tables.read("error_ledger", LEDGER)).select("row_id").distinct()
    subs = spark.read.parquet(f"{small_dir}/lead_submissions.parquet")
    # Made-up corrections: a valid row under the id of each lead that failed, as a new lead or over the stored version.
    good = lead_sync(spark, small_dir).decisions.where("outcome in ('APPEND', 'UPDATE')").select("row_id").first()[0]
    typed = subs.where(F.col("row_id") == good).drop("row_id", "lead_id", "revision", "base_checksum", "duplicate_reason")
    fixed = subs.join(failed, "row_id").select(
        "row_id", "lead_id", F.lit(1000).alias("revision"), F.lit(None).cast("string").alias("base_checksum"),
        F.lit("same family").alias("duplicate_reason")).crossJoin(typed)
    subs.join(failed, "row_id", "left_anti").unionByName(fixed).write.parquet(str(day / "lead_submissions.parquet"))
    n = fixed.select("lead_id").distinct().count()
    assert n > 0

    tables = run_lead_sync(spark, str(day), root)
    assert len(tables.commits()) == 2
    assert R.open_errors(tables.read("error_ledger", LEDGER)).count() == 0
    assert tables.newest("leads").where("revision = 1000").count() == n
    assert tables.newest("acks").count() == fixed.count()
    # Leads that nobody sent again stay as the first run left them.
    untouched = lambda leads: leads.join(fixed.select("lead_id"), "lead_id", "left_anti")
    assert untouched(first).exceptAll(untouched(tables.newest("leads"))).count() == 0


def test_only_a_time_may_follow_a_date(spark):
    texts = ["04/01/2026", "04/01/2026 09:30", "2026-1-4 9:30:00", "04/01/2026 hôm qua", "04/01/2026x"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    assert [r["d"] is not None for r in rows.orderBy("k").select(parse_date(F.col("t")).alias("d")).collect()] == [True, True, True, False, False]


def test_composed_and_decomposed_names_share_an_id(spark):
    import unicodedata

    name = "Ngọc Trâm"
    rows = spark.createDataFrame([(unicodedata.normalize(f, name),) for f in ("NFC", "NFD")], "n string")
    assert {r["s"] for r in rows.select(slug(F.col("n")).alias("s")).collect()} == {"ngoc_tram"}


def test_an_expired_lock_stops_nobody(spark, tmp_path):
    with one_writer(spark, str(tmp_path)):
        with pytest.raises(SyncLockError), one_writer(spark, str(tmp_path)):
            pass
        with one_writer(spark, str(tmp_path), lock_hours=-1):
            pass
    with one_writer(spark, str(tmp_path)):
        pass
