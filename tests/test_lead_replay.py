"""The one-pass merge of many submission batches equals merging them one after another."""

from __future__ import annotations

from contextlib import redirect_stdout
from io import StringIO

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadflow.operators import revisions as R
from leadflow.operators.standardize import stage_leads
from leadflow.plans import revisions
from leadflow.session import materialize
from leadflow.settings import LEAD_FIELDS
from leadflow.sources.tables import read_table
from leadflow.streaming import lead_revisions as LS

COLUMNS = ("row_id", "lead_id", "customer_name", "phone_raw", "lead_date_raw", "status", "source", "revision", "agent_id")


@pytest.fixture(scope="module")
def tables(spark, mid_dir):
    return {n: read_table(spark, mid_dir, n) for n in ("lead_rows", "lead_submissions", "sales_agents", "catalog_values", "label_aliases")}


def crowded(tables):
    """Few batches, and many submissions of the same leads, phones and days (made up from the given ones)."""
    subs = tables["lead_submissions"].where("upper(trim(sync_status)) = 'READY'")
    valid = subs.where("customer_name is not null and phone_raw is not null")
    again = valid.withColumn("row_id", F.col("row_id") + 10**9).withColumn("revision", F.col("revision") + 1).withColumn(
        "base_checksum", F.when(F.col("row_id") % 5 == 0, F.lit("stale")))
    others = valid.withColumn("row_id", F.col("row_id") + 2 * 10**9).withColumn("lead_id", F.concat("lead_id", F.lit("x")))
    subs = subs.unionByName(again).unionByName(others)
    return subs.withColumn("batch_id", F.nullif(F.pmod(F.xxhash64("row_id"), F.lit(3)).cast("string"), F.lit("0")))


def test_equals_one_merge_per_batch(spark, tables, tmp_path):
    subs = materialize(crowded(tables), "crowded_submissions")
    small = [tables[n] for n in ("sales_agents", "catalog_values", "label_aliases")]
    leads = tables["lead_rows"]
    order = subs.groupBy("batch_id").agg(F.min("updated_at").alias("t")).collect()
    plain = {}
    for batch in sorted(order, key=lambda r: (r["batch_id"] is None, r["t"], r["batch_id"])):
        mine = subs.where(F.col("batch_id").eqNullSafe(batch["batch_id"]))
        d = materialize(R.decisions(mine, leads, stage_leads(leads, small[2]), *small), "plain_decisions")
        plain |= {r["row_id"]: r["outcome"] for r in d.where("_winner").collect()}
        leads = materialize(R.merged_snapshot(leads, d), "plain_leads")
    state = str(tmp_path / "state")
    assert LS.process_submissions(subs, state, tables["lead_rows"], *small) == len(order)
    assert LS.process_submissions(subs, state, tables["lead_rows"], *small) == 0
    log = LS.CommittedTables(spark, state)
    got = {r["row_id"]: r for r in LS.lead_outcomes(log).collect()}
    same = {"ERROR": "REJECT", "DUPLICATE": "REJECT"}
    assert {k: r["action"] for k, r in got.items()} == {k: same.get(v, v) for k, v in plain.items()}
    assert {"APPEND", "UPDATE", "IGNORE", "CONFLICT", "REJECT"} == {r["action"] for r in got.values()}
    merged = LS.current_leads(tables["lead_rows"], log).select(*COLUMNS)
    assert merged.exceptAll(leads.select(*COLUMNS)).isEmpty() and leads.select(*COLUMNS).exceptAll(merged).isEmpty()
    # An acknowledged sender who edits the lead again is never in conflict while the stored row is the same.
    stored = {r["_slid"]: r["s_checksum"] for r in R.stored_rows(LS.current_leads(tables["lead_rows"], log)).collect()}
    newest = {r["lead_id"]: r for r in LS.L.with_resolution(log.read("outcomes", LS.OUTCOMES)).where("action = 'UPDATE' or action = 'APPEND'")
              .orderBy("commit", F.col("batch_start").asc_nulls_last(), "batch").collect()}
    assert newest and all(stored[k] == r["base_checksum"] for k, r in newest.items())
    assert all(got[r["resolved_by"]]["lead_id"] == r["lead_id"] for r in got.values() if r["resolved_by"])


def test_stream_over_a_data_folder(spark, small_dir):
    leads = revisions.stream_lead_revisions(spark, small_dir)
    outcomes = revisions.lead_sync_outcomes(spark, small_dir)
    appended = outcomes.where("action = 'APPEND'").select("lead_id").distinct().count()
    assert appended and leads.count() == read_table(spark, small_dir, "lead_rows").count() + appended


def test_groups_of_leads_are_replayed_together():
    """Made-up submissions of two leads in groups of their own; the second group is split between record batches."""
    def row(group, row_id, batch, revision):
        return {"group": group, "lead_id": group, "row_id": row_id, "batch": batch, "batch_start": None, "updated_at": row_id,
                "revision": revision, "phone": None, "day": None, "fields": [f"{group}{row_id}"] * len(LEAD_FIELDS), "ok": True,
                "taken": False, "has_reason": False, "base_checksum": None}

    rows = [row("a", 1, "=1", 1), row("b", 2, "=1", 1), row("b", 3, "=2", 2), row("b", 4, "=3", 2)]
    batches = [pa.RecordBatch.from_pylist(part) for part in (rows[:2], rows[2:])]
    got = [v for b in LS.L.replay_groups(iter(batches)) for v in b.to_pylist()]
    assert [(v["row_id"], v["action"], v["last"]) for v in got] == [
        (1, "APPEND", True), (2, "APPEND", False), (3, "UPDATE", True), (4, "IGNORE", False)]


def test_phones_and_dates_of_stored_leads_are_read_once(tables, monkeypatch):
    looked_up = []
    plain = R.existing_two_smallest
    monkeypatch.setattr(R, "existing_two_smallest", lambda existing, keys: looked_up.append(existing) or plain(existing, keys))
    small = [tables[n] for n in ("sales_agents", "catalog_values", "label_aliases")]
    LS.L.merge_batches(LS.L.judged_candidates(tables["lead_submissions"], *small), tables["lead_rows"])
    with redirect_stdout(out := StringIO()):
        looked_up[0].explain()
    assert "phone" in out.getvalue() and "phone_raw" not in out.getvalue() and "lead_date_raw" not in out.getvalue()
