"""File-drop ingest reports over a data folder: triage, store, log and warnings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import contacts as C
from leadflow.operators import invoices as I
from leadflow.plans.workspace import workspace_for
from leadflow.session import materialize, work_path
from leadflow.sources.commits import CommittedTables
from leadflow.streaming.invoice_store import InvoiceStore


def triage_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dropped file: loaded, duplicate, skipped or error, with a reason."""
    return workspace_for(spark, data_dir).triage.select("file_name", "dropped_at", "status", "reason", "lines")


def append_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded drop: lines added to the append-only store and lines skipped."""
    w = workspace_for(spark, data_dir)
    return I.append_report(w.triage, w.loaded_lines, w.invoice_store)


def monthly_ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One log row per invoice month, as last reported by a loaded file."""
    w = workspace_for(spark, data_dir)
    return I.monthly_ingest_log(w.month_totals, w.s)


def file_coverage_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded drop: stale newest invoice and empty months inside its span."""
    w = workspace_for(spark, data_dir)
    return I.file_coverage_warnings(w.loaded_lines, w.s)


def quiet_day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of quiet days inside each loaded drop's span."""
    w = workspace_for(spark, data_dir)
    return I.quiet_day_runs(w.loaded_lines, w.s)


def volume_drop_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded drop: latest month's invoices against the recent log mean."""
    w = workspace_for(spark, data_dir)
    return I.volume_drop_alert(w.loaded_lines, w.month_totals, w.s)


def run_invoice_ingest(spark: SparkSession, data_dir: str, root: str) -> InvoiceStore:
    """The invoice job: takes the drops of ``data_dir`` that the store under ``root`` has not seen. Call it whenever files
    have arrived, and again after a failure."""
    w = workspace_for(spark, data_dir)
    store = InvoiceStore(spark, root, w.s)
    store.take(w.raw("drop_files"), w.raw("invoice_lines"))
    return store


def invoice_drop_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice store after all drops: one row per (invoice, item) key, first line wins."""
    store = run_invoice_ingest(spark, data_dir, work_path(spark, "leadflow-invoices", uuid.uuid4().hex))
    return store.read("store").select(*I.STORE_COLS)


def replay_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily intake since the first run: what each run added, and whether closed revenue still is what the run before saw."""
    w = workspace_for(spark, data_dir)
    store = InvoiceStore(spark, work_path(spark, "leadflow-invoices", uuid.uuid4().hex), w.s)
    store.take(w.raw("drop_files"), w.raw("invoice_lines"), until=w.s.as_of, first=w.s.first_daily_run)
    return store.daily_history(w.s.first_daily_run, w.s.as_of)


def append_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekly contact batch: phones added and usable rows skipped."""
    w = workspace_for(spark, data_dir)
    return C.append_contacts_report(w.raw("chat_contacts"), w.contact_store)


def run_contact_ingest(spark: SparkSession, data_dir: str, root: str) -> CommittedTables:
    """The contact job: adds the phones of ``data_dir`` that the store under ``root`` lacks; stored rows never change. Call it
    whenever contacts have arrived, and again after a failure."""
    store = CommittedTables(spark, root)
    known = store.read("contacts", C.STORE_SCHEMA).select("phone")
    new = materialize(C.contact_store(workspace_for(spark, data_dir).raw("chat_contacts")).join(known, "phone", "left_anti"), "new_contacts")
    if not new.isEmpty():
        store.commit({"contacts": new})
    return store


def contact_drop_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contact store: one row per usable phone, first row wins."""
    store = run_contact_ingest(spark, data_dir, work_path(spark, "leadflow-contacts", uuid.uuid4().hex))
    return store.read("contacts", C.STORE_SCHEMA).drop("commit")
