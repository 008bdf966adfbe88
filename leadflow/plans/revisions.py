"""Lead revision reports over a data folder: validation, duplicates, merge and side outputs."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import revisions as R
from leadflow.operators.standardize import stage_leads
from leadflow.plans.workspace import Workspace, workspace_for
from leadflow.session import materialize, work_path
from leadflow.sources.commits import CommittedTables
from leadflow.streaming import lead_revisions

SNAPSHOT_COLUMNS = ("row_id", "lead_id", "lead_date_raw", "customer_name", "phone_raw", "source", "status",
                    "appointment_date_raw", "appointment_time", "notes", "revision", "batch_id", "agent_id")


LEDGER = "row_id long, lead_id string, code string, field string, state string"
AUDIT_LOG = ("row_id long, lead_id string, revision int, agent_id string, action string, changed_fields string, "
             "checksum_before string, checksum_after string, before_json string, after_json string")
#: What makes a submission a new one: agents send a row again with another revision or after seeing another stored version.
SENT = "row_id long, revision int, base_checksum string"


class LeadSync:
    """One merge of agents' submissions into the central lead table: the one of the data folder, or the ``leads`` that an
    earlier merge left."""

    def __init__(self, w: Workspace, leads: DataFrame | None = None, submissions: DataFrame | None = None):
        self.w = w
        self.leads = w.raw("lead_rows") if leads is None else leads
        self.staged = w.staged_leads if leads is None else stage_leads(leads, w.raw("label_aliases"), w.s)
        self.submissions = w.raw("lead_submissions") if submissions is None else submissions

    @cached_property
    def decisions(self) -> DataFrame:
        w = self.w
        d = R.decisions(self.submissions, self.leads, self.staged, w.raw("sales_agents"), w.raw("catalog_values"),
                        w.raw("label_aliases"))
        # Every output of a merge is a projection of the decisions: write them once.
        return materialize(d, "decisions")

    @cached_property
    def snapshot(self) -> DataFrame:
        return R.merged_snapshot(self.leads, self.decisions)

    @cached_property
    def ledger(self) -> DataFrame:
        return R.error_ledger(self.decisions)

    @cached_property
    def roster(self) -> DataFrame:
        return R.agent_roster(self.leads, self.w.raw("sales_agents"))


def lead_sync(spark: SparkSession, data_dir: str) -> LeadSync:
    """The merge over this data folder, shared by every report of the same input snapshot."""
    w = workspace_for(spark, data_dir)
    if "_lead_sync" not in w.__dict__:
        w.__dict__["_lead_sync"] = LeadSync(w)
    return w.__dict__["_lead_sync"]


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submission with its phone key, all validation errors and ok."""
    w = workspace_for(spark, data_dir)
    return R.validate(w.raw("lead_submissions"), w.raw("catalog_values")).select("row_id", "phone", "errors", "ok")


def detect_duplicate_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge candidates whose phone already has a lead that day under another id."""
    sync = lead_sync(spark, data_dir)
    d = sync.decisions.filter("_winner AND ok AND phone IS NOT NULL AND lead_day IS NOT NULL")
    return d.select("row_id", "duplicate_of", "rejected")


def diff_lead_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and submitted fingerprints of a lead, and the business fields that changed."""
    w = workspace_for(spark, data_dir)
    d = R.with_stored(w.raw("lead_submissions"), R.stored_rows(w.raw("lead_rows"))).filter(
        F.col("s_checksum").isNotNull())
    return d.select("row_id", F.col("s_checksum").alias("checksum_before"), R.fingerprint().alias("checksum_after"),
                    R.changed_fields("s_", "").alias("changed_fields"))


def resolve_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append, update, ignore or conflict for each submitted revision."""
    w = workspace_for(spark, data_dir)
    subs = w.raw("lead_submissions").filter(R.not_blank(F.col("lead_id")))
    d = R.with_stored(subs, R.stored_rows(w.raw("lead_rows")))
    return d.select("row_id", "lead_id", R.action_expr().alias("action"))


def merge_lead_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new lead snapshot after merging ready revisions of active agents."""
    return lead_sync(spark, data_dir).snapshot.select(*SNAPSHOT_COLUMNS)


def revision_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends, updates and ignores of a merge with changed fields, images and checksums."""
    return R.audit_log(lead_sync(spark, data_dir).decisions)


def error_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open or resolved ledger rows for errors, rejected duplicates and conflicts."""
    return lead_sync(spark, data_dir).ledger


def submit_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft and error rows moved to ready (revision bumped) or kept in error with their codes."""
    w = workspace_for(spark, data_dir)
    return R.submit_drafts(w.raw("lead_submissions"), w.staged_leads, w.raw("catalog_values"), w.raw("label_aliases"))


def apply_lead_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state and applied/rejected counts of form commands per lead."""
    w = workspace_for(spark, data_dir)
    return R.apply_lead_commands(w.raw("lead_commands"), w.raw("lead_submissions"))


def resolve_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflicting rows settled by the agent's latest choice; every choice is logged in the shared work folder."""
    return run_conflict_resolution(spark, data_dir, work_path(spark, "leadflow-lead-sync", uuid.uuid4().hex))


def conflict_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each lead conflict was settled, by whose version, and which fields differed."""
    w = workspace_for(spark, data_dir)
    return R.conflict_decisions(R.settled_conflicts(w.raw("lead_submissions"), w.raw("lead_rows"), w.raw("lead_commands")))


def agent_work_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows needing an agent's attention today."""
    w = workspace_for(spark, data_dir)
    return R.agent_work_queue(w.raw("lead_submissions"), w.s)


def audit_direct_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit guards as a table pass: date undated rows, flag bookings without a phone."""
    w = workspace_for(spark, data_dir)
    return R.audit_direct_edits(w.raw("lead_rows"), w.s)


def agent_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered agents plus unknown names typed on leads."""
    return lead_sync(spark, data_dir).roster


def agent_sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active agent: revisions processed and failed in a merge, and the last sync."""
    sync = lead_sync(spark, data_dir)
    return R.agent_sync_status(sync.roster, sync.decisions, sync.ledger)


def lead_revision_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lead sync job into the shared work folder and return its new snapshot."""
    out = work_path(spark, "leadflow-lead-sync", uuid.uuid4().hex)
    return run_lead_sync(spark, data_dir, out).newest("leads").select(
        "row_id", "lead_id", "customer_name", "phone_raw", "status", "revision", "agent_id")


def _streamed_state(spark: SparkSession, data_dir: str) -> tuple[Workspace, CommittedTables]:
    """Runs the lead sync stream over all submissions, once for all reports over the same inputs."""
    w = workspace_for(spark, data_dir)
    tables = w.__dict__.get("_streamed_leads")
    if tables is None:
        root = work_path(spark, "leadflow-lead-stream", uuid.uuid4().hex)
        # A pattern, as the table can be one file or a folder of them.
        lead_revisions.run_stream(
            spark, f"{data_dir.rstrip('/')}/lead_submissions.parque[t]", w.raw("lead_submissions").schema, f"{root}/state",
            f"{root}/checkpoint", w.raw("lead_rows"), w.raw("sales_agents"), w.raw("catalog_values"), w.raw("label_aliases"), w.s)
        tables = w.__dict__["_streamed_leads"] = CommittedTables(spark, f"{root}/state")
    return w, tables


def stream_lead_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lead table after all submission batches, each merged against what the one before it left."""
    w, tables = _streamed_state(spark, data_dir)
    return lead_revisions.current_leads(w.raw("lead_rows"), tables).select(
        "row_id", "lead_id", "customer_name", "phone_raw", "status", "revision", "agent_id")


def lead_sync_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the continuous sync did with each submission, and which later one settled an error or conflict."""
    return lead_revisions.lead_outcomes(_streamed_state(spark, data_dir)[1])


def run_conflict_resolution(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Settles conflicts with the leads stored under ``root``, adds the choices that are new to the audit log, and closes
    ledger entries where the stored version was kept. The folder is that of ``run_lead_sync``."""
    w = workspace_for(spark, data_dir)
    with one_writer(spark, root):
        tables = CommittedTables(spark, root)
        leads = tables.newest("leads")
        settled = R.settled_conflicts(w.raw("lead_submissions"), w.raw("lead_rows") if leads is None else leads, w.raw("lead_commands"))
        chosen = materialize(R.conflict_audit_log(settled).subtract(tables.read("audit_log", AUDIT_LOG).drop("commit")), "new_choices")
        if not chosen.isEmpty():
            closed = R.settled_ledger_rows(settled).join(chosen.select("row_id"), "row_id", "left_semi")
            tables.commit({"audit_log": chosen, "error_ledger": closed})
    return R.resolve_conflicts(settled)


class SyncLockError(RuntimeError):
    """Another lead sync holds the lock."""


#: A lock older than this was left behind by a run that was killed.
LOCK_HOURS = 6


@contextmanager
def one_writer(spark: SparkSession, root: str, lock_hours: float = LOCK_HOURS) -> Iterator[None]:
    """Holds the newest of the numbered lock files under ``root``. An expired lock stays where it is and the
    next number is taken, which only one run can create."""
    folder, fs = _fs(spark, f"{root}/_locks")
    fs.mkdirs(folder)
    held = [(int(f.getPath().getName()), f.getModificationTime()) for f in fs.listStatus(folder)]
    last, since = max(held, default=(0, 0))
    lock, _ = _fs(spark, f"{root}/_locks/{last + 1}")
    if time.time() * 1000 - since < lock_hours * 3_600_000 or not fs.createNewFile(lock):
        raise SyncLockError(f"a lead sync is already running under {root}")
    try:
        yield
    finally:
        fs.delete(lock, False)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def run_lead_sync(spark: SparkSession, data_dir: str, root: str) -> CommittedTables:
    """The lead sync job: merges the submissions of ``data_dir`` that it has not seen into the leads stored under ``root``,
    which start as those of ``data_dir``. Call it whenever agents have sent rows, and again after a failure.

    A run commits these tables at once, or nothing:

    * ``leads``: the new lead table, whole; the one that was read stays as it is;
    * ``acks``: what each sender's row becomes (status, synced revision, checksum, error);
    * ``audit_log`` and ``error_ledger``, which also closes errors of earlier runs; the newest entry of an error counts;
    * ``agent_status``: what the run did for each agent;
    * ``sent``: the submissions seen.

    A lock keeps to one writer at a time.
    """
    w = workspace_for(spark, data_dir)
    with one_writer(spark, root):
        tables = CommittedTables(spark, root)
        leads = tables.newest("leads")
        if leads is None:
            sync = lead_sync(spark, data_dir)
        else:
            subs, seen = w.raw("lead_submissions"), tables.read("sent", SENT).drop("commit").distinct()
            same = [subs[c].eqNullSafe(seen[c]) for c in seen.columns]
            sync = LeadSync(w, leads, subs.join(seen, same, "left_anti"))
            if sync.decisions.isEmpty():
                return tables
        d = sync.decisions
        earlier = R.settled_later(R.open_errors(tables.read("error_ledger", LEDGER)), d)
        tables.commit({
            "leads": sync.snapshot, "acks": R.acknowledgements(d), "audit_log": R.audit_log(d),
            "error_ledger": sync.ledger.unionByName(earlier).distinct(),
            "agent_status": R.agent_sync_status(sync.roster, d, sync.ledger),
            "sent": d.select("row_id", F.col("revision").cast("int").alias("revision"), "base_checksum")})
        return tables
