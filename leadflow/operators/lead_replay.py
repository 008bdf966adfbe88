"""Many submission batches merged one after another, in one pass.

Each batch is judged against the leads that the batches before it left behind, which looks like one merge per batch. But
a submission depends on another only if both name the same lead, or if their leads can have the same phone on the same
day. Leads linked in this way form small groups. Each group is replayed in the order of its batches, and all groups run in
parallel. What does not depend on the order, such as validation, labels and leads that no submission touches, is worked
out for all submissions at once.

The work of a task is bounded by the largest group, so by how many submissions share a phone and day.
"""

from __future__ import annotations

from collections import defaultdict, namedtuple
from collections.abc import Iterable, Iterator
from hashlib import md5
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions import with_phone
from leadflow.functions.text import not_blank
from leadflow.operators import revisions as R
from leadflow.operators.components import connected_components
from leadflow.operators.standardize import with_lead_dates
from leadflow.session import materialize
from leadflow.settings import DEFAULT_SETTINGS, LEAD_FIELDS, LEAD_ORIGIN_FIELDS, Settings

ORIGIN = [LEAD_FIELDS.index(f) for f in LEAD_ORIGIN_FIELDS]
AUDIT_COLUMNS = ("revision", "batch_id", "submitted_at", "agent_id")
VERDICTS = ("row_id long, action string, duplicate boolean, stored_revision int, checksum string, last boolean, "
            "fields array<string>")
VERDICT_FIELDS = pa.schema([
    ("row_id", pa.int64()), ("action", pa.string()), ("duplicate", pa.bool_()), ("stored_revision", pa.int32()),
    ("checksum", pa.string()), ("last", pa.bool_()), ("fields", pa.list_(pa.string()))])
#: Verdicts handed back to Spark together.
ROWS_AT_ONCE = 5000


def _fields() -> Column:
    return F.array(*LEAD_FIELDS)


def judged_candidates(subs: DataFrame, agents: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """The submissions that count: per batch and lead the newest ready one, with its errors, phone and day. ``batch`` and
    ``batch_start`` give the order of batches; rows without a batch id form the last one."""
    subs = subs.withColumn("batch", F.coalesce(F.concat(F.lit("="), F.col("batch_id")), F.lit("~")))
    starts = subs.groupBy("batch").agg(F.min("updated_at").alias("batch_start"))
    ready = R.merge_candidates(subs, agents, ["batch", "lead_id"]).where("_winner").drop("_winner")
    # The row without a batch id comes last, whenever it was written.
    start = F.when(F.col("batch") == "~", F.lit(None)).otherwise(F.col("batch_start"))
    rows = R.validate(R.normalize_submission_labels(ready, aliases), catalog).join(starts, "batch")
    return rows.withColumn("batch_start", start)


def _places(cands: DataFrame, stored: DataFrame) -> DataFrame:
    """``lead_id`` with every ``phone`` and ``day`` that it is looked up at or can have after any of its submissions."""
    own = cands.where("ok and phone is not null").groupBy("lead_id").agg(
        F.collect_set("phone").alias("phones"), F.collect_set("lead_day").alias("days"))
    own = own.join(stored.select("lead_id", F.col("phone").alias("old_phone"), F.col("day").alias("old_day")), "lead_id", "full")
    both = lambda many, one: F.array_compact(F.array_union(F.coalesce(many, F.array()), F.array(one)))
    return own.select("lead_id", F.explode(both("phones", "old_phone")).alias("phone"), both("days", "old_day").alias("days")).select(
        "lead_id", "phone", F.explode("days").alias("day"))


def _groups(cands: DataFrame, stored: DataFrame) -> DataFrame:
    """``lead_id`` and ``group`` for leads that depend on one another."""
    places = materialize(_places(cands, stored), "lead_places")
    shared = places.groupBy("phone", "day").agg(F.min("lead_id").alias("b"), F.max("lead_id").alias("c")).where("b < c")
    links = places.join(shared, ["phone", "day"]).select(F.col("lead_id").alias("a"), "b")
    return connected_components(links).select(F.col("node").alias("lead_id"), F.col("root").alias("group"))


def _checksum(fields: list[str | None]) -> str:
    return md5(R.SEP.join(f or "" for f in fields).encode()).hexdigest()


def replay_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``replay`` for all groups of a partition, whose rows come sorted by ``group``.

    Nearly all groups have one or two rows, so a call from Spark for each would take far longer than the replay itself.
    Memory is bounded by the largest group."""
    verdicts = (v for _, rows in groupby(_rows(batches), key=lambda r: r.group) for v in replay(rows))
    while some := list(islice(verdicts, ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_pylist(some, VERDICT_FIELDS)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from map(namedtuple("LeadRow", batch.schema.names)._make, zip(*[c.to_pylist() for c in batch.columns]))


def replay(rows: Iterable[tuple]) -> list[dict]:
    """Judges the submissions of one group, batch by batch. Rows without ``batch`` are the leads as stored before."""
    leads: dict[str, tuple] = {}  # fields, revision, checksum, phone, day
    at = defaultdict(set)  # leads by phone and day
    verdicts, writer = [], {}

    def store(r: tuple, fields: list, day: object) -> None:
        if r.lead_id in leads:
            at[leads[r.lead_id][3:]].discard(r.lead_id)
        leads[r.lead_id] = fields, r.revision, _checksum(fields), r.phone, day
        at[r.phone, day].add(r.lead_id)

    rows = list(rows)
    for r in rows:
        if r.batch is None:
            store(r, list(r.fields), r.day)
    new = sorted((r for r in rows if r.batch is not None),
                 key=lambda r: (r.batch_start is None, r.batch_start or 0, r.batch, r.updated_at, r.row_id))
    for _, batch in groupby(new, key=lambda r: r.batch):
        accepted, applied = defaultdict(set), []
        for r in batch:
            place, stored = (r.phone, r.day), leads.get(r.lead_id)
            taken = r.phone is not None and (r.taken or bool((at[place] | accepted[place]) - {r.lead_id}))
            duplicate = bool(r.ok and taken and not r.has_reason)
            action = "REJECT" if duplicate or not r.ok else _action(r, stored)
            if action != "REJECT":
                accepted[place].add(r.lead_id)
            verdict = {"row_id": r.row_id, "action": action, "duplicate": duplicate, "last": False, "fields": None,
                       "stored_revision": stored[1] if stored else -1, "checksum": stored[2] if stored else None}
            verdicts.append(verdict)
            if action in R.APPLIED:
                applied.append((r, verdict))
        for r, verdict in applied:
            stored, fields = leads.get(r.lead_id), list(r.fields)
            for k in ORIGIN if stored else []:
                fields[k] = stored[0][k]
            store(r, fields, stored[4] if stored else r.day)
            verdict |= {"stored_revision": r.revision, "checksum": leads[r.lead_id][2]}
            writer[r.lead_id] = verdict
    for lead, verdict in writer.items():
        verdict |= {"last": True, "fields": leads[lead][0]}
    return verdicts


def _action(r: tuple, stored: tuple | None) -> str:
    if stored is None:
        return "APPEND"
    if r.base_checksum and r.base_checksum != stored[2]:
        return "CONFLICT"
    return "IGNORE" if r.revision <= max(stored[1], 0) else "UPDATE"


def merge_batches(cands: DataFrame, leads: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """``cands`` (``judged_candidates``) with ``action``, whether it is a ``duplicate``, and the ``stored_revision`` and
    ``checksum`` of the lead's row afterwards. The ``last`` submission to change a lead has the row's ``fields`` and the
    ``stored_row_id`` that it replaces."""
    cands = materialize(cands, "judged_candidates")
    named = leads.join(cands.select("lead_id").distinct(), "lead_id", "left_semi")
    stored = R.stored_rows(named).select(F.col("_slid").alias("lead_id"), F.col("s_row_id").alias("stored_row_id"),
                                         F.col("s_revision").alias("revision"), *[F.col(f"s_{f}").alias(f) for f in LEAD_FIELDS])
    stored = materialize(with_lead_dates(with_phone(stored), s).withColumnRenamed("lead_date", "day"), "named_leads")
    # Leads that no submission can change are in the way of others for good.
    changing = stored.select(F.col("lead_id").alias("_lead"), F.col("stored_row_id").alias("_row"))
    fixed = leads.join(changing, (F.col("lead_id") == F.col("_lead")) & F.col("row_id").eqNullSafe(F.col("_row")), "left_anti")
    # Written before any filter: Spark would copy the phone and date rules into each filter and work them out for each use.
    fixed = materialize(with_lead_dates(with_phone(fixed), s).select("lead_id", "phone", "lead_date"), "fixed_leads")
    fixed = R.existing_leads(fixed)
    least = R.existing_two_smallest(fixed, cands.where("phone is not null").select("phone", "lead_day").distinct())
    taken = (F.col("_e1") != F.col("lead_id")) | F.col("_e2").isNotNull()
    groups = materialize(_groups(cands, stored), "lead_groups")
    base = F.when(not_blank(F.col("base_checksum")), F.trim("base_checksum"))
    written = F.array(*[F.col("phone") if f == "phone_raw" else F.col(f) for f in LEAD_FIELDS])
    new = cands.join(least, ["phone", "lead_day"], "left").select(
        "lead_id", "batch", "batch_start", "updated_at", "row_id", F.coalesce("revision", F.lit(0)).alias("revision"), "phone",
        F.col("lead_day").alias("day"), written.alias("fields"), "ok", F.coalesce(taken, F.lit(False)).alias("taken"),
        not_blank(F.col("duplicate_reason")).alias("has_reason"), base.alias("base_checksum"))
    old = stored.select("lead_id", F.coalesce("revision", F.lit(-1)).alias("revision"), "phone", "day", _fields().alias("fields"))
    rows = new.unionByName(old, allowMissingColumns=True).join(groups, "lead_id", "left").withColumn("group", F.coalesce("group", "lead_id"))
    verdicts = rows.repartition("group").sortWithinPartitions("group").mapInArrow(replay_groups, VERDICTS)
    return cands.join(verdicts.withColumn("stored_revision", F.nullif("stored_revision", F.lit(-1))), "row_id").join(
        stored.select("lead_id", "stored_row_id"), "lead_id", "left")


def changed_leads(merged: DataFrame) -> DataFrame:
    """The rows of the lead table that the submissions wrote, as they are in the end."""
    return merged.where("last").select(
        F.col("stored_row_id").alias("row_id"), "lead_id", *[F.get("fields", F.lit(k)).alias(f) for k, f in enumerate(LEAD_FIELDS)],
        *AUDIT_COLUMNS)


def outcomes(merged: DataFrame) -> DataFrame:
    """What each sender's row becomes, with the codes of what kept it from being taken over."""
    action, imported = F.col("action"), F.col("action").isin(*R.LOGGED)
    status = F.when(imported, F.lit("IMPORTED")).when(action == "CONFLICT", action).otherwise(F.lit("ERROR"))
    codes = F.when(F.col("duplicate"), F.array(F.lit("DUPLICATE_REASON_REQUIRED"))).when(
        action == "REJECT", F.transform("errors", lambda e: F.split_part(e, F.lit(":"), F.lit(1)))).when(
        action == "CONFLICT", F.array(action)).otherwise(F.array().cast("array<string>"))
    kept = F.when(action == "IGNORE", F.col("stored_revision")).otherwise(F.col("revision")).cast("int")
    return merged.select(
        "row_id", "lead_id", "action", status.alias("sync_status"), kept.alias("revision"),
        F.when(imported, kept).otherwise(F.col("synced_revision")).cast("int").alias("synced_revision"),
        F.when(imported, F.col("checksum")).otherwise(F.col("base_checksum")).alias("base_checksum"), codes.alias("codes"),
        "batch_start", "batch")


def with_resolution(outcomes: DataFrame) -> DataFrame:
    """``outcomes`` of all ``commit`` numbers with ``resolved_by``: for a row that was not taken over, the lead's next one
    that was."""
    later = Window.partitionBy("lead_id").orderBy("commit", F.col("batch_start").asc_nulls_last(), "batch").rowsBetween(
        1, Window.unboundedFollowing)
    taken = F.when(F.col("sync_status") == "IMPORTED", F.col("row_id"))
    return outcomes.withColumn("resolved_by", F.when(F.col("sync_status") != "IMPORTED", F.first(taken, ignorenulls=True).over(later)))
