"""Lead validation and revision merge (change data capture into the central lead table).

Agents submit revisions of leads; a merge validates them, rejects same-day duplicates, decides
per lead whether to append, update, ignore or flag a conflict, and writes a new lead snapshot plus
an audit log, an error ledger and acknowledgements. Everything is set-based:

* One ``decisions`` DataFrame holds every candidate with its validation errors, duplicate verdict
  and action; all outputs are projections of it.
* "Duplicates against earlier accepted candidates" is order-dependent. It reduces to the two
  smallest lead ids among (existing leads, the group's first candidate, earlier candidates that
  gave a reason), which running-min windows compute exactly in one pass over each (phone, day)
  group — no pairwise self-join.
* The command state machine is likewise reduced to running window expressions per lead.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions import label_key, local_date, parse_iso_date, slug, with_phone
from leadflow.functions.rules import has_appointment_status
from leadflow.functions.text import blank, collapse_ws, not_blank, utrim
from leadflow.operators.standardize import normalize_labels
from leadflow.session import materialize
from leadflow.settings import APPOINTMENT_STATUS_WORDS, DEFAULT_SETTINGS, LEAD_FIELDS, LEAD_ORIGIN_FIELDS, Settings

SEP = "\u001f"
REQUIRED_FIELDS = ("customer_name", "source", "product_group_raw", "message_type", "chat_page")
CATALOG_FIELDS = (("source", "source"), ("product_group_raw", "product_group"), ("message_type", "message_type"),
                  ("chat_page", "chat_page"), ("interaction_status", "interaction_status"), ("status", "status"),
                  ("no_phone_reason", "no_phone_reason"))
APPLIED = ("APPEND", "UPDATE")
LOGGED = ("APPEND", "UPDATE", "IGNORE")


def status_key(c: Column) -> Column:
    return F.upper(F.trim(F.coalesce(c, F.lit(""))))


def fingerprint(prefix: str = "") -> Column:
    """Lower-case hex MD5 of the 17 business fields joined by U+001F, null as ''."""
    return _fingerprint_of(F.col(f"{prefix}{f}") for f in LEAD_FIELDS)


def _fingerprint_of(values: Iterable[Column]) -> Column:
    return F.md5(F.concat_ws(SEP, *[F.coalesce(v, F.lit("")) for v in values]))


def changed_fields(before: str, after: str) -> Column:
    """Fields (in order) whose values differ, null equal to ''."""
    return F.array_compact(F.array(*[
        F.when(F.coalesce(F.col(f"{before}{f}"), F.lit("")) != F.coalesce(F.col(f"{after}{f}"), F.lit("")), F.lit(f))
        for f in LEAD_FIELDS]))


def normalize_submission_labels(subs: DataFrame, aliases: DataFrame) -> DataFrame:
    return normalize_labels(subs, aliases, {"source": "source", "product_group_raw": "product_group_raw",
                                            "interaction_status": "interaction_status", "status": "status"})


# ---------------------------------------------------------------- validation

def validate(subs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``phone``, ``errors`` ('CODE:field' in emission order) and ``ok``."""
    cat = catalog.select("field", label_key(F.col("value")).alias("_ckey")).distinct()
    df = with_phone(subs, kind="_phone_kind")
    for col, field in CATALOG_FIELDS:
        hit = cat.filter(F.col("field") == field).select(F.col("_ckey").alias(f"_cat_{col}"), F.lit(True).alias(f"_in_{col}"))
        df = df.withColumn(f"_key_{col}", label_key(F.col(col))).join(
            hit, F.col(f"_key_{col}") == F.col(f"_cat_{col}"), "left").drop(f"_cat_{col}", f"_key_{col}")
    # Stage the shared tests as columns so the error list refers to them instead of copying them.
    df = df.select(
        "*",
        not_blank(F.col("no_phone_reason")).alias("_reason"),
        parse_iso_date(utrim(F.col("lead_date_raw"))).alias("lead_day"),
        parse_iso_date(utrim(F.col("appointment_date_raw"))).alias("_appt_iso"),
        (not_blank(F.col("appointment_date_raw")) | not_blank(F.col("appointment_time"))
         | has_appointment_status(F.col("interaction_status"), F.col("status"))).alias("_has_appt"),
        utrim(F.coalesce(F.col("appointment_time"), F.lit(""))).rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]$").alias("_time_ok"),
        not_blank(F.col("phone_raw")).alias("_typed_phone"),
        *[blank(F.col(c)).alias(f"_blank_{c}") for c in REQUIRED_FIELDS],
        *[not_blank(F.col(c)).alias(f"_filled_{c}") for c, _ in CATALOG_FIELDS],
    )
    phone = F.col("phone")
    reason = F.col("_reason")
    lead_iso, appt_iso, has_appt, time_ok = F.col("lead_day"), F.col("_appt_iso"), F.col("_has_appt"), F.col("_time_ok")
    checks = [F.when(F.col(f"_blank_{c}"), F.lit(f"REQUIRED:{c}")) for c in REQUIRED_FIELDS]
    checks.append(
        F.when(F.col("_typed_phone") & phone.isNull(), F.lit("PHONE_INVALID:phone_raw"))
        .when(phone.isNotNull() & reason, F.lit("PHONE_REASON_CONFLICT:no_phone_reason"))
        .when(phone.isNull() & ~reason, F.lit("PHONE_OR_REASON_REQUIRED:phone_raw")))
    checks += [F.when(F.col(f"_filled_{c}") & F.col(f"_in_{c}").isNull(), F.lit(f"CATALOG_MISMATCH:{c}"))
               for c, _ in CATALOG_FIELDS]
    checks.append(F.when(lead_iso.isNull(), F.lit("LEAD_DATE_INVALID:lead_date_raw")))
    checks.append(F.when(has_appt & phone.isNull(), F.lit("PHONE_REQUIRED_FOR_APPOINTMENT:phone_raw")))
    checks.append(F.when(has_appt & appt_iso.isNull(), F.lit("APPOINTMENT_DATE_REQUIRED:appointment_date_raw"))
                  .when(has_appt & lead_iso.isNotNull() & (appt_iso < lead_iso),
                        F.lit("APPOINTMENT_BEFORE_LEAD:appointment_date_raw")))
    checks.append(F.when(has_appt & ~time_ok, F.lit("APPOINTMENT_TIME_REQUIRED:appointment_time")))
    df = df.withColumn("errors", F.array_compact(F.array(*checks)))
    temps = ["_reason", "_appt_iso", "_has_appt", "_time_ok", "_typed_phone", "_phone_kind"]
    temps += [f"_blank_{c}" for c in REQUIRED_FIELDS] + [f"_filled_{c}" for c, _ in CATALOG_FIELDS]
    temps += [f"_in_{c}" for c, _ in CATALOG_FIELDS]
    return df.withColumn("ok", F.size("errors") == 0).drop(*temps)


# ---------------------------------------------------------------- duplicates

def existing_two_smallest(existing: DataFrame, keys: DataFrame) -> DataFrame:
    """Per (phone, day) of ``keys``: the two smallest distinct lead ids among existing leads."""
    e = existing.join(keys, ["phone", "lead_day"], "left_semi")
    e1 = e.groupBy("phone", "lead_day").agg(F.min("_elid").alias("_e1"))
    e2 = e.join(e1, ["phone", "lead_day"]).filter(F.col("_elid") > F.col("_e1")).groupBy("phone", "lead_day").agg(
        F.min("_elid").alias("_e2"))
    return e1.join(e2, ["phone", "lead_day"], "left")


def existing_leads(staged: DataFrame) -> DataFrame:
    """Stored leads with a phone and a lead date; legacy rows without an id count as id ''."""
    return staged.filter(F.col("phone").isNotNull() & F.col("lead_date").isNotNull()).select(
        "phone", F.col("lead_date").alias("lead_day"), F.coalesce(F.col("lead_id"), F.lit("")).alias("_elid"))


def detect_duplicates(cands: DataFrame, existing: DataFrame, against_candidates: bool = True) -> DataFrame:
    """``cands`` needs row_id, lead_id, phone, lead_day, duplicate_reason, updated_at. Returns
    row_id, duplicate_of, rejected for candidates with a phone."""
    c = cands.filter(F.col("phone").isNotNull() & F.col("lead_day").isNotNull()).select(
        "row_id", "lead_id", "phone", "lead_day", "updated_at",
        not_blank(F.col("duplicate_reason")).alias("_has_reason"))
    e = existing_two_smallest(existing, c.select("phone", "lead_day").distinct())
    c = c.join(e, ["phone", "lead_day"], "left")
    lid = F.col("lead_id")
    if against_candidates:
        w = Window.partitionBy("phone", "lead_day").orderBy("updated_at", "row_id")
        prev = w.rowsBetween(Window.unboundedPreceding, -1)
        c = c.withColumn("_pos", F.row_number().over(w)).withColumn(
            "_first", F.first(lid).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        c = c.withColumn("_rv", F.when(F.col("_has_reason"), lid)).withColumn("_m1", F.min("_rv").over(prev))
        c = c.withColumn("_contrib", F.when(F.col("_rv").isNotNull() & F.col("_m1").isNotNull()
                                            & (F.col("_rv") != F.col("_m1")), F.greatest("_rv", "_m1")))
        c = c.withColumn("_m2", F.min("_contrib").over(prev))
        first_c = F.when(F.col("_e1").isNull() & (F.col("_pos") > 1), F.col("_first"))
        pool = [F.col("_e1"), F.col("_e2"), first_c, F.col("_m1"), F.col("_m2")]
    else:
        pool = [F.col("_e1"), F.col("_e2")]
    others = F.filter(F.array_sort(F.array_distinct(F.array_compact(F.array(*pool)))), lambda x: x != lid)
    c = c.withColumn("duplicate_of", F.try_element_at(others, F.lit(1)))
    return c.select("row_id", "duplicate_of",
                    (F.col("duplicate_of").isNotNull() & ~F.col("_has_reason")).alias("rejected"))


# ---------------------------------------------------------------- stored rows and actions

def stored_rows(leads: DataFrame) -> DataFrame:
    """Per lead id, the stored row with the highest row_id, with its fingerprint (columns prefixed s_)."""
    # A row appended by an earlier merge has no row_id yet and is the newest row of its lead.
    order = F.coalesce(F.col("row_id"), F.lit(2 ** 63 - 1))
    keyed = leads.filter(F.col("lead_id").isNotNull()).withColumn("_ord", order)
    last = keyed.groupBy("lead_id").agg(F.max("_ord").alias("_last"))
    # Not joined on the number too: submissions are joined on the lead, so the wide rows are shuffled once for both joins.
    rows = keyed.join(last, "lead_id").where("_ord >= _last")
    cols = ["row_id", "revision"] + list(LEAD_FIELDS)
    return rows.select(F.col("lead_id").alias("_slid"), *[F.col(c).alias(f"s_{c}") for c in cols],
                       fingerprint().alias("s_checksum"))


def with_stored(subs: DataFrame, stored: DataFrame) -> DataFrame:
    return subs.join(stored, subs["lead_id"] == stored["_slid"], "left").drop("_slid")


def action_expr() -> Column:
    """APPEND without a stored row; CONFLICT on a stale base checksum; IGNORE when not newer; else UPDATE."""
    return (
        F.when(F.col("s_checksum").isNull(), F.lit("APPEND"))
        .when(not_blank(F.col("base_checksum")) & (F.trim(F.col("base_checksum")) != F.col("s_checksum")),
              F.lit("CONFLICT"))
        .when(F.coalesce(F.col("revision"), F.lit(0)) <= F.coalesce(F.col("s_revision"), F.lit(0)), F.lit("IGNORE"))
        .otherwise(F.lit("UPDATE"))
    )


def merge_candidates(subs: DataFrame, agents: DataFrame, keys: Sequence[str] = ("lead_id",)) -> DataFrame:
    """READY submissions of active agents with a lead id; ``_winner`` marks the highest revision per
    lead, or per ``keys`` (ties: latest updated_at, highest row_id); the others are superseded."""
    active = agents.filter(status_key(F.col("active")) == "TRUE").filter(not_blank(F.col("agent_id"))).select(
        F.trim(F.col("agent_id")).alias("_aid")).distinct()
    ready = subs.filter((status_key(F.col("sync_status")) == "READY") & not_blank(F.col("lead_id")))
    ready = ready.join(active, F.trim(F.col("agent_id")) == F.col("_aid"), "left_semi")
    order = F.struct(F.coalesce(F.col("revision"), F.lit(0)).alias("r"), F.col("updated_at").alias("u"),
                     F.col("row_id").alias("i"))
    best = ready.groupBy(*keys).agg(F.max(order).alias("_best")).select(*keys, F.col("_best.i").alias("_wid"))
    return ready.join(best, list(keys)).withColumn("_winner", F.col("row_id") == F.col("_wid")).drop("_wid")


def decisions(subs: DataFrame, leads: DataFrame, staged: DataFrame, agents: DataFrame, catalog: DataFrame,
              aliases: DataFrame) -> DataFrame:
    """Every candidate and superseded row with errors, duplicate verdict, action and final outcome."""
    # Checksums and changes compare what was typed, before labels are replaced.
    typed = with_stored(merge_candidates(subs, agents), stored_rows(leads)).select(
        "*", F.col("s_checksum").alias("checksum_before"), fingerprint().alias("checksum_after"),
        changed_fields("s_", "").alias("changed"))
    cands = normalize_submission_labels(typed, aliases)
    # Written once, as it is read twice; and a filter on ``ok`` would otherwise be planned with all rules spelled out.
    cands = materialize(validate(cands, catalog), "validated_submissions")
    winners = cands.filter("_winner AND ok")
    dups = detect_duplicates(winners, existing_leads(staged))
    d = cands.join(dups, "row_id", "left").withColumn("rejected", F.coalesce("rejected", F.lit(False)))
    d = d.withColumn("action", action_expr())
    outcome = (
        F.when(~F.col("_winner"), F.lit("IGNORE"))
        .when(~F.col("ok"), F.lit("ERROR"))
        .when(F.col("rejected"), F.lit("DUPLICATE"))
        .otherwise(F.col("action"))
    )
    return d.withColumn("outcome", outcome)


def _written(update: bool) -> dict[str, Column]:
    """What an applied row holds in the business fields; an update keeps the stored origin fields."""
    return {f: F.col("phone") if f == "phone_raw" else F.col(f"s_{f}") if update and f in LEAD_ORIGIN_FIELDS else F.col(f)
            for f in LEAD_FIELDS}


def merged_snapshot(leads: DataFrame, d: DataFrame) -> DataFrame:
    """Every stored row (updated where an UPDATE applies) plus one row per applied APPEND."""
    upd = d.filter(F.col("outcome") == "UPDATE")
    upd_rows = upd.select(F.col("s_row_id").alias("row_id"), "lead_id", *[c.alias(f) for f, c in _written(True).items()],
                          F.col("revision").cast("int").alias("revision"), "batch_id", "submitted_at", "agent_id")
    replaced = upd.select(F.col("s_row_id").alias("_rid"), F.col("lead_id").alias("_lid"))
    kept = leads.join(replaced, leads["row_id"].eqNullSafe(replaced["_rid"]) & (leads["lead_id"] == replaced["_lid"]),
                      "left_anti")
    app = d.filter(F.col("outcome") == "APPEND")
    app_rows = app.select(F.lit(None).cast("bigint").alias("row_id"), "lead_id", *[c.alias(f) for f, c in _written(False).items()],
                          F.col("revision").cast("int").alias("revision"), "batch_id", "submitted_at", "agent_id")
    return kept.unionByName(upd_rows, allowMissingColumns=True).unionByName(app_rows, allowMissingColumns=True)


def _with_rows(d: DataFrame) -> DataFrame:
    """``d`` with the lead's row ``before`` and ``after`` the merge and the revision stored then (``now_revision``). For a
    submission that changed nothing, also if a newer one of the same lead was applied, both are the row as it is afterwards."""
    applied = d.filter(F.col("outcome").isin(*APPLIED))
    row = lambda update: F.struct(*[c.alias(f) for f, c in _written(update).items()])
    written = applied.select("lead_id", F.when(F.col("outcome") == "UPDATE", row(True)).otherwise(row(False)).alias("_new"),
                             F.col("revision").alias("_new_revision"))
    stored = F.when(F.col("s_checksum").isNotNull(), F.struct(*[F.col(f"s_{f}").alias(f) for f in LEAD_FIELDS]))
    after = F.coalesce("_new", stored)
    return d.join(written, "lead_id", "left").withColumns({
        "before": F.when(F.col("outcome") == "IGNORE", after).otherwise(stored), "after": after,
        "now_revision": F.when(F.col("_new").isNotNull(), F.col("_new_revision")).otherwise(F.col("s_revision"))})


def _row_checksum(row: str) -> Column:
    return F.when(F.col(row).isNotNull(), fingerprint(f"{row}."))


def audit_log(d: DataFrame) -> DataFrame:
    """Appends, updates and ignores, each with the lead's row before and after it as images and checksums."""
    logged = _with_rows(d).filter(F.col("outcome").isin(*LOGGED))
    return logged.select("row_id", "lead_id", F.col("revision").cast("int").alias("revision"), "agent_id",
                         F.col("outcome").alias("action"), F.array_join(changed_fields("before.", "after."), ", ").alias("changed_fields"),
                         _row_checksum("before").alias("checksum_before"), _row_checksum("after").alias("checksum_after"),
                         F.to_json("before").alias("before_json"), F.to_json("after").alias("after_json"))


def error_ledger(d: DataFrame) -> DataFrame:
    """One row per validation error, duplicate rejection or conflict; RESOLVED when the lead has an
    APPEND, UPDATE or IGNORE outcome in the same merge."""
    errs = d.filter(F.col("_winner") & ~F.col("ok")).select(
        "row_id", "lead_id", F.explode("errors").alias("_e")).select(
        "row_id", "lead_id", F.split("_e", ":").getItem(0).alias("code"), F.split("_e", ":").getItem(1).alias("field"))
    dup = d.filter(F.col("outcome") == "DUPLICATE").select(
        "row_id", "lead_id", F.lit("DUPLICATE_REASON_REQUIRED").alias("code"), F.lit("duplicate_reason").alias("field"))
    conf = d.filter(F.col("outcome") == "CONFLICT").select(
        "row_id", "lead_id", F.lit("CONFLICT").alias("code"), F.lit("lead_id").alias("field"))
    done = d.filter(F.col("outcome").isin(*LOGGED)).select("lead_id").distinct().withColumn("_done", F.lit(True))
    rows = errs.unionByName(dup).unionByName(conf).join(done, "lead_id", "left")
    return rows.select("row_id", "lead_id", "code", "field",
                       F.when(F.col("_done"), F.lit("RESOLVED")).otherwise(F.lit("OPEN")).alias("state"))


def open_errors(ledger: DataFrame) -> DataFrame:
    """Errors that no later run has settled. ``ledger`` holds the entries of all runs with their ``commit``."""
    newest = ledger.groupBy("row_id", "lead_id", "code", "field").agg(F.max_by("state", "commit").alias("state"))
    return newest.where("state = 'OPEN'")


def settled_later(earlier: DataFrame, d: DataFrame) -> DataFrame:
    """Ledger entries that close the open errors of ``earlier`` runs whose lead came through in this one."""
    done = d.filter(F.col("outcome").isin(*LOGGED)).select("lead_id").distinct()
    return earlier.join(done, "lead_id", "left_semi").select("row_id", "lead_id", "code", "field", F.lit("RESOLVED").alias("state"))


def acknowledgements(d: DataFrame) -> DataFrame:
    """What each sender row becomes after the merge."""
    status = (F.when(F.col("outcome").isin(*APPLIED), F.lit("IMPORTED"))
              .when(F.col("outcome") == "IGNORE", F.lit("IMPORTED"))
              .when(F.col("outcome") == "CONFLICT", F.lit("CONFLICT"))
              .otherwise(F.lit("ERROR")))
    codes = F.when(F.col("outcome") == "ERROR", F.array_join(F.transform("errors", lambda e: F.split(e, ":")[0]), ", ")
                   ).when(F.col("outcome") == "DUPLICATE", F.lit("DUPLICATE_REASON_REQUIRED")).when(
        F.col("outcome") == "CONFLICT", F.lit("CONFLICT"))
    # Of the row as it is now, which the next edit is compared with.
    settled = F.col("outcome").isin(*LOGGED)
    return _with_rows(d).select(
        "row_id", "lead_id", "agent_id", status.alias("sync_status"), F.when(settled, F.col("now_revision")).cast("int").alias("synced_revision"),
        F.when(settled, _row_checksum("after")).alias("base_checksum"), codes.alias("error"))


# ---------------------------------------------------------------- sender-side jobs

def submit_drafts(subs: DataFrame, staged: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    drafts = subs.filter(status_key(F.col("sync_status")).isin("DRAFT", "ERROR"))
    v = materialize(validate(normalize_submission_labels(drafts, aliases), catalog), "validated_drafts")
    known = v.filter("ok").withColumn("lead_id", F.coalesce("lead_id", F.lit("")))
    dups = detect_duplicates(known, existing_leads(staged), against_candidates=False)
    v = v.join(dups, "row_id", "left").withColumn("rejected", F.coalesce("rejected", F.lit(False)))
    passing = F.col("ok") & ~F.col("rejected")
    told = F.when(F.col("ok"), F.lit("DUPLICATE_REASON_REQUIRED:duplicate_reason")).otherwise(F.array_join("errors", " | "))
    bumped = F.greatest(F.coalesce(F.col("revision"), F.lit(0)), F.coalesce(F.col("synced_revision"), F.lit(0))) + 1
    return v.select("row_id", F.when(passing, F.lit("READY")).otherwise(F.lit("ERROR")).alias("sync_status"),
                    F.when(passing, bumped).otherwise(F.col("revision")).cast("int").alias("revision"),
                    F.when(passing, F.lit(None).cast("string")).otherwise(F.replace(told, F.lit(":"), F.lit(": "))).alias("error"))


def apply_lead_commands(commands: DataFrame, subs: DataFrame) -> DataFrame:
    """Run form commands through the row state machine, per lead in (issued_at, command_id) order.

    The machine is folded with running windows: from no row, the first CREATE with a name opens a
    DRAFT; DRAFT and other open states only accept EDIT; between IMPORTED and CLOSED the state is
    set by the last CLOSE/REOPEN seen, until an EDIT while IMPORTED reopens a DRAFT for good.
    """
    cmds = commands.filter(F.col("lead_id").isNotNull()).withColumn("cmd", status_key(F.col("command")))
    start = subs.filter(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        F.max(F.struct("updated_at", "row_id", status_key(F.col("sync_status")).alias("s"))).alias("_l")).select(
        "lead_id", F.col("_l.s").alias("s0"))
    c = cmds.filter(~F.col("cmd").isin("USE_MINE", "KEEP_STORED")).join(start, "lead_id", "left")
    w = Window.partitionBy("lead_id").orderBy("issued_at", "command_id")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev = w.rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("_pos", F.row_number().over(w))
    cmd = F.col("cmd")
    s0 = F.col("s0")
    # From no row: the first CREATE with a customer name.
    create_ok = (cmd == "CREATE") & not_blank(F.col("customer_name"))
    c = c.withColumn("_create_at", F.min(F.when(create_ok, F.col("_pos"))).over(whole))
    # IMPORTED/CLOSED phase: the state before a command is set by the last CLOSE/REOPEN before it.
    c = c.withColumn("_last_cr", F.last(F.when(cmd.isin("CLOSE", "REOPEN"), cmd), ignorenulls=True).over(prev))
    phase_state = F.when(F.col("_last_cr") == "REOPEN", F.lit("IMPORTED")).when(
        F.col("_last_cr") == "CLOSE", F.lit("CLOSED")).otherwise(s0)
    c = c.withColumn("_pstate", phase_state)
    c = c.withColumn("_edit_at", F.min(F.when((cmd == "EDIT") & (F.col("_pstate") == "IMPORTED"), F.col("_pos"))).over(whole))
    pos = F.col("_pos")
    none_start = s0.isNull()
    phase = s0.isin("IMPORTED", "CLOSED")
    draft_rules = cmd == "EDIT"
    applied = (
        F.when(none_start, F.when(F.col("_create_at").isNull(), F.lit(False))
               .when(pos < F.col("_create_at"), F.lit(False))
               .when(pos == F.col("_create_at"), F.lit(True)).otherwise(draft_rules))
        .when(phase, F.when(F.col("_edit_at").isNotNull() & (pos > F.col("_edit_at")), draft_rules)
              .when(F.col("_edit_at").isNotNull() & (pos == F.col("_edit_at")), F.lit(True))
              .otherwise(((cmd == "CLOSE") & (F.col("_pstate") == "IMPORTED"))
                         | ((cmd == "REOPEN") & (F.col("_pstate") == "CLOSED"))))
        .otherwise(draft_rules)
    )
    c = c.withColumn("_applied", applied)
    # Final state: from the last command's effect.
    last_cr_all = F.last(F.when(cmd.isin("CLOSE", "REOPEN"), cmd), ignorenulls=True).over(whole)
    c = c.withColumn("_last_cr_all", last_cr_all).withColumn("_any_edit", F.max((cmd == "EDIT").cast("int")).over(whole))
    final = (
        F.when(none_start, F.when(F.col("_create_at").isNotNull(), F.lit("DRAFT")))
        .when(phase, F.when(F.col("_edit_at").isNotNull(), F.lit("DRAFT"))
              .when(F.col("_last_cr_all") == "REOPEN", F.lit("IMPORTED"))
              .when(F.col("_last_cr_all") == "CLOSE", F.lit("CLOSED")).otherwise(s0))
        .otherwise(F.when(F.col("_any_edit") == 1, F.lit("DRAFT")).otherwise(s0))
    )
    c = c.withColumn("_final", final)
    counted = c.groupBy("lead_id").agg(F.first("_final").alias("sync_status"), F.count_if("_applied").alias("applied"),
                                       F.count_if(~F.col("_applied")).alias("rejected"))
    only_conflict = cmds.select("lead_id").distinct().join(counted, "lead_id", "left_anti").join(start, "lead_id", "left")
    only_conflict = only_conflict.select("lead_id", F.col("s0").alias("sync_status"),
                                         F.lit(0).cast("bigint").alias("applied"), F.lit(0).cast("bigint").alias("rejected"))
    return counted.unionByName(only_conflict)


def settled_conflicts(subs: DataFrame, leads: DataFrame, commands: DataFrame) -> DataFrame:
    """Conflicting submissions with the agent's latest ``choice`` and the stored row (columns prefixed s_)."""
    choice = commands.filter(F.col("lead_id").isNotNull()).withColumn("cmd", status_key(F.col("command"))).filter(
        F.col("cmd").isin("USE_MINE", "KEEP_STORED")).groupBy("lead_id").agg(
        F.max(F.struct("issued_at", "command_id", "cmd")).alias("_c")).select(
        "lead_id", F.col("_c.cmd").alias("choice"), F.col("_c.issued_at").alias("decided_at"))
    conflicts = subs.filter(status_key(F.col("sync_status")) == "CONFLICT").join(choice, "lead_id")
    mine = F.col("choice") == "USE_MINE"
    newer = F.greatest(F.coalesce("revision", F.lit(0)), F.coalesce("s_revision", F.lit(0)) + 1)
    return with_stored(conflicts, stored_rows(leads)).withColumn(
        "settled_revision", F.when(mine, newer).otherwise(F.col("s_revision")).cast("int"))


def resolve_conflicts(settled: DataFrame) -> DataFrame:
    """What becomes of each settled submission."""
    status = F.when(F.col("choice") == "USE_MINE", F.lit("READY")).otherwise(F.lit("IMPORTED"))
    return settled.select("row_id", "choice", status.alias("sync_status"), F.col("settled_revision").alias("revision"),
                          F.col("s_checksum").alias("base_checksum"))


def conflict_audit_log(settled: DataFrame) -> DataFrame:
    """One entry per settled conflict, whichever side won, in the columns of ``audit_log``: the fields in
    dispute, the stored row, and the version chosen."""
    mine = F.col("choice") == "USE_MINE"
    stored = F.to_json(F.struct(*[F.col(f"s_{f}").alias(f) for f in LEAD_FIELDS]))
    typed = F.to_json(F.struct(*LEAD_FIELDS))
    return settled.select(
        "row_id", "lead_id", F.col("settled_revision").alias("revision"), "agent_id", F.col("choice").alias("action"),
        F.array_join(changed_fields("s_", ""), ", ").alias("changed_fields"), F.col("s_checksum").alias("checksum_before"),
        F.when(mine, fingerprint()).otherwise(F.col("s_checksum")).alias("checksum_after"),
        F.when(F.col("s_checksum").isNotNull(), stored).alias("before_json"),
        F.when(mine, typed).when(F.col("s_checksum").isNotNull(), stored).alias("after_json"))


def conflict_decisions(settled: DataFrame) -> DataFrame:
    """How each conflict over a stored lead was settled, by whose version, and which fields were in dispute."""
    mine = F.col("choice") == "USE_MINE"
    return settled.where("s_checksum is not null").select(
        "row_id", "lead_id", "agent_id", F.when(mine, F.lit("RESOLVE_USE_SALES")).otherwise(F.lit("RESOLVE_KEEP_CENTRAL")).alias("action"),
        F.array_join(changed_fields("s_", ""), ", ").alias("changed_fields"), F.col("s_checksum").alias("checksum_before"),
        fingerprint().alias("checksum_after"), F.col("settled_revision").alias("revision"),
        F.when(mine, F.lit("READY")).otherwise(F.lit("IMPORTED")).alias("result"), "decided_at")


def settled_ledger_rows(settled: DataFrame) -> DataFrame:
    """Ledger entries that close the conflicts in which the stored version was kept; the newest entry of a row counts."""
    return settled.where("choice = 'KEEP_STORED'").select(
        "row_id", "lead_id", F.lit("CONFLICT").alias("code"), F.lit("lead_id").alias("field"), F.lit("RESOLVED").alias("state"))


def agent_work_queue(subs: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    today = F.lit(s.as_of).cast("date")
    touched = ((local_date(F.col("created_at"), s.local_offset_hours) == today)
               | (local_date(F.col("updated_at"), s.local_offset_hours) == today))
    st = status_key(F.col("sync_status"))
    return subs.filter(touched | st.isin("DRAFT", "READY", "ERROR", "CONFLICT")).select(
        "row_id", "agent_id", "lead_id", st.alias("sync_status"))


def audit_direct_edits(leads: DataFrame, s: Settings = DEFAULT_SETTINGS) -> DataFrame:
    undated = blank(F.col("lead_date_raw"))
    status_hit = F.lit(False)
    key = F.upper(collapse_ws(F.coalesce(F.col("status"), F.lit(""))))
    for w in APPOINTMENT_STATUS_WORDS:
        status_hit = status_hit | key.contains(w)
    needs_phone = blank(F.col("phone_raw")) & (not_blank(F.col("appointment_date_raw")) | status_hit)
    return leads.select("row_id", F.when(undated, F.lit(s.as_of.strftime("%d/%m/%Y"))).otherwise(
        F.col("lead_date_raw")).alias("lead_date_raw"), undated.alias("dated"), needs_phone.alias("needs_phone"))


def agent_roster(leads: DataFrame, agents: DataFrame) -> DataFrame:
    reg = agents.filter(not_blank(F.col("agent_id"))).select(
        "agent_id", "agent", (status_key(F.col("active")) == "TRUE").alias("active"), F.lit(True).alias("registered"))
    names = leads.select(F.explode(F.split(F.col("agent"), ",")).alias("_n")).select(F.trim("_n").alias("agent")).filter(
        F.col("agent") != "").distinct().withColumn("agent_id", slug(F.col("agent"))).filter(F.col("agent_id") != "")
    new = names.join(reg.select("agent_id"), "agent_id", "left_anti").groupBy("agent_id").agg(F.min("agent").alias("agent"))
    return reg.unionByName(new.select("agent_id", "agent", F.lit(False).alias("active"), F.lit(False).alias("registered")))


def agent_sync_status(roster: DataFrame, d: DataFrame, ledger: DataFrame) -> DataFrame:
    failed_rows = ledger.select("row_id").distinct().withColumn("_failed", F.lit(True))
    per = d.join(failed_rows, "row_id", "left").groupBy(F.trim(F.col("agent_id")).alias("agent_id")).agg(
        F.count(F.lit(1)).alias("processed"), F.count_if(F.coalesce("_failed", F.lit(False))).alias("failed"),
        F.max("updated_at").alias("last_sync"))
    active = roster.filter("active").select("agent_id")
    rows = active.join(per, "agent_id", "left").select(
        "agent_id", F.coalesce("processed", F.lit(0)).cast("bigint").alias("processed"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"), "last_sync")
    total = rows.agg(F.lit("ALL").alias("agent_id"), F.coalesce(F.sum("processed"), F.lit(0)).cast("bigint").alias("processed"),
                     F.coalesce(F.sum("failed"), F.lit(0)).cast("bigint").alias("failed"), F.max("last_sync").alias("last_sync"))
    return rows.unionByName(total)
