"""Order-dependent rules computed set-based in Spark, checked against plain sequential replays.

Each test collects a small input (sf0.01), replays the rule row by row in Python exactly as it is
stated, and compares with the Spark result.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from leadflow.operators import invoices as I
from leadflow.operators import marts as M
from leadflow.operators import revisions as R
from leadflow.plans.revisions import LeadSync
from leadflow.plans.workspace import Workspace


def test_duplicates_match_sequential_replay(spark, mid_dir):
    w = Workspace(spark, mid_dir)
    d = LeadSync(w).decisions
    cands = d.filter("_winner AND ok AND phone IS NOT NULL AND lead_day IS NOT NULL").select(
        "row_id", "lead_id", "phone", "lead_day", "updated_at", "duplicate_reason", "duplicate_of", "rejected").collect()
    existing = R.existing_leads(w.staged_leads).collect()
    index = defaultdict(set)
    for e in existing:
        index[(e["phone"], e["lead_day"])].add(e["_elid"])
    expected = {}
    for c in sorted(cands, key=lambda r: (r["updated_at"], r["row_id"])):
        key = (c["phone"], c["lead_day"])
        others = sorted(x for x in index[key] if x != c["lead_id"])
        dup = others[0] if others else None
        rejected = dup is not None and not (c["duplicate_reason"] or "").strip()
        expected[c["row_id"]] = (dup, rejected)
        if not rejected:
            index[key].add(c["lead_id"])
    got = {c["row_id"]: (c["duplicate_of"], c["rejected"]) for c in cands}
    assert got == expected
    assert any(v[1] for v in expected.values())


def _fold_commands(cmds, start):
    state = start
    applied = rejected = 0
    for c in cmds:
        cmd = (c["command"] or "").strip().upper()
        if cmd in ("USE_MINE", "KEEP_STORED"):
            continue
        new = None
        if cmd == "CREATE" and state is None and (c["customer_name"] or "").strip():
            new = "DRAFT"
        elif cmd == "EDIT" and state is not None and state != "CLOSED":
            new = "DRAFT"
        elif cmd == "CLOSE" and state == "IMPORTED":
            new = "CLOSED"
        elif cmd == "REOPEN" and state == "CLOSED":
            new = "IMPORTED"
        if new is None:
            rejected += 1
        else:
            applied += 1
            state = new
    return state, applied, rejected


def test_commands_match_sequential_fold(spark, mid_dir):
    w = Workspace(spark, mid_dir)
    got = {r["lead_id"]: (r["sync_status"], r["applied"], r["rejected"])
           for r in R.apply_lead_commands(w.raw("lead_commands"), w.raw("lead_submissions")).collect()}
    subs = w.raw("lead_submissions").filter(F.col("lead_id").isNotNull()).select(
        "lead_id", "updated_at", "row_id", "sync_status").collect()
    latest = {}
    for s in sorted(subs, key=lambda r: (r["updated_at"], r["row_id"])):
        latest[s["lead_id"]] = (s["sync_status"] or "").strip().upper()
    cmds = defaultdict(list)
    for c in w.raw("lead_commands").filter(F.col("lead_id").isNotNull()).collect():
        cmds[c["lead_id"]].append(c)
    expected = {lid: _fold_commands(sorted(cs, key=lambda r: (r["issued_at"], r["command_id"])), latest.get(lid))
                for lid, cs in cmds.items()}
    assert got == expected


def test_volume_baseline_matches_log_replay(spark, mid_dir):
    w = Workspace(spark, mid_dir)
    got = {(r["file_name"], r["dropped_at"]): r for r in
           I.volume_drop_alert(w.loaded_lines, w.month_totals, w.s).collect()}
    totals = defaultdict(dict)
    for r in w.month_totals.collect():
        totals[(r["dropped_at"], r["file_name"])][r["month"]] = r["invoices"]
    log = {}
    for drop in sorted(totals):
        months = totals[drop]
        latest = max(months)
        prior = sorted((m for m in log if m != latest), reverse=True)[:3]
        baseline = sum(log[m] for m in prior) / 3 if len(prior) == 3 else None
        r = got[(drop[1], drop[0])]
        assert r["month"] == latest and r["invoices"] == months[latest]
        assert (r["baseline"] is None and baseline is None) or abs(r["baseline"] - baseline) < 1e-9
        assert r["warn"] == bool(baseline and baseline > 0 and months[latest] < 0.5 * baseline)
        log.update(months)


def test_quiet_runs_match_day_scan(spark, mid_dir):
    w = Workspace(spark, mid_dir)
    got = sorted((r["file_name"], r["run_start"], r["run_end"], r["days"])
                 for r in I.quiet_day_runs(w.loaded_lines, w.s).collect())
    days = defaultdict(set)
    for r in I.dated_lines(w.loaded_lines).select("file_name", "invoice_date").distinct().collect():
        days[r["file_name"]].add(r["invoice_date"])
    holidays = set(w.s.holidays)
    expected = []
    for f, ds in days.items():
        d, run = min(ds), []
        while d <= max(ds):
            if d not in ds and d not in holidays:
                run.append(d)
            else:
                if len(run) >= 3:
                    expected.append((f, run[0], run[-1], len(run)))
                run = []
            d += dt.timedelta(days=1)
    assert got == sorted(expected)


def test_clv_tiers_match_sorted_rank(spark, mid_dir):
    w = Workspace(spark, mid_dir)
    cust = w.customers.select("phone", "revenue").collect()
    ranked = sorted(cust, key=lambda r: (r["revenue"], r["phone"]))
    n = len(ranked)
    expected = {r["phone"]: ("low" if 3 * i <= n else "mid" if 3 * i <= 2 * n else "high")
                for i, r in enumerate(ranked, start=1)}
    got = {r["phone"]: r["clv_tier"] for r in M.clv_tiers(w.customers).collect()}
    assert got == expected


def test_tier_split_for_four(spark):
    df = spark.createDataFrame([(f"p{i}", 10 * i) for i in range(4)], "phone string, revenue long")
    got = sorted(r["clv_tier"] for r in M.clv_tiers(df).collect())
    assert got == ["high", "high", "low", "mid"]


def test_contacts_store_matches_sequential(spark, mid_dir):
    w = Workspace(spark, mid_dir)
    from leadflow.operators.contacts import with_contact_batches

    rows = with_contact_batches(w.raw("chat_contacts")).select("row_id", "phone", "loaded_date").collect()
    order = sorted(rows, key=lambda r: (r["loaded_date"] is None, r["loaded_date"] or dt.date.min, r["row_id"]))
    store = {}
    for r in order:
        if r["phone"] and r["phone"] not in store:
            store[r["phone"]] = r["row_id"]
    got = {r["phone"]: r["row_id"] for r in w.contact_store.collect()}
    assert got == store


def test_data_root_has_folders(data_root):
    assert os.path.isdir(os.path.join(data_root, "sf0.01"))
