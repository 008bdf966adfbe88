"""Small hand-built inputs for rules the shared tables exercise little or not at all.

All names, phones and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadflow.operators import marts as M
from leadflow.operators import revisions as R
from leadflow.settings import LEAD_FIELDS
from leadflow.sources.export import export_safe_table
from leadflow.sources.tables import CONTRACTS, MissingColumnsError, conform

LEAD_SCHEMA = "row_id long, lead_id string, " + ", ".join(f"{c} string" for c in LEAD_FIELDS) + \
    ", revision int, batch_id string, submitted_at timestamp_ntz, agent_id string"
SUB_SCHEMA = ("row_id long, agent_id string, lead_id string, " + ", ".join(f"{c} string" for c in LEAD_FIELDS)
              + ", sync_status string, error string, close_requested string, revision int, synced_revision int,"
              " duplicate_reason string, batch_id string, created_at timestamp_ntz, updated_at timestamp_ntz,"
              " submitted_at timestamp_ntz, imported_at timestamp_ntz, base_checksum string")


def _lead(row_id, lead_id, **kw):
    base = {c: None for c in LEAD_FIELDS}
    base.update(lead_date_raw="2026-03-01", customer_name="Khách A", phone_raw="0901234567", message_type="TỰ NHIÊN",
                product_group_raw="DỊCH VỤ", chat_page="Zalo OA", source="Zalo", interest="mày",
                interaction_status="CHỜ TRẢ LỜI")
    base.update(kw)
    return (row_id, lead_id, *[base[c] for c in LEAD_FIELDS], kw.get("revision", 1), "b0", None, "agent_a")


def _sub(row_id, lead_id, revision, status="READY", base_checksum=None, **kw):
    lead = _lead(row_id, lead_id, **kw)
    fields = lead[2:2 + len(LEAD_FIELDS)]
    t = dt.datetime(2026, 3, 2, 10, 0) + dt.timedelta(minutes=row_id)
    return (row_id, "agent_a", lead_id, *fields, status, None, None, revision, None, None, "b1", t, t, t, None,
            base_checksum)


@pytest.fixture()
def catalog(spark):
    rows = [("source", "Zalo"), ("product_group", "DỊCH VỤ"), ("message_type", "TỰ NHIÊN"), ("chat_page", "Zalo OA"),
            ("interaction_status", "CHỜ TRẢ LỜI"), ("status", "CHỜ TRẢ LỜI")]
    return spark.createDataFrame(rows, "field string, value string")


def test_merge_actions(spark, catalog):
    leads = spark.createDataFrame([_lead(1, "L1", revision=2), _lead(2, "L2", revision=1, phone_raw="0907654321"),
                                   _lead(3, None, phone_raw="0911111111")], LEAD_SCHEMA)
    stored = {r["_slid"]: r["s_checksum"] for r in R.stored_rows(leads).collect()}
    subs = spark.createDataFrame([
        _sub(10, "L1", 3, customer_name="Khách A mới"),                         # newer revision: UPDATE
        _sub(11, "L2", 1, phone_raw="0907654321"),                              # superseded: IGNORE
        _sub(12, "L2", 5, base_checksum="deadbeef" * 4, phone_raw="0907654321"),  # stale checksum: CONFLICT
        _sub(13, "L3", 1, phone_raw="0922222222"),                              # no stored row: APPEND
        _sub(14, "L4", 1, customer_name=" ", phone_raw="0933333333"),           # blank name: ERROR
        _sub(15, "L5", 1, phone_raw="0911111111"),                              # same phone/day as legacy row
        _sub(16, "L1", 1, status="DRAFT"),                                      # not ready: not a candidate
    ], SUB_SCHEMA)
    agents = spark.createDataFrame([("agent_a", "A", "TRUE")], "agent_id string, agent string, active string")
    aliases = spark.createDataFrame([("ZALO", "Zalo")], "wrong string, right string")
    staged = leads.withColumn("phone", F.col("phone_raw")).withColumn("lead_date", F.lit(dt.date(2026, 3, 1)))
    d = R.decisions(subs, leads, staged, agents, catalog, aliases)
    outcome = {r["row_id"]: r["outcome"] for r in d.collect()}
    assert outcome == {10: "UPDATE", 11: "IGNORE", 12: "CONFLICT", 13: "APPEND", 14: "ERROR", 15: "DUPLICATE"}
    snap = {(r["row_id"], r["lead_id"]): r for r in R.merged_snapshot(leads, d).collect()}
    assert snap[(1, "L1")]["customer_name"] == "Khách A mới" and snap[(1, "L1")]["revision"] == 3
    assert snap[(None, "L3")]["phone_raw"] == "0922222222"
    assert len(snap) == 4
    ledger = {(r["row_id"], r["code"]): r["state"] for r in R.error_ledger(d).collect()}
    assert ledger[(14, "REQUIRED")] == "OPEN"
    assert ledger[(12, "CONFLICT")] == "RESOLVED"   # L2 also has an IGNORE outcome in the same merge
    assert ledger[(15, "DUPLICATE_REASON_REQUIRED")] == "OPEN"
    audit = {r["row_id"]: r for r in R.audit_log(d).collect()}
    assert set(audit) == {10, 11, 13}
    assert audit[10]["changed_fields"] == "customer_name" and audit[10]["checksum_before"] == stored["L1"]
    # A new row has all its filled fields from the submission.
    assert audit[13]["checksum_before"] is None and audit[13]["changed_fields"].startswith("lead_date_raw, customer_name, phone_raw, ")
    assert audit[11]["checksum_before"] == audit[11]["checksum_after"] == stored["L2"]


def test_resolve_conflicts_choices(spark):
    leads = spark.createDataFrame([_lead(1, "L1", revision=4), _lead(2, "L2", revision=2)], LEAD_SCHEMA)
    subs = spark.createDataFrame([_sub(10, "L1", 2, status="CONFLICT", customer_name="Mine"),
                                  _sub(11, "L2", 9, status=" conflict ")], SUB_SCHEMA)
    cmds = spark.createDataFrame([
        (1, "L1", "agent_a", "b", "KEEP_STORED", dt.datetime(2026, 3, 3), None),
        (2, "L1", "agent_a", "b", "use_mine", dt.datetime(2026, 3, 4), None),
        (3, "L2", "agent_a", "b", "KEEP_STORED", dt.datetime(2026, 3, 4), None)],
        "command_id long, lead_id string, agent_id string, batch_id string, command string, issued_at timestamp_ntz,"
        " customer_name string")
    stored = {r["_slid"]: r["s_checksum"] for r in R.stored_rows(leads).collect()}
    settled = R.settled_conflicts(subs, leads, cmds)
    got = {r["row_id"]: r for r in R.resolve_conflicts(settled).collect()}
    logged = {r["row_id"]: r for r in R.conflict_audit_log(settled).collect()}
    told = {r["row_id"]: r for r in R.conflict_decisions(settled).collect()}
    assert (told[10]["action"], told[10]["result"], told[10]["revision"]) == ("RESOLVE_USE_SALES", "READY", 5)
    assert (told[11]["action"], told[11]["decided_at"]) == ("RESOLVE_KEEP_CENTRAL", dt.datetime(2026, 3, 4))
    assert "customer_name" in told[10]["changed_fields"] and told[10]["checksum_before"] == stored["L1"] != told[10]["checksum_after"]
    assert [r["row_id"] for r in R.settled_ledger_rows(settled).collect()] == [11]
    assert {k: r["action"] for k, r in logged.items()} == {k: r["choice"] for k, r in got.items()}
    assert all((r["after_json"] == r["before_json"]) == (r["action"] == "KEEP_STORED") for r in logged.values())
    assert (got[10]["choice"], got[10]["sync_status"], got[10]["revision"]) == ("USE_MINE", "READY", 5)
    assert (got[11]["choice"], got[11]["sync_status"], got[11]["revision"]) == ("KEEP_STORED", "IMPORTED", 2)
    assert got[10]["base_checksum"] == stored["L1"] and got[11]["base_checksum"] == stored["L2"]


def test_export_safe_cells(spark):
    df = spark.createDataFrame(
        [(dt.date(2026, 1, 4), True, None, float("nan"), 2.0, 1234567890123, "0901", 0.1, 1e20)],
        "d date, b boolean, n double, x double, w double, big long, s string, f double, e double")
    row = export_safe_table(df).collect()[0]
    assert row.asDict() == {"d": "2026-01-04", "b": "TRUE", "n": "", "x": "", "w": "2.0", "big": "1234567890123",
                            "s": "0901", "f": "0.1", "e": "100000000000000000000.0"}


def test_header_contract(spark):
    df = spark.createDataFrame([(1, "x")], "row_id long, phone_raw string")
    with pytest.raises(MissingColumnsError):
        conform(df, CONTRACTS["bookings"])
    ok = conform(spark.createDataFrame([(1, "x", "y", "extra")],
                                       "row_id long, month_raw string, channel string, spend_raw string"),
                 CONTRACTS["ad_spend_raw"])
    assert "ad_id" in ok.columns and "spend_raw" in ok.columns


def test_funnel_daily_needs_columns(spark):
    with pytest.raises(ValueError):
        M.funnel_daily(spark.createDataFrame([(dt.date(2026, 1, 1), "Zalo", 1)], "day date, channel string, leads long"))


def test_csv_scan_and_status_repair(spark, tmp_path):
    from leadflow.sources.csv import scan_raw_csv

    # A made-up two-row export with three same-named status columns and one blank row.
    fields = [f for f in LEAD_FIELDS if f not in ("status", "agent")]
    header = ["row_id"] + fields + ["status", "status", "status"]
    rows = [["1"] + ["x"] * len(fields) + ["old", "ĐẶT HẸN", "Ngọc Trâm"],
            [""] * len(header),
            ["2"] + [""] * len(fields) + ["", "GẤP", ""]]
    path = tmp_path / "leads.csv"
    path.write_text("\n".join(",".join(r) for r in [header] + rows) + "\n", encoding="utf-8")
    df = scan_raw_csv(spark, [str(path)], CONTRACTS["lead_rows"])
    got = sorted((r["row_id"], r["status"], r["agent"]) for r in df.collect())
    assert got == [("1", "ĐẶT HẸN", "Ngọc Trâm"), ("2", "GẤP", None)]


def test_absent_optional_source_is_empty(spark):
    from leadflow.sources.csv import scan_raw_csv

    df = scan_raw_csv(spark, None, CONTRACTS["ad_spend_raw"])
    assert df.count() == 0 and {"month_raw", "channel", "spend_raw", "ad_id"} <= set(df.columns)


def test_lead_stream_units_build_on_each_other(spark, catalog, tmp_path):
    from leadflow.streaming import lead_revisions as LS

    leads = spark.createDataFrame([_lead(1, "L1", revision=1)], LEAD_SCHEMA)
    agents = spark.createDataFrame([("agent_a", "A", "TRUE")], "agent_id string, agent string, active string")
    aliases = spark.createDataFrame([("ZALO", "Zalo")], "wrong string, right string")
    u1 = [_sub(10, "L2", 1, phone_raw="0944444444")]                         # appends L2
    u2 = [_sub(20, "L2", 2, phone_raw="0944444444", customer_name="Khách B")]  # updates the row appended by u1
    rows = [tuple(r[:-6]) + ("b1",) + tuple(r[-5:]) for r in u1] + [tuple(r[:-6]) + ("b2",) + tuple(r[-5:]) for r in u2]
    subs = spark.createDataFrame(rows, SUB_SCHEMA)
    src = str(tmp_path / "src")
    subs.coalesce(1).write.parquet(src)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    LS.run_stream(spark, src, SUB_SCHEMA, state, ckpt, leads, agents, catalog, aliases)
    snap = {(r["row_id"], r["lead_id"]): r for r in LS.current_leads(leads, LS.CommittedTables(spark, state)).collect()}
    assert set(snap) == {(1, "L1"), (None, "L2")}
    assert snap[(None, "L2")]["customer_name"] == "Khách B" and snap[(None, "L2")]["revision"] == 2
    # Replaying the same units changes nothing.
    assert LS.process_submissions(subs, state, leads, agents, catalog, aliases) == 0
