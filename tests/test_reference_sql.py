"""Each query with reference SQL gives the same rows as DuckDB over the same tables.

The odd-rows folder (nulls, repeated rows and keys) is the default; REFERENCE_SQL_FOLDERS can add
sf0.01 and others, comma-separated."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from leadflow.plans import daily, ingest, journeys, marts, migration, quality, revisions
from leadflow.plans.reference_sql import REFERENCE_SQL

QUERIES = {
    "triage_drop_files": ingest.triage_drop_files,
    "invoice_drop_ingest": ingest.invoice_drop_ingest,
    "append_invoice_lines": ingest.append_invoice_lines,
    "allocate_invoice_revenue": journeys.allocate_invoice_revenue,
    "build_master": journeys.build_master,
    "funnel_conversion": marts.funnel_conversion,
    "revenue_attribution": marts.revenue_attribution,
    "product_demand": marts.product_demand,
    "daily_channel_facts": marts.daily_channel_facts,
    "customer_lifetime_value": marts.customer_lifetime_value,
    "entry_offer_funnel": marts.entry_offer_funnel,
    "clv_by_channel": marts.clv_by_channel,
    "entry_offer_by_service": marts.entry_offer_by_service,
    "revenue_scopes": marts.revenue_scopes,
    "cohort_summary": marts.cohort_summary,
    "channel_performance": marts.channel_performance,
    "kpi_scorecard": marts.kpi_scorecard,
    "dq_source_presence": quality.dq_source_presence,
    "dq_lead_dates": quality.dq_lead_dates,
    "dq_appointment_before_lead": quality.dq_appointment_before_lead,
    "dq_fix_list": quality.dq_fix_list,
    "dq_day_month_swap": quality.dq_day_month_swap,
    "dq_phone_quality": quality.dq_phone_quality,
    "dq_missing_months": quality.dq_missing_months,
    "dq_freshness": quality.dq_freshness,
    "dq_conservation": quality.dq_conservation,
    "dq_funnel_integrity": quality.dq_funnel_integrity,
    "dq_segment_exhaustive": quality.dq_segment_exhaustive,
    "dq_source_catalog": quality.dq_source_catalog,
    "dq_spend_coverage": quality.dq_spend_coverage,
    "dq_drift": quality.dq_drift,
    "first_touch_leads": journeys.first_touch_leads,
    "first_appointments": journeys.first_appointments,
    "join_journeys": journeys.join_journeys,
    "days_to_order": journeys.days_to_order,
    "flag_prior_buyers": journeys.flag_prior_buyers,
    "funnel_flags": journeys.funnel_flags,
    "monthly_ingest_log": ingest.monthly_ingest_log,
    "file_coverage_warnings": ingest.file_coverage_warnings,
    "validate_submissions": revisions.validate_submissions,
    "diff_lead_versions": revisions.diff_lead_versions,
    "resolve_revisions": revisions.resolve_revisions,
    "audit_direct_edits": revisions.audit_direct_edits,
    "agent_work_queue": revisions.agent_work_queue,
    "contact_drop_ingest": ingest.contact_drop_ingest,
    "backfill_phones": journeys.backfill_phones,
    "funnel_daily": marts.funnel_daily,
    "dq_run_health": quality.dq_run_health,
    "append_contacts": ingest.append_contacts,
    "agent_roster": revisions.agent_roster,
    "backfilled_master": journeys.backfilled_master,
    "backfill_stats": journeys.backfill_stats,
    "dq_report": quality.dq_report,
    "clv_tiers": journeys.clv_tiers,
    "submit_drafts": revisions.submit_drafts,
    "quiet_day_runs": ingest.quiet_day_runs,
    "volume_drop_alert": ingest.volume_drop_alert,
    "merge_lead_revisions": revisions.merge_lead_revisions,
    "error_ledger": revisions.error_ledger,
    "revision_audit_log": revisions.revision_audit_log,
    "detect_duplicate_leads": revisions.detect_duplicate_leads,
    "lead_revision_sync": revisions.lead_revision_sync,
    "agent_sync_status": revisions.agent_sync_status,
    "resolve_conflicts": revisions.resolve_conflicts,
    "apply_lead_commands": revisions.apply_lead_commands,
    "last_touch_attribution": marts.last_touch_attribution,
    "retention_cohorts": marts.retention_cohorts,
    "agent_performance": marts.agent_performance,
    "ad_performance": marts.ad_performance,
    "backfill_invoice_phones": marts.backfill_invoice_phones,
    "monthly_kpi_change": marts.monthly_kpi_change,
    "migrate_legacy_leads": migration.migrate_legacy_leads,
    "daily_refresh": daily.daily_refresh,
}
TABLES = ["lead_rows", "invoice_lines", "drop_files", "bookings", "ad_spend_raw", "chat_contacts", "lead_submissions",
          "lead_commands", "sales_agents", "catalog_values", "label_aliases", "dq_history", "legacy_leads"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def compare(spark, data_dir: str, name: str):
    df = QUERIES[name](spark, data_dir)
    cols, drows = duck_rows(data_dir, REFERENCE_SQL[name])
    srows = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    s, d = Counter(srows), Counter(drows)
    only_s, only_d = s - d, d - s
    return only_s, only_d, len(srows)


FOLDERS = os.environ.get("REFERENCE_SQL_FOLDERS", "odd").split(",")


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", FOLDERS)
def test_query_matches_reference_sql(spark, data_root, name, folder):
    only_spark, only_sql, n = compare(spark, os.path.join(data_root, folder), name)
    assert not only_spark and not only_sql, (name, list(only_spark.items())[:3], list(only_sql.items())[:3], n)
