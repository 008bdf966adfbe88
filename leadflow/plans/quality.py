"""Data-quality reports over a data folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import quality as Q
from leadflow.plans.workspace import Workspace, workspace_for
from leadflow.session import materialize, work_path
from leadflow.settings import DEFAULT_SETTINGS, Settings
from leadflow.sources.commits import CommittedTables

HISTORY_SCHEMA = "run_at timestamp_ntz, seq int, check_name string, status string, value string, note string, metric double"


def dq_source_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail when the lead sheet or the revenue lines are empty."""
    w = workspace_for(spark, data_dir)
    return Q.dq_source_presence(w.staged_leads, w.revenue_lines)


def dq_lead_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn on out-of-range, unreadable and pre-window lead dates."""
    w = workspace_for(spark, data_dir)
    return Q.dq_lead_dates(w.dated_leads, w.s)


def dq_appointment_before_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of appointments dated before their lead (day-month flips)."""
    w = workspace_for(spark, data_dir)
    return Q.dq_appointment_before_lead(w.dated_leads, w.s)


def dq_fix_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead rows staff must fix, with the reason."""
    w = workspace_for(spark, data_dir)
    return Q.dq_fix_list(w.dated_leads, w.s)


def dq_day_month_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose leads all fall on days 1-12."""
    w = workspace_for(spark, data_dir)
    return Q.dq_day_month_swap(w.staged_leads, w.s)


def dq_phone_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable lead phones and the share of usable ones."""
    return Q.dq_phone_quality(workspace_for(spark, data_dir).staged_leads)


def dq_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months without invoices between the first and last invoice."""
    w = workspace_for(spark, data_dir)
    return Q.dq_missing_months(w.revenue_lines, w.s)


def dq_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of the newest invoice against the run date."""
    w = workspace_for(spark, data_dir)
    return Q.dq_freshness(w.revenue_lines, w.s)


def dq_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices and revenue conserved from revenue lines into the master."""
    w = workspace_for(spark, data_dir)
    return Q.dq_conservation(w.revenue_lines, w.master, w.s)


def dq_funnel_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """No phone counted twice in a stage; stages narrow."""
    return Q.dq_funnel_integrity(workspace_for(spark, data_dir).master)


def dq_segment_exhaustive(spark: SparkSession, data_dir: str) -> DataFrame:
    """No master row falls into the fallback segment."""
    return Q.dq_segment_exhaustive(workspace_for(spark, data_dir).master)


def dq_source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of typed lead sources that are known spellings."""
    w = workspace_for(spark, data_dir)
    return Q.dq_source_catalog(w.raw("lead_rows"), w.raw("label_aliases"), w.s)


def dq_spend_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing spend, unknown spend channels, lead months without spend."""
    w = workspace_for(spark, data_dir)
    return Q.dq_spend_coverage(w.ad_spend, w.raw("catalog_values"), w.master)


def dq_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead count and closed-month revenue against the previous run."""
    w = workspace_for(spark, data_dir)
    return Q.dq_drift(w.staged_leads, w.revenue_lines, w.raw("dq_history"), w.s)


def all_checks(w: Workspace) -> list[DataFrame]:
    """Every check of a run, in report order."""
    s = w.s
    return [
        Q.dq_source_presence(w.staged_leads, w.revenue_lines),
        Q.dq_lead_dates(w.dated_leads, s),
        Q.dq_appointment_before_lead(w.dated_leads, s),
        Q.dq_day_month_swap(w.staged_leads, s),
        Q.dq_phone_quality(w.staged_leads),
        Q.dq_missing_months(w.revenue_lines, s),
        Q.dq_freshness(w.revenue_lines, s),
        Q.dq_conservation(w.revenue_lines, w.master, s),
        Q.dq_funnel_integrity(w.master),
        Q.dq_segment_exhaustive(w.master),
        Q.dq_source_catalog(w.raw("lead_rows"), w.raw("label_aliases"), s),
        Q.dq_spend_coverage(w.ad_spend, w.raw("catalog_values"), w.master),
        Q.dq_drift(w.staged_leads, w.revenue_lines, w.raw("dq_history"), s),
    ]


def run_instant(w: Workspace) -> str:
    s = w.s
    return s.now_local.strftime("%Y-%m-%dT%H:%M:%S") + f"+{s.local_offset_hours:02d}:00"


def run_quality_report(spark: SparkSession, data_dir: str, root: str, settings: Settings = DEFAULT_SETTINGS,
                       strict: bool | None = None) -> DataFrame:
    """Runs all checks and adds the report to the history under ``root``, which ``quality_history`` reads. In strict mode a
    failed check then stops the caller with an error that lists what failed."""
    w = workspace_for(spark, data_dir, settings)
    report = materialize(Q.dq_report(all_checks(w), run_instant(w)), "dq_report")
    rows = report.select(F.lit(settings.now_local).cast("timestamp_ntz").alias("run_at"), "seq", "check_name", "status", "value", "note", "metric")
    CommittedTables(spark, root).commit({"history": rows})
    if settings.strict if strict is None else strict:
        Q.gate(report)
    return report


def quality_history(spark: SparkSession, root: str) -> DataFrame:
    """The reports of all runs under ``root``. Of runs for the same time the latest counts."""
    rows = CommittedTables(spark, root).read("history", HISTORY_SCHEMA)
    return rows.join(rows.groupBy("run_at").agg(F.max("commit").alias("commit")), ["run_at", "commit"], "left_semi").drop("commit")


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All checks of a run behind a run-time row, numbered in fixed order; failures are returned, not raised."""
    root = work_path(spark, "leadflow-quality", uuid.uuid4().hex)
    return run_quality_report(spark, data_dir, root, strict=False)


def dq_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchdog over the DQ history."""
    w = workspace_for(spark, data_dir)
    return Q.dq_run_health(w.raw("dq_history"), w.s)
