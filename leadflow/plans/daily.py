"""The daily batch: stage the raw sources, build the master and the marts, run the data-quality
checks, and publish the marts only when no check fails.

Publication layout under ``publish_root``:

* ``runs/<run_id>/<table>``: every table of a run, written once;
* ``dq_history/run=<time>``: every run's report; a rerun for the same time replaces it;
* ``current``: one-row pointers to the runs whose marts were live; the latest counts. A run adds its own
  only after it passes, so neither a failed nor a stopped run takes back the last good publication.

All payloads are prepared (the shared tables materialised) before anything is published, and the
DQ tables are written before any mart. Re-running on the same inputs gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import journeys as J
from leadflow.operators import marts as M
from leadflow.operators import quality as Q
from leadflow.plans.quality import all_checks, run_instant
from leadflow.plans.workspace import Workspace
from leadflow.session import materialize, work_path
from leadflow.settings import DEFAULT_SETTINGS, Settings

DQ_TABLES = ("dq_status", "fix_list")


@dataclass
class DailyResult:
    run_id: str
    summary: DataFrame
    failed_checks: list[str]


def _payloads(w: Workspace) -> dict[str, DataFrame]:
    """Every table of a run, prepared. What the workspace has written already isn't written again, and tables that build on
    others read those as written."""
    def prepared(name: str, df: DataFrame) -> DataFrame:
        return materialize(df, f"payload_{name}", w.run_id)

    offers, daily = prepared("entry_offer_funnel", w.offers), prepared("daily", w.daily)
    return {
        "master": J.publishable_master(w.master),
        "customers": w.customers,
        "entry_offer_funnel": offers,
        "daily": daily,
        "funnel_daily": prepared("funnel_daily", M.funnel_daily(daily)),
        "channel_performance": prepared("channel_performance", M.channel_performance(w.master, w.ad_spend, w.customers)),
        "kpi": prepared("kpi", M.kpi_scorecard(w.master, w.ad_spend, w.customers, offers)),
        "dq_status": prepared("dq_status", Q.dq_report(all_checks(w), run_instant(w))),
        "fix_list": prepared("fix_list", Q.dq_fix_list(w.dated_leads, w.s)),
    }


def run_daily(spark: SparkSession, data_dir: str, publish_root: str, settings: Settings = DEFAULT_SETTINGS,
              strict: bool | None = None) -> DailyResult:
    """Run one daily refresh. In strict mode a failed check raises after the DQ tables are written
    and nothing else is published."""
    strict = settings.strict if strict is None else strict
    w = Workspace(spark, data_dir, settings)
    payloads = _payloads(w)
    run_dir = f"{publish_root.rstrip('/')}/runs/{w.run_id}"
    # DQ first: the report and the fix list are always published.
    for name in DQ_TABLES:
        payloads[name].write.mode("overwrite").parquet(f"{run_dir}/{name}")
        payloads[name] = spark.read.parquet(f"{run_dir}/{name}")
    report = payloads["dq_status"]
    run_at = dt.datetime.combine(settings.as_of, dt.time()) if settings.now_local is None else settings.now_local
    report.select(F.lit(run_at).cast("timestamp_ntz").alias("run_at"), "check_name", "status", "value", "note",
                  "metric").write.mode("overwrite").parquet(
        f"{publish_root.rstrip('/')}/dq_history/run={run_at:%Y%m%dT%H%M%S}")
    failed = Q.failed_checks(report)
    passed = not failed
    counts = {}
    for name, df in payloads.items():
        if name not in DQ_TABLES and passed:
            df.write.mode("overwrite").parquet(f"{run_dir}/{name}")
            df = spark.read.parquet(f"{run_dir}/{name}")
        counts[name] = df.count()
    if passed:
        published = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        spark.createDataFrame([(w.run_id, published)], "run_id string, published_at timestamp_ntz").write.mode("append").json(
            f"{publish_root.rstrip('/')}/current")
    rows = [(name, int(counts[name]), bool(name in DQ_TABLES or passed)) for name in payloads]
    summary = spark.createDataFrame(rows, "table_name string, rows bigint, published boolean")
    result = DailyResult(w.run_id, summary, failed)
    if strict:
        Q.gate(report)
    return result


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and publication flags of one daily run (publishes under the shared work folder)."""
    # The gate still holds marts back on a failed check; the report is returned instead of raised.
    return run_daily(spark, data_dir, work_path(spark, "leadflow-publish"), strict=False).summary
