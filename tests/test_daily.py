"""The daily batch publishes the DQ tables always and the marts only on a clean run."""

from __future__ import annotations

import os

import pytest

from leadflow.operators.quality import QualityGateError
from leadflow.plans import daily
from leadflow.plans.daily import DQ_TABLES, run_daily


def test_failed_gate_keeps_marts_back(spark, small_dir, tmp_path):
    root = str(tmp_path / "published")
    result = run_daily(spark, small_dir, root, strict=False)
    assert result.failed_checks, "the sample data trips at least one check"
    rows = {r["table_name"]: (r["rows"], r["published"]) for r in result.summary.collect()}
    assert set(rows) == {"master", "customers", "entry_offer_funnel", "daily", "funnel_daily", "channel_performance",
                         "kpi", "dq_status", "fix_list"}
    assert all(rows[t][1] for t in DQ_TABLES)
    assert not any(p for t, (_, p) in rows.items() if t not in DQ_TABLES)
    run_dir = os.path.join(root, "runs", result.run_id)
    assert sorted(os.listdir(run_dir)) == sorted(DQ_TABLES)
    assert not os.path.exists(os.path.join(root, "current"))
    history = spark.read.parquet(os.path.join(root, "dq_history"))
    assert history.count() == rows["dq_status"][0]


def test_strict_gate_raises_after_writing_dq(spark, small_dir, tmp_path):
    root = str(tmp_path / "published")
    with pytest.raises(QualityGateError):
        run_daily(spark, small_dir, root, strict=True)
    assert os.path.exists(os.path.join(root, "dq_history"))


def test_tables_are_prepared_once_and_build_on_one_another(spark, small_dir, tmp_path, monkeypatch):
    sources, write = {}, daily.materialize

    def spy(df, name, run_id):
        sources[name.removeprefix("payload_")] = {f.split("/")[-2] for f in df.inputFiles()}
        return write(df, name, run_id)

    monkeypatch.setattr(daily, "materialize", spy)
    run_daily(spark, small_dir, str(tmp_path / "published"), strict=False)
    # The master and the customers are written before, for all reports.
    assert not {"master", "customers"} & set(sources)
    assert sources["funnel_daily"] == {"payload_daily"}
    assert "payload_entry_offer_funnel" in sources["kpi"] and "revenue_lines" not in sources["kpi"]
