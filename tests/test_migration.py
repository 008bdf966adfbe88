"""The migration of the old lead sheet, and whether its proof notices a loss."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadflow.operators.migration import migrate_legacy_leads, reconcile_migration
from leadflow.plans import migration
from leadflow.sources.tables import CONTRACTS, MissingColumnsError, conform, read_table


def test_migration_loses_nothing_and_a_planted_loss_is_found(spark, mid_dir):
    legacy = read_table(spark, mid_dir, "legacy_leads")
    rows = {r["metric"]: r for r in migration.reconcile_migration(spark, mid_dir).collect()}
    assert rows["rows"]["before"] == legacy.count() - rows["blank_rows"]["before"] > 0
    assert all(r["ok"] for r in rows.values() if r["ok"] is not None)
    assert {m for m, r in rows.items() if r["ok"] is None} == {"mark", "status", "no_sale_reason", "revenue_raw", "blank_rows"}
    assert rows["readable_appointments"]["after"] > rows["readable_appointments"]["before"]
    assert sum(m.startswith("early_date ") for m in rows) == 3

    migrated = migrate_legacy_leads(legacy)
    lost_row = migrated.where(F.col("row_id") != migrated.agg(F.min("row_id")).first()[0])
    assert not {r["metric"]: r for r in reconcile_migration(legacy, lost_row).collect()}["rows"]["ok"]
    lost_notes = migrated.withColumn("notes", F.split_part("notes", F.lit(" | "), F.lit(1)))
    verdicts = [r["ok"] for r in reconcile_migration(legacy, lost_notes).where("metric in ('deal_outcome', 'purchased', 'consultant')").collect()]
    assert not all(verdicts)


def test_missing_legacy_column_stops_the_run(spark, small_dir):
    legacy = spark.read.parquet(f"{small_dir}/legacy_leads.parquet")
    with pytest.raises(MissingColumnsError):
        conform(legacy.drop("status_1"), CONTRACTS["legacy_leads"])
