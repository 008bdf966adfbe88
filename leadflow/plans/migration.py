"""Migration of the old lead sheet: the result is written for review and never touches the lead table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import migration as G
from leadflow.plans.workspace import workspace_for
from leadflow.session import materialize


def run_migration(spark: SparkSession, data_dir: str, review: str) -> DataFrame:
    """Writes the migrated leads to the new folder ``review``. A missing legacy column stops the run."""
    G.migrate_legacy_leads(workspace_for(spark, data_dir).raw("legacy_leads")).write.parquet(review)
    return spark.read.parquet(review)


def migrate_legacy_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The old lead sheet in today's fields."""
    return materialize(G.migrate_legacy_leads(workspace_for(spark, data_dir).raw("legacy_leads")), "migrated_leads")


def reconcile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts before and after the migration, and the dates that staff must check."""
    w = workspace_for(spark, data_dir)
    return G.reconcile_migration(w.raw("legacy_leads"), migrate_legacy_leads(spark, data_dir), w.s)
