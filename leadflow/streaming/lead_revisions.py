"""Lead sync as a stream: agents' submissions arrive continuously, and each submission batch is merged against the leads
that the batches before it left behind.

Batches are ``batch_id`` values in the order of their earliest ``updated_at``; rows without one come last. A micro-batch
merges all that it holds in one pass (see ``operators.lead_replay``) and then commits three tables at once:

* ``changes``: the lead rows that were written; the lead table is the first one with the newest changes over it, so a
  micro-batch writes no more than it changes;
* ``outcomes``: what each sender's row becomes;
* ``taken``: the submissions seen, so that a repeated micro-batch changes nothing.

Lateness never drops a row: there is no watermark, and a late row of an earlier batch is merged when it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import lead_replay as L
from leadflow.session import materialize
from leadflow.settings import DEFAULT_SETTINGS, LEAD_FIELDS, Settings
from leadflow.sources.commits import CommittedTables

CHANGES = ("row_id long, lead_id string, " + ", ".join(f"{f} string" for f in LEAD_FIELDS)
           + ", revision int, batch_id string, submitted_at timestamp_ntz, agent_id string")
OUTCOMES = ("row_id long, lead_id string, action string, sync_status string, revision int, synced_revision int, "
            "base_checksum string, codes array<string>, batch_start timestamp_ntz, batch string")


def current_leads(initial: DataFrame, tables: CommittedTables) -> DataFrame:
    """The lead table after all committed batches."""
    changes = tables.read("changes", CHANGES)
    newest = changes.groupBy("lead_id").agg(F.max("commit").alias("commit"))
    changes = changes.join(newest, ["lead_id", "commit"]).drop("commit")
    replaced = changes.select(F.col("row_id").alias("_row"), F.col("lead_id").alias("_lead"))
    kept = initial.join(replaced, (F.col("lead_id") == F.col("_lead")) & (F.col("row_id") == F.col("_row")), "left_anti")
    return kept.select(*changes.columns).unionByName(changes)


def lead_outcomes(tables: CommittedTables) -> DataFrame:
    """What became of every submission so far, and which later one settled it."""
    return L.with_resolution(tables.read("outcomes", OUTCOMES)).drop("commit", "batch_start", "batch")


def process_submissions(batch: DataFrame, state_root: str, initial: DataFrame, agents: DataFrame,
                        catalog: DataFrame, aliases: DataFrame, s: Settings = DEFAULT_SETTINGS) -> int:
    """Merges the submissions of one micro-batch that are new; returns how many batches they form."""
    tables = CommittedTables(batch.sparkSession, state_root)
    new = materialize(batch.join(tables.read("taken", "row_id long").select("row_id"), "row_id", "left_anti"), "new_submissions")
    n = new.select(F.coalesce(F.concat(F.lit("="), "batch_id"), F.lit(""))).distinct().count()
    if n:
        leads = current_leads(initial, tables)
        merged = materialize(L.merge_batches(L.judged_candidates(new, agents, catalog, aliases), leads, s), "merged_submissions")
        tables.commit({"changes": L.changed_leads(merged), "outcomes": L.outcomes(merged), "taken": new.select("row_id")})
    return n


def run_stream(spark: SparkSession, source: str, schema: str, state_root: str, checkpoint: str,
               initial: DataFrame, agents: DataFrame, catalog: DataFrame, aliases: DataFrame,
               s: Settings = DEFAULT_SETTINGS, files_per_batch: int | None = None) -> None:
    """Processes every submission file available now. ``files_per_batch`` bounds a micro-batch; files then have to come
    in the order of their batches."""
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    query = (stream.parquet(source).writeStream
             .foreachBatch(lambda df, _id: process_submissions(df, state_root, initial, agents, catalog, aliases, s))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
