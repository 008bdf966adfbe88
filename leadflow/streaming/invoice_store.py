"""The invoice store that lasts between runs: dropped exports go in, stored lines never change.

One run takes all drops that are not in the manifest yet, decides what to load, and commits these tables at once:

* ``manifest``: every drop taken, with its verdict and content hash;
* ``store``: the lines it added, first line per (invoice, item);
* ``month_totals``: what each loaded drop reported per month, of which the last one counts;
* ``coverage``, ``quiet_days`` and ``volume``: warnings about the loaded drops.

All rows carry the ``run_date`` of their run. A run over many days at once leaves the same rows as one run a day, as each
drop belongs to the first run after it. A run that was killed has committed nothing, and the next one takes the same drops.

``revenue_changes`` remembers how the revenue by invoice month moved with each run. An invoice counts with the total of
its first line by item code, so a line that comes late can move the whole invoice: the old total is taken back and the new
one added. Sums over the runs up to a day then give the revenue as it stood on that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions import amount, month_text
from leadflow.functions.dates import lit_date
from leadflow.operators import invoices as I
from leadflow.operators.common import empty_last
from leadflow.session import materialize
from leadflow.settings import DEFAULT_SETTINGS, Settings
from leadflow.sources.commits import CommittedTables

SCHEMAS = {
    "manifest": "file_name string, dropped_at timestamp_ntz, status string, reason string, lines long, content_hash string, run_date date",
    "store": "invoice_id string, item_code string, file_name string, dropped_at timestamp_ntz, line_no long, invoice_time_raw string, "
             "customer_id string, customer_name string, phone_raw string, seller string, invoice_total_raw string, item_name string, "
             "quantity string, loaded_on date, invoice_date date, run_date date",
    "month_totals": "file_name string, dropped_at timestamp_ntz, month string, invoices long, revenue long",
    "coverage": "file_name string, dropped_at timestamp_ntz, newest_date date, stale boolean, empty_months array<string>",
    "quiet_days": "file_name string, dropped_at timestamp_ntz, run_start date, run_end date, days int",
    "volume": "file_name string, dropped_at timestamp_ntz, month string, invoices long, baseline double, warn boolean",
    "revenue_changes": "run_date date, month string, revenue long",
    "runs": "run_date date",
}


def run_date(dropped_at: Column, s: Settings = DEFAULT_SETTINGS) -> Column:
    """The local day of the first daily run after a drop."""
    start = dt.timedelta(hours=s.local_offset_hours - s.daily_run_at.hour, minutes=-s.daily_run_at.minute)
    return F.date_add(F.to_date(dropped_at.cast("timestamp_ntz") + F.lit(start)), 1)


class InvoiceStore:
    """The committed tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, s: Settings = DEFAULT_SETTINGS):
        self.tables, self.s = CommittedTables(spark, root), s

    def read(self, table: str) -> DataFrame:
        return self.tables.read(table, SCHEMAS[table])

    def last_run(self) -> dt.date | None:
        return self.read("runs").agg(F.max("run_date")).first()[0]

    def take(self, drops: DataFrame, lines: DataFrame, until: dt.date | None = None, first: dt.date | None = None) -> bool:
        """Runs every day after the last run up to ``until``; without it, takes all drops there are as one run. Drops from
        before the ``first`` run belong to it. Returns whether there was anything to do."""
        last = self.last_run()
        if until and last and until <= last:
            return False
        day = run_date(F.col("dropped_at"), self.s)
        floor = last + dt.timedelta(days=1) if last else first
        drops = I.unique_drops(drops).withColumn("run_date", F.greatest(day, lit_date(floor)) if floor else day)
        if until:
            drops = drops.where(F.col("run_date") <= lit_date(until))
        taken = self.read("manifest").select("file_name", "dropped_at")
        drops = materialize(drops.join(taken, ["file_name", "dropped_at"], "left_anti"), "new_drops")
        if not until and drops.isEmpty():
            return False
        until = until or drops.agg(F.max("run_date")).first()[0]
        days = drops.select("file_name", "dropped_at", "run_date")

        contents = materialize(I.file_contents(lines.join(drops.select("file_name").distinct(), "file_name", "left_semi")), "new_contents")
        seen = self.read("manifest").where("status = 'loaded'").select("content_hash")
        triage = materialize(I.triage_drop_files(drops.drop("run_date"), contents, seen), "new_triage")
        loaded = I.loaded_lines(triage, contents, self.s)
        known = self.read("store").select("invoice_id", "item_code")
        added = I.invoice_store(loaded).join(known, ["invoice_id", "item_code"], "left_anti").join(days, ["file_name", "dropped_at"])
        added = materialize(added, "added_lines")
        totals = materialize(I.drop_month_totals(loaded), "new_month_totals")
        earlier = self.read("month_totals").drop("commit")
        new = {"manifest": triage.join(days, ["file_name", "dropped_at"]), "store": added, "month_totals": totals,
               "coverage": I.file_coverage_warnings(loaded, self.s), "quiet_days": I.quiet_day_runs(loaded, self.s),
               "volume": I.volume_drop_alert(loaded, totals.unionByName(earlier), self.s),
               "revenue_changes": self._revenue_changes(added),
               "runs": added.sparkSession.createDataFrame([(until,)], SCHEMAS["runs"])}
        names = {table: [c.split()[0] for c in SCHEMAS[table].split(", ")] for table in new}
        self.tables.commit({table: rows.select(*names[table]) for table, rows in new.items()})
        return True

    def _revenue_changes(self, added: DataFrame) -> DataFrame:
        """Per run and invoice month, what the added lines change."""
        stored = self.read("store").drop("commit").join(added.select("invoice_id").distinct(), "invoice_id", "left_semi")
        lines = stored.withColumn("new", F.lit(False)).unionByName(added.select(*stored.columns).withColumn("new", F.lit(True)))
        # The order in which an invoice's lines compete for carrying its total.
        line = F.struct(empty_last(F.col("item_code")).alias("e"), F.col("item_code").alias("c"), month_text(F.col("invoice_date")).alias("month"),
                        amount(F.col("invoice_total_raw")).alias("revenue"))
        firsts = lines.where(F.col("invoice_date") >= lit_date(self.s.history_start)).groupBy("invoice_id", "run_date").agg(
            F.min(line).alias("line"), F.bool_or("new").alias("new"))
        before = Window.partitionBy("invoice_id").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
        moved = firsts.withColumn("old", F.min("line").over(before)).where("new and (old is null or line < old)")
        entry = lambda line, sign: F.struct(F.col(f"{line}.month").alias("month"), (F.col(f"{line}.revenue") * sign).alias("revenue"))
        return moved.select("run_date", F.inline(F.array(entry("line", 1), entry("old", -1)))).where("month is not null").groupBy(
            "run_date", "month").agg(F.sum("revenue").alias("revenue"))

    def daily_history(self, first: dt.date, until: dt.date) -> DataFrame:
        """One row per daily run: drops taken, lines added and stored, and the revenue of closed months against what the run
        before had found for them."""
        s = self.s
        runs = self.tables.spark.range(1).select(F.explode(F.sequence(lit_date(first), lit_date(until))).alias("run_date"))
        counted = {"files": self.read("manifest"), "added": self.read("store")}
        for name, rows in counted.items():
            runs = runs.join(rows.groupBy("run_date").agg(F.count("*").alias(name)), "run_date", "left")
        start = month_text(lit_date(s.window_start))
        # A row per run and month since the start of the window: as many as the calendar has.
        months = runs.select("run_date", F.explode(F.sequence(lit_date(s.window_start), F.trunc("run_date", "MM"), F.expr("interval 1 month"))).alias("m"))
        months = months.select("run_date", month_text(F.col("m")).alias("month"))
        changes = self.read("revenue_changes").where(F.col("month") >= start).groupBy("run_date", "month").agg(F.sum("revenue").alias("revenue"))
        so_far = Window.partitionBy("month").orderBy("run_date")
        # Months can have revenue before they begin, by mistyped dates, so the sums run over all changes.
        sums = months.join(changes, ["run_date", "month"], "full").withColumn("total", F.coalesce(F.sum("revenue").over(so_far), F.lit(0)))
        before = month_text(F.date_sub("run_date", 1))
        sums = sums.groupBy("run_date").agg(
            F.sum(F.when(F.col("month") < month_text(F.col("run_date")), F.col("total"))).alias("closed"),
            F.sum(F.when(F.col("month") < before, F.col("total"))).alias("restated"))
        zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
        in_order = Window.orderBy("run_date")  # one row per day
        rows = runs.join(sums, "run_date", "left").select(
            "run_date", zero(F.col("files")).alias("files"), zero(F.col("added")).alias("added"),
            F.sum(zero(F.col("added"))).over(in_order).alias("store_lines"), zero(F.col("closed")).alias("closed_revenue"),
            F.lag(zero(F.col("closed"))).over(in_order).alias("baseline"), zero(F.col("restated")).alias("restated"))
        rows = rows.withColumn("restated", F.when(F.col("baseline").isNotNull(), F.col("restated")))
        off = F.abs(F.col("restated") - F.col("baseline")) * 10_000 > F.abs("baseline") * round(s.drift_revenue_tolerance * 10_000)
        return rows.withColumn("status", F.when(F.col("baseline").isNull(), F.lit("WARN")).when(
            (F.col("baseline") != 0) & off, F.lit("FAIL")).otherwise(F.lit("OK")))
