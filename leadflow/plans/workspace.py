"""A workspace over one data folder: raw tables under their header contracts and the derived
tables every job shares (staged leads, invoice store, revenue lines, master, customers…).

Each derived table is built once per workspace. The revenue lines, the master, the customer
table and the backfilled master feed many marts and checks, so they are written once as Parquet
in the shared checkpoint folder and read back: later plans stay small, scan only the columns they
need, and never recompute the ingest lineage.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import contacts as C
from leadflow.operators import invoices as I
from leadflow.operators import journeys as J
from leadflow.operators import marts as M
from leadflow.operators import standardize as ST
from leadflow.session import materialize
from leadflow.settings import DEFAULT_SETTINGS, Settings
from leadflow.sources.tables import read_table


#: What reports take from a staged lead; notes and other long texts are only read from the lead sheet itself.
STAGED_COLUMNS = ("row_id", "lead_id", "phone", "phone_kind", "lead_date", "customer_name", "source", "chat_page",
                  "product_group", "interest", "appointment_date_raw")


def input_snapshot(spark: SparkSession, data_dir: str) -> tuple:
    """Paths, sizes and modification times of all files in a data folder, at any depth (metadata only)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


_WORKSPACES: dict[tuple, "Workspace"] = {}


def workspace_for(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> "Workspace":
    """The session's workspace for this input snapshot: shared tables are built and written once,
    and every report over the same unchanged inputs reads them. Changed inputs get a new one."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), settings, input_snapshot(spark, data_dir))
    w = _WORKSPACES.get(key)
    if w is None:
        w = _WORKSPACES[key] = Workspace(spark, data_dir, settings)
    return w


class Workspace:
    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS):
        self.spark = spark
        self.data_dir = data_dir
        self.s = settings
        self.run_id = uuid.uuid4().hex
        self._raw: dict[str, DataFrame] = {}

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        """Tables read by many later steps are written once and read back as Parquet."""
        return materialize(df, name, self.run_id)

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.data_dir, name)
        return self._raw[name]

    # ---- staging ----
    @cached_property
    def dated_leads(self) -> DataFrame:
        """All lead rows with lead_date and date_status (no row dropped)."""
        return ST.with_lead_dates(self.raw("lead_rows"), self.s)

    @cached_property
    def staged_leads(self) -> DataFrame:
        staged = ST.stage_leads(self.raw("lead_rows"), self.raw("label_aliases"), self.s)
        return self._shared(staged.select(*STAGED_COLUMNS), "staged_leads")

    @cached_property
    def ad_spend(self) -> DataFrame:
        return ST.normalize_ad_spend(self.raw("ad_spend_raw"))

    # ---- invoice ingest ----
    @cached_property
    def contents(self) -> DataFrame:
        """Distinct content rows of the dropped files, for the reports on what each drop added."""
        return self._shared(I.file_contents(self.raw("invoice_lines")), "contents")

    @cached_property
    def triage(self) -> DataFrame:
        return self._shared(I.triage_drop_files(self.raw("drop_files"), I.read_lines(self.raw("invoice_lines"))), "triage")

    @cached_property
    def loaded_lines(self) -> DataFrame:
        return I.loaded_lines(self.triage, self.contents, self.s)

    @cached_property
    def invoice_store(self) -> DataFrame:
        return I.invoice_store(self.loaded_lines)

    @cached_property
    def month_totals(self) -> DataFrame:
        return I.drop_month_totals(self.loaded_lines)

    @cached_property
    def revenue_lines(self) -> DataFrame:
        # The first line of a key is the same with or without repeated rows, so these needn't be removed first.
        loaded = I.loaded_lines(self.triage, I.read_lines(self.raw("invoice_lines")), self.s)
        return self._shared(I.allocate_invoice_revenue(I.invoice_store(loaded, I.REVENUE_COLS), self.s), "revenue_lines")

    # ---- contacts ----
    @cached_property
    def contact_store(self) -> DataFrame:
        return C.contact_store(self.raw("chat_contacts"))

    @cached_property
    def backfill(self) -> DataFrame:
        return C.backfill_phones(self.staged_leads, self.raw("chat_contacts"))

    # ---- journeys ----
    def _master_from(self, staged: DataFrame) -> DataFrame:
        ft = J.first_touch_leads(staged, self.s)
        ap = J.first_appointments(staged, self.raw("bookings"))
        journeys = J.join_journeys(ft, ap, self.revenue_lines, self.s)
        return J.build_master(staged, self.revenue_lines, journeys, self.s)

    @cached_property
    def first_touch(self) -> DataFrame:
        return J.first_touch_leads(self.staged_leads, self.s)

    @cached_property
    def appointments(self) -> DataFrame:
        return J.first_appointments(self.staged_leads, self.raw("bookings"))

    @cached_property
    def journeys(self) -> DataFrame:
        return J.join_journeys(self.first_touch, self.appointments, self.revenue_lines, self.s)

    @cached_property
    def master(self) -> DataFrame:
        return self._shared(J.build_master(self.staged_leads, self.revenue_lines, self.journeys, self.s), "master")

    @cached_property
    def backfilled_master(self) -> DataFrame:
        return self._shared(self._master_from(J.with_backfilled_phones(self.staged_leads, self.backfill)),
                            "backfilled_master")

    # ---- marts ----
    @cached_property
    def customers(self) -> DataFrame:
        return self._shared(M.customer_lifetime_value(self.revenue_lines, self.master, self.s), "customers")

    @cached_property
    def offers(self) -> DataFrame:
        return M.entry_offer_funnel(self.revenue_lines, self.s)

    @cached_property
    def daily(self) -> DataFrame:
        return M.daily_channel_facts(self.master)

