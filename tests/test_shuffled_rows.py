"""What the shared steps move between tasks stays small, and repeated rows still count once."""

from __future__ import annotations

from contextlib import redirect_stdout
from io import StringIO

import pytest

from leadflow.operators import invoices as I
from leadflow.operators import marts as M
from leadflow.operators import revisions as R
from leadflow.plans.workspace import Workspace
from leadflow.sources.tables import read_table


def plan(df) -> str:
    with redirect_stdout(out := StringIO()):
        df.explain()
    return out.getvalue()


class Unwritten(Workspace):
    """Shared tables stay lazy, so that their plans can be read."""

    def _shared(self, df, name):
        return df


def test_revenue_lines_leave_unused_columns_in_the_files(spark, small_dir):
    w = Unwritten(spark, small_dir)
    w.triage = Workspace(spark, small_dir).triage
    text = plan(w.revenue_lines)
    assert "item_name" in text and "seller" not in text and "quantity" not in text


def test_revenue_lines_are_shuffled_once_and_sorted_only_then(spark, small_dir):
    w = Unwritten(spark, small_dir)
    w.triage = Workspace(spark, small_dir).triage
    after, *before = plan(w.revenue_lines).split("Exchange hashpartitioning")
    assert len(before) == 1 and "Aggregate" in after and "Aggregate" not in before[0]


def test_triage_reads_the_lines_once(spark, small_dir):
    lines = I.read_lines(read_table(spark, small_dir, "invoice_lines"))
    assert "line_no" not in plan(I.triage_drop_files(read_table(spark, small_dir, "drop_files"), lines))


def test_repeated_rows_count_once_in_a_file(spark, small_dir):
    lines = read_table(spark, small_dir, "invoice_lines")
    once = I.file_profiles(I.file_contents(lines))
    twice = I.file_profiles(I.read_lines(lines.union(lines)))
    assert not once.isEmpty()
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


@pytest.fixture
def no_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def test_stored_leads_are_shuffled_once(spark, small_dir, no_broadcast):
    subs, leads = read_table(spark, small_dir, "lead_submissions"), read_table(spark, small_dir, "lead_rows")
    # The submissions, the stored rows and the newest row number of each lead.
    assert plan(R.with_stored(subs, R.stored_rows(leads))).count("Exchange hashpartitioning") == 3


def test_shared_tables_keep_only_what_reports_read(spark, small_dir):
    w = Unwritten(spark, small_dir)
    w.triage = Workspace(spark, small_dir).triage
    assert "lead_id" in w.staged_leads.columns and "notes" not in w.staged_leads.columns
    assert "customer_name" not in plan(w.revenue_lines)


def test_paying_lines_are_shuffled_once_for_customers(spark, small_dir, no_broadcast):
    w = Workspace(spark, small_dir)
    pay = M.customer_lifetime_value(w.revenue_lines, w.master)
    assert "distinct" not in plan(pay) and not pay.where("invoices > 1").isEmpty()
