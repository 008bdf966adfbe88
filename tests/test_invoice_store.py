"""The invoice store that lasts between runs: stops, restarts and late files change no row."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadflow.operators import invoices as I
from leadflow.sources.tables import read_table
from leadflow.streaming.invoice_store import InvoiceStore

FIRST, LAST = dt.date(2026, 2, 1), dt.date(2026, 7, 31)


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return read_table(spark, small_dir, "drop_files"), read_table(spark, small_dir, "invoice_lines")


@pytest.fixture(scope="module")
def history(spark, inputs, tmp_path_factory):
    store = InvoiceStore(spark, str(tmp_path_factory.mktemp("store")))
    assert store.take(*inputs, until=LAST, first=FIRST)
    assert not store.take(*inputs, until=LAST, first=FIRST)
    return [tuple(r) for r in store.daily_history(FIRST, LAST).orderBy("run_date").collect()]


def test_stopping_and_resuming_changes_no_row(spark, inputs, history, tmp_path, monkeypatch):
    store = InvoiceStore(spark, str(tmp_path))
    for until in (dt.date(2026, 3, 4), dt.date(2026, 6, 1)):
        store.take(*inputs, until=until, first=FIRST)

    def killed(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(type(store.tables.spark), "createDataFrame", killed)
        store.take(*inputs, until=LAST, first=FIRST)
    store.take(*inputs, until=LAST, first=FIRST)
    assert [tuple(r) for r in store.daily_history(FIRST, LAST).orderBy("run_date").collect()] == history


def test_history_equals_looking_at_the_store_of_each_day(spark, inputs, history):
    drops, lines = inputs
    by_day = {r[0]: r for r in history}
    assert len(by_day) == len(history) == 181 and history[0][5:] == (None, None, "WARN")

    def store_on(day: dt.date):
        start = dt.datetime.combine(day, dt.time(6, 15)) - dt.timedelta(hours=7)
        before = drops.where(F.col("dropped_at").cast("timestamp_ntz") < F.lit(start).cast("timestamp_ntz"))
        contents = I.file_contents(lines)
        return I.invoice_store(I.loaded_lines(I.triage_drop_files(before, contents), contents))

    def closed(store, until: dt.date) -> int:
        rows = I.allocate_invoice_revenue(store).where(F.col("invoice_date").between(F.lit(dt.date(2026, 1, 1)), F.lit(until.replace(day=1) - dt.timedelta(days=1))))
        return rows.agg(F.sum("revenue")).first()[0] or 0

    for day in (FIRST, dt.date(2026, 5, 1), LAST):
        store = store_on(day)
        assert by_day[day][3] == store.count() and by_day[day][4] == closed(store, day)
        if day > FIRST:
            assert by_day[day][5] == by_day[day - dt.timedelta(days=1)][4]
            assert by_day[day][6] == closed(store, day - dt.timedelta(days=1))
