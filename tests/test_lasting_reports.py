"""The contact store and the quality history last between runs."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from leadflow.operators import contacts as C
from leadflow.operators.quality import QualityGateError
from leadflow.plans import ingest, quality
from leadflow.settings import DEFAULT_SETTINGS


def contacts_in(spark, folder, rows):
    # Contacts made up for this test.
    schema = "row_id long, customer_name string, phone_raw string, page string, contact_date string, loaded_on string"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(folder / "chat_contacts.parquet"))
    return str(folder)


def test_stored_contacts_never_change(spark, tmp_path, monkeypatch):
    first = [(5, "An", "0911111111", "P", "1/3/2026", "02/03/2026"), (6, "An", "0911111111", "P", "1/3/2026", "02/03/2026")]
    later = [(1, "Other", "0911111111", "P", "1/1/2026", "01/01/2026"), (7, "Bo", "0922222222", "P", None, "bad"), (8, "No", "x", "P", None, None)]
    root = str(tmp_path / "store")

    def rows(store):
        return sorted((r["phone"], r["row_id"], r["commit"]) for r in store.read("contacts", C.STORE_SCHEMA).collect())

    data = contacts_in(spark, tmp_path, first)
    phone = rows(ingest.run_contact_ingest(spark, data, root))[0][0]
    assert rows(ingest.run_contact_ingest(spark, data, root)) == [(phone, 5, 1)]
    data = contacts_in(spark, tmp_path, first + later)

    def killed(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(ingest.CommittedTables, "commit", killed)
        ingest.run_contact_ingest(spark, data, root)
    again = rows(ingest.run_contact_ingest(spark, data, root))
    assert again[0] == (phone, 5, 1) and again[1][1:] == (7, 2) and len(again) == 2


def test_strict_report_is_kept_and_raised(spark, small_dir, tmp_path):
    root = str(tmp_path)
    with pytest.raises(QualityGateError, match=r"\w+ \("):
        quality.run_quality_report(spark, small_dir, root)
    n = quality.quality_history(spark, root).count()
    quality.run_quality_report(spark, small_dir, root, strict=False)
    assert n > 13 and quality.quality_history(spark, root).count() == n
    later = replace(DEFAULT_SETTINGS, strict=False, now_local=dt.datetime(2026, 8, 1, 8))
    quality.run_quality_report(spark, small_dir, root, later)
    assert quality.quality_history(spark, root).count() == 2 * n
