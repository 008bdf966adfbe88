"""Reports reuse shared tables only while the input folder is unchanged, part files included."""

from __future__ import annotations

import os
import shutil

import duckdb

from leadflow.plans import marts
from leadflow.plans.workspace import workspace_for


def test_a_new_part_file_rebuilds(spark, small_dir, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    for name in os.listdir(small_dir):
        if name != "invoice_lines.parquet":
            shutil.copyfile(os.path.join(small_dir, name), folder / name)
    lines, parts = os.path.join(small_dir, "invoice_lines.parquet"), folder / "invoice_lines.parquet"
    parts.mkdir()
    last = duckdb.execute(f"SELECT max(file_name) FROM read_parquet('{lines}')").fetchone()[0]
    copy = "COPY (SELECT * FROM read_parquet('{}') WHERE file_name {} '{}') TO '{}' (FORMAT PARQUET)"
    duckdb.execute(copy.format(lines, "<>", last, parts / "part-0.parquet"))
    first = workspace_for(spark, str(folder))
    assert workspace_for(spark, str(folder)) is first
    before = first.raw("invoice_lines").count()
    marts.revenue_scopes(spark, str(folder)).collect()
    duckdb.execute(copy.format(lines, "=", last, parts / "part-1.parquet"))
    second = workspace_for(spark, str(folder))
    assert second is not first and second.raw("invoice_lines").count() > before
