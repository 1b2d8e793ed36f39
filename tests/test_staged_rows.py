"""Rows that a load writes aside take little space and come back unchanged."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from tablesync.session import stage_rows


def test_staged_rows_are_well_compressed(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id", "concat('account entry ', id) as message")
    stage_rows(rows, str(tmp_path / "staged"))
    files = [pq.ParquetFile(f).metadata for f in Path(tmp_path / "staged").glob("*.parquet")]
    assert {f.row_group(0).column(1).compression for f in files if f.num_row_groups} == {"ZSTD"}
    assert sorted(spark.read.parquet(str(tmp_path / "staged")).collect()) == sorted(rows.collect())
