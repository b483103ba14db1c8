"""Archive-by-archive merge and the two streaming jobs: final tables equal the batch results."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from firmpanel.operators import panel
from firmpanel.plans import queries
from firmpanel.sources.tables import read_table
from firmpanel.streaming import firm_year as fy_stream
from support import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _few_firms(spark, data_root):
    rows = read_table(spark, f"{data_root}/sf0.001", "registry_snapshots")
    firms = [r.inn for r in rows.select("inn").distinct().orderBy("inn").limit(12).collect()]
    return rows.where(F.col("inn").isin(firms + ["0000000000"]) & F.col("year").isin(2023, 2024))


def _land(df, folder, name):
    tmp = f"{folder}/_tmp_{name}"
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    shutil.move(f"{tmp}/{part}", f"{folder}/{name}.parquet")


def test_firm_year_stream_with_late_rows_and_restart(spark, data_root, tmp_path):
    rows = _few_firms(spark, data_root).select(*[f.name for f in fy_stream.SNAPSHOT_WIDE.fields])
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    _land(rows.where("month >= 7"), landing, "b1")
    _land(rows.where("month < 7 AND year = 2024"), landing, "b2")
    stream = fy_stream.snapshot_stream_from_folder(spark, landing, files_per_trigger=1)
    fy_stream.start_firm_year_stream(spark, stream, out)
    _land(rows.where("month < 7 AND year = 2023"), landing, "b3")
    stream = fy_stream.snapshot_stream_from_folder(spark, landing, files_per_trigger=1)
    fy_stream.start_firm_year_stream(spark, stream, out)
    assert_same_rows(_rows(fy_stream.read_firm_year_table(spark, out)), _rows(panel.firm_year(rows)))


def test_streams_read_a_table_of_one_file_or_of_many(spark, data_root, tmp_path):
    rows = _few_firms(spark, data_root)
    rows.repartition(3).write.parquet(str(tmp_path / "many" / "registry_snapshots.parquet"))
    (tmp_path / "one").mkdir()
    _land(rows, str(tmp_path / "one"), "registry_snapshots")
    expected = _rows(panel.firm_year(rows))
    for folder in ("one", "many"):
        assert_same_rows(_rows(queries.firm_year_stream(spark, str(tmp_path / folder))), expected)
