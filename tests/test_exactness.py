"""Values at the edge of what a job accepts or counts, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from firmpanel.operators import quality
from firmpanel.operators.statements import RATIOS, statement_ratios, winsorized_ratios
from firmpanel.plans import jobs
from firmpanel.sources.tables import read_table


def test_missing_ratios_stay_missing(spark, data_root):
    statements = read_table(spark, f"{data_root}/sf0.01", "fin_statements")
    nulls = [F.count_if(F.col(r).isNull()).alias(r) for r in RATIOS]
    before = statement_ratios(statements).agg(*nulls).first()
    assert winsorized_ratios(statements).agg(*nulls).first() == before
    assert sum(before) > 0


def test_id_with_a_trailing_newline_is_set_aside(spark, data_root):
    row = read_table(spark, f"{data_root}/sf0.001", "registry_snapshots").where("inn != '0000000000'").limit(1)
    checked = quality.validate(row.withColumn("inn", F.lit("0123456789\n")))
    assert [r.valid for r in checked.collect()] == [False]


def test_fraction_in_a_whole_number_column_fails(spark, data_root, tmp_path):
    rows = read_table(spark, f"{data_root}/sf0.001", "registry_snapshots").limit(3)
    with pytest.raises(Exception, match="month"):
        jobs.conform_snapshots(spark, rows.withColumn("month", F.lit(1.7)), str(tmp_path / "bad"))
    assert jobs.conform_snapshots(spark, rows.withColumn("month", F.lit(2.0)), str(tmp_path / "good")).count() == 3
