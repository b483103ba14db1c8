"""Writes replace only their own partitions, re-runs change nothing, strict casts fail."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from firmpanel.operators import quality
from firmpanel.plans import jobs
from firmpanel.sources.tables import read_table


def _snapshot(rows):
    return sorted(tuple(r) for r in rows.collect())


def test_refresh_statements_replaces_only_requested_years(spark, data_root, tmp_path):
    st = read_table(spark, f"{data_root}/sf0.001", "fin_statements")
    target = str(tmp_path / "cohort")
    jobs.refresh_statements(spark, st, target, [2017, 2018])
    before = jobs.refresh_statements(spark, st, target, [2018])
    assert {r.year for r in before.select("year").distinct().collect()} == {2017, 2018}
    changed = st.withColumn("line_2110", F.when(F.col("year") == 2018, F.lit(-1.0)).otherwise(F.col("line_2110")))
    after = jobs.refresh_statements(spark, changed, target, [2018, 2030])
    assert after.where("year = 2017").count() == before.where("year = 2017").count()
    assert after.where("year = 2018 AND line_2110 <> -1").count() == 0
    empty = jobs.refresh_statements(spark, st.where("year = 1900"), target, [2017])
    assert empty.where("year = 2017").count() == before.where("year = 2017").count()


def test_conform_fails_on_a_bad_value(spark, tmp_path):
    df = spark.createDataFrame([("0200000001", "2024", "x1", None, "1", "2", "2", 1.0, "2")],
                               "inn string, year string, month string, inclusion_date date, category string, "
                               "sign_new string, sign_social string, headcount double, license string")
    with pytest.raises(Exception, match="does not convert"):
        jobs.conform_snapshots(spark, df, str(tmp_path / "c")).collect()


def test_dedup_writes_only_requested_years(spark, data_root, tmp_path):
    rows = read_table(spark, f"{data_root}/sf0.001", "registry_snapshots")
    target = str(tmp_path / "clean")
    jobs.deduplicate_snapshots(spark, rows, target, [2019, 2020])
    out = jobs.deduplicate_snapshots(spark, rows, target, [2020])
    assert out.columns == rows.columns
    written = spark.read.parquet(target)
    assert {r.year for r in written.select("year").distinct().collect()} == {2019, 2020}
    assert written.groupBy("year", "month", "inn").count().where("count > 1").count() == 0


def test_dedup_again_drops_old_months_of_its_years_only(spark, data_root, tmp_path):
    rows = read_table(spark, f"{data_root}/sf0.001", "registry_snapshots").where("year IN (2020, 2021)")
    target = str(tmp_path / "clean")
    before = jobs.deduplicate_snapshots(spark, rows, target).where("year = 2021").count()
    after = jobs.deduplicate_snapshots(spark, rows.where("year = 2020 AND month <= 3"), target)
    assert {r.month for r in after.where("year = 2020").select("month").distinct().collect()} <= {1, 2, 3}
    assert after.where("year = 2021").count() == before > 0


def test_cohort_select_fails_on_a_missing_line(spark, data_root):
    from firmpanel.operators import statements
    st = read_table(spark, f"{data_root}/sf0.001", "fin_statements").drop("line_1100")
    with pytest.raises(Exception, match="line_1100"):
        statements.select_cohort(st).collect()


def test_partitioned_write_without_adaptive_execution(spark, data_root, tmp_path):
    from firmpanel.operators import statements
    st = read_table(spark, f"{data_root}/sf0.001", "fin_statements")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        written = jobs.refresh_statements(spark, st, str(tmp_path / "c"), [2019, 2020])
        got = _snapshot(written)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert got == _snapshot(statements.select_cohort(st, [2019, 2020]))


def _contents(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_rerun_leaves_what_the_register_holds_now(spark, tmp_path):
    columns = "inn string, year int, month int, inclusion_date date, region string, category string, sign_new string, sign_social string, " \
              "headcount double, main_OKVED string, other_OKVED array<string>, license string, source_tag string"

    def rows(*firms):
        return spark.createDataFrame([(inn, year, 1, None, "77", category, "2", "2", 1.0, None, None, "2", "t") for inn, year, category in firms], columns)

    before = rows(("0200000001", 2023, "9"), ("0200000002", 2024, "1"), ("0200000003", 2024, "9"))
    corrected = rows(("0200000002", 2024, "1"), ("0200000003", 2024, "2"))
    for snapshots in (before, corrected):
        checked = jobs.quarantine_snapshots(spark, snapshots, str(tmp_path / "valid"), str(tmp_path / "quarantine"))
        assert _contents(checked) == _contents(quality.validate(snapshots))
        conformed = jobs.conform_snapshots(spark, snapshots, str(tmp_path / "core"))
        assert _contents(conformed) == _contents(snapshots.select(*conformed.columns))
    # A run over one year leaves the others.
    more = jobs.conform_snapshots(spark, rows(("0200000004", 2022, "1"), ("0200000005", 2024, "1")), str(tmp_path / "core"), years=[2022])
    assert sorted(r.inn for r in more.collect()) == ["0200000002", "0200000003", "0200000004"]


def test_years_with_different_columns_are_stacked(spark, tmp_path):
    stored = tmp_path / "stored"
    spark.createDataFrame([(2020, "a", 1)], "year int, inn string, month int").write.parquet(str(stored / "2020"))
    spark.createDataFrame([("b", 2, 2021, 5, "x")], "inn string, month int, year int, headcount int, note string").write.parquet(str(stored / "2021"))
    spark.createDataFrame([("c", 3, 2.5)], "inn string, month int, headcount double").write.parquet(str(stored / "year=2022"))
    stacked = jobs.stack_years(spark, str(stored), str(tmp_path / "all"))
    assert stacked.columns == ["inn", "year", "month", "headcount", "note"]
    assert _contents(stacked) == [("a", 2020, 1, None, None), ("b", 2021, 2, 5.0, "x"), ("c", 2022, 3, 2.5, None)]
    assert sorted(p.name for p in (tmp_path / "all").iterdir() if "=" in p.name) == ["year=2020", "year=2021", "year=2022"]
