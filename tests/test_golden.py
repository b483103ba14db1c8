"""Hand-worked roll-up and duplicate cases (all values made up for the test)."""

from __future__ import annotations

from pyspark.sql import types as T

from firmpanel.operators import panel, quality

SCHEMA = T.StructType([
    T.StructField("inn", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("category", T.StringType()),
    T.StructField("headcount", T.DoubleType()), T.StructField("license", T.StringType()),
    T.StructField("inclusion_date", T.DateType()), T.StructField("sign_new", T.StringType()),
    T.StructField("sign_social", T.StringType()),
])
BASE = [("A", 2024, 1, "1", 10.0, "2"), ("A", 2024, 6, "1", 20.0, "2"), ("A", 2024, 7, "2", None, "1"),
        ("B", 2024, 3, "2", None, None), ("B", 2024, 9, "1", 4.0, None),
        ("C", 2024, 1, "1", 2.0, "2"), ("C", 2024, 2, None, 2.0, "2"), ("C", 2024, 12, None, 8.0, "2")]


def _full(rows):
    return [r + (None, None, None) for r in rows]


ROWS = _full(BASE)


def test_golden_roll_up(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["inn"]: r for r in panel.firm_year(df).collect()}
    expect = {
        "A": (1, 7, "1", 1, 15.0, None, True),
        "B": (3, 9, "1", -1, None, 4.0, False),
        "C": (1, 12, None, None, 2.0, 8.0, False),
    }
    for inn, e in expect.items():
        r = got[inn]
        assert (r.first_month, r.last_month, r.prefer_category, r.category_trend, r.headcount_1h,
                r.headcount_2h, r.has_license) == e
        assert r.region is None and r.main_okved is None


def test_nan_headcount_spreads_to_the_mean(spark):
    df = spark.createDataFrame(_full([("D", 2024, 1, "1", float("nan"), "2"), ("D", 2024, 2, "1", 3.0, "2")]), SCHEMA)
    r = panel.firm_year(df).collect()[0]
    assert r.headcount_1h != r.headcount_1h


def test_duplicate_audit_and_dedup(spark):
    extra = _full([("A", 2024, 1, "1", 10.0, "2"), ("A", 2024, 1, "3", 11.0, "2"), ("A", 2025, 1, "1", 1.0, "2")])
    df = spark.createDataFrame(ROWS + extra, SCHEMA)
    assert quality.find_duplicates(df).count() == 3
    report = {r.year: (r.duplicate_rows, r.firms) for r in quality.duplicate_report(spark, df, [2024, 2025]).collect()}
    assert report == {2024: (3, 1), 2025: (0, 0)}
    once = quality.deduplicate(df)
    assert once.count() == 9
    assert once.columns == df.columns
    assert sorted(map(tuple, quality.deduplicate(once).collect())) == sorted(map(tuple, once.collect()))


def test_dedup_properties_on_the_odd_table(spark, data_root):
    from firmpanel.sources.tables import read_table
    rows = read_table(spark, f"{data_root}/odd", "registry_snapshots")
    keys = ["year", "month", "inn"]
    clean = quality.deduplicate(rows)
    dup_rows = quality.find_duplicates(rows).count()
    dup_keys = quality.repeated_keys(rows, keys).count()
    assert rows.count() - clean.count() == dup_rows - dup_keys
    assert clean.groupBy(*keys).count().where("count > 1").count() == 0
    survivors = clean.join(rows, on=[clean[c].eqNullSafe(rows[c]) for c in rows.columns], how="left_anti")
    assert survivors.count() == 0
    shuffled = quality.deduplicate(rows.repartition(7, "headcount"))
    assert sorted(map(str, shuffled.collect())) == sorted(map(str, clean.collect()))


def test_group_size_on_every_row(spark):
    from firmpanel.operators.quality import with_group_size
    df = spark.createDataFrame([("A", 1), ("A", 1), ("B", 1), (None, 1), (None, 1)], "inn string, month int")
    got = sorted((r.inn or "", r.copies) for r in with_group_size(df, ["inn", "month"]).collect())
    assert got == [("", 2), ("", 2), ("A", 2), ("A", 2), ("B", 1)]


def test_coverage_keeps_a_year_without_filers(spark, data_root):
    from firmpanel.operators import linkage
    from firmpanel.sources.tables import read_table
    snaps = read_table(spark, f"{data_root}/sf0.001", "registry_snapshots")
    st = read_table(spark, f"{data_root}/sf0.001", "fin_statements")
    orphan = st.limit(1).selectExpr("1990 AS year", "CAST(NULL AS STRING) AS inn")
    rows = {r.year: tuple(r)[1:] for r in linkage.statement_coverage(snaps, st.select("year", "inn").unionByName(orphan)).collect()}
    assert rows[1990] == (0, 0, 0, 0, 0)


def test_firm_year_panel_properties(spark, data_root):
    from pyspark.sql import functions as F

    from firmpanel.operators import sampling
    from firmpanel.sources.tables import read_table
    rows = read_table(spark, f"{data_root}/odd", "registry_snapshots")
    got = panel.firm_year_panel(rows)
    assert got.count() == got.select("inn", "year").distinct().count() == rows.select("inn", "year").distinct().count()
    plain = panel.firm_year(rows)
    months = got.join(plain, ["inn", "year"]).where(
        (got["first_month"] != plain["first_month"]) | (got["last_month"] != plain["last_month"]))
    assert months.count() == 0
    conflicting = (rows.groupBy("inn", "year", "month").agg(F.count_distinct(F.to_json(F.struct(*rows.columns))).alias("k"))
                   .where("k > 1").select("inn", "year").distinct())
    clean_keys = rows.select("inn", "year").distinct().join(conflicting, ["inn", "year"], "left_anti")
    expected = panel.firm_year(rows.distinct()).join(clean_keys, ["inn", "year"])
    mine = got.join(clean_keys, ["inn", "year"])
    assert sorted(map(str, mine.collect())) == sorted(map(str, expected.collect()))
    lookup = sampling.firm_lookup(rows, "0000000000", 2024).collect()
    brute = [r for r in rows.collect() if r.inn == "0000000000" and r.year == 2024]
    assert sorted(map(str, lookup)) == sorted(map(str, brute))
