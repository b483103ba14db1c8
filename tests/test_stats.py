"""Exact group percentiles against Spark's in-memory ``percentile`` on awkward inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from firmpanel.operators.stats import group_percentiles
from firmpanel.sources.tables import read_table

PROBS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0]


def _compare(df, groups, columns, accuracy=10000):
    got = {tuple(r[:-1]): r[-1] for r in group_percentiles(df, groups, columns, PROBS, accuracy).collect()}
    want = {}
    for c in columns:
        rows = df.where(F.col(c).isNotNull()).groupBy(*groups).agg(F.percentile(F.col(c).cast("double"), PROBS).alias("q"))
        for r in rows.collect():
            for p, v in zip(PROBS, r["q"]):
                want[tuple(r[g] for g in groups) + (c, p)] = v
    assert set(got) == set(want)
    for key, v in want.items():
        assert abs(got[key] - v) <= 1e-9 * max(1.0, abs(v)), (key, got[key], v)


def test_small_groups_ties_and_null_keys(spark):
    rows = [("a", float(i % 3)) for i in range(10)] + [("b", 5.0)] + [(None, float(i)) for i in range(7)] \
        + [("c", 1.0), ("c", 1.0), ("c", None), ("d", None)]
    _compare(spark.createDataFrame(rows, "g string, x double"), ["g"], ["x"])


def test_one_large_group_with_coarse_accuracy(spark):
    df = spark.range(0, 200000).select((F.col("id") % 2).alias("g"), (F.col("id") % 9973 * 1.5).alias("x"),
                                       F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.sqrt("id")).alias("y"))
    _compare(df, ["g"], ["x", "y"], accuracy=100)


def test_statement_ratios(spark, data_root):
    st = read_table(spark, f"{data_root}/odd", "fin_statements")
    df = st.select("year", "okved_section", (F.col("line_1300") / F.col("line_1600")).alias("e"))
    _compare(df, ["year", "okved_section"], ["e"])

