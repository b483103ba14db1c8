"""Samples, sketches and the two-way demeaned panel, checked against brute force."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from firmpanel.functions.statements import in_cohort, safe_ratio
from firmpanel.operators import counts, sampling, statements
from firmpanel.sources.tables import read_table


def _snap(spark, root, folder="sf0.01"):
    return read_table(spark, f"{root}/{folder}", "registry_snapshots")


def test_sample_firms_size_membership_and_repeatability(spark, data_root):
    rows = _snap(spark, data_root)
    present = {r.inn for r in rows.where("year = 2024").select("inn").distinct().collect()}
    first = {r.inn for r in sampling.sample_firms(rows, 2024, 25, seed=7).collect()}
    again = {r.inn for r in sampling.sample_firms(rows.repartition(5, "month"), 2024, 25, seed=7).collect()}
    assert len(first) == 25 and first <= present and first == again
    assert len(sampling.sample_firms(rows, 2024, 10 ** 6, seed=7).collect()) == len(present)
    assert {r.inn for r in sampling.sample_firms(rows, 2024, 25, seed=8).collect()} != first


def test_stratified_sample_takes_exact_counts(spark, data_root):
    rows = _snap(spark, data_root, "odd")
    sample = sampling.stratified_firm_sample(rows, 0.3, seed=1).collect()
    strata = {}
    for r in rows.select("year", "region", "inn").distinct().collect():
        strata.setdefault((r.year, r.region), set()).add(r.inn)
    got = {}
    for r in sample:
        got.setdefault((r.year, r.region), set()).add(r.inn)
    for key, firms in strata.items():
        take = math.floor(0.3 * len(firms) + 0.5)
        assert len(got.get(key, set())) == take
        assert got.get(key, set()) <= firms
    again = sampling.stratified_firm_sample(rows.repartition(3), 0.3, seed=1).collect()
    assert sorted(map(str, again)) == sorted(map(str, sample))


def test_smallest_per_group_straddling_bucket(spark):
    items = spark.range(0, 5000).select(F.lit("g").alias("g"), F.col("id").cast("string").alias("inn"))
    items = items.withColumn("_h", sampling.seeded_hash(3))
    got = {r.inn for r in sampling.smallest_per_group(items, ["g"], "_h", "inn", lambda n: F.lit(2345)).collect()}
    brute = {r.inn for r in items.orderBy("_h", "inn").limit(2345).collect()}
    assert got == brute


def test_approx_distinct_firms_within_bounds(spark, data_root):
    rows = _snap(spark, data_root, "sf0.1")
    est = counts.approx_distinct_firms(rows)
    exact = rows.groupBy("year", "month", "region").agg(F.count_distinct("inn").alias("n"))
    cmp = est.join(exact, [est[c].eqNullSafe(exact[c]) for c in ["year", "month", "region"]])
    bad = cmp.where(((F.col("n") <= 100) & (F.col("firms_estimate") != F.col("n")))
                    | (F.abs(F.col("firms_estimate") / F.col("n") - 1) > 0.05))
    assert bad.count() == 0 and cmp.count() == exact.count() == est.count()


def test_approx_top_okved_within_bounds(spark, data_root):
    rows = _snap(spark, data_root, "sf0.1")
    f = {(r.year, r.code): r.f for r in rows.where("main_OKVED IS NOT NULL")
         .groupBy("year", F.col("main_OKVED").alias("code")).agg(F.count_distinct("inn").alias("f")).collect()}
    n = {r.year: r.n for r in rows.groupBy("year").agg(F.count_distinct("inn").alias("n")).collect()}
    top = counts.approx_top_okved(rows, 10).collect()
    for year in n:
        values = sorted((v for (y, _), v in f.items() if y == year), reverse=True)
        tenth = values[min(9, len(values) - 1)]
        mine = [r for r in top if r.year == year]
        assert len(mine) == min(10, len(values))
        for r in mine:
            assert f[(year, r.code)] >= tenth - 0.01 * n[year]
            assert abs(r.firms_estimate - f[(year, r.code)]) <= 0.01 * n[year]


def test_approx_percentiles_rank_within_tolerance(spark, data_root):
    st = read_table(spark, f"{data_root}/sf0.1", "fin_statements")
    got = statements.approx_ratio_percentiles(st).collect()
    roa = safe_ratio(F.col("line_2400"), F.col("line_1600"))
    values = {}
    for r in st.where(in_cohort()).select("year", "okved_section", roa.alias("roa")).where("roa IS NOT NULL").collect():
        values.setdefault((r.year, r.okved_section), []).append(r.roa)
    assert len(got) == len(values)
    for r in got:
        v = sorted(values[(r.year, r.okved_section)])
        assert r.n == len(v)
        for p, q in ((0.1, r.roa_p10), (0.5, r.roa_p50), (0.9, r.roa_p90)):
            lo, hi = np.searchsorted(v, q, "left") + 1, np.searchsorted(v, q, "right")
            slack = max(1.0, 0.01 * len(v))
            assert lo - slack <= p * len(v) <= hi + slack


def test_two_way_demeaned_matches_least_squares(spark, data_root):
    st = read_table(spark, f"{data_root}/sf0.001", "fin_statements")
    out = statements.two_way_demeaned_panel(st).collect()
    firms = sorted({r.inn for r in out})
    years = sorted({r.year for r in out})
    x = np.zeros((len(out), len(firms) + len(years)))
    y = np.array([r.roa for r in out])
    for i, r in enumerate(out):
        x[i, firms.index(r.inn)] = 1.0
        x[i, len(firms) + years.index(r.year)] = 1.0
    resid = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    tol = 1e-6 * max(1.0, float(np.max(np.abs(y))))
    assert np.max(np.abs(resid - np.array([r.resid for r in out]))) <= tol
    for inn in firms:
        assert abs(sum(r.resid for r in out if r.inn == inn)) <= tol * 10
