"""Filled register gaps, overlapping support and estimated totals on small tables. All firms are made up."""

from __future__ import annotations

import datetime
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from firmpanel.operators import missing_totals, presence, support
from firmpanel.plans import jobs
from firmpanel.schemas import COHORT_COLUMNS

MEASURES = "decision_date date, inn string, support_form string, amount double, end_date date, provider_inn string, violation string"


def test_short_gaps_are_filled_with_all_rows_of_the_month_before(spark, tmp_path):
    rows = [("a", 2023, 11, 1.0), ("a", 2023, 11, 1.0), ("a", 2023, 11, 2.0), ("a", 2024, 2, 3.0), ("a", 2024, 13, 9.0),
            ("b", 2023, 1, 4.0), ("b", 2023, 6, 5.0), ("c", 2023, 0, 6.0), ("c", 2023, 3, None)]
    table = spark.createDataFrame(rows, "inn string, year int, month int, headcount double")
    out = jobs.fill_register_gaps(spark, table, str(tmp_path / "filled"))
    found = [tuple(r) for r in out.collect()]
    added = [("a", y, m, h, True) for y, m in [(2023, 12), (2024, 1)] for h in [1.0, 1.0, 2.0]]
    assert sorted(found, key=repr) == sorted([(*r, False) for r in rows] + added, key=repr)
    again = presence.fill_gaps(out)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(found, key=repr)
    assert presence.fill_gaps(table, max_gap=4).where("filled AND inn = 'b'").count() == 4
    assert presence.fill_gaps(table.limit(0)).count() == 0


def test_overlaps_match_a_comparison_of_all_measures(spark):
    chance, start = random.Random(4), datetime.date(2020, 1, 1)
    rows = []
    for i in range(400):
        day = start + datetime.timedelta(days=chance.randint(0, 60))
        # Ends before, on and after the day of the decision, or none.
        end = None if i % 5 == 0 else day + datetime.timedelta(days=chance.randint(-10, 30))
        rows.append((day, chance.choice(["one", "one", "two", "", None]), chance.choice("12"), float(i // 2), end, None, None))
    rows += rows[:50]
    expected = []
    for m in set(rows):
        ends = [o[4] for o in set(rows) if o[1] == m[1] and o[2] == m[2] and o[0] < m[0] and o[4] and o[4] >= m[0]]
        if m[1] is not None and ends:
            expected.append((*m, len(ends), max(ends)))
    found = [tuple(r) for r in support.overlapping_support(spark.createDataFrame(rows, MEASURES)).collect()]
    assert expected and sorted(found, key=repr) == sorted(expected, key=repr)


@pytest.fixture(scope="module")
def statements(spark):
    """Balances that add up, of which two in three leave out the totals as the simplified form does."""
    chance, rows = random.Random(5), []
    for i in range(1500):
        size = 10 ** chance.uniform(2, 6)
        fixed, stock, equity, loans = chance.random(), chance.random(), chance.uniform(-0.5, 0.9), chance.uniform(0, 0.1)
        short = i % 3 > 0
        rows.append((f"{i:010}", int(short), None if short else size * fixed, size * fixed * 0.9, None if short else size * (1 - fixed),
                     size * (1 - fixed) * stock, size * equity, None if short else size * loans, None if short else size * (1 - equity - loans), size,
                     size * (1 - fixed), size * (1 - equity - loans)))
    names = ["line_1100", "line_1150", "line_1200", "line_1210", "line_1300", "line_1400", "line_1500", "line_1600", "true_assets", "true_debt"]
    table = spark.createDataFrame(rows, "inn string, simplified int, " + ", ".join(f"{n} double" for n in names))
    kinds = {c: "double" if c.startswith("line") else "int" if c == "year" else "string" for c in COHORT_COLUMNS if c not in table.columns}
    return table.select("*", *[F.lit(None).cast(t).alias(c) for c, t in kinds.items()], F.lit(1).alias("eligible"), F.lit(0).alias("financial"),
                        F.lit("none").alias("exemption_criteria"))


def test_estimates_beat_the_median_share_and_keep_given_totals(statements):
    truth = {r.inn: r for r in statements.collect()}
    found = missing_totals.estimate_missing_totals(statements).collect()
    assert len(found) == len(truth)
    for name, line, true in [("assets", "line_1200", "true_assets"), ("liabilities", "line_1500", "true_debt")]:
        for r in found:
            given = truth[r.inn][line]
            assert r[f"{name}_estimated"] == (given is None) and (given is None or r[f"current_{name}"] == given)
        usual = median(t[line] / t.line_1600 for t in truth.values() if t[line] is not None)
        hidden = [(r[f"current_{name}"], truth[r.inn]) for r in found if r[f"{name}_estimated"]]
        error = median(abs(value - t[true]) / t.line_1600 for value, t in hidden)
        assert error < 0.5 * median(abs(usual - t[true] / t.line_1600) for _, t in hidden)


def test_estimates_of_odd_statements(statements):
    nan, inf = float("nan"), float("inf")
    first = statements.limit(1).withColumns({f"line_{c}": F.lit(None).cast("double") for c in (1100, 1150, 1200, 1210, 1300, 1400, 1500)})
    odd = [("rest", 10.0, {"line_1100": 4.0}), ("zero", 0.0, {}), ("nan", nan, {"line_1200": nan}), ("inf", 10.0, {"line_1500": inf}), ("none", None, {"line_1500": 3.0})]
    table = None
    for inn, total, lines in odd:
        row = first.withColumns({"inn": F.lit(inn), "line_1600": F.lit(total).cast("double"), **{c: F.lit(v) for c, v in lines.items()}})
        table = row if table is None else table.unionAll(row)
    found = {r.inn: r for r in missing_totals.estimate_missing_totals(table).collect()}
    assert found["rest"].current_assets == 6 and found["rest"].assets_estimated
    assert found["inf"].liabilities_estimated and found["inf"].current_liabilities == 5
    assert [(found[i].current_assets, found[i].assets_estimated) for i in ("zero", "nan", "none")] == [(None, False)] * 3
    assert found["none"].current_liabilities == 3 and not found["none"].liabilities_estimated
    assert missing_totals.estimate_missing_totals(table.limit(0)).count() == 0
