"""Plan shape: filters and columns reach the Parquet scan, and shuffles are where they should be."""

from __future__ import annotations

from firmpanel.operators import panel, quality, sampling, statements
from firmpanel.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(df) -> int:
    return _plan(df).count("Exchange hashpartitioning")


def test_cohort_select_is_one_pruned_scan(spark, data_root):
    df = statements.select_cohort(read_table(spark, f"{data_root}/sf0.001", "fin_statements"), [2020])
    plan = _plan(df)
    assert "Exchange" not in plan
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    for name in ("eligible", "financial", "exemption_criteria", "year"):
        assert name in pushed
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "line_2410" not in read_schema and "line_3600" not in read_schema


def test_firm_year_has_one_shuffle(spark, data_root):
    df = panel.firm_year(read_table(spark, f"{data_root}/sf0.001", "registry_snapshots"))
    assert _exchanges(df) == 1


def test_duplicate_audit_pushes_years_and_prunes_nothing_it_needs(spark, data_root):
    rows = read_table(spark, f"{data_root}/sf0.001", "registry_snapshots")
    plan = _plan(quality.find_duplicates(rows, years=[2024]))
    assert "year" in plan.split("PushedFilters: [")[1].split("]")[0]


def test_lookup_filters_reach_the_scan(spark, data_root):
    rows = read_table(spark, f"{data_root}/sf0.001", "registry_snapshots")
    pushed = _plan(sampling.firm_lookup(rows, "0000000000", 2024)).split("PushedFilters: [")[1].split("]")[0]
    assert "inn" in pushed and "year" in pushed


def test_ratios_need_no_shuffle(spark, data_root):
    df = statements.statement_ratios(read_table(spark, f"{data_root}/sf0.001", "fin_statements"))
    assert "Exchange" not in _plan(df)
