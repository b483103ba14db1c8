"""Operators with parameters other than their defaults, against the reference SQL adjusted to match."""

from __future__ import annotations

from firmpanel.operators import counts, presence, quality, statements
from firmpanel.sources.tables import read_table
from support import assert_matches_sql


def test_state_as_of_a_given_month(spark, data_root):
    d = f"{data_root}/sf0.01"
    df = presence.state_as_of(read_table(spark, d, "registry_snapshots"), 2022, 6)
    sql = presence.FIRM_STATE_AS_OF_SQL.replace(
        "FROM registry_snapshots GROUP BY ALL", "FROM registry_snapshots WHERE year * 12 + month <= 2022 * 12 + 6 GROUP BY ALL")
    assert sql != presence.FIRM_STATE_AS_OF_SQL
    assert_matches_sql(df, sql, d)


def test_balanced_panel_over_another_range(spark, data_root):
    d = f"{data_root}/sf0.01"
    df = statements.balanced_cohort_panel(read_table(spark, d, "fin_statements"), 2020, 2022)
    sql = statements.BALANCED_COHORT_PANEL_SQL.replace("BETWEEN 2017 AND 2024", "BETWEEN 2020 AND 2022") \
        .replace("count(DISTINCT year) = 8", "count(DISTINCT year) = 3")
    assert_matches_sql(df, sql, d)


def test_top_three_regions(spark, data_root):
    d = f"{data_root}/sf0.01"
    df = counts.top_regions(read_table(spark, d, "registry_snapshots"), 3)
    assert_matches_sql(df, counts.TOP_REGIONS_BY_FIRMS_SQL.replace("rank <= 5", "rank <= 3"), d)


def test_duplicate_report_for_chosen_years(spark, data_root):
    d = f"{data_root}/odd"
    df = quality.duplicate_report(spark, read_table(spark, d, "registry_snapshots"), [2018, 2021, 2030])
    sql = quality.DUPLICATE_REPORT_SQL.replace("WHERE year BETWEEN 2019 AND 2025", "WHERE year IN (2018, 2021, 2030)") \
        .replace("SELECT CAST(range AS INTEGER) AS year FROM range(2019, 2026)",
                 "SELECT CAST(unnest([2018, 2021, 2030]) AS INTEGER) AS year")
    assert_matches_sql(df, sql, d)
