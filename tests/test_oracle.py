"""Each operator against its DuckDB reference SQL, on the smallest tables and on the odd copy."""

from __future__ import annotations

import pytest

from firmpanel.operators import counts, linkage, panel, presence, quality, statements, support, support_groups
from firmpanel.plans import queries
from firmpanel.plans.jobs import CONFORM_SNAPSHOTS_SQL
from firmpanel.sources.tables import read_table
from support import assert_matches_sql


def _snap(spark, d):
    return read_table(spark, d, "registry_snapshots")


def _stat(spark, d):
    return read_table(spark, d, "fin_statements")


def _measures(spark, d):
    return read_table(spark, d, "support_measures")


CASES = {
    "firm_year": (lambda s, d: panel.firm_year(_snap(s, d)), panel.FIRM_YEAR_SQL),
    "panel_lags": (lambda s, d: panel.panel_lags(panel.firm_year(_snap(s, d))), panel.PANEL_LAGS_SQL),
    "category_transitions": (lambda s, d: panel.category_transitions(panel.firm_year(_snap(s, d))),
                             panel.CATEGORY_TRANSITIONS_SQL),
    "category_headcount_mismatch": (lambda s, d: panel.category_headcount_mismatch(panel.firm_year(_snap(s, d))),
                                    panel.CATEGORY_HEADCOUNT_MISMATCH_SQL),
    "find_duplicates": (lambda s, d: quality.find_duplicates(_snap(s, d)), quality.FIND_DUPLICATES_SQL),
    "duplicates_by_month_inn": (lambda s, d: quality.find_duplicates(_snap(s, d), ["month", "inn"]),
                                quality.DUPLICATES_BY_MONTH_INN_SQL),
    "duplicate_report": (lambda s, d: quality.duplicate_report(s, _snap(s, d)), quality.DUPLICATE_REPORT_SQL),
    "validate": (lambda s, d: quality.validate(_snap(s, d)), quality.SNAPSHOT_QUARANTINE_SQL),
    "source_tag_overlap": (lambda s, d: quality.source_tag_overlap(_snap(s, d)), quality.SOURCE_TAG_OVERLAP_SQL),
    "monthly_counts": (lambda s, d: counts.monthly_counts(_snap(s, d)), counts.MONTHLY_REGISTRY_COUNTS_SQL),
    "region_year_summary": (lambda s, d: counts.region_year_summary(_snap(s, d)), counts.REGION_YEAR_SUMMARY_SQL),
    "top_regions": (lambda s, d: counts.top_regions(_snap(s, d)), counts.TOP_REGIONS_BY_FIRMS_SQL),
    "secondary_okved_counts": (lambda s, d: counts.secondary_okved_counts(_snap(s, d)),
                               counts.SECONDARY_OKVED_COUNTS_SQL),
    "entries_exits": (lambda s, d: presence.entries_exits(_snap(s, d)), presence.REGISTRY_ENTRIES_EXITS_SQL),
    "presence_spells": (lambda s, d: presence.presence_spells(_snap(s, d)), presence.FIRM_PRESENCE_SPELLS_SQL),
    "change_log": (lambda s, d: presence.change_log(_snap(s, d)), presence.REGISTRY_CHANGE_LOG_SQL),
    "state_as_of": (lambda s, d: presence.state_as_of(_snap(s, d)), presence.FIRM_STATE_AS_OF_SQL),
    "new_firm_survival": (lambda s, d: presence.new_firm_survival(_snap(s, d)), presence.NEW_FIRM_SURVIVAL_SQL),
    "declared_schema_scan": (lambda s, d: queries.declared_schema_scan(s, d), queries.DECLARED_SCHEMA_SCAN_SQL),
    "conform_snapshots": (lambda s, d: queries.conform_snapshots(s, d), CONFORM_SNAPSHOTS_SQL),
    "select_cohort": (lambda s, d: statements.select_cohort(_stat(s, d)), statements.SELECT_COHORT_SQL),
    "cohort_filter_report": (lambda s, d: statements.cohort_filter_report(_stat(s, d)),
                             statements.COHORT_FILTER_REPORT_SQL),
    "statement_ratios": (lambda s, d: statements.statement_ratios(_stat(s, d)), statements.STATEMENT_RATIOS_SQL),
    "balance_identity_check": (lambda s, d: statements.balance_identity_check(_stat(s, d)),
                               statements.BALANCE_IDENTITY_CHECK_SQL),
    "balanced_cohort_panel": (lambda s, d: statements.balanced_cohort_panel(_stat(s, d)),
                              statements.BALANCED_COHORT_PANEL_SQL),
    "winsorized_ratios": (lambda s, d: statements.winsorized_ratios(_stat(s, d)), statements.WINSORIZED_RATIOS_SQL),
    "ratio_percentiles_by_section": (lambda s, d: statements.ratio_percentiles_by_section(_stat(s, d)),
                                     statements.RATIO_PERCENTILES_BY_SECTION_SQL),
    "statements_year_summary": (lambda s, d: statements.statements_year_summary(_stat(s, d)),
                                statements.STATEMENTS_YEAR_SUMMARY_SQL),
    "statement_growth": (lambda s, d: statements.statement_growth(_stat(s, d)), statements.STATEMENT_GROWTH_SQL),
    "statement_outliers": (lambda s, d: statements.statement_outliers(_stat(s, d)),
                           statements.STATEMENT_OUTLIERS_SQL),
    "okved_mismatch": (lambda s, d: linkage.okved_mismatch(panel.firm_year(_snap(s, d)), _stat(s, d)),
                       linkage.OKVED_MISMATCH_SQL),
    "statement_coverage": (lambda s, d: linkage.statement_coverage(_snap(s, d), _stat(s, d)),
                           linkage.REGISTRY_STATEMENT_COVERAGE_SQL),
    "exit_vs_dissolution": (lambda s, d: linkage.exit_vs_dissolution(_snap(s, d), _stat(s, d)),
                            linkage.REGISTRY_EXIT_VS_DISSOLUTION_SQL),
    "firm_year_with_statements": (lambda s, d: linkage.firm_year_with_statements(panel.firm_year(_snap(s, d)),
                                                                              _stat(s, d)),
                                  linkage.FIRM_YEAR_WITH_STATEMENTS_SQL),
    "stability_by_category": (lambda s, d: linkage.stability_by_category(panel.firm_year(_snap(s, d)), _stat(s, d)),
                              linkage.STABILITY_BY_CATEGORY_SQL),
    "support_panel": (lambda s, d: support.support_panel(panel.firm_year(_snap(s, d)), _stat(s, d), _measures(s, d)), support.SUPPORT_PANEL_SQL),
    "register_state_at_support": (lambda s, d: support.register_state_at_support(_snap(s, d), _measures(s, d)),
                                  support.REGISTER_STATE_AT_SUPPORT_SQL),
    "overlapping_support": (lambda s, d: support.overlapping_support(_measures(s, d)), support.OVERLAPPING_SUPPORT_SQL),
    "support_survival": (lambda s, d: support.support_survival(_stat(s, d), _measures(s, d)), support.SUPPORT_SURVIVAL_SQL),
    "support_balance": (queries.support_balance, support_groups.SUPPORT_BALANCE_SQL),
    "support_form_effects": (queries.support_form_effects, support_groups.SUPPORT_FORM_EFFECTS_SQL),
    "fill_register_gaps": (queries.fill_register_gaps, presence.FILL_REGISTER_GAPS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    build, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(build(spark, data_dir), sql, data_dir)
