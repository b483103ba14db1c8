"""Every job of the package as a function of ``(spark, data_dir)``.

``data_dir`` holds the source tables as ``registry_members.parquet``, ``registry_snapshots.parquet``,
``fin_statements.parquet`` and ``support_measures.parquet``. Jobs that write go to a fresh folder
below the cluster's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from firmpanel.operators import counts, linkage, matching, missing_totals, panel, presence, quality, registry, sampling, statements, support, support_effects, support_groups
from firmpanel.plans import jobs
from firmpanel.schemas import MEMBER_SCHEMA, SNAPSHOT_COLUMNS, SNAPSHOT_WIDE
from firmpanel.session import fresh_dir, saved
from firmpanel.sources.tables import files_of_table, read_declared, read_table
from firmpanel.streaming import firm_year as firm_year_streaming

MEMBERS, SNAPSHOTS, STATEMENTS, MEASURES = "registry_members", "registry_snapshots", "fin_statements", "support_measures"


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SNAPSHOTS)


def _statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATEMENTS)


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MEMBERS, MEMBER_SCHEMA)


def _firm_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.firm_year(_snapshots(spark, data_dir))


# Register members

def ingest_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed monthly dataset from the delivered members, written with its rejects table."""
    out = fresh_dir(spark, "ingest")
    return jobs.ingest_registry(spark, _members(spark, data_dir), f"{out}/rows", f"{out}/rejects")


def ingest_registry_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest in the wide layout, with region and industry codes."""
    out = fresh_dir(spark, "ingest-wide")
    return jobs.ingest_registry_wide(spark, _members(spark, data_dir), f"{out}/rows", f"{out}/rejects")


def firm_year_from_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members ingested in the wide layout, one row kept per firm-month, rolled up to firm-years."""
    out = fresh_dir(spark, "members-firm-year")
    rows = jobs.ingest_registry_wide(spark, _members(spark, data_dir), f"{out}/rows", f"{out}/rejects")
    return jobs.firm_year_panel(spark, rows, f"{out}/firm_year")


# Monthly register

def firm_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per firm and year with twelve summary measures."""
    return _firm_years(spark, data_dir)


def fill_register_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register with gaps of up to three months in a firm's presence filled from its last rows, written by month."""
    return jobs.fill_register_gaps(spark, _snapshots(spark, data_dir), fresh_dir(spark, "filled-register"))


def firm_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firm-months de-duplicated, rolled up and written by year."""
    return jobs.firm_year_panel(spark, _snapshots(spark, data_dir), fresh_dir(spark, "firm-year-panel"))


def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of a repeated firm-month key."""
    return quality.find_duplicates(_snapshots(spark, data_dir), ["year", "month", "inn"])


def duplicates_by_month_inn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of a repeated (month, inn) pair, year ignored."""
    return quality.find_duplicates(_snapshots(spark, data_dir), ["month", "inn"])


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated firm-month rows and firms per year, 2019 to 2025."""
    return quality.duplicate_report(spark, _snapshots(spark, data_dir), quality.DEFAULT_AUDIT_YEARS)


def deduplicate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """A clean copy of the register with one row per firm-month."""
    return jobs.deduplicate_snapshots(spark, _snapshots(spark, data_dir), fresh_dir(spark, "dedup"))


def conform_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine core columns, strictly cast, written by year and month."""
    return jobs.conform_snapshots(spark, _snapshots(spark, data_dir), fresh_dir(spark, "conform"))


def declared_schema_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register under the declared twelve-column wide schema."""
    return read_declared(spark, data_dir, SNAPSHOTS, SNAPSHOT_WIDE)


# DuckDB SQL over ``registry_snapshots``: the twelve wide columns in declared order.
DECLARED_SCHEMA_SCAN_SQL = """
SELECT inn, year, month, inclusion_date, region, category, sign_new, sign_social, headcount,
       main_OKVED, other_OKVED, license
FROM registry_snapshots
"""


def _latest_year(rows: DataFrame) -> int:
    return rows.agg(F.max("year")).first()[0]


def sample_firms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten repeatable random firms of the latest register year."""
    rows = _snapshots(spark, data_dir)
    return sampling.sample_firms(rows, _latest_year(rows), 10, seed=0)


def firm_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot check: every row of one sampled firm in the latest year."""
    rows = _snapshots(spark, data_dir)
    year = _latest_year(rows)
    picked = sampling.sample_firms(rows, year, 1, seed=0).first()
    return sampling.firm_lookup(rows, picked["inn"] if picked else "", year).select(*SNAPSHOT_COLUMNS)


def stratified_firm_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the firms of every year and region, repeatable."""
    return sampling.stratified_firm_sample(_snapshots(spark, data_dir), 0.1, seed=0)


def panel_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firm-years with last year's category and second-half headcount."""
    return panel.panel_lags(_firm_years(spark, data_dir))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firms moving between size categories from one year to the next."""
    return panel.category_transitions(_firm_years(spark, data_dir))


def category_headcount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firm-years whose usual category contradicts their headcount."""
    return panel.category_headcount_mismatch(_firm_years(spark, data_dir))


def monthly_registry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct firms per month, region and size category."""
    return counts.monthly_counts(_snapshots(spark, data_dir))


def region_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firms, licence holders, mean headcount and rows per region and year."""
    return counts.region_year_summary(_snapshots(spark, data_dir))


def top_regions_by_firms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five regions with most firms per year."""
    return counts.top_regions(_snapshots(spark, data_dir), 5)


def secondary_okved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firms per secondary industry code and year."""
    return counts.secondary_okved_counts(_snapshots(spark, data_dir))


def approx_distinct_firms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct firms per month and region."""
    return counts.approx_distinct_firms(_snapshots(spark, data_dir))


def approx_top_okved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated ten most common main industry codes per year."""
    return counts.approx_top_okved(_snapshots(spark, data_dir), 10)


def registry_entries_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firms present, entering and leaving per month."""
    return presence.entries_exits(_snapshots(spark, data_dir))


def firm_presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of months per firm."""
    return presence.presence_spells(_snapshots(spark, data_dir))


def registry_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of category, region and main industry between a firm's present months."""
    return presence.change_log(_snapshots(spark, data_dir))


def firm_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each firm's latest state in the register."""
    return presence.state_as_of(_snapshots(spark, data_dir))


def new_firm_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly created entrants still present one and two years later."""
    return presence.new_firm_survival(_snapshots(spark, data_dir))


def snapshot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows checked against the domain rules, valid and quarantined rows written apart."""
    out = fresh_dir(spark, "quarantine")
    return jobs.quarantine_snapshots(spark, _snapshots(spark, data_dir), f"{out}/valid", f"{out}/quarantine")


def source_tag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: delivering archives, repeated and late rows."""
    return quality.source_tag_overlap(_snapshots(spark, data_dir))


def firm_year_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firm-year table maintained by a streaming roll-up of the register."""
    out = fresh_dir(spark, "firm-year-stream")
    stream = firm_year_streaming.snapshot_stream_from_folder(spark, *files_of_table(spark, data_dir, SNAPSHOTS))
    firm_year_streaming.start_firm_year_stream(spark, stream, out, available_now=True)
    return firm_year_streaming.read_firm_year_table(spark, out).select(*panel.FIRM_YEAR_COLUMNS)


# Financial statements

def select_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible non-financial statements, 60 analysis columns."""
    return statements.select_cohort(_statements(spark, data_dir))


def refresh_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort of 2017 to 2024 written by year."""
    return jobs.refresh_statements(spark, _statements(spark, data_dir), fresh_dir(spark, "statements"))


def cohort_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements removed by each cohort filter, per year."""
    return statements.cohort_filter_report(_statements(spark, data_dir))


def statement_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability ratios of every cohort statement."""
    return statements.statement_ratios(_statements(spark, data_dir))


def balance_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements whose balance sheet totals do not add up."""
    return statements.balance_identity_check(_statements(spark, data_dir))


def balanced_cohort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firms with a cohort statement in every year 2017 to 2024."""
    return statements.balanced_cohort_panel(_statements(spark, data_dir), 2017, 2024)


def winsorized_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort ratios clipped to each year's 1st and 99th percentiles."""
    return statements.winsorized_ratios(_statements(spark, data_dir))


def ratio_percentiles_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of equity ratio and return on assets per section and year."""
    return statements.ratio_percentiles_by_section(_statements(spark, data_dir))


def approx_ratio_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate return-on-assets percentiles per section and year."""
    return statements.approx_ratio_percentiles(_statements(spark, data_dir))


def statements_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements, filers and totals per year."""
    return statements.statements_year_summary(_statements(spark, data_dir))


def statement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year revenue and asset growth of cohort firms."""
    return statements.statement_growth(_statements(spark, data_dir))


def statement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort statements with extreme revenue for their section and year."""
    return statements.statement_outliers(_statements(spark, data_dir))


def two_way_demeaned_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on assets net of firm and year effects."""
    return statements.two_way_demeaned_panel(_statements(spark, data_dir))


def estimate_missing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current assets, short-term liabilities and their ratio for every cohort statement, estimated where left out."""
    return missing_totals.estimate_missing_totals(_statements(spark, data_dir))


# Register and statements together

def okved_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firm-years whose register industry differs from their statement industry."""
    return linkage.okved_mismatch(_firm_years(spark, data_dir), _statements(spark, data_dir))


def registry_statement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register firms and filers per year, and their overlap."""
    return linkage.statement_coverage(_snapshots(spark, data_dir), _statements(spark, data_dir))


def registry_exit_vs_dissolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last register month of dissolved firms against their dissolution date."""
    return linkage.exit_vs_dissolution(_snapshots(spark, data_dir), _statements(spark, data_dir))


def firm_year_with_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firm-years joined to the cohort statements of the same firm and year."""
    return linkage.firm_year_with_statements(_firm_years(spark, data_dir), _statements(spark, data_dir))


def stability_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median stability ratios per year and size category, firms in both datasets."""
    return linkage.stability_by_category(_firm_years(spark, data_dir), _statements(spark, data_dir))


# State support

def support_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register data, stability ratios and state support of each firm-year, written by year."""
    return jobs.support_panel(spark, _snapshots(spark, data_dir), _statements(spark, data_dir), read_table(spark, data_dir, MEASURES),
                              fresh_dir(spark, "support-panel"))


def support_register_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each legal entity's support with the firm's register state in the month it was granted."""
    return support.register_state_at_support(_snapshots(spark, data_dir), read_table(spark, data_dir, MEASURES))


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each firm without support so far is to get its first support in the next year."""
    return matching.propensity_scores(support_panel(spark, data_dir))


def _matched(panel_df: DataFrame) -> DataFrame:
    return saved(matching.matched_controls(matching.propensity_scores(panel_df), k=3), "matched-controls")


def matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three firms without support most like each supported firm in the year before its first support."""
    return _matched(support_panel(spark, data_dir))


def support_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supported firms' ratios year by year before and after first support, beyond those of matched firms."""
    panel_df = support_panel(spark, data_dir)
    return support_effects.event_study(_matched(panel_df), panel_df)


def support_effect_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effect of first support on each stability ratio, by differences in differences with matched firms."""
    panel_df = support_panel(spark, data_dir)
    return support_effects.effect_estimate(_matched(panel_df), panel_df)


def support_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How firms about to get their first support differ from firms that do not, per year and feature."""
    return support_groups.balance(support_panel(spark, data_dir))


def support_form_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in each stability ratio after each form of support, beyond that of similar firms not yet supported."""
    return support_groups.form_effects(support_panel(spark, data_dir), read_table(spark, data_dir, MEASURES))


def support_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long firms stay in business, by age, before and after their first support."""
    return support.support_survival(_statements(spark, data_dir), read_table(spark, data_dir, MEASURES))


def overlapping_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support granted while the firm's earlier support of the same form was still running."""
    return support.overlapping_support(read_table(spark, data_dir, MEASURES))
