"""Queries that meet the register and the statements on ``(inn, year)`` or ``inn``.

Both sides are reduced to one row per key (or per distinct key and value) before they meet, with
aggregates that combine map-side, so a heavily repeated id (the register's placeholder, or the
empty id of broken statements) reaches the join as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from firmpanel.functions.aggregates import month_index
from firmpanel.functions.statements import in_cohort, stability_ratios
from firmpanel.operators.panel import FIRM_YEAR_SQL
from firmpanel.operators.stats import wide_percentiles
from firmpanel.schemas import STATEMENT_LINES


def okved_mismatch(firm_years: DataFrame, statements: DataFrame) -> DataFrame:
    """Firm-years whose usual register industry differs from an industry on their statements."""
    reg = firm_years.where(F.col("main_okved").isNotNull()).select("inn", "year", F.col("main_okved").alias("registry_okved"))
    st = (statements.where(F.col("okved").isNotNull() & F.col("inn").isNotNull())
          .select("inn", "year", F.col("okved").alias("statement_okved")).distinct())
    return reg.join(st, ["inn", "year"]).where(F.col("registry_okved") != F.col("statement_okved"))


def statement_coverage(snapshots: DataFrame, statements: DataFrame) -> DataFrame:
    """Per year of either table: register firms, filers, firms in both, only registered, only filing.

    A year whose statements all lack an id still gets a row, with zero filers.
    """
    reg = snapshots.select("year", "inn").distinct().withColumn("in_reg", F.lit(True))
    fil = (statements.where(F.col("inn").isNotNull() & (F.col("inn") != "")).select("year", "inn").distinct()
           .withColumn("in_fil", F.lit(True)))
    both = reg.join(fil, ["year", "inn"], "full")
    r, f = F.coalesce(F.col("in_reg"), F.lit(False)), F.coalesce(F.col("in_fil"), F.lit(False))

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    per_year = both.groupBy("year").agg(count_if(r).alias("registry_firms"), count_if(f).alias("filers"),
                                        count_if(r & f).alias("both"), count_if(r & ~f).alias("registry_only"),
                                        count_if(~r & f).alias("filers_only"))
    years = snapshots.select("year").union(statements.select("year")).distinct()
    counts = ["registry_firms", "filers", "both", "registry_only", "filers_only"]
    return (years.join(per_year, "year", "left")
            .select("year", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]))


def exit_vs_dissolution(snapshots: DataFrame, statements: DataFrame) -> DataFrame:
    """For dissolved firms: their last register month and how many months after dissolution it lies."""
    dissolved = (statements.where(F.col("dissolution_date").isNotNull() & F.col("inn").isNotNull())
                 .groupBy("inn").agg(F.min("dissolution_date").alias("dissolution_date")))
    last = snapshots.groupBy("inn").agg(F.max(month_index()).alias("m"))
    out = dissolved.join(last, "inn")
    months_after = F.col("m") - month_index(F.year("dissolution_date"), F.month("dissolution_date"))
    return out.select("inn", "dissolution_date", F.floor(F.col("m") / 12).cast("int").alias("last_year"),
                      (F.pmod(F.col("m"), F.lit(12)) + 1).cast("int").alias("last_month"),
                      months_after.cast("int").alias("months_after"))


def firm_year_with_statements(firm_years: DataFrame, statements: DataFrame) -> DataFrame:
    """Firm-year rows joined to the cohort statements of the same exact ``inn`` and year.

    One row per cohort statement whose firm-year is in the register: the firm-year columns, then
    the statement's 43 lines. Both sides are clustered on ``(inn, year)``; the firm-year side comes
    out of its aggregate already partitioned that way.
    """
    cohort = statements.where(in_cohort()).select("inn", "year", *STATEMENT_LINES)
    return firm_years.join(cohort, ["inn", "year"])


def stability_by_category(firm_years: DataFrame, statements: DataFrame) -> DataFrame:
    """Median equity ratio and return on assets per year and usual size category, firms in both datasets."""
    ratios = stability_ratios()
    groups = ["year", "prefer_category"]
    joined = firm_year_with_statements(firm_years, statements).select(
        *groups, "inn", ratios["equity_ratio"].alias("e"), ratios["roa"].alias("r"))
    firms = joined.groupBy(*groups).agg(F.count_distinct("inn").cast("bigint").alias("firms"))
    medians = wide_percentiles(joined, groups, {"e": "equity", "r": "roa"}, {0.5: "_median"})
    renamed = medians.select(*[F.col(g).alias(f"_m_{g}") for g in groups], "equity_median", "roa_median")
    cond = F.col("year").eqNullSafe(F.col("_m_year")) & F.col("prefer_category").eqNullSafe(F.col("_m_prefer_category"))
    return (firms.join(renamed, cond, "left")
            .select(*groups, "firms", "equity_median", "roa_median"))


# DuckDB SQL over both tables: register industry differing from a statement industry.
OKVED_MISMATCH_SQL = f"""
WITH f AS ({FIRM_YEAR_SQL}),
s AS (SELECT DISTINCT inn, year, okved FROM fin_statements WHERE okved IS NOT NULL AND inn IS NOT NULL)
SELECT DISTINCT f.inn, f.year, f.main_okved AS registry_okved, s.okved AS statement_okved
FROM f JOIN s ON f.inn = s.inn AND f.year = s.year
WHERE f.main_okved IS NOT NULL AND f.main_okved <> s.okved
"""

# DuckDB SQL over both tables: register firms and filers per year.
REGISTRY_STATEMENT_COVERAGE_SQL = """
WITH r AS (SELECT DISTINCT year, inn FROM registry_snapshots),
f AS (SELECT DISTINCT year, inn FROM fin_statements WHERE inn IS NOT NULL AND inn <> ''),
b AS (SELECT coalesce(r.year, f.year) AS year, r.inn IS NOT NULL AS in_r, f.inn IS NOT NULL AS in_f
      FROM r FULL JOIN f ON r.year = f.year AND r.inn = f.inn),
y AS (SELECT year FROM registry_snapshots UNION SELECT year FROM fin_statements)
SELECT y.year, CAST(count(*) FILTER (WHERE in_r) AS BIGINT) AS registry_firms,
       CAST(count(*) FILTER (WHERE in_f) AS BIGINT) AS filers,
       CAST(count(*) FILTER (WHERE in_r AND in_f) AS BIGINT) AS both,
       CAST(count(*) FILTER (WHERE in_r AND NOT in_f) AS BIGINT) AS registry_only,
       CAST(count(*) FILTER (WHERE in_f AND NOT in_r) AS BIGINT) AS filers_only
FROM y LEFT JOIN b USING (year) GROUP BY y.year
"""

# DuckDB SQL over both tables: last register month against dissolution date.
REGISTRY_EXIT_VS_DISSOLUTION_SQL = """
WITH d AS (SELECT inn, min(dissolution_date) AS dissolution_date FROM fin_statements
           WHERE dissolution_date IS NOT NULL AND inn IS NOT NULL GROUP BY inn),
l AS (SELECT inn, max(year * 12 + month - 1) AS m FROM registry_snapshots GROUP BY inn)
SELECT d.inn, d.dissolution_date, CAST(l.m // 12 AS INTEGER) AS last_year, CAST(l.m % 12 + 1 AS INTEGER) AS last_month,
       CAST(l.m - (year(d.dissolution_date) * 12 + month(d.dissolution_date) - 1) AS INTEGER) AS months_after
FROM d JOIN l USING (inn)
"""

# DuckDB SQL over both tables: median ratios per year and usual size category.
STABILITY_BY_CATEGORY_SQL = f"""
WITH f AS ({FIRM_YEAR_SQL}),
j AS (SELECT f.year, f.prefer_category, f.inn,
             CASE WHEN s.line_1600 <> 0 THEN s.line_1300 / s.line_1600 END AS e,
             CASE WHEN s.line_1600 <> 0 THEN s.line_2400 / s.line_1600 END AS r
      FROM f JOIN fin_statements s ON s.inn = f.inn AND s.year = f.year
      WHERE s.inn IS NOT NULL AND s.eligible = 1 AND s.financial = 0 AND s.exemption_criteria = 'none')
SELECT year, prefer_category, CAST(count(DISTINCT inn) AS BIGINT) AS firms, median(e) AS equity_median,
       median(r) AS roa_median
FROM j GROUP BY year, prefer_category
"""

# DuckDB SQL over both tables: firm-years joined to their cohort statements.
FIRM_YEAR_WITH_STATEMENTS_SQL = f"""
WITH f AS ({FIRM_YEAR_SQL})
SELECT f.*, {", ".join("s." + c for c in STATEMENT_LINES)}
FROM f JOIN fin_statements s ON s.inn = f.inn AND s.year = f.year
WHERE s.inn IS NOT NULL AND s.eligible = 1 AND s.financial = 0 AND s.exemption_criteria = 'none'
"""
