"""Yearly financial statements: the analysis cohort and measures computed over it.

Cohort selection is a filter and a projection that reach the Parquet scan (no shuffle). Per-year or
per-section statistics aggregate map-side; small per-group results (one row per year or per
year-section) are joined back and broadcast by adaptive execution when their size allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from firmpanel.functions.statements import in_cohort, safe_ratio, stability_ratios
from firmpanel.operators.stats import group_percentiles, wide_percentiles
from firmpanel.schemas import COHORT_COLUMNS
from firmpanel.session import saved

RATIOS = ["equity_ratio", "current_ratio", "roa", "debt_ratio"]


def select_cohort(statements: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Eligible non-financial statements, the 17 descriptors then the 43 lines, values unchanged.

    A listed column missing from the input fails the query when it is planned.
    """
    rows = statements.where(in_cohort())
    if years is not None:
        rows = rows.where(F.col("year").isin([int(y) for y in years]))
    return rows.select(*COHORT_COLUMNS)


def cohort_filter_report(statements: DataFrame) -> DataFrame:
    """Per year: rows, and how many the first failing cohort filter removes, and how many remain."""
    c = F.col
    no_inn = c("inn").isNull()
    not_eligible = ~no_inn & ~F.coalesce(c("eligible") == 1, F.lit(False))
    financial = ~no_inn & ~not_eligible & ~F.coalesce(c("financial") == 0, F.lit(False))
    exempt = ~no_inn & ~not_eligible & ~financial & ~F.coalesce(c("exemption_criteria") == "none", F.lit(False))

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return statements.groupBy("year").agg(
        F.count("*").alias("rows"), count_if(no_inn).alias("no_inn"), count_if(not_eligible).alias("not_eligible"),
        count_if(financial).alias("financial"), count_if(exempt).alias("exempt"), count_if(in_cohort()).alias("kept"))


def statement_ratios(statements: DataFrame) -> DataFrame:
    """Four stability ratios for every cohort statement, repeats and outliers kept."""
    ratios = stability_ratios()
    return statements.where(in_cohort()).select("year", "inn", *[ratios[r].alias(r) for r in RATIOS])


def balance_identity_check(statements: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Statements whose balance sheet totals miss by more than ``tolerance`` (thousands of roubles)."""
    c = F.col
    gaps = {
        "asset_gap": c("line_1600") - (c("line_1100") + c("line_1200")),
        "liability_gap": c("line_1700") - (c("line_1300") + c("line_1400") + c("line_1500")),
        "total_gap": c("line_1600") - c("line_1700"),
    }
    out = statements.select("year", "inn", "totals_adjustment", *[g.alias(n) for n, g in gaps.items()])
    broken = F.lit(False)
    for n in gaps:
        broken = broken | F.coalesce(F.abs(c(n)) > tolerance, F.lit(False))
    return out.where(broken)


def balanced_cohort_panel(statements: DataFrame, first_year: int = 2017, last_year: int = 2024) -> DataFrame:
    """Firms with a cohort statement in every year from ``first_year`` to ``last_year``, and their row count."""
    rows = statements.where(in_cohort() & F.col("year").between(first_year, last_year))
    per_firm = rows.groupBy("inn").agg(F.count_distinct("year").alias("years"), F.count("*").alias("rows"))
    return (per_firm.where(F.col("years") == last_year - first_year + 1)
            .select("inn", F.col("rows").cast("bigint")))


def winsorized_ratios(statements: DataFrame, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Cohort ratios clipped into each year's ``[lower, upper]`` percentiles (linear interpolation).

    A missing ratio stays missing. The bounds are exact percentiles computed without gathering a year in one task; the bounds
    table has one row per year, a size fixed by the calendar, so it is broadcast.
    """
    ratios = statement_ratios(statements)
    bounds = wide_percentiles(ratios, ["year"], {r: f"_{r}_" for r in RATIOS}, {lower: "lo", upper: "hi"})
    joined = ratios.join(F.broadcast(bounds), "year", "left")
    # greatest and least skip nulls, which would turn a missing ratio into a bound.
    clipped = [F.when(F.col(r).isNotNull(), F.least(F.greatest(F.col(r), F.col(f"_{r}_lo")), F.col(f"_{r}_hi"))).alias(r)
               for r in RATIOS]
    return joined.select("year", "inn", *clipped)


def ratio_percentiles_by_section(statements: DataFrame) -> DataFrame:
    """Exact quartiles of equity ratio and return on assets per year and industry section."""
    ratios = stability_ratios()
    groups = ["year", "okved_section"]
    rows = statements.where(in_cohort()).select(*groups, ratios["equity_ratio"].alias("e"), ratios["roa"].alias("r"))
    counts = rows.groupBy(*groups).agg(F.count("r").alias("n"))
    quartiles = wide_percentiles(rows, groups, {"e": "equity_p", "r": "roa_p"}, {0.25: "25", 0.5: "50", 0.75: "75"})
    out = _join_null_safe(counts, quartiles, groups, "left")
    return out.select(*groups, F.col("n").cast("bigint"),
                      *[f"{m}_p{q}" for m in ("equity", "roa") for q in ("25", "50", "75")])


def approx_ratio_percentiles(statements: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of return on assets per year and section.

    ``percentile_approx`` keeps a bounded summary per group (rank error about ``1 / accuracy``).
    """
    roa = safe_ratio(F.col("line_2400"), F.col("line_1600"))
    rows = statements.where(in_cohort()).select("year", "okved_section", roa.alias("roa")).where(F.col("roa").isNotNull())
    out = rows.groupBy("year", "okved_section").agg(
        F.count("*").alias("n"), F.percentile_approx("roa", [0.1, 0.5, 0.9], accuracy).alias("p"))
    return out.select("year", "okved_section", F.col("n").cast("bigint"), F.col("p")[0].alias("roa_p10"),
                      F.col("p")[1].alias("roa_p50"), F.col("p")[2].alias("roa_p90"))


def statements_year_summary(statements: DataFrame) -> DataFrame:
    """Per year: statements, distinct filers, cohort rows, total assets and total revenue."""
    filer = F.when(F.col("inn") != "", F.col("inn"))
    return statements.groupBy("year").agg(
        F.count("*").alias("statements"), F.count_distinct(filer).alias("firms"),
        F.sum(F.when(in_cohort(), 1).otherwise(0)).cast("bigint").alias("cohort_rows"),
        F.sum("line_1600").alias("total_assets"), F.sum("line_2110").alias("total_revenue"))


def statement_growth(statements: DataFrame) -> DataFrame:
    """Year-over-year growth of revenue and total assets where a firm has one cohort row in both years."""
    single = (statements.where(in_cohort()).groupBy("inn", "year")
              .agg(F.count("*").alias("n"), F.first("line_2110").alias("rev"), F.first("line_1600").alias("assets"))
              .where(F.col("n") == 1))
    w = Window.partitionBy("inn").orderBy("year")

    def growth(col):
        prev = F.lag(col).over(w)
        return F.when(prev > 0, F.col(col) / prev - 1)

    out = single.select("inn", "year", (F.lag("year").over(w) == F.col("year") - 1).alias("consecutive"),
                        growth("rev").alias("revenue_growth"), growth("assets").alias("asset_growth"))
    return out.where(F.col("consecutive")).drop("consecutive")


def statement_outliers(statements: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Cohort statements whose log revenue lies more than ``threshold`` robust z-scores from its group.

    Per year and section: median ``m`` of log revenue and median absolute deviation ``d``;
    ``z = (x - m) / (1.4826 d)``, undefined when ``d`` is zero. Both medians are exact and
    computed without gathering a group in one task.
    """
    groups = ["year", "okved_section"]
    rows = (statements.where(in_cohort() & (F.col("line_2110") > 0))
            .select("year", "inn", "okved_section", "line_2110", F.ln("line_2110").alias("x")))
    med = group_percentiles(rows, groups, ["x"], [0.5]).select(*groups, F.col("value").alias("m"))
    with_m = _join_null_safe(rows, med, groups).withColumn("dev", F.abs(F.col("x") - F.col("m")))
    mad = group_percentiles(with_m, groups, ["dev"], [0.5]).select(*groups, F.col("value").alias("d"))
    scored = _join_null_safe(with_m, mad, groups)
    z = F.when(F.col("d") != 0, (F.col("x") - F.col("m")) / (F.lit(1.4826) * F.col("d")))
    return (scored.select("year", "inn", "okved_section", "line_2110", z.alias("z"))
            .where(F.abs(F.col("z")) > threshold))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def two_way_demeaned_panel(statements: DataFrame) -> DataFrame:
    """Return on assets net of firm and year effects: ``resid = roa - a(inn) - b(year)``.

    The residuals sum to zero over every firm and every year. With ``a`` eliminated, the year
    effects solve a small linear system ``(diag(N) - C) b = r`` over the ``T`` years present, where
    ``N_t`` counts firms in year ``t``, ``C_ts`` sums ``1 / n_i`` over firms present in both years and
    ``r_t`` sums the firm-demeaned returns of year ``t``. Spark computes ``N``, ``C`` and ``r`` in one
    aggregate of ``T`` rows; the Spark driver solves the ``T x T`` system (its size is set by the number of
    years, not by the data) and the residuals follow from a per-firm window. The firm-year panel is
    read three times, so it is written once to the shared folder.
    """
    roa = safe_ratio(F.col("line_2400"), F.col("line_1600"))
    panel = (statements.where(in_cohort()).select("inn", "year", roa.alias("v"))
             .groupBy("inn", "year").agg(F.avg("v").alias("roa")).where(F.col("roa").isNotNull()))
    per_firm = Window.partitionBy("inn")
    panel = panel.select("inn", "year", "roa", F.count("*").over(per_firm).alias("n_i"),
                         F.avg("roa").over(per_firm).alias("mean_i"),
                         F.collect_set("year").over(per_firm).alias("years_i"))
    panel = saved(panel, "demeaned")
    years = sorted(r[0] for r in panel.select("year").distinct().collect())
    if not years:
        return panel.select("inn", "year", "roa", F.lit(0.0).alias("resid")).limit(0)
    cells = [F.sum(F.when(F.array_contains("years_i", s), 1.0 / F.col("n_i")).otherwise(0.0)).alias(f"c_{s}")
             for s in years]
    system = panel.groupBy("year").agg(F.count("*").alias("n_t"), F.sum(F.col("roa") - F.col("mean_i")).alias("r_t"),
                                       *cells).collect()
    by_year = {row["year"]: row for row in system}
    m = np.array([[(by_year[t]["n_t"] if t == s else 0.0) - by_year[t][f"c_{s}"] for s in years] for t in years])
    r = np.array([by_year[t]["r_t"] for t in years])
    b = np.linalg.lstsq(m, r, rcond=None)[0]
    effects = F.create_map(*[x for t, v in zip(years, b) for x in (F.lit(int(t)), F.lit(float(v)))])
    net = F.col("roa") - effects[F.col("year")]
    return panel.select("inn", "year", "roa", (net - F.avg(net).over(per_firm)).alias("resid"))


_COHORT = "inn IS NOT NULL AND eligible = 1 AND financial = 0 AND exemption_criteria = 'none'"

# DuckDB SQL over ``fin_statements``: the 60-column analysis cohort.
SELECT_COHORT_SQL = f"SELECT {', '.join(COHORT_COLUMNS)} FROM fin_statements WHERE {_COHORT}"

# DuckDB SQL over ``fin_statements``: statements removed by each cohort filter.
COHORT_FILTER_REPORT_SQL = """
SELECT year, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE inn IS NULL) AS BIGINT) AS no_inn,
  CAST(count(*) FILTER (WHERE inn IS NOT NULL AND NOT coalesce(eligible = 1, false)) AS BIGINT) AS not_eligible,
  CAST(count(*) FILTER (WHERE inn IS NOT NULL AND coalesce(eligible = 1, false) AND NOT coalesce(financial = 0, false)) AS BIGINT) AS financial,
  CAST(count(*) FILTER (WHERE inn IS NOT NULL AND coalesce(eligible = 1, false) AND coalesce(financial = 0, false)
                        AND NOT coalesce(exemption_criteria = 'none', false)) AS BIGINT) AS exempt,
  CAST(count(*) FILTER (WHERE inn IS NOT NULL AND eligible = 1 AND financial = 0 AND exemption_criteria = 'none') AS BIGINT) AS kept
FROM fin_statements GROUP BY year
"""

_RATIOS_SQL = """
CASE WHEN line_1600 <> 0 THEN line_1300 / line_1600 END AS equity_ratio,
CASE WHEN line_1500 <> 0 THEN line_1200 / line_1500 END AS current_ratio,
CASE WHEN line_1600 <> 0 THEN line_2400 / line_1600 END AS roa,
CASE WHEN line_1600 <> 0 THEN (line_1400 + line_1500) / line_1600 END AS debt_ratio"""

# DuckDB SQL over ``fin_statements``: stability ratios of cohort statements.
STATEMENT_RATIOS_SQL = f"SELECT year, inn, {_RATIOS_SQL} FROM fin_statements WHERE {_COHORT}"

# DuckDB SQL over ``fin_statements``: statements with balance sheet gaps above one.
BALANCE_IDENTITY_CHECK_SQL = """
WITH g AS (SELECT year, inn, totals_adjustment,
                  line_1600 - (line_1100 + line_1200) AS asset_gap,
                  line_1700 - (line_1300 + line_1400 + line_1500) AS liability_gap,
                  line_1600 - line_1700 AS total_gap FROM fin_statements)
SELECT * FROM g WHERE coalesce(abs(asset_gap) > 1, false) OR coalesce(abs(liability_gap) > 1, false)
                   OR coalesce(abs(total_gap) > 1, false)
"""

# DuckDB SQL over ``fin_statements``: firms with cohort rows in every year 2017-2024.
BALANCED_COHORT_PANEL_SQL = f"""
SELECT inn, CAST(count(*) AS BIGINT) AS rows FROM fin_statements
WHERE {_COHORT} AND year BETWEEN 2017 AND 2024
GROUP BY inn HAVING count(DISTINCT year) = 8
"""

# DuckDB SQL over ``fin_statements``: ratios clipped to yearly 1st and 99th percentiles.
WINSORIZED_RATIOS_SQL = f"""
WITH r AS (SELECT year, inn, {_RATIOS_SQL} FROM fin_statements WHERE {_COHORT}),
b AS (SELECT year,
        quantile_cont(equity_ratio, 0.01) AS e_lo, quantile_cont(equity_ratio, 0.99) AS e_hi,
        quantile_cont(current_ratio, 0.01) AS c_lo, quantile_cont(current_ratio, 0.99) AS c_hi,
        quantile_cont(roa, 0.01) AS r_lo, quantile_cont(roa, 0.99) AS r_hi,
        quantile_cont(debt_ratio, 0.01) AS d_lo, quantile_cont(debt_ratio, 0.99) AS d_hi
      FROM r GROUP BY year)
SELECT year, inn, CASE WHEN equity_ratio IS NOT NULL THEN least(greatest(equity_ratio, e_lo), e_hi) END AS equity_ratio,
       CASE WHEN current_ratio IS NOT NULL THEN least(greatest(current_ratio, c_lo), c_hi) END AS current_ratio,
       CASE WHEN roa IS NOT NULL THEN least(greatest(roa, r_lo), r_hi) END AS roa, CASE WHEN debt_ratio IS NOT NULL THEN least(greatest(debt_ratio, d_lo), d_hi) END AS debt_ratio
FROM r JOIN b USING (year)
"""

# DuckDB SQL over ``fin_statements``: quartiles of equity ratio and roa per year and section.
RATIO_PERCENTILES_BY_SECTION_SQL = f"""
WITH r AS (SELECT year, okved_section, {_RATIOS_SQL} FROM fin_statements WHERE {_COHORT})
SELECT year, okved_section, CAST(count(roa) AS BIGINT) AS n,
  quantile_cont(equity_ratio, 0.25) AS equity_p25, quantile_cont(equity_ratio, 0.5) AS equity_p50,
  quantile_cont(equity_ratio, 0.75) AS equity_p75, quantile_cont(roa, 0.25) AS roa_p25,
  quantile_cont(roa, 0.5) AS roa_p50, quantile_cont(roa, 0.75) AS roa_p75
FROM r GROUP BY year, okved_section
"""

# DuckDB SQL over ``fin_statements``: per-year statement totals.
STATEMENTS_YEAR_SUMMARY_SQL = f"""
SELECT year, CAST(count(*) AS BIGINT) AS statements,
       CAST(count(DISTINCT CASE WHEN inn <> '' THEN inn END) AS BIGINT) AS firms,
       CAST(count(*) FILTER (WHERE {_COHORT}) AS BIGINT) AS cohort_rows,
       sum(line_1600) AS total_assets, sum(line_2110) AS total_revenue
FROM fin_statements GROUP BY year
"""

# DuckDB SQL over ``fin_statements``: year-over-year growth for single-row firm-years.
STATEMENT_GROWTH_SQL = f"""
WITH s AS (SELECT inn, year, min(line_2110) AS rev, min(line_1600) AS assets FROM fin_statements
           WHERE {_COHORT} GROUP BY inn, year HAVING count(*) = 1)
SELECT c.inn, c.year,
       CASE WHEN p.rev > 0 THEN c.rev / p.rev - 1 END AS revenue_growth,
       CASE WHEN p.assets > 0 THEN c.assets / p.assets - 1 END AS asset_growth
FROM s c JOIN s p ON p.inn = c.inn AND p.year = c.year - 1
"""

# DuckDB SQL over ``fin_statements``: robust z-score outliers of log revenue.
STATEMENT_OUTLIERS_SQL = f"""
WITH r AS (SELECT year, inn, okved_section, line_2110, ln(line_2110) AS x FROM fin_statements
           WHERE {_COHORT} AND line_2110 > 0),
m AS (SELECT year, okved_section, median(x) AS m FROM r GROUP BY ALL),
rm AS (SELECT r.*, m.m FROM r JOIN m ON r.year = m.year AND r.okved_section IS NOT DISTINCT FROM m.okved_section),
d AS (SELECT year, okved_section, median(abs(x - m)) AS d FROM rm GROUP BY ALL),
z AS (SELECT rm.year, rm.inn, rm.okved_section, rm.line_2110,
             CASE WHEN d.d <> 0 THEN (rm.x - rm.m) / (1.4826 * d.d) END AS z
      FROM rm JOIN d ON rm.year = d.year AND rm.okved_section IS NOT DISTINCT FROM d.okved_section)
SELECT * FROM z WHERE abs(z) > 5
"""
