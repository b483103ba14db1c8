"""Monthly register rows to a firm-year panel and the measures built on it.

``firm_year`` is one ``groupBy("inn", "year").agg(...)``: every measure (min/max, modes, ``min`` and
``max`` of structs for the category trend, means, ``bool_or``) aggregates partially on the map side,
so a firm with very many rows (the placeholder id holds a tenth of the register) is combined per
task before the shuffle instead of landing whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from firmpanel.functions.aggregates import mode_with_nulls, nan_to_null
from firmpanel.operators.quality import deduplicate
from firmpanel.schemas import FIRM_YEAR_COLUMNS


def _col_or_null(df: DataFrame, name: str, dtype: str = "string"):
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def firm_year(snapshots: DataFrame) -> DataFrame:
    """One row per ``(inn, year)`` with twelve summary measures of its monthly rows.

    Modes count null as a value and break ties towards the smallest non-null value. The category
    trend is the category at the last month minus the category at the first month; with several
    rows in an end month the largest category is taken at the last month and the smallest at the
    first, null counting below every value. Inputs without region or main industry columns give
    typed nulls for those measures.
    """
    category_int = F.col("category").try_cast("int")
    ends = F.struct(F.col("month"), category_int.alias("c"))
    first_half = F.when(F.col("month").between(1, 6), F.col("headcount"))
    second_half = F.when(F.col("month").between(7, 12), F.col("headcount"))
    out = (snapshots.groupBy("inn", "year").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.min("inclusion_date").alias("previous_start_date"),
        mode_with_nulls(_col_or_null(snapshots, "region")).alias("region"),
        mode_with_nulls("category").alias("prefer_category"),
        (F.max(ends)["c"] - F.min(ends)["c"]).cast("int").alias("category_trend"),
        mode_with_nulls("sign_new").alias("sign_new"),
        mode_with_nulls("sign_social").alias("sign_social"),
        F.avg(first_half).alias("headcount_1h"),
        F.avg(second_half).alias("headcount_2h"),
        mode_with_nulls(_col_or_null(snapshots, "main_OKVED")).alias("main_okved"),
        F.coalesce(F.bool_or(F.col("license") == F.lit("1")), F.lit(False)).alias("has_license"),
    ))
    return out.select(*FIRM_YEAR_COLUMNS)


def firm_months(snapshots: DataFrame) -> DataFrame:
    """One whole input row per ``(inn, year, month)``; see ``quality.deduplicate``."""
    return deduplicate(snapshots, ["inn", "year", "month"])


def firm_year_panel(snapshots: DataFrame) -> DataFrame:
    """Roll-up after keeping one row per firm-month."""
    return firm_year(firm_months(snapshots))


def _previous_year(panel: DataFrame, cols: list[str]) -> DataFrame:
    """``panel`` with ``prev_<col>`` from the same firm's row of ``year - 1`` (null if absent)."""
    w = Window.partitionBy("inn").orderBy("year")
    present = F.lag("year").over(w) == F.col("year") - 1
    return panel.select("*", *[F.when(present, F.lag(c).over(w)).alias(f"prev_{c}") for c in cols])


def panel_lags(firm_years: DataFrame) -> DataFrame:
    """Firm-year rows with last year's category and second-half headcount beside this year's.

    The window is per firm over at most one row per year, so no window group grows with the data.
    """
    lagged = _previous_year(firm_years.select("inn", "year", "prefer_category", "headcount_2h"),
                            ["prefer_category", "headcount_2h"])
    change = F.col("prefer_category").try_cast("int") - F.col("prev_prefer_category").try_cast("int")
    return lagged.select("inn", "year", "prefer_category",
                         F.col("prev_prefer_category").alias("prev_category"),
                         change.cast("int").alias("category_change"),
                         "headcount_2h", "prev_headcount_2h")


def category_transitions(firm_years: DataFrame) -> DataFrame:
    """Firms moving from one usual size category in year ``y`` to another (or the same) in ``y + 1``."""
    w = Window.partitionBy("inn").orderBy("year")
    moves = (firm_years.where(F.col("prefer_category").isNotNull())
             .select("year", F.col("prefer_category").alias("from_category"),
                     F.lead("year").over(w).alias("next_year"),
                     F.lead("prefer_category").over(w).alias("to_category")))
    return (moves.where(F.col("next_year") == F.col("year") + 1)
            .groupBy("year", "from_category", "to_category").agg(F.count("*").alias("firms")))


def size_category_for(headcount) -> F.Column:
    """Size category a headcount implies: micro up to 15, small up to 100, medium above."""
    return (F.when(headcount <= 15, F.lit("1")).when(headcount <= 100, F.lit("2")).otherwise(F.lit("3")))


def category_headcount_mismatch(firm_years: DataFrame) -> DataFrame:
    """Firm-years whose usual category differs from the one their headcount implies.

    The second-half headcount is used when present, else the first-half one; NaN counts as absent.
    """
    headcount = F.coalesce(nan_to_null("headcount_2h"), nan_to_null("headcount_1h"))
    rows = firm_years.select("inn", "year", "prefer_category", headcount.alias("headcount"))
    rows = rows.where(F.col("headcount").isNotNull() & F.col("prefer_category").isNotNull())
    rows = rows.withColumn("expected_category", size_category_for(F.col("headcount")))
    return rows.where(F.col("prefer_category") != F.col("expected_category"))


def _mode_cte(name: str, column: str) -> str:
    return f"""
{name}_counts AS (
  SELECT inn, year, {column} AS v, count(*) AS c FROM registry_snapshots GROUP BY inn, year, {column}),
{name}_mode AS (
  SELECT inn, year, v AS {name} FROM (
    SELECT *, row_number() OVER (PARTITION BY inn, year ORDER BY c DESC, v IS NULL, v) AS rn
    FROM {name}_counts) WHERE rn = 1)"""


# Firm-year roll-up in DuckDB SQL over a ``registry_snapshots`` view, used to test ``firm_year``.
FIRM_YEAR_SQL = "WITH" + ",".join(
    _mode_cte(n, c) for n, c in [("region", "region"), ("prefer_category", "category"),
                                 ("sign_new", "sign_new"), ("sign_social", "sign_social"),
                                 ("main_okved", "main_OKVED")]
) + """,
base AS (
  SELECT inn, year, min(month) AS first_month, max(month) AS last_month,
         min(inclusion_date) AS previous_start_date,
         avg(headcount) FILTER (WHERE month BETWEEN 1 AND 6) AS headcount_1h,
         avg(headcount) FILTER (WHERE month BETWEEN 7 AND 12) AS headcount_2h,
         coalesce(bool_or(license = '1'), false) AS has_license
  FROM registry_snapshots GROUP BY inn, year),
ends AS (
  SELECT s.inn, s.year,
         max(TRY_CAST(category AS INTEGER)) FILTER (WHERE s.month = b.last_month) AS last_cat,
         CASE WHEN count(*) FILTER (WHERE s.month = b.first_month AND TRY_CAST(category AS INTEGER) IS NULL) > 0
              THEN NULL
              ELSE min(TRY_CAST(category AS INTEGER)) FILTER (WHERE s.month = b.first_month) END AS first_cat
  FROM registry_snapshots s JOIN base b USING (inn, year) GROUP BY s.inn, s.year)
SELECT b.inn, b.year, b.first_month, b.last_month, b.previous_start_date, r.region,
       c.prefer_category, CAST(e.last_cat - e.first_cat AS INTEGER) AS category_trend,
       n.sign_new, so.sign_social, b.headcount_1h, b.headcount_2h, m.main_okved, b.has_license
FROM base b
JOIN region_mode r USING (inn, year)
JOIN prefer_category_mode c USING (inn, year)
JOIN sign_new_mode n USING (inn, year)
JOIN sign_social_mode so USING (inn, year)
JOIN main_okved_mode m USING (inn, year)
JOIN ends e USING (inn, year)
"""

# Previous-year panel in DuckDB SQL over ``registry_snapshots``, used to test ``panel_lags``.
PANEL_LAGS_SQL = f"WITH firm_year AS ({FIRM_YEAR_SQL})" + """
SELECT f.inn, f.year, f.prefer_category, p.prefer_category AS prev_category,
       CAST(TRY_CAST(f.prefer_category AS INTEGER) - TRY_CAST(p.prefer_category AS INTEGER) AS INTEGER) AS category_change,
       f.headcount_2h, p.headcount_2h AS prev_headcount_2h
FROM firm_year f LEFT JOIN firm_year p ON p.inn = f.inn AND p.year = f.year - 1
"""

# Year-to-year category moves in DuckDB SQL over ``registry_snapshots``.
CATEGORY_TRANSITIONS_SQL = f"WITH firm_year AS ({FIRM_YEAR_SQL})" + """
SELECT a.year, a.prefer_category AS from_category, b.prefer_category AS to_category, count(*) AS firms
FROM firm_year a JOIN firm_year b ON a.inn = b.inn AND b.year = a.year + 1
WHERE a.prefer_category IS NOT NULL AND b.prefer_category IS NOT NULL
GROUP BY ALL
"""

# Category contradicting headcount in DuckDB SQL over ``registry_snapshots``.
CATEGORY_HEADCOUNT_MISMATCH_SQL = f"WITH firm_year AS ({FIRM_YEAR_SQL})" + """,
h AS (
  SELECT inn, year, prefer_category,
         coalesce(CASE WHEN NOT isnan(headcount_2h) THEN headcount_2h END,
                  CASE WHEN NOT isnan(headcount_1h) THEN headcount_1h END) AS headcount
  FROM firm_year)
SELECT inn, year, prefer_category, headcount,
       CASE WHEN headcount <= 15 THEN '1' WHEN headcount <= 100 THEN '2' ELSE '3' END AS expected_category
FROM h
WHERE headcount IS NOT NULL AND prefer_category IS NOT NULL
  AND prefer_category <> CASE WHEN headcount <= 15 THEN '1' WHEN headcount <= 100 THEN '2' ELSE '3' END
"""
