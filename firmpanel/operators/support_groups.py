"""Supported firms against firms not yet supported: how they differ beforehand, and what each form of support changed.

Both read the support panel, which has one row per firm and year. Firms meet only through averages of a year (and
industry section), so no firm is paired with another and no group is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from firmpanel.operators.statements import RATIOS
from firmpanel.operators.support import SUPPORT_PANEL_SQL

CATEGORIES = ["1", "2", "3"]


def _supported_next(free_years: int) -> F.Column:
    """True if a firm's first support comes in the next year, false if in none of the next ``free_years`` years, else null."""
    first = F.col("first_support_year")
    return F.when(first == F.col("year") + 1, True).when(first.isNull() | (first > F.col("year") + free_years), False)


def balance(panel: DataFrame) -> DataFrame:
    """Per year and feature: firms about to get their first support beside the others, and the standardised difference.

    Features are total assets, the stability ratios and one indicator per size category. Values that are missing are left
    out. The difference of means is divided by the root of the mean of both variances; it is null if a group has a
    single value or if no value varies within its group.
    """
    kinds = {f"category_{c}": (F.col("prefer_category") == c).cast("double") for c in CATEGORIES}
    rows = panel.select("year", _supported_next(1).alias("_next"), "total_assets", *RATIOS, *[k.alias(name) for name, k in kinds.items()])
    features = ["total_assets", *RATIOS, *kinds]
    long = rows.where("_next IS NOT NULL").unpivot(["year", "_next"], features, "feature", "value").where("value IS NOT NULL")
    # Rounding can leave a trace of variance among equal values, so whether they vary is read from their range.
    groups = long.groupBy("year", "feature", "_next").agg(
        F.count("*").alias("n"), F.avg("value").alias("mean"),
        F.when(F.min("value") == F.max("value"), F.when(F.count("*") > 1, 0.0)).otherwise(F.var_samp("value")).alias("variance"))

    def of(supported: bool, value: str) -> F.Column:
        return F.max(F.when(F.col("_next") == supported, F.col(value)))

    sides = groups.groupBy("year", "feature").agg(
        of(True, "n").alias("supported_firms"), of(False, "n").alias("other_firms"), of(True, "mean").alias("supported_mean"),
        of(False, "mean").alias("other_mean"), ((of(True, "variance") + of(False, "variance")) / 2).alias("_variance"))
    difference = (F.col("supported_mean") - F.col("other_mean")) / F.sqrt("_variance")
    return (sides.where("supported_firms IS NOT NULL AND other_firms IS NOT NULL")
            .withColumn("std_difference", F.when(F.col("_variance") > 0, difference)).drop("_variance"))


def form_effects(panel: DataFrame, measures: DataFrame) -> DataFrame:
    """Per outcome and form of first support: the mean change of recipients beyond that of firms not yet supported.

    A firm's change runs from the year before support to the year after it. A recipient is compared with the mean
    change of firms of its section, the year before, that had no support until after the later year. ``support_form`` is
    that of the measures in the year of first support, ``several`` if these differ.
    """
    # A firm has one row a year, so its window is no longer than the calendar.
    later = Window.partitionBy("inn").orderBy("year").rangeBetween(2, 2)
    rows = panel.select("inn", (F.col("year") + 1).alias("year"), "okved_section", _supported_next(2).alias("_treated"),
                        *[(F.first(r).over(later) - F.col(r)).alias(r) for r in RATIOS]).where("_treated IS NOT NULL")
    changes = rows.unpivot(["inn", "year", "okved_section", "_treated"], RATIOS, "outcome", "change").where("change IS NOT NULL")
    expected = changes.where("NOT _treated").groupBy("year", "okved_section", "outcome").agg(F.avg("change").alias("_expected"))
    expected = expected.withColumnsRenamed({"year": "_year", "okved_section": "_section", "outcome": "_outcome"})
    forms = measures.where("inn IS NOT NULL").groupBy("inn", F.year("decision_date").alias("year")).agg(
        F.when(F.min("support_form") == F.max("support_form"), F.min("support_form")).otherwise("several").alias("support_form"))
    effects = changes.where("_treated").join(expected, (F.col("year") == F.col("_year")) & (F.col("outcome") == F.col("_outcome"))
                                             & F.col("okved_section").eqNullSafe(F.col("_section"))).join(forms, ["inn", "year"])
    effect = F.col("change") - F.col("_expected")
    return effects.groupBy("outcome", "support_form").agg(
        F.count("*").alias("firms"), F.avg(effect).alias("mean_effect"), (F.stddev_samp(effect) / F.sqrt(F.count("*"))).alias("std_error"))


_VALUES = ["total_assets", *RATIOS]
_LONG = " UNION ALL ".join(
    [f"SELECT year, treated, '{v}' AS feature, {v} AS value FROM p" for v in _VALUES]
    + [f"SELECT year, treated, 'category_{c}', CAST(prefer_category = '{c}' AS INTEGER) FROM p" for c in CATEGORIES])

# DuckDB SQL over the register, the statements and ``support_measures``: both groups of firms the year before support.
SUPPORT_BALANCE_SQL = f"""
WITH p AS (SELECT *, coalesce(first_support_year = year + 1, false) AS treated FROM ({SUPPORT_PANEL_SQL})
           WHERE first_support_year IS NULL OR first_support_year > year),
g AS (SELECT year, feature, count(value) FILTER (WHERE treated) AS supported_firms, count(value) FILTER (WHERE NOT treated) AS other_firms,
             avg(value) FILTER (WHERE treated) AS supported_mean, avg(value) FILTER (WHERE NOT treated) AS other_mean,
             (var_samp(value) FILTER (WHERE treated) + var_samp(value) FILTER (WHERE NOT treated)) / 2 AS v FROM ({_LONG}) GROUP BY ALL)
SELECT year, feature, supported_firms, other_firms, supported_mean, other_mean,
       CASE WHEN v > 0 THEN (supported_mean - other_mean) / sqrt(v) END AS std_difference
FROM g WHERE supported_firms > 0 AND other_firms > 0
"""

_CHANGES = " UNION ALL ".join(
    f"SELECT b.inn, b.year + 1 AS year, b.okved_section, b.first_support_year AS first, '{r}' AS outcome, a.{r} - b.{r} AS change "
    f"FROM p b JOIN p a ON a.inn = b.inn AND a.year = b.year + 2 WHERE a.{r} - b.{r} IS NOT NULL" for r in RATIOS)

# DuckDB SQL over the same tables: mean change of recipients by form of support, less that of firms not yet supported.
SUPPORT_FORM_EFFECTS_SQL = f"""
WITH p AS MATERIALIZED ({SUPPORT_PANEL_SQL}), c AS ({_CHANGES}),
e AS (SELECT year, okved_section, outcome, avg(change) AS expected FROM c WHERE first IS NULL OR first > year + 1 GROUP BY ALL),
f AS (SELECT inn, year(decision_date) AS year, CASE WHEN count(DISTINCT support_form) = 1 THEN min(support_form) ELSE 'several' END AS support_form
      FROM support_measures GROUP BY ALL)
SELECT outcome, support_form, count(*) AS firms, avg(change - expected) AS mean_effect, stddev_samp(change - expected) / sqrt(count(*)) AS std_error
FROM c JOIN e USING (year, outcome) JOIN f USING (inn, year)
WHERE c.first = c.year AND c.okved_section IS NOT DISTINCT FROM e.okved_section GROUP BY ALL
"""
