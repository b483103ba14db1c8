"""Estimates of balance sheet totals that filers of the simplified form leave out.

A total is learned as a share of total assets, so size and unit do not matter. The model is a robust linear one over the
shares of the lines that most statements without the total do give; statements that give the total teach it. It is fitted on
Spark, and applied as a plain column expression.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, functions as F

from firmpanel.functions.measures import finite
from firmpanel.functions.statements import in_cohort, safe_ratio
from firmpanel.schemas import STATEMENT_LINES

TOTAL = "line_1600"
# Balance lines that can tell about others; 1700 always equals 1600.
LINES = [line for line in STATEMENT_LINES if line < "line_2" and line not in (TOTAL, "line_1700")]

FIXED_ASSETS, CURRENT_ASSETS, SHORT_DEBT = (
    [line for line in LINES if first < line < total] for first, total in
    [("line_1100", "line_1200"), ("line_1200", "line_1300"), ("line_1500", "line_1600")])


def _sum(lines: list[str]) -> Column:
    """Sum of the lines that are given."""
    return sum((F.coalesce(finite(line), F.lit(0.0)) for line in lines), F.lit(0.0))


def _within(value: Column, low: float, high: float) -> Column:
    """The value moved into ``[low, high]``; null stays null."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _share(line: str, limit: float) -> Column:
    return _within(finite(line) / F.col(TOTAL), -limit, limit)


def share_estimate(statements: DataFrame, total: str, limit: float = 10.0, least_rows: int = 200) -> Column:
    """Expression for ``total`` as a share of total assets, from the lines that most statements without it give.

    Shares are held within ``limit``. A line that a statement lacks counts as its median. With fewer than ``least_rows``
    statements to learn from the estimate is their median share, or one half without any.
    """
    rows = statements.where(finite(TOTAL) > 0)
    lines = [line for line in LINES if line != total]
    lacking = finite(total).isNull()
    facts = rows.agg(
        F.count_if(lacking).alias("lacking"), F.count_if(~lacking).alias("known"), F.percentile_approx(_share(total, limit), 0.5).alias("median"),
        *[F.count_if(lacking & finite(c).isNotNull()).alias(f"n_{c}") for c in lines],
        *[F.percentile_approx(_share(c, limit), 0.5).alias(f"m_{c}") for c in lines]).first()
    used = [c for c in lines if facts[f"m_{c}"] is not None and 2 * facts[f"n_{c}"] > facts["lacking"]]
    if facts["known"] < least_rows or not used:
        return F.lit(0.5 if facts["median"] is None else facts["median"])
    shares = {c: F.coalesce(_share(c, limit), F.lit(facts[f"m_{c}"])) for c in used}
    known = rows.where(~lacking).select(_share(total, limit).alias("label"), *[s.alias(c) for c, s in shares.items()])
    # The robust loss keeps statements whose lines do not add up from bending the fit.
    model = LinearRegression(loss="huber", maxIter=200).fit(VectorAssembler(inputCols=used, outputCol="features").transform(known))
    return sum((s * float(b) for s, b in zip(shares.values(), model.coefficients)), F.lit(float(model.intercept)))


def estimate_missing_totals(statements: DataFrame) -> DataFrame:
    """Current assets, short-term liabilities and their ratio for every cohort statement, with estimates marked as such.

    Given totals stay as they are. A missing or non-finite one follows from the other parts of the balance where these are
    given. Elsewhere it comes from ``share_estimate``, but is no less than the lines that it sums up and, for current assets,
    no more than fixed assets leave. Estimates are never negative, and current assets never exceed total assets. Without
    positive total assets nothing is estimated. Equal statements get equal estimates.
    """
    cohort = statements.where(in_cohort())
    assets, most = finite(TOTAL), F.lit(1.7e308)
    totals = {"assets": ("line_1200", assets - finite("line_1100"), _sum(CURRENT_ASSETS), assets - _sum(FIXED_ASSETS), assets),
              "liabilities": ("line_1500", assets - finite("line_1300") - finite("line_1400"), _sum(SHORT_DEBT), most, most)}
    columns = {}
    for name, (line, rest, low, high, limit) in totals.items():
        guess = F.least(F.greatest(share_estimate(cohort, line) * assets, low), high)
        missing = finite(line).isNull() & F.coalesce(assets > 0, F.lit(False))
        estimate = F.least(F.greatest(F.coalesce(finite(rest), guess), F.lit(0.0)), limit)
        columns |= {f"current_{name}": F.when(missing, estimate).otherwise(finite(line)), f"{name}_estimated": missing}
    rows = cohort.select("year", "inn", F.col(TOTAL).alias("total_assets"), *[c.alias(n) for n, c in columns.items()])
    return rows.select("year", "inn", "total_assets", "current_assets", "assets_estimated", "current_liabilities", "liabilities_estimated",
                       safe_ratio(F.col("current_assets"), F.col("current_liabilities")).alias("current_ratio"))
