"""Cohort rule and stability ratios for financial statements."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def in_cohort() -> Column:
    """Analysis cohort: id present (empty text kept), obliged to file, non-financial, not exempt.

    A null in any of the four columns drops the row; the exemption text must be exactly ``none``.
    The rule is a plain conjunction (null where a term is null, which a filter treats as false), so
    every term is pushed down to the Parquet reader.
    """
    return (F.col("inn").isNotNull() & (F.col("eligible") == 1) & (F.col("financial") == 0)
            & (F.col("exemption_criteria") == F.lit("none")))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``; null when either is null or the denominator is zero."""
    return F.when(denominator != 0, numerator / denominator)


def stability_ratios() -> dict[str, Column]:
    """The four stability ratios by name."""
    c = F.col
    return {
        "equity_ratio": safe_ratio(c("line_1300"), c("line_1600")),
        "current_ratio": safe_ratio(c("line_1200"), c("line_1500")),
        "roa": safe_ratio(c("line_2400"), c("line_1600")),
        "debt_ratio": safe_ratio(c("line_1400") + c("line_1500"), c("line_1600")),
    }
