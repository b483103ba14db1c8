"""Means and sums over measured values that may be missing or not finite."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def finite(value: Column | str) -> Column:
    """The value; null if it is NaN or infinite."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(~F.isnan(v) & (F.abs(v) != float("inf")), v)
