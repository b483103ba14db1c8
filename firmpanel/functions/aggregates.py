"""Aggregate and scalar helpers for the register roll-ups."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def mode_with_nulls(col: Column | str) -> Column:
    """Most frequent value of a text column, null counting as a value; a tie goes to the smallest non-null value.

    Each value votes as the key ``"0" + value`` and null as ``"1"``; the deterministic tie break of
    ``mode`` takes the smallest key, so a non-null value beats null on a tie and null wins only with
    a strict majority. Plain text keys count correctly across partial merges (struct keys were seen
    to miscount). ``mode`` keeps a partial map per group, so it aggregates map-side before the shuffle.
    """
    c = F.col(col) if isinstance(col, str) else col
    key = F.when(c.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), c.cast("string")))
    winner = F.mode(key, True)
    return F.when(winner != F.lit("1"), F.substring(winner, 2, 1 << 30))


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null; other values pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def month_index(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Months since January of year 0, so consecutive calendar months differ by one."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + m - 1
