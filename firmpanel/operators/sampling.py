"""Spot checks and repeatable firm samples.

Samples order firms by a seeded 64-bit hash of the id, so the same table, parameters and seed give
the same firms on any cluster layout. Taking exactly ``k`` firms per group is done without ranking
a whole group in one task: hashes are cut into 1024 ordered buckets, buckets below the cut are
taken whole, and only the one bucket that straddles the cut is ranked, which is about 1/1024 of
the group however large the group is.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

# 2**10 ordered hash buckets: the top ten bits of a signed 64-bit hash.
_BUCKET_SHIFT = 54


def seeded_hash(seed: int, col: str = "inn") -> Column:
    """Deterministic 64-bit hash of ``col`` under ``seed``."""
    return F.xxhash64(F.lit(int(seed)), F.col(col))


def _join_on_groups(left: DataFrame, right: DataFrame, groups: list[str]) -> DataFrame:
    """Inner join on ``groups`` with null-safe equality, so a null group value matches itself."""
    renamed = right.select(*[F.col(g).alias(f"_r_{g}") for g in groups],
                           *[c for c in right.columns if c not in groups])
    cond = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_r_{g}")) for g in groups])
    return left.join(renamed, cond).drop(*[f"_r_{g}" for g in groups])


def smallest_per_group(items: DataFrame, groups: list[str], order: str, tie: str,
                       keep: Callable[[Column], Column]) -> DataFrame:
    """Rows of ``items`` whose ``(order, tie)`` is among the ``keep(n)`` smallest of their group of ``n``.

    Per-bucket counts give each group's size and the cut; one window, partitioned by group and
    bucket, ranks rows so that whole buckets below the cut pass and the straddling bucket is cut.
    """
    items = items.withColumn("_b", F.shiftright(F.col(order), _BUCKET_SHIFT))
    per_bucket = items.groupBy(*groups, "_b").agg(F.count("*").alias("_c"))
    by_group = Window.partitionBy(*groups)
    running = by_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plan = (per_bucket.withColumn("_k", keep(F.sum("_c").over(by_group)))
            .withColumn("_need", F.col("_k") - (F.sum("_c").over(running) - F.col("_c")))
            .where(F.col("_need") > 0)
            .select(*groups, F.col("_b").alias("_pb"), "_need"))
    chosen = _join_on_groups(items, plan, groups).where(F.col("_b") == F.col("_pb")).drop("_pb")
    rank = F.row_number().over(Window.partitionBy(*groups, "_b").orderBy(order, tie))
    return chosen.withColumn("_r", rank).where(F.col("_r") <= F.col("_need")).drop("_b", "_need", "_r")


def firm_lookup(rows: DataFrame, inn: str, year: int) -> DataFrame:
    """All rows of one firm in one year, repeats included; both filters reach the Parquet scan."""
    return rows.where((F.col("year") == int(year)) & (F.col("inn") == F.lit(str(inn))))


def sample_firms(rows: DataFrame, year: int, n: int, seed: int = 0) -> DataFrame:
    """``min(n, firms)`` distinct firms present in ``year``, repeatable for a given seed."""
    firms = rows.where(F.col("year") == int(year)).select("year", "inn").distinct().withColumn("_h", seeded_hash(seed))
    return smallest_per_group(firms, ["year"], "_h", "inn", lambda size: F.lit(int(n))).select("inn")


def stratified_firm_sample(rows: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """From each ``(year, region)`` stratum of ``n`` firms, exactly ``floor(fraction * n + 0.5)`` firms.

    A firm seen in two regions in one year belongs to both strata; a null region is its own stratum.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    groups = ["year", "region"]
    firms = rows.select(*groups, "inn").distinct().withColumn("_h", seeded_hash(seed))

    def keep(size: Column) -> Column:
        return F.floor(F.lit(float(fraction)) * size + F.lit(0.5)).cast("bigint")

    return smallest_per_group(firms, groups, "_h", "inn", keep).select(*groups, "inn")
