"""Firm counts over the monthly register: exact distinct counts and mergeable sketches.

Distinct counts are planned by Spark as an aggregate on ``(group, inn)`` followed by a count, both
combining map-side. The approximate versions use HyperLogLog sketches (``hll_sketch_agg``), which
merge across tasks in a few kilobytes per group and count small groups exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from firmpanel.functions.aggregates import nan_to_null

# log2 of the sketch buckets: relative standard error about 0.8%.
SKETCH_LG_K = 14


def monthly_counts(rows: DataFrame) -> DataFrame:
    """Distinct firms per ``(year, month, region, category)``; null region or category form groups."""
    return (rows.groupBy("year", "month", "region", "category")
            .agg(F.count_distinct("inn").cast("bigint").alias("firms")))


def region_year_summary(rows: DataFrame) -> DataFrame:
    """Per ``(year, region)``: firms, licence-holding firms, mean headcount (NaN skipped), rows.

    Two aggregation levels (firm, then region) avoid the row expansion that two different distinct
    counts in one aggregate would cause.
    """
    headcount = nan_to_null("headcount")
    per_firm = (rows.groupBy("year", "region", "inn")
                .agg(F.max(F.col("license") == "1").alias("licensed"),
                     F.sum(headcount).alias("h_sum"), F.count(headcount).alias("h_n"),
                     F.count("*").alias("rows")))
    return (per_firm.groupBy("year", "region")
            .agg(F.count("*").cast("bigint").alias("firms"),
                 F.sum(F.col("licensed").cast("int")).cast("bigint").alias("licensed_firms"),
                 (F.sum("h_sum") / F.when(F.sum("h_n") > 0, F.sum("h_n"))).alias("mean_headcount"),
                 F.sum("rows").cast("bigint").alias("rows")))


def top_regions(rows: DataFrame, k: int = 5) -> DataFrame:
    """Per year, the ``k`` regions with most distinct firms; ties go to the smaller region code."""
    firms = (rows.where(F.col("region").isNotNull()).groupBy("year", "region")
             .agg(F.count_distinct("inn").cast("bigint").alias("firms")))
    w = Window.partitionBy("year").orderBy(F.col("firms").desc(), F.col("region").asc())
    return (firms.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", F.col("rank").cast("int"), "region", "firms"))


def secondary_okved_counts(rows: DataFrame) -> DataFrame:
    """Per ``(year, code)``: distinct firms listing the code among their secondary industries."""
    codes = rows.select("year", "inn", F.explode("other_OKVED").alias("code")).where(F.col("code").isNotNull())
    return codes.groupBy("year", "code").agg(F.count_distinct("inn").cast("bigint").alias("firms"))


def approx_distinct_firms(rows: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct firms per ``(year, month, region)`` from mergeable HLL sketches."""
    return (rows.groupBy("year", "month", "region")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("inn", lg_k)).cast("double").alias("firms_estimate")))


def approx_top_okved(rows: DataFrame, k: int = 10, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per year, the ``k`` main industry codes with the most firms by sketch estimate."""
    est = (rows.where(F.col("main_OKVED").isNotNull()).groupBy("year", F.col("main_OKVED").alias("code"))
           .agg(F.hll_sketch_estimate(F.hll_sketch_agg("inn", lg_k)).cast("double").alias("firms_estimate")))
    w = Window.partitionBy("year").orderBy(F.col("firms_estimate").desc(), F.col("code"))
    return est.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k).drop("r")


# DuckDB SQL over ``registry_snapshots``: distinct firms per month, region and category.
MONTHLY_REGISTRY_COUNTS_SQL = """
SELECT year, month, region, category, CAST(count(DISTINCT inn) AS BIGINT) AS firms
FROM registry_snapshots GROUP BY ALL
"""

# DuckDB SQL over ``registry_snapshots``: region-year firms, licence holders, mean headcount, rows.
REGION_YEAR_SUMMARY_SQL = """
SELECT year, region, CAST(count(DISTINCT inn) AS BIGINT) AS firms,
       CAST(count(DISTINCT inn) FILTER (WHERE license = '1') AS BIGINT) AS licensed_firms,
       avg(headcount) FILTER (WHERE NOT isnan(headcount)) AS mean_headcount,
       CAST(count(*) AS BIGINT) AS rows
FROM registry_snapshots GROUP BY ALL
"""

# DuckDB SQL over ``registry_snapshots``: five regions with most firms per year.
TOP_REGIONS_BY_FIRMS_SQL = """
WITH f AS (SELECT year, region, CAST(count(DISTINCT inn) AS BIGINT) AS firms
           FROM registry_snapshots WHERE region IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY firms DESC, region) AS rank FROM f)
SELECT year, CAST(rank AS INTEGER) AS rank, region, firms FROM r WHERE rank <= 5
"""

# DuckDB SQL over ``registry_snapshots``: firms per secondary industry code and year.
SECONDARY_OKVED_COUNTS_SQL = """
WITH c AS (SELECT year, inn, unnest(other_OKVED) AS code FROM registry_snapshots)
SELECT year, code, CAST(count(DISTINCT inn) AS BIGINT) AS firms FROM c WHERE code IS NOT NULL GROUP BY ALL
"""
