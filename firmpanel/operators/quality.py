"""Duplicate audits, de-duplication and row validation of the monthly register.

Repeated keys are found by counting rows per key, which aggregates map-side, and then semi-joining
the repeated keys back to the rows. A window count would buffer every copy of a key in one task;
the join lets adaptive execution split a hot key (the placeholder id holds a tenth of all rows)
over several tasks, or broadcast the repeated keys at run time when they are few.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from firmpanel.functions.dates import tag_date
from firmpanel.functions.aggregates import month_index

DEFAULT_AUDIT_YEARS = list(range(2019, 2026))


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def repeated_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keys occurring more than once, with their row count ``copies``; null keys group together."""
    return (rows.groupBy(*keys).agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def with_group_size(rows: DataFrame, keys: list[str], name: str = "copies") -> DataFrame:
    """Every row with the number of rows sharing its key, null keys grouping together.

    The counts come from an aggregate joined back on the key rather than from a window, so a key
    with a very large number of copies is counted map-side and its rows are split over tasks by
    adaptive execution.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias(name))
    renamed = sizes.select(*[F.col(k).alias(f"_k_{k}") for k in keys], name)
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])
    return rows.join(renamed, cond).drop(*[f"_k_{k}" for k in keys])


def find_duplicates(rows: DataFrame, keys: list[str] | None = None,
                    years: list[int] | None = None) -> DataFrame:
    """Every row whose key occurs more than once, all copies, columns unchanged.

    ``keys`` defaults to the firm-month key ``(year, month, inn)``; ``years`` restricts the scan and
    is pushed down to the Parquet reader.
    """
    keys = keys or ["year", "month", "inn"]
    if years is not None:
        rows = rows.where(F.col("year").isin(list(years)))
    dup = repeated_keys(rows, keys).select(*keys)
    return rows.join(dup, _null_safe_on(rows, dup, keys), "left_semi")


def duplicate_report(spark: SparkSession, rows: DataFrame,
                     years: list[int] | None = None) -> DataFrame:
    """Per requested year: rows sharing a firm-month key (every copy) and the firms involved.

    Built from per-key counts alone, so the rows are never joined back. A requested year with no
    repeated key reports zeros.
    """
    years = list(years) if years is not None else DEFAULT_AUDIT_YEARS
    scoped = rows.where(F.col("year").isin(years))
    per_year = (repeated_keys(scoped, ["year", "month", "inn"])
                .groupBy("year")
                .agg(F.sum("copies").alias("duplicate_rows"),
                     F.count_distinct(F.struct("inn")).alias("firms")))
    wanted = spark.createDataFrame([(y,) for y in years], T.StructType([T.StructField("year", T.IntegerType())]))
    return (wanted.join(per_year, "year", "left")
            .select("year", F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows"),
                    F.coalesce("firms", F.lit(0)).cast("bigint").alias("firms")))


def deduplicate(rows: DataFrame, keys: list[str] | None = None,
                order_by: list[str] | None = None) -> DataFrame:
    """Exactly one whole row per key.

    The survivor is the copy that is smallest by ``order_by`` and then by every other column, so the
    result does not depend on input order or partitioning and de-duplicating it again changes
    nothing. ``min`` of a struct aggregates map-side, so a key with many copies is collapsed per task.
    """
    keys = keys or ["year", "month", "inn"]
    order_by = [c for c in (order_by or []) if c not in keys]
    rest = order_by + [c for c in rows.columns if c not in keys and c not in order_by]
    if not rest:
        return rows.select(*keys).distinct().select(*rows.columns)
    return (rows.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
            .select(*rows.columns))


# Quarantine rules, in the order they are checked; each names the first failing rule.
_DIGITS10 = r"^[0-9]{10}\z"
_DIGITS2 = r"^[0-9]{2}\z"


def quarantine_reason() -> Column:
    """Name of the first domain rule a register row breaks, null when it passes them all."""
    c = F.col

    def ok(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    def null_or_in(col: Column, values: list[str]) -> Column:
        return col.isNull() | col.isin(values)

    checks = [
        ("inn", ok(c("inn").rlike(_DIGITS10) & (c("inn") != F.lit("0000000000")))),
        ("month", ok(c("month").between(1, 12))),
        ("category", ok(null_or_in(c("category"), ["1", "2", "3"]))),
        ("sign", ok(null_or_in(c("sign_new"), ["1", "2"]) & null_or_in(c("sign_social"), ["1", "2"]))),
        ("license", ok(c("license").isin(["1", "2"]))),
        ("headcount", ok(c("headcount").isNull()
                         | (~F.isnan(c("headcount")) & (F.abs(c("headcount")) != F.lit(float("inf")))
                            & (c("headcount") >= 0)))),
        ("region", ok(c("region").isNull() | c("region").rlike(_DIGITS2))),
    ]
    expr = F.lit(None).cast("string")
    for name, passed in reversed(checks):
        expr = F.when(~passed, F.lit(name)).otherwise(expr)
    return expr


def validate(rows: DataFrame) -> DataFrame:
    """Every row with ``valid`` and the first failing rule as ``reason``; values are not trimmed."""
    reason = quarantine_reason()
    return rows.select("*", reason.isNull().alias("valid"), reason.alias("reason"))


def source_tag_overlap(rows: DataFrame) -> DataFrame:
    """Per register month: rows, delivering archives, firms, rows repeated by a second archive, late rows.

    A row is late when its archive's date lies in a later month than the row's own period. Counts
    are built bottom-up (firm-month-tag, then firm-month, then month), each level aggregating
    map-side first.
    """
    late = month_index(F.year(tag_date(F.col("source_tag"))), F.month(tag_date(F.col("source_tag")))) \
        > month_index()
    per_tag = (rows.groupBy("year", "month", "inn", "source_tag")
               .agg(F.count("*").alias("n"), F.sum(F.when(late, 1).otherwise(0)).alias("late")))
    per_firm = (per_tag.groupBy("year", "month", "inn")
                .agg(F.sum("n").alias("n"), F.count("*").alias("tags"), F.sum("late").alias("late")))
    per_month = (per_firm.groupBy("year", "month")
                 .agg(F.sum("n").alias("rows"), F.count("*").alias("firms"),
                      F.sum(F.when(F.col("tags") > 1, F.col("n")).otherwise(0)).alias("overlap_rows"),
                      F.sum("late").alias("late_rows")))
    tags = per_tag.groupBy("year", "month").agg(F.count_distinct("source_tag").alias("tags"))
    return (per_month.join(tags, ["year", "month"])
            .select("year", "month", F.col("rows").cast("bigint"), F.col("tags").cast("bigint"),
                    F.col("firms").cast("bigint"), F.col("overlap_rows").cast("bigint"),
                    F.col("late_rows").cast("bigint")))


# DuckDB SQL over ``registry_snapshots``: every copy of a repeated firm-month key.
FIND_DUPLICATES_SQL = """
SELECT s.* FROM registry_snapshots s
JOIN (SELECT year, month, inn FROM registry_snapshots GROUP BY ALL HAVING count(*) > 1) d
  ON s.year IS NOT DISTINCT FROM d.year AND s.month IS NOT DISTINCT FROM d.month
 AND s.inn IS NOT DISTINCT FROM d.inn
"""

# DuckDB SQL over ``registry_snapshots``: every copy of a repeated (month, inn), year ignored.
DUPLICATES_BY_MONTH_INN_SQL = """
SELECT s.* FROM registry_snapshots s
JOIN (SELECT month, inn FROM registry_snapshots GROUP BY ALL HAVING count(*) > 1) d
  ON s.month IS NOT DISTINCT FROM d.month AND s.inn IS NOT DISTINCT FROM d.inn
"""

# DuckDB SQL over ``registry_snapshots``: repeated firm-month rows and firms per year 2019-2025.
DUPLICATE_REPORT_SQL = """
WITH k AS (SELECT year, month, inn, count(*) AS c FROM registry_snapshots
           WHERE year BETWEEN 2019 AND 2025 GROUP BY ALL HAVING count(*) > 1),
y AS (SELECT CAST(range AS INTEGER) AS year FROM range(2019, 2026))
SELECT y.year, CAST(coalesce(sum(k.c), 0) AS BIGINT) AS duplicate_rows,
       CAST(count(DISTINCT k.inn) AS BIGINT) AS firms
FROM y LEFT JOIN k USING (year) GROUP BY y.year
"""

# DuckDB SQL over ``registry_snapshots``: validation reason per row.
SNAPSHOT_QUARANTINE_SQL = """
WITH r AS (
  SELECT *, CASE
    WHEN NOT coalesce(regexp_full_match(inn, '[0-9]{10}') AND inn <> '0000000000', false) THEN 'inn'
    WHEN NOT coalesce(month BETWEEN 1 AND 12, false) THEN 'month'
    WHEN NOT (category IS NULL OR category IN ('1', '2', '3')) THEN 'category'
    WHEN NOT ((sign_new IS NULL OR sign_new IN ('1', '2')) AND (sign_social IS NULL OR sign_social IN ('1', '2'))) THEN 'sign'
    WHEN NOT coalesce(license IN ('1', '2'), false) THEN 'license'
    WHEN NOT (headcount IS NULL OR (isfinite(headcount) AND headcount >= 0)) THEN 'headcount'
    WHEN NOT (region IS NULL OR regexp_full_match(region, '[0-9]{2}')) THEN 'region'
  END AS reason FROM registry_snapshots)
SELECT * EXCLUDE (reason), reason IS NULL AS valid, reason FROM r
"""

# DuckDB SQL over ``registry_snapshots``: archive overlap and late rows per month.
SOURCE_TAG_OVERLAP_SQL = """
WITH t AS (
  SELECT *, strptime(split_part(source_tag, '-', 2), '%d%m%Y') AS tag_day FROM registry_snapshots),
f AS (SELECT year, month, inn, count(DISTINCT source_tag) AS tags_i FROM t GROUP BY ALL)
SELECT t.year, t.month, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT source_tag) AS BIGINT) AS tags,
       CAST(count(DISTINCT t.inn) AS BIGINT) AS firms,
       CAST(sum(CASE WHEN f.tags_i > 1 THEN 1 ELSE 0 END) AS BIGINT) AS overlap_rows,
       CAST(sum(CASE WHEN year(tag_day) * 12 + month(tag_day) > t.year * 12 + t.month THEN 1 ELSE 0 END) AS BIGINT) AS late_rows
FROM t JOIN f USING (year, month, inn) GROUP BY t.year, t.month
"""
