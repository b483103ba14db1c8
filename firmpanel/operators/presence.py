"""A firm's presence in the register over time: entries, exits, spells, changes, point-in-time state.

Each query first reduces the rows to one row per firm-month (an aggregate that combines map-side,
so the placeholder id's many rows do not meet in one task). Per-firm windows then run over at most
one row per calendar month, a bound set by the calendar and not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from firmpanel.functions.aggregates import month_index, nan_to_null
from firmpanel.schemas import SNAPSHOT_COLUMNS


def _year_of(index: Column) -> Column:
    return F.floor(index / 12).cast("int")


def _month_of(index: Column) -> Column:
    return (F.pmod(index, F.lit(12)) + 1).cast("int")


def present_months(rows: DataFrame) -> DataFrame:
    """Distinct ``(inn, m)`` with ``m`` the month index of a month the firm has rows in."""
    return rows.select("inn", month_index().alias("m")).distinct()


def entries_exits(rows: DataFrame) -> DataFrame:
    """Per month: firms present, firms seen for the first time, firms seen for the last time."""
    m = month_index()
    firms = rows.groupBy("year", "month").agg(F.count_distinct("inn").alias("firms"))
    span = rows.groupBy("inn").agg(F.min(m).alias("first"), F.max(m).alias("last"))
    ends = span.select(F.explode(F.array(
        F.struct(F.col("first").alias("m"), F.lit(1).alias("entry"), F.lit(0).alias("exit")),
        F.struct(F.col("last").alias("m"), F.lit(0).alias("entry"), F.lit(1).alias("exit")))).alias("e"))
    moves = ends.groupBy("e.m").agg(F.sum("e.entry").alias("entries"), F.sum("e.exit").alias("exits"))
    return (firms.withColumn("m", m).join(moves, "m", "left")
            .select("year", "month", F.col("firms").cast("bigint"),
                    F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
                    F.coalesce("exits", F.lit(0)).cast("bigint").alias("exits")))


def presence_spells(rows: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar months in which a firm has rows.

    Consecutive months share ``m - row_number()``, so each run is one group of that difference.
    """
    w = Window.partitionBy("inn").orderBy("m")
    runs = present_months(rows).withColumn("run", F.col("m") - F.row_number().over(w))
    spells = runs.groupBy("inn", "run").agg(F.min("m").alias("s"), F.max("m").alias("e"),
                                             F.count("*").alias("months"))
    return spells.select("inn", _year_of(F.col("s")).alias("start_year"), _month_of(F.col("s")).alias("start_month"),
                         _year_of(F.col("e")).alias("end_year"), _month_of(F.col("e")).alias("end_month"),
                         F.col("months").cast("int"))


def fill_gaps(rows: DataFrame, max_gap: int = 3) -> DataFrame:
    """All rows, and copies of a firm's last rows for each month of a gap of up to ``max_gap`` months in its presence.

    ``filled`` marks the copies; marks that the rows already carry are kept, so filling again changes nothing. Longer gaps
    stay open, and nothing is added before a firm's first month or after its last. Rows with a month outside 1 to 12 are
    kept but tell nothing about presence. Gaps are found on one row per firm and month and joined back by both.
    """
    columns = [c for c in rows.columns if c != "filled"]
    following = Window.partitionBy("inn").orderBy("m")
    months = rows.where(F.col("month").between(1, 12)).select("inn", "year", "month", month_index().alias("m")).distinct()
    gaps = months.withColumn("_gap", F.lead("m").over(following) - F.col("m") - 1).where(F.col("_gap").between(1, max_gap))
    marked = rows.withColumn("filled", F.col("filled") if "filled" in rows.columns else F.lit(False))
    spread = marked.join(gaps.drop("m"), ["inn", "year", "month"], "left").withColumn(
        "_step", F.explode(F.sequence(F.lit(0), F.coalesce("_gap", F.lit(0)))))
    added, month = F.col("_step") > 0, month_index() + F.col("_step")
    moved = {"year": F.when(added, _year_of(month)).otherwise(F.col("year")), "month": F.when(added, _month_of(month)).otherwise(F.col("month")),
             "filled": added | F.col("filled")}
    return spread.withColumns(moved).select(*columns, "filled")


def month_values(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``(inn, year, month)``: the smallest non-null value of each column in that month."""
    return rows.groupBy("inn", "year", "month").agg(*[F.min(c).alias(c) for c in columns])


def change_log(rows: DataFrame, attributes: tuple[str, ...] = ("category", "region", "main_OKVED")) -> DataFrame:
    """For each present month after a firm's first, every attribute whose month value changed.

    Values are compared with the firm's previous present month (gaps skipped), null counting as a value.
    """
    values = month_values(rows, list(attributes))
    w = Window.partitionBy("inn").orderBy("year", "month")
    lagged = values.select("inn", "year", "month", *attributes,
                           F.row_number().over(w).alias("_n"), *[F.lag(a).over(w).alias(f"_prev_{a}") for a in attributes])
    changes = F.array(*[
        F.when((F.col("_n") > 1) & ~F.col(a).eqNullSafe(F.col(f"_prev_{a}")),
               F.struct(F.lit(a).alias("attribute"), F.col(f"_prev_{a}").cast("string").alias("old_value"),
                        F.col(a).cast("string").alias("new_value")))
        for a in attributes])
    return (lagged.select("inn", "year", "month", F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("c"))
            .select("inn", "year", "month", "c.attribute", "c.old_value", "c.new_value"))


def month_states(rows: DataFrame) -> DataFrame:
    """One row per ``(inn, year, month)`` with the smallest non-null value of each column in that month."""
    return (rows.groupBy("inn", "year", "month")
            .agg(F.min("category").alias("category"), F.min("region").alias("region"),
                 F.min("main_OKVED").alias("main_OKVED"), F.min(nan_to_null("headcount")).alias("headcount"),
                 F.max(F.col("license") == "1").alias("licensed")))


def state_as_of(rows: DataFrame, as_of_year: int | None = None, as_of_month: int | None = None) -> DataFrame:
    """Each firm's latest month on or before the given month, with its values in that month.

    Without a month every row counts, so the latest month of the table is used with no extra scan.
    Month values are the smallest non-null value in the month (NaN headcounts ignored); licence is
    ``1`` if any row of the month has ``1``.
    """
    if as_of_year is not None:
        rows = rows.where(month_index() <= as_of_year * 12 + (as_of_month or 12) - 1)
    latest = month_states(rows).groupBy("inn").agg(F.max(F.struct("year", "month", "category", "region", "main_OKVED",
                                                       "headcount", "licensed")).alias("s"))
    return latest.select("inn", "s.year", "s.month", "s.category", "s.region", "s.main_OKVED", "s.headcount",
                         F.when(F.col("s.licensed"), F.lit("1")).otherwise(F.lit("2")).alias("license"))


def new_firm_survival(rows: DataFrame) -> DataFrame:
    """Per entry year: firms entering as newly created, and how many are present one and two years on.

    A firm enters in the year of its earliest present month and is new if a row of that month has
    ``sign_new`` ``1``. Per firm, the earliest month (with a not-new flag that sorts new first) and
    the set of years present come out of one aggregate; the year set is bounded by the calendar.
    """
    not_new = F.when(F.col("sign_new") == "1", 0).otherwise(1)
    firms = rows.groupBy("inn").agg(F.min(F.struct(month_index().alias("m"), not_new.alias("not_new"))).alias("e"),
                                    F.collect_set("year").alias("years"))
    entry = _year_of(F.col("e.m"))
    new = firms.where(F.col("e.not_new") == 0).select(entry.alias("entry_year"), "years")
    return (new.groupBy("entry_year")
            .agg(F.count("*").alias("new_firms"),
                 F.sum(F.array_contains("years", F.col("entry_year") + 1).cast("int")).alias("present_next"),
                 F.sum(F.array_contains("years", F.col("entry_year") + 2).cast("int")).alias("present_second"))
            .select("entry_year", F.col("new_firms").cast("bigint"), F.col("present_next").cast("bigint"),
                    F.col("present_second").cast("bigint")))


# DuckDB SQL over ``registry_snapshots``: firms present, entering and leaving per month.
REGISTRY_ENTRIES_EXITS_SQL = """
WITH p AS (SELECT DISTINCT inn, year * 12 + month - 1 AS m FROM registry_snapshots),
s AS (SELECT inn, min(m) AS f, max(m) AS l FROM p GROUP BY inn)
SELECT CAST(p.m // 12 AS INTEGER) AS year, CAST(p.m % 12 + 1 AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS firms,
       CAST(sum(CASE WHEN s.f = p.m THEN 1 ELSE 0 END) AS BIGINT) AS entries,
       CAST(sum(CASE WHEN s.l = p.m THEN 1 ELSE 0 END) AS BIGINT) AS exits
FROM p JOIN s USING (inn) GROUP BY p.m
"""

# DuckDB SQL over ``registry_snapshots``: unbroken runs of present months per firm.
FIRM_PRESENCE_SPELLS_SQL = """
WITH p AS (SELECT DISTINCT inn, year * 12 + month - 1 AS m FROM registry_snapshots),
r AS (SELECT inn, m, m - row_number() OVER (PARTITION BY inn ORDER BY m) AS g FROM p),
s AS (SELECT inn, min(m) AS a, max(m) AS b, count(*) AS n FROM r GROUP BY inn, g)
SELECT inn, CAST(a // 12 AS INTEGER) AS start_year, CAST(a % 12 + 1 AS INTEGER) AS start_month,
       CAST(b // 12 AS INTEGER) AS end_year, CAST(b % 12 + 1 AS INTEGER) AS end_month, CAST(n AS INTEGER) AS months
FROM s
"""

# DuckDB SQL over ``registry_snapshots``: attribute changes between present months.
REGISTRY_CHANGE_LOG_SQL = """
WITH v AS (SELECT inn, year, month, min(category) AS category, min(region) AS region,
                  min(main_OKVED) AS main_OKVED FROM registry_snapshots GROUP BY ALL),
l AS (SELECT *, lag(category) OVER w AS p_category, lag(region) OVER w AS p_region,
             lag(main_OKVED) OVER w AS p_main, row_number() OVER w AS rn
      FROM v WINDOW w AS (PARTITION BY inn ORDER BY year, month))
SELECT inn, year, month, 'category' AS attribute, p_category AS old_value, category AS new_value
FROM l WHERE rn > 1 AND category IS DISTINCT FROM p_category
UNION ALL
SELECT inn, year, month, 'region', p_region, region FROM l WHERE rn > 1 AND region IS DISTINCT FROM p_region
UNION ALL
SELECT inn, year, month, 'main_OKVED', p_main, main_OKVED FROM l WHERE rn > 1 AND main_OKVED IS DISTINCT FROM p_main
"""

# DuckDB SQL over ``registry_snapshots``: each firm's latest month and its values there.
FIRM_STATE_AS_OF_SQL = """
WITH v AS (SELECT inn, year, month, min(category) AS category, min(region) AS region,
                  min(main_OKVED) AS main_OKVED,
                  min(CASE WHEN NOT isnan(headcount) THEN headcount END) AS headcount,
                  CASE WHEN bool_or(license = '1') THEN '1' ELSE '2' END AS license
           FROM registry_snapshots GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY inn ORDER BY year DESC, month DESC) AS rn FROM v)
SELECT inn, year, month, category, region, main_OKVED, headcount, license FROM r WHERE rn = 1
"""

# DuckDB SQL over ``registry_snapshots``: survival of newly created entrants.
NEW_FIRM_SURVIVAL_SQL = """
WITH p AS (SELECT inn, year * 12 + month - 1 AS m, sign_new FROM registry_snapshots),
f AS (SELECT inn, min(m) AS e FROM p GROUP BY inn),
n AS (SELECT DISTINCT f.inn, CAST(f.e // 12 AS INTEGER) AS entry_year
      FROM f JOIN p ON p.inn = f.inn AND p.m = f.e WHERE p.sign_new = '1'),
y AS (SELECT DISTINCT inn, year FROM registry_snapshots)
SELECT entry_year, CAST(count(*) AS BIGINT) AS new_firms,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM y WHERE y.inn = n.inn AND y.year = n.entry_year + 1)) AS BIGINT) AS present_next,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM y WHERE y.inn = n.inn AND y.year = n.entry_year + 2)) AS BIGINT) AS present_second
FROM n GROUP BY entry_year
"""

# DuckDB SQL over ``registry_snapshots``: the register with gaps of up to three months filled from the month before them.
FILL_REGISTER_GAPS_SQL = f"""
WITH p AS (SELECT DISTINCT inn, year * 12 + month - 1 AS m FROM registry_snapshots WHERE month BETWEEN 1 AND 12),
g AS (SELECT inn, m, lead(m) OVER (PARTITION BY inn ORDER BY m) - m - 1 AS gap FROM p),
t AS (SELECT inn, m, unnest(range(m + 1, m + gap + 1)) AS target FROM g WHERE gap BETWEEN 1 AND 3)
SELECT {', '.join(SNAPSHOT_COLUMNS)}, false AS filled FROM registry_snapshots
UNION ALL
SELECT {', '.join({'year': 'CAST(target // 12 AS INTEGER)', 'month': 'CAST(target % 12 + 1 AS INTEGER)'}.get(c, 'r.' + c) for c in SNAPSHOT_COLUMNS)}, true
FROM registry_snapshots r JOIN t ON r.inn = t.inn AND r.month BETWEEN 1 AND 12 AND r.year * 12 + r.month - 1 = t.m
"""
