"""State support beside the register and the statements: the study's panel, and firms' state when support came.

Support measures are dated events of a firm. They are reduced to at most one row per firm and calendar period before
they meet the other tables, so that an id with very many measures costs a join no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from firmpanel.functions.aggregates import month_index
from firmpanel.functions.measures import finite
from firmpanel.functions.statements import in_cohort, stability_ratios
from firmpanel.operators.panel import FIRM_YEAR_SQL
from firmpanel.operators.presence import month_states
from firmpanel.operators.statements import RATIOS, STATEMENT_RATIOS_SQL

PANEL_COLUMNS = ["inn", "year", "region", "prefer_category", "okved_section", "total_assets", *RATIOS, "first_support_year",
                 "supported", "measures", "support_amount"]


def cohort_firm_years(statements: DataFrame) -> DataFrame:
    """One row per cohort ``(inn, year)``: industry section, and means of total assets and of the ratios.

    Means leave out missing and non-finite values. With several sections the first in text order is taken.
    """
    ratios = stability_ratios()
    rows = statements.where(in_cohort()).select("inn", "year", "okved_section", F.col("line_1600").alias("total_assets"),
                                                *[ratios[r].alias(r) for r in RATIOS])
    return rows.groupBy("inn", "year").agg(F.min("okved_section").alias("okved_section"),
                                           *[F.avg(finite(c)).alias(c) for c in ["total_assets", *RATIOS]])


def support_by_firm(measures: DataFrame) -> DataFrame:
    """One row per supported ``inn``: the year of its first support, and number and sum of measures for each year.

    Equal rows are one measure. ``years`` maps a year to ``(measures, amount)``; it has an entry for each calendar year
    with support at most.
    """
    yearly = (measures.where("inn IS NOT NULL").distinct().groupBy("inn", F.year("decision_date").alias("year"))
              .agg(F.count("*").alias("measures"), F.sum(finite("amount")).alias("amount")))
    entry = F.struct("year", F.struct("measures", "amount"))
    return yearly.groupBy("inn").agg(F.min("year").alias("first_support_year"), F.map_from_entries(F.collect_list(entry)).alias("years"))


def support_panel(firm_years: DataFrame, statements: DataFrame, measures: DataFrame) -> DataFrame:
    """Register, statements and support of each firm-year that has both a register and a cohort row.

    ``supported`` is true from the year of the first support on. Without measures in a year ``measures`` is 0 and
    ``support_amount`` null. Ids join as exact text.
    """
    both = firm_years.select("inn", "year", "region", "prefer_category").join(cohort_firm_years(statements), ["inn", "year"])
    rows = both.join(support_by_firm(measures), "inn", "left")
    own = F.try_element_at("years", F.col("year"))
    return rows.withColumn("_own", own).select(
        "inn", "year", "region", "prefer_category", "okved_section", "total_assets", *RATIOS, "first_support_year",
        F.coalesce(F.col("year") >= F.col("first_support_year"), F.lit(False)).alias("supported"),
        F.coalesce("_own.measures", F.lit(0)).cast("bigint").alias("measures"), F.col("_own.amount").alias("support_amount"))


def register_state_at_support(snapshots: DataFrame, measures: DataFrame) -> DataFrame:
    """Each distinct measure for a legal entity with the firm's register state as of the month of the decision.

    The state is that of the firm's latest register month up to then, null if there is none; ``in_register`` tells
    whether that is the month of the decision itself. Months with a decision and months with a state are put in one
    order per firm, where each decision takes the state before it. Both are one row per firm and month, so no firm's part
    is longer than the calendar. The measures then join the state of their own firm and month.
    """
    events = measures.where(F.length("inn") == 10).distinct()
    events = events.withColumn("_month", month_index(F.year("decision_date"), F.month("decision_date")))
    state = F.struct("year", "month", "category", "region", "headcount")
    known = month_states(snapshots).select("inn", month_index().alias("_month"), state.alias("_state"))
    asked = events.select("inn", "_month").distinct().withColumn("_asked", F.lit(True))
    # A month may be known and asked for; the state then counts for it.
    months = known.join(asked, ["inn", "_month"], "full")
    earlier = Window.partitionBy("inn").orderBy("_month").rowsBetween(Window.unboundedPreceding, 0)
    states = (months.withColumn("_state", F.last("_state", ignorenulls=True).over(earlier)).where("_asked")
              .select("inn", "_month", "_state"))
    s = F.col("_state")
    return events.join(states, ["inn", "_month"]).select(
        *measures.columns, s["year"].alias("register_year"), s["month"].alias("register_month"), s["category"].alias("category"),
        s["region"].alias("region"), s["headcount"].alias("headcount"),
        F.coalesce(month_index(s["year"], s["month"]) == F.col("_month"), F.lit(False)).alias("in_register"))


def overlapping_support(measures: DataFrame) -> DataFrame:
    """Measures granted while earlier ones of the same firm and form still ran: their number, and the last one's end.

    Equal rows are one measure. An earlier measure runs up to and including its end date; one without an end date was a
    single act. Starts and ends are counted per firm, form and day, and summed up over the days before each decision, so
    measures are never paired with each other and no firm's part is longer than the calendar.
    """
    granted = measures.where("inn IS NOT NULL").distinct()
    keys = ["inn", "support_form"]
    # An end on the day of the decision or before it reaches no later decision.
    lasting = granted.where("end_date > decision_date")
    moves = (granted.select(*keys, F.col("decision_date").alias("day"), F.lit(0).alias("change"), F.lit(None).cast("date").alias("end"))
             .unionAll(lasting.select(*keys, "decision_date", F.lit(1), "end_date"))
             .unionAll(lasting.select(*keys, "end_date", F.lit(-1), F.lit(None).cast("date"))))
    days = moves.groupBy(*keys, "day").agg(F.sum("change").alias("change"), F.max("end").alias("end"))
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    running = days.select(*keys, F.col("day").alias("decision_date"), F.sum("change").over(before).alias("running"),
                          F.max("end").over(before).alias("running_until")).where("running > 0")
    return granted.join(running, [*keys, "decision_date"]).select(*measures.columns, "running", "running_until")


def support_survival(statements: DataFrame, measures: DataFrame) -> DataFrame:
    """Survival of firms by age, apart for firm-years after a firm's first support and all others.

    A firm is at risk in each year from its first statement, or its creation if that is later, to its dissolution or the last
    year of the table. It counts as supported from the year after its first support on. ``survival`` is the share that
    outlives this age: the product of ``1 - dissolved / at_risk`` over all ages so far with a firm at risk.
    """
    last = statements.select(F.max("year")).scalar()
    firms = statements.where("inn != ''").groupBy("inn").agg(
        F.min("year").alias("first"), F.year(F.min("creation_date")).alias("created"), F.year(F.min("dissolution_date")).alias("ended"))
    firms = firms.where("created IS NOT NULL").select(
        "inn", "created", "ended", F.greatest("first", "created").alias("first"), F.least("ended", last).alias("last"))
    since = measures.groupBy("inn").agg(F.year(F.min("decision_date")).alias("since"))
    years = firms.where("first <= last").join(since, "inn", "left").select(
        "created", "ended", "since", F.explode(F.sequence("first", "last")).alias("year"))
    ages = years.groupBy(F.coalesce(F.col("since") < F.col("year"), F.lit(False)).alias("supported"),
                         (F.col("year") - F.col("created")).alias("age")).agg(
        F.count("*").alias("at_risk"), F.count_if(F.col("year") == F.col("ended")).alias("dissolved"))
    so_far = Window.partitionBy("supported").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    return ages.withColumn("survival", F.product(1 - F.col("dissolved") / F.col("at_risk")).over(so_far))


def _finite_sql(aggregate: str, value: str) -> str:
    return f"{aggregate}({value}) FILTER (WHERE isfinite({value}))"


# DuckDB SQL over the register, the statements and ``support_measures``: the panel of the support study.
SUPPORT_PANEL_SQL = f"""
WITH f AS ({FIRM_YEAR_SQL}), r AS ({STATEMENT_RATIOS_SQL}),
ratios AS (SELECT inn, year, {', '.join(f'{_finite_sql("avg", r)} AS {r}' for r in RATIOS)} FROM r GROUP BY inn, year),
assets AS (SELECT inn, year, min(okved_section) AS okved_section, {_finite_sql("avg", "line_1600")} AS total_assets FROM fin_statements
           WHERE inn IS NOT NULL AND eligible = 1 AND financial = 0 AND exemption_criteria = 'none' GROUP BY inn, year),
m AS (SELECT DISTINCT * FROM support_measures),
y AS (SELECT inn, year(decision_date) AS year, count(*) AS measures, {_finite_sql("sum", "amount")} AS support_amount FROM m GROUP BY ALL),
first AS (SELECT inn, min(year) AS first_support_year FROM y GROUP BY inn)
SELECT f.inn, f.year, f.region, f.prefer_category, okved_section, total_assets, {', '.join(RATIOS)},
       CAST(first_support_year AS INTEGER) AS first_support_year, coalesce(f.year >= first_support_year, false) AS supported,
       CAST(coalesce(measures, 0) AS BIGINT) AS measures, support_amount
FROM f JOIN assets USING (inn, year) JOIN ratios USING (inn, year) LEFT JOIN first USING (inn) LEFT JOIN y USING (inn, year)
"""

# DuckDB SQL over the register and ``support_measures``: the latest register month up to each measure's month.
REGISTER_STATE_AT_SUPPORT_SQL = """
WITH e AS (SELECT DISTINCT * FROM support_measures WHERE length(inn) = 10),
s AS (SELECT inn, year, month, year * 12 + month - 1 AS m, min(category) AS category, min(region) AS region,
             min(headcount) FILTER (WHERE NOT isnan(headcount)) AS headcount FROM registry_snapshots GROUP BY inn, year, month)
SELECT e.*, s.year AS register_year, s.month AS register_month, s.category, s.region, s.headcount,
       coalesce(s.year = year(decision_date) AND s.month = month(decision_date), false) AS in_register
FROM e ASOF LEFT JOIN s ON e.inn = s.inn AND year(e.decision_date) * 12 + month(e.decision_date) - 1 >= s.m
"""

# DuckDB SQL over ``support_measures``: each measure with the earlier ones of its firm and form that still ran.
OVERLAPPING_SUPPORT_SQL = """
WITH m AS (SELECT DISTINCT * FROM support_measures WHERE inn IS NOT NULL), n AS (SELECT *, row_number() OVER () AS id FROM m)
SELECT a.* EXCLUDE (id), count(*) AS running, max(b.end_date) AS running_until
FROM n a JOIN m b ON a.inn = b.inn AND a.support_form = b.support_form AND b.decision_date < a.decision_date AND b.end_date >= a.decision_date
GROUP BY ALL
"""

# DuckDB SQL over the statements and ``support_measures``: firm-years at risk and dissolutions by age, before and after support.
SUPPORT_SURVIVAL_SQL = """
WITH f AS (SELECT inn, min(year) AS first, year(min(creation_date)) AS created, year(min(dissolution_date)) AS ended
           FROM fin_statements WHERE inn != '' GROUP BY inn HAVING min(creation_date) IS NOT NULL),
y AS (SELECT DISTINCT year FROM generate_series((SELECT min(year) FROM fin_statements), (SELECT max(year) FROM fin_statements)) t(year)),
s AS (SELECT inn, min(decision_date) AS since FROM support_measures GROUP BY inn),
a AS (SELECT coalesce(since < make_date(y.year, 1, 1), false) AS supported, CAST(y.year - created AS INTEGER) AS age, count(*) AS at_risk,
             count(*) FILTER (WHERE y.year = ended) AS dissolved
      FROM f JOIN y ON y.year >= first AND y.year >= created AND y.year <= coalesce(ended, y.year) LEFT JOIN s USING (inn) GROUP BY ALL)
SELECT *, product(1 - dissolved / at_risk) OVER (PARTITION BY supported ORDER BY age) AS survival FROM a
"""
