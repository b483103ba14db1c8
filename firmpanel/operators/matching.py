"""Comparison firms for supported firms: each firm-year's probability of first support, and nearest neighbours on it.

The baseline of a supported firm is the year before its first support. Everything that describes a firm there was known
before support came.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window, functions as F

from firmpanel.operators.models import fitted
from firmpanel.operators.running_totals import in_ranges, running_total
from firmpanel.operators.statements import RATIOS
from firmpanel.schemas import PLACEHOLDER_INN
from firmpanel.session import saved

NUMBERS = ["log_assets", *RATIOS]
GROUPS = ["year", "okved_section", "prefer_category"]
RATIO_BOUND = 10.0


def baseline_years(panel: DataFrame) -> DataFrame:
    """Firm-years in which a firm had no support yet, with model inputs and ``treated``: whether support first came the year after.

    ``panel`` is the support panel. ``treated`` is null in the last year with any first support and later, whose next
    year is not known in full. Ratios are cut at plus and minus ``RATIO_BOUND``, as a few firms have extreme ones. Rows
    without a real taxpayer id are left out.
    """
    last = panel.agg(F.max("first_support_year")).first()[0]
    rows = panel.where((F.col("inn") != "") & (F.col("inn") != PLACEHOLDER_INN) & ~F.col("supported"))
    treated = F.coalesce(F.col("first_support_year") == F.col("year") + 1, F.lit(False))
    return rows.select(
        "inn", "year", "okved_section", "prefer_category", "first_support_year",
        F.when(F.col("year") < F.lit(last), treated).alias("treated"), F.log1p(F.greatest("total_assets", F.lit(0.0))).alias("log_assets"),
        *[F.when(F.col(r).isNotNull(), F.greatest(F.least(r, F.lit(RATIO_BOUND)), F.lit(-RATIO_BOUND))).alias(r) for r in RATIOS])


def _model() -> Pipeline:
    """Standardised numbers, medians for missing ones, and a level for each year, section and size category, missing included."""
    levels = [StringIndexer(inputCol=f"_{g}", outputCol=f"{g}_i", handleInvalid="keep") for g in GROUPS]
    return Pipeline(stages=[
        Imputer(inputCols=NUMBERS, outputCols=[f"{c}_f" for c in NUMBERS], strategy="median"),
        VectorAssembler(inputCols=[f"{c}_f" for c in NUMBERS], outputCol="numbers"),
        StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True, withStd=True), *levels,
        OneHotEncoder(inputCols=[f"{g}_i" for g in GROUPS], outputCols=[f"{g}_v" for g in GROUPS], handleInvalid="keep"),
        VectorAssembler(inputCols=["scaled", *[f"{g}_v" for g in GROUPS]], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)])


def propensity_scores(panel: DataFrame, folds: int = 3) -> DataFrame:
    """``inn, year, okved_section, first_support_year, treated, fold, score`` for each firm-year without support so far.

    ``score`` is the fitted probability that the firm's first support comes in the next year. Firms are dealt into
    ``folds`` by a hash of their id, and each fold is scored by a model fitted on the others, so no firm's own outcome
    enters its score. If the other folds lack firms with support, or without, the score is their share of either.
    """
    rows = baseline_years(panel).withColumn("fold", F.pmod(F.xxhash64("inn"), F.lit(folds)).cast("int"))
    rows = saved(rows.select("*", *[F.concat(F.lit("="), F.coalesce(F.col(g).cast("string"), F.lit(""))).alias(f"_{g}") for g in GROUPS],
                             F.col("treated").cast("double").alias("label")), "baseline-years")
    outcomes = {r.fold: r for r in rows.groupBy("fold").agg(F.sum("label").alias("treated"), F.count("label").alias("n")).collect()}
    scored = []
    for fold in range(folds):
        others = [r for f, r in outcomes.items() if f != fold]
        treated, n = sum(r.treated or 0 for r in others), sum(r.n for r in others)
        own = rows.where(F.col("fold") == fold)
        if 0 < treated < n:
            found = fitted(_model(), rows.where((F.col("fold") != fold) & F.col("label").isNotNull())).transform(own)
            found = found.withColumn("score", vector_to_array("probability")[1])
        else:
            found = own.withColumn("score", F.lit(treated / n if n else 0.0).cast("double"))
        scored.append(found.select("inn", "year", "okved_section", "first_support_year", "treated", "fold", "score"))
    return reduce(DataFrame.union, scored)


def nearest_on_number(rows: DataFrame, within: list[str], number: str, wanted: str, k: int, reach: float | None = None) -> DataFrame:
    """For each row with ``wanted`` true, the ``k`` rows with ``wanted`` false whose ``number`` is nearest, in the same ``within``.

    ``rows`` has an ``inn``, unique in each group of ``within``; missing values of ``within`` are a group too, rows without
    ``number`` have no neighbours. The result has ``within, inn, number, other_inn, other_number, rank``; of equally near
    ones those with the lower number and then the lower id come first. With ``reach``, farther ones are no neighbours.

    All rows are put in one order of group and number, dealt into ranges, and the others numbered along it. The nearest
    ``k`` are among the ``k`` others before a row and the ``k`` after it, which it joins by their places. So no group is
    gathered or compared pair by pair, however large it is.
    """
    order = [*within, number, "inn"]
    ranges = in_ranges(rows.where(F.col(number).isNotNull() & F.col(wanted).isNotNull()).select(*order, wanted), order)
    placed = saved(running_total(ranges, F.when(F.col(wanted), 0).otherwise(1), order, within, "_place"), "places")
    others = placed.where(~F.col(wanted)).select(*[F.col(c).alias(f"_{c}") for c in within], F.col("inn").alias("other_inn"),
                                                 F.col(number).alias("other_number"), F.col("_place").alias("_other"))
    asking = placed.where(F.col(wanted)).select(*order, F.explode(F.sequence(F.col("_place") - k, F.col("_place") + k - 1)).alias("_at"))
    same = F.col("_at") == F.col("_other")
    for c in within:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    distance = F.abs(F.col(number) - F.col("other_number"))
    pairs = asking.join(others, same)
    pairs = pairs.where(distance <= reach) if reach is not None else pairs
    nearest = Window.partitionBy(*within, "inn").orderBy(distance, "other_number", "other_inn")
    return (pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select(*within, "inn", number, "other_inn", "other_number", "rank"))


def matched_controls(scores: DataFrame, k: int = 3, caliper: float | None = 0.2) -> DataFrame:
    """The ``k`` never supported firms most like each supported firm in the year before its first support.

    ``scores`` comes from ``propensity_scores``. Firms are compared within a year and an industry section, by the log-odds
    of their scores; a difference above ``caliper`` standard deviations of all log-odds is no match. One firm may serve
    several supported ones. Returns ``inn, year, okved_section, control_inn, rank, log_odds, control_log_odds``, where
    ``year`` is the baseline year. A supported firm without a match has no row.
    """
    score = F.greatest(F.least("score", F.lit(1 - 1e-9)), F.lit(1e-9))
    rows = scores.where(F.col("treated") | F.col("first_support_year").isNull()).select(
        "inn", "year", "okved_section", F.coalesce("treated", F.lit(False)).alias("treated"), F.ln(score / (1 - score)).alias("log_odds"))
    rows = saved(rows, "log-odds")
    reach = None if caliper is None else caliper * (rows.agg(F.stddev_pop("log_odds")).first()[0] or 0.0)
    found = nearest_on_number(rows, ["year", "okved_section"], "log_odds", "treated", k, reach)
    return found.select("inn", "year", "okved_section", F.col("other_inn").alias("control_inn"), "rank", "log_odds",
                        F.col("other_number").alias("control_log_odds"))
