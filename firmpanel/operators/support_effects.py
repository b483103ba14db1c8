"""What support did to firms: their ratios before and after it, against those of matched firms without support.

``pairs`` comes from ``matching.matched_controls`` and ``panel`` is the support panel. A firm's change is its outcome less
that in the baseline year, the year before first support.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from firmpanel.operators.statements import RATIOS


def _long(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per outcome with its ``value``, null ones left out."""
    return rows.unpivot([F.col(k) for k in keys], [F.col(r) for r in RATIOS], "outcome", "value").where("value IS NOT NULL")


def changes(firms: DataFrame, panel: DataFrame) -> DataFrame:
    """``inn, year, offset`` and the changes of all outcomes, for each ``(inn, year)`` of ``firms`` and other year of the panel."""
    rows = panel.select("inn", F.col("year").alias("_year"), F.struct(*RATIOS).alias("_then"))
    based = firms.join(panel.select("inn", "year", F.struct(*RATIOS).alias("_base")), ["inn", "year"])
    return based.join(rows, "inn").where("_year != year").select(
        "inn", "year", (F.col("_year") - F.col("year")).alias("offset"),
        *[(F.col(f"_then.{r}") - F.col(f"_base.{r}")).alias(r) for r in RATIOS])


def event_study(pairs: DataFrame, panel: DataFrame) -> DataFrame:
    """Per outcome and offset from the baseline year: how supported firms changed beyond the mean of their controls.

    ``firms`` counts supported firms whose change, and that of a control at least, is known. ``std_error`` is null for
    a single one. Offset 1 is the year of first support; offsets below 0 show whether both kinds moved alike before.
    """
    keys = ["inn", "year", "offset"]
    supported = changes(pairs.select("inn", "year").distinct(), panel)
    controls = changes(pairs.select(F.col("control_inn").alias("inn"), "year").distinct(), panel).withColumnRenamed("inn", "control_inn")
    expected = (pairs.select("inn", "year", "control_inn").join(controls, ["control_inn", "year"])
                .groupBy(*keys).agg(*[F.avg(r).alias(f"_{r}") for r in RATIOS]))
    gaps = supported.join(expected, keys).select(*keys, *[(F.col(r) - F.col(f"_{r}")).alias(r) for r in RATIOS])
    return _long(gaps, keys).groupBy("outcome", "offset").agg(
        F.count("*").alias("firms"), F.avg("value").alias("mean_gap"), (F.stddev_samp("value") / F.sqrt(F.count("*"))).alias("std_error"))


def effect_estimate(pairs: DataFrame, panel: DataFrame, years_before: int = 2, years_after: int = 3) -> DataFrame:
    """Per outcome the effect of support by differences in differences, with errors clustered by firm.

    A firm's difference is the mean of its outcome in the ``years_after`` years from first support on less that in the
    ``years_before`` years up to the baseline. The effect is the mean difference of supported firms less the weighted mean
    of their controls, where the controls of a firm share a weight of one. Only supported firms with a known difference
    and a control with one count. As a control may serve several firms, in several years, all that one firm
    contributes is summed up before it is squared for the standard error; ``low`` and ``high`` bound the effect with 95 %
    confidence. The effect equals the coefficient of a weighted regression of the difference on support.
    """
    units = pairs.select("inn", "year").union(pairs.select("control_inn", "year")).distinct()
    rows = units.join(panel.select("inn", F.col("year").alias("_year"), *RATIOS), "inn")
    offset = F.col("_year") - F.col("year")
    after, before = offset.between(1, years_after), offset.between(1 - years_before, 0)

    def mean(when: Column, outcome: str) -> Column:
        return F.avg(F.when(when, F.col(outcome)))

    differences = _long(rows.groupBy("inn", "year").agg(*[(mean(after, r) - mean(before, r)).alias(r) for r in RATIOS]), ["inn", "year"])
    known = pairs.select("inn", "year", "control_inn").join(differences, ["inn", "year"])
    control = differences.select(F.col("inn").alias("control_inn"), "year", "outcome", F.col("value").alias("_control"))
    known = known.join(control, ["control_inn", "year", "outcome"])
    supported = known.groupBy("inn", "year", "outcome").agg(F.first("value").alias("value"), F.count("*").alias("_n"))
    shares = known.join(supported.select("inn", "year", "outcome", "_n"), ["inn", "year", "outcome"]).select(
        F.col("control_inn").alias("inn"), "outcome", F.lit(False).alias("treated"), F.col("_control").alias("value"), (1 / F.col("_n")).alias("weight"))
    sample = supported.select("inn", "outcome", F.lit(True).alias("treated"), "value", F.lit(1.0).alias("weight")).unionByName(shares)

    # What each firm adds up to, on either side: enough for the means and then for the squared sums of what is left.
    firms = sample.groupBy("outcome", "inn").agg(*[F.coalesce(F.sum(F.when(side, value)), F.lit(0.0)).alias(name) for name, side, value in [
        ("w1", F.col("treated"), F.col("weight")), ("s1", F.col("treated"), F.col("weight") * F.col("value")),
        ("w0", ~F.col("treated"), F.col("weight")), ("s0", ~F.col("treated"), F.col("weight") * F.col("value"))]])
    totals = firms.groupBy("outcome").agg(*[F.sum(c).alias(f"_{c}") for c in ("w1", "s1", "w0", "s0")])
    left = ((F.col("s1") - F.col("w1") * F.col("_s1") / F.col("_w1")) / F.col("_w1")
            - (F.col("s0") - F.col("w0") * F.col("_s0") / F.col("_w0")) / F.col("_w0"))
    effect, clusters = F.first(F.col("_s1") / F.col("_w1") - F.col("_s0") / F.col("_w0")), F.count("*")
    found = firms.join(totals, "outcome").groupBy("outcome").agg(
        F.count_if(F.col("w1") > 0).alias("supported_firms"), F.count_if(F.col("w0") > 0).alias("control_firms"), effect.alias("effect"),
        F.sqrt(F.sum(left * left) * clusters / (clusters - 1)).alias("std_error"))
    return found.select("*", (F.col("effect") - 1.96 * F.col("std_error")).alias("low"), (F.col("effect") + 1.96 * F.col("std_error")).alias("high"))
