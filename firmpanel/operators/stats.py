"""Exact percentiles per group without holding a whole group in one task.

``percentile`` and ``median`` merge every distinct value of a group into one task, which fails
when one group holds a large share of the data. ``group_percentiles`` gets the same exact result
in four aggregations, none of which gathers a group:

1. a bounded ``percentile_approx`` summary per group (merged map-side) proposes value brackets
   around each target rank ``(n - 1) p``: approximate quantiles at ``p`` minus and plus a few
   widths, widest last, ending with the group's minimum and maximum;
2. one pass counts, for every bracket edge, the values below it, and keeps for each target the
   narrowest bracket that provably contains its two neighbouring ranks (the minimum and maximum
   always do, so there is always one);
3. the values inside the chosen bracket (about ``4n / accuracy`` for a large group) are counted
   per distinct value, so ties collapse, and a running count finds the values at the two ranks;
4. the result interpolates linearly between them.

The bracket tables hold one row per group, metric and probability, so adaptive execution
broadcasts them when they are small.

The same four steps run for groups of every size. The values are read from their source in each of
them; nothing is kept in memory between steps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

# Bracket half-widths around each probability, as multiples of 1 / accuracy, narrowest first.
_WIDTHS = [2, 20, 200]


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])


def _clamp(x: float) -> float:
    return min(1.0, max(0.0, x))


def group_percentiles(df: DataFrame, groups: list[str], columns: list[str], probs: list[float],
                      accuracy: int = 10000) -> DataFrame:
    """Long table ``(groups..., metric, p, value)``: the exact ``p`` percentile of each column.

    Percentile ``p`` of ``n`` non-null values is the value at position ``(n - 1) p`` of the sorted
    values, interpolated linearly between neighbours. Nulls are skipped; a group without values
    for a column gives no row for it. Null group values form their own group.
    """
    stacked = df.select(*groups, F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("v")) for c in columns])).alias("_m"))
    values = stacked.select(*groups, "_m.metric", "_m.v").where(F.col("v").isNotNull())
    keys = groups + ["metric"]
    lows = {p: [_clamp(p - w / accuracy) for w in _WIDTHS] + [0.0] for p in probs}
    highs = {p: [_clamp(p + w / accuracy) for w in _WIDTHS] + [1.0] for p in probs}
    fractions = sorted({f for p in probs for f in lows[p] + highs[p]})
    summary = values.groupBy(*keys).agg(F.count("*").alias("n"),
                                        F.percentile_approx("v", fractions, accuracy).alias("_q"))
    q = F.col("_q")
    targets = summary.select(*keys, "n", F.explode(F.array(*[
        F.struct(F.lit(float(p)).alias("p"),
                 F.array(*[q[fractions.index(f)] for f in lows[p]]).alias("lows"),
                 F.array(*[q[fractions.index(f)] for f in highs[p]]).alias("highs"))
        for p in probs])).alias("_t")).select(*keys, "n", "_t.p", "_t.lows", "_t.highs")

    # Exact counts below each low edge and up to each high edge.
    k = len(_WIDTHS) + 1
    counted = _join_null_safe(values, targets, keys).groupBy(*keys, "p").agg(
        F.first("n").alias("n"), F.first("lows").alias("lows"), F.first("highs").alias("highs"),
        *[F.sum(F.when(F.col("v") < F.col("lows")[i], 1).otherwise(0)).alias(f"_b{i}") for i in range(k)],
        *[F.sum(F.when(F.col("v") <= F.col("highs")[i], 1).otherwise(0)).alias(f"_u{i}") for i in range(k)])
    pos = (F.col("n") - 1) * F.col("p")
    lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
    low_choice = F.coalesce(*[F.when(F.col(f"_b{i}") <= lo_rank, F.struct(F.col("lows")[i].alias("a"),
                                                                            F.col(f"_b{i}").alias("below")))
                              for i in range(k)])
    high_choice = F.coalesce(*[F.when(F.col(f"_u{i}") >= hi_rank + 1, F.col("highs")[i]) for i in range(k)])
    brackets = counted.select(*keys, "p", "n", low_choice["a"].alias("a"), high_choice.alias("b"),
                              low_choice["below"].alias("below"))

    # Distinct values inside each bracket with a running count; ties collapse to one row.
    inside = _join_null_safe(values, brackets, keys).where((F.col("v") >= F.col("a")) & (F.col("v") <= F.col("b")))
    distinct = inside.groupBy(*keys, "p", "v").agg(F.count("*").alias("c"), F.first("n").alias("n"),
                                                   F.first("below").alias("below"))
    running = Window.partitionBy(*keys, "p").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    distinct = distinct.withColumn("cum", F.col("below") + F.sum("c").over(running))
    picked = distinct.groupBy(*keys, "p").agg(
        F.first("n").alias("n"),
        F.min(F.when(F.col("cum") >= F.floor((F.col("n") - 1) * F.col("p")) + 1, F.col("v"))).alias("v_lo"),
        F.min(F.when(F.col("cum") >= F.ceil((F.col("n") - 1) * F.col("p")) + 1, F.col("v"))).alias("v_hi"))
    frac = (F.col("n") - 1) * F.col("p") - F.floor((F.col("n") - 1) * F.col("p"))
    value = F.when(F.col("v_lo") == F.col("v_hi"), F.col("v_lo")).otherwise(
        F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * frac)
    return picked.select(*keys, "p", value.alias("value"))


def wide_percentiles(df: DataFrame, groups: list[str], columns: dict[str, str], probs: dict[float, str],
                     accuracy: int = 10000) -> DataFrame:
    """One row per group with a column ``{columns[c]}{probs[p]}`` for each column and probability.

    ``columns`` maps an input column to an output prefix and ``probs`` a probability to a suffix.
    Groups where a column has no value get null for it.
    """
    long = group_percentiles(df, groups, list(columns), list(probs), accuracy)
    cells = [F.max(F.when((F.col("metric") == c) & (F.col("p") == float(p)), F.col("value"))).alias(f"{pre}{suf}")
             for c, pre in columns.items() for p, suf in probs.items()]
    return long.groupBy(*groups).agg(*cells)
