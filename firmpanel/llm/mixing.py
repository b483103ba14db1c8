"""Mixing the documents of several sources to target sizes by systematic sampling.

A source's target over its size is the number of copies expected of each of its documents. The running
sum of these expectations, started at one random offset per source, crosses a whole number as often as a
document is taken. So every document gets its expectation rounded down or up. Documents are taken in
order of size, which spreads the choice evenly over short and long ones: the words taken then miss the
target by less than the longest document has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from firmpanel.llm.running_totals import in_ranges, running_total

WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size)``, a row per source.

    Sources in code point order, null last, weigh ``weights`` in turn and share ``share`` times all sizes.
    No target exceeds ``most`` times its source's size; what is cut off goes to the others by weight. That
    is the level at which ``min(most * size, weight * level)`` adds up to the whole: with the sources in
    order of the level that fills them, it is the highest that any of them would set for those not yet full.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.withColumn("_weight", weight).withColumn("_full", most * F.col("source_size"))
    order = Window.orderBy(F.col("_full") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("_full").over(before), F.lit(0.0))
    weights_left = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("_level", left / weights_left)
    return rows.withColumn("target", F.least(F.col("_full"), F.max("_level").over(everything) * F.col("_weight"))) \
        .drop("_weight", "_full", "_level")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                seed: int = 17, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for each row of ``docs(doc_id, text, source)``.

    ``copies`` is how often the mix takes the document: ``target / source_size`` on average, rounded down
    or up. Reruns agree. A null source is a source of its own; a null or empty text has size 0. Rows with
    equal source, size and id are served in order of the ``keep`` columns, which the result has as well.
    Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count().alias("size"), *keep)
    order = ["source", "size", "_mixed", "doc_id", *keep]
    rows = in_ranges(rows.withColumn("_mixed", F.xxhash64("doc_id", F.lit(seed))), order)
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    placed = running_total(rows, F.lit(1), order[1:], ["source"], "_before")
    named = targets.select(F.col("source").alias("_source"), "source_size", "target")
    # One row per source; the join is null-safe.
    placed = placed.join(named, F.col("source").eqNullSafe(F.col("_source")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    copies = F.floor(offset + rate * (F.col("_before") + 1)) - F.floor(offset + rate * F.col("_before"))
    return placed.select("doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"), *keep)
