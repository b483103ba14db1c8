"""Rows beside the row that follows them in the order of their ids, with one shuffle and no sort of the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F


class Succession:
    """The rows of a table in ranges of ``key``; after the last row comes the first again.

    The first row of each range is also put at the end of the range before, marked as a guest, so that each row finds the
    next one in its own range. ``following`` may be used on any column, also on ones added to ``rows`` later, as long as the
    columns that start with ``_`` are kept; ``finished`` takes the guests out. Only as many keys as there are ranges go
    to the Spark driver. Rows that repeat a key follow one another; rows without a key are followed by nothing.
    """

    def __init__(self, table: DataFrame, key: str) -> None:
        parts = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        found = table.agg(F.min(key), F.percentile_approx(key, [i / parts for i in range(parts)], 10 * parts + 1000)).first()
        firsts = sorted({found[0], *(found[1] or [])}) if found[0] is not None else []
        if firsts:
            own = F.size(F.filter(F.array(*map(F.lit, firsts)), lambda b: b <= F.col(key))) - 1
            guest = F.when(F.col(key).isin(firsts), F.pmod(own - 1, F.lit(len(firsts))))
            places = F.array_compact(F.array(F.struct(own.alias("range"), F.lit(False).alias("guest")),
                                             F.when(guest.isNotNull(), F.struct(guest.alias("range"), F.lit(True).alias("guest")))))
            places = F.when(F.col(key).isNotNull(), places).otherwise(
                F.array(F.struct((-1 - F.pmod(F.monotonically_increasing_id(), F.lit(parts))).cast("int").alias("range"), F.lit(False).alias("guest"))))
        else:
            places = F.array(F.struct(F.lit(-1).alias("range"), F.lit(False).alias("guest")))
        rows = table.withColumn("_place", F.explode(places))
        self.rows = rows.withColumn("_range", F.col("_place.range")).withColumn("_guest", F.col("_place.guest")).drop("_place")
        self.key = key

    def _order(self) -> WindowSpec:
        return Window.partitionBy("_range").orderBy("_guest", self.key)

    def following(self, column: str) -> Column:
        """The value of ``column`` in the next row."""
        return F.when(F.col("_range") >= 0, F.lead(column).over(self._order()))

    @staticmethod
    def finished(rows: DataFrame) -> DataFrame:
        """The rows without guests."""
        return rows.where("NOT _guest").drop("_range", "_guest")
