"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from firmpanel.llm.tables import saved


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``text`` and 0/1 ``label`` of about ``limit`` labelled documents, picked by a hash of their ids.

    Rows with a null id or label are left out. The picked ids are few enough to go to every task, so the
    texts are not shuffled.
    """
    rows = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select(
        F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
    share = min(1.0, limit / max(1, rows.count()))
    picked = rows.where(F.pmod(F.xxhash64("_id", F.lit(5)), F.lit(1 << 20)) < round(share * (1 << 20)))
    return saved(docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).select(
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), "label"), "labelled")
