"""From raw documents to token ids: the stages that a training corpus goes through.

Each stage takes the table that the one before it wrote. ``run`` applies them to the documents of a data
folder and returns the last stage's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from firmpanel.llm.minhash import near_duplicates
from firmpanel.llm.mixing import mix_sources
from firmpanel.llm.secrets import mask_secrets
from firmpanel.llm.tables import saved
from firmpanel.llm.toxicity import drop_toxic, fit_toxicity_model
from firmpanel.llm.word_bpe import encode_texts
from firmpanel.sources.tables import read_table

TOXIC = 0.3


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents scored as toxic; the lexicon is learned from the labels of the data folder."""
    return drop_toxic(docs, fit_toxicity_model(docs, read_table(spark, data_dir, "labels")), TOXIC)


def free_name(docs: DataFrame, stem: str) -> str:
    """``stem``, with as many underscores as it takes to be no column of ``docs``."""
    while stem in docs.columns:
        stem += "_"
    return stem


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique number for each row, since ids may be missing or repeated, and the name of its column.

    The rows are written, so that they keep their numbers.
    """
    name = free_name(docs, "_row")
    return saved(docs.withColumn(name, F.monotonically_increasing_id()), "rows"), name


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id, or any if none has one.

    Groups share 80 % of their five-word shingles. Rows are compared by their texts alone, so a repeated
    id neither saves a copy nor costs a text of its own.
    """
    rows, row = numbered(docs)
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row))
    kept = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(first.alias("first")).select(f"first.{row}")
    return rows.join(kept, row, "left_semi").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put ``[secret]`` in place of each secret; ``n_chars`` follows the text."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target sizes."""
    rows, row = numbered(docs)
    times = free_name(docs, "_copies")
    copies = mix_sources(rows, keep=(row,)).where("copies > 0").select(row, F.sequence(F.lit(1).cast("long"), "copies").alias(times))
    return rows.join(copies, row).withColumn(times, F.explode(times)).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encode_texts(docs)


STAGES = [("toxicity", without_toxic), ("near duplicates", without_near_duplicates), ("secrets", without_secrets),
          ("mixing", mixed_sources), ("encoding", token_ids)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written to the shared folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
