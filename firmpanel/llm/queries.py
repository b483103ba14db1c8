"""The operators of this package applied to the tables of a data folder, each with its result in brief."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from firmpanel.llm import (embedding_whitening, minhash, mixing, quality_model, quality_rules, repeated_passages, secrets, token_store, toxicity,
                           url_filter, word_bpe)
from firmpanel.session import fresh_dir
from firmpanel.sources.tables import read_table


def _held_out(folds: int, held: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == held


def _with_verdict(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by the additive model, fitted on two of three folds of the labels."""
    docs, held_out = read_table(spark, data_dir, "documents"), _held_out(3, 1)
    model = quality_model.fit_quality_model(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return _with_verdict(quality_model.score_quality(docs, model), held_out, 0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by the learned lexicon, fitted on three of four folds of the labels."""
    docs, held_out = read_table(spark, data_dir, "documents"), _held_out(4, 2)
    model = toxicity.fit_toxicity_model(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return _with_verdict(toxicity.score_toxicity(docs, model), held_out, 0.3)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens and digests of ids and text."""
    found = word_bpe.round_trip(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each known form, and where all of them are."""
    found = secrets.scan_secrets(read_table(spark, data_dir, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *[_count_kind(kind) for kind in secrets.KINDS[:3]],
                        F.sha2(written(known), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def _count_kind(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(2)
        values, bounds = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(np.diff(bounds), pa.int64()), pa.array(sums, pa.int64())],
                              names=["doc_id", "start", "n_tokens", "ids_crc32"])


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids as read back from a newly written token store."""
    path = fresh_dir(spark, "token-store")
    token_store.write_tokens(read_table(spark, data_dir, "documents"), path, end_id=2)
    return token_store.read_tokens(spark, path, function=_checksums, schema="doc_id long, start long, n_tokens long, ids_crc32 long")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), words=3, threshold=0.85)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents kept by fixed limits on length and repetition and by the learned rules."""
    docs = read_table(spark, data_dir, "documents")
    found = quality_rules.apply_rules(docs, quality_rules.fit_quality_rules(docs, read_table(spark, data_dir, "labels")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & F.col("failed_rule").isNull()).alias("kept"), "failed_rule")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur elsewhere."""
    found = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    found = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


# Whole domains and single languages of sites that are known to be good or bad.
URL_RULES = [url_filter.Rule("allow", "com"), url_filter.Rule("block", "example.com", "/en/"), url_filter.Rule("allow", "www.example.com", "/en/"),
             url_filter.Rule("block", "net", "/es/"), url_filter.Rule("block", "net", "/fr/")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep by their addresses: by rules where one fits, by what these have in common elsewhere."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's value on each of the 32 components that vary most, scaled to variance one."""
    rows, fitted = embedding_whitening.whiten_embeddings(read_table(spark, data_dir, "embeddings"), most=32)
    explained = F.array(*[F.lit(float(share)) for share in fitted.explained]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("_place", "whitened")).select(
        "vec_id", (F.col("_place") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("_place")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
