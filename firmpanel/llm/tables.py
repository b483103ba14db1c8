"""Intermediate tables in the cluster's shared folder, and texts packed for a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from firmpanel.llm.word_arrays import text_bytes
from firmpanel.session import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    This cuts the lineage: later steps read files that every executor sees, so a lost executor costs
    only its own tasks. The folder is new for each call and is left to whoever owns the shared folder.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        view = memoryview(data)
        bodies = [packer.compress(view[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield pa.record_batch([batch.column(0), pa.array(bodies, pa.binary())], names=["doc_id", "body"])


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its text as compressed bytes, a third of what a shuffle would otherwise carry."""
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(_pack, "doc_id long, body binary")


def unpacked(bodies: pa.Array) -> pa.Array:
    """The texts of packed bodies; a null body is an empty text."""
    unpacker = zstandard.ZstdDecompressor()
    texts = [unpacker.decompress(b) if b else b"" for b in bodies.to_pylist()]
    return pa.array(texts, pa.large_binary()).view(pa.large_string())
