"""A store of token ids from which single short documents can be read.

Each document's ids are one small Zstandard frame of their own, compressed with a dictionary that all
documents share: short texts alone would hardly compress. Frames lie one after another in pages. The
store is a folder of Parquet files, so any storage that Spark reaches will do:

- ``pages``: one row per page with the frames (``blob``), the documents' ids, where each frame ends in
  the blob, how many token ids each document has, and the hash of the dictionary. Pages are in ascending
  order of document id; ``part`` and ``page`` number them.
- ``starts``: for each part, how many token ids lie before it.
- ``dictionary``: the dictionary's hash and bytes.

Frames hold unsigned little-endian integers of 16 bits if the vocabulary allows it, else of 32.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from firmpanel.llm.tables import saved
from firmpanel.llm.word_bpe import default_tokenizer, encode_texts, slices, worker_encoder

DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCUMENTS = 2000
SAMPLE_IDS = 4096
PAGE_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]

_TOKENS = "doc_id long, start long, ids array<int>"
_PAGE = ("part int, page int, first_doc long, last_doc long, doc_ids array<long>, ends array<int>, "
         "counts array<int>, width int, dictionary string, blob binary")


def train_dictionary(docs: DataFrame, tokenizer_file: str, end_id: int | None, width: int,
                     sample: int = SAMPLE_DOCUMENTS) -> bytes:
    """A dictionary trained on the ids of about ``sample`` documents, ``SAMPLE_IDS`` of each at most.

    The documents are picked by a hash of their ids. Too few or too small documents give no dictionary.
    """
    share = min(1.0, sample / max(1, docs.count()))
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    rows = encode_texts(some, tokenizer_file, table_words=0).select(F.slice("ids", 1, SAMPLE_IDS).alias("ids")).toLocalIterator()
    samples = [np.array([*r.ids, *([] if end_id is None else [end_id])], f"<u{width}").tobytes() for r in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [s for s in samples if s]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _frames(batches: Iterator[pa.RecordBatch], shared: Broadcast, dictionary: bytes, end_id: int | None,
            width: int) -> Iterator[pa.RecordBatch]:
    encoder = worker_encoder(shared)
    packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    tail = b"" if end_id is None else np.array([end_id], f"<u{width}").tobytes()
    for batch in batches:
        for part in slices(batch, 1):
            ids = encoder.encode(part.column(1))
            values, bounds = ids.values.to_numpy().astype(f"<u{width}"), ids.offsets.to_numpy().tolist()
            frames = [packer.compress(values[a:b].tobytes() + tail) for a, b in zip(bounds[:-1], bounds[1:])]
            counts = np.diff(ids.offsets.to_numpy()) + (end_id is not None)
            yield pa.record_batch([part.column(0), pa.array(counts, pa.int32()), pa.array(frames, pa.binary())],
                                  names=["doc_id", "n", "frame"])


def _pages(batches: Iterator[pa.RecordBatch], width: int, dictionary: str) -> Iterator[pa.RecordBatch]:
    """Pages of about ``PAGE_BYTES`` from frames in ascending order of document id."""
    page, part, ids, counts, frames, size = 0, None, [], [], [], 0

    def full() -> pa.RecordBatch:
        own = {"part": part, "page": page, "first_doc": ids[0], "last_doc": ids[-1], "doc_ids": ids,
               "ends": np.cumsum([len(f) for f in frames]).tolist(), "counts": counts, "width": width,
               "dictionary": dictionary, "blob": b"".join(frames)}
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()),
                 pa.list_(pa.int32()), pa.int32(), pa.string(), pa.binary()]
        return pa.record_batch([pa.array([v], t) for v, t in zip(own.values(), types)], names=list(own))

    for batch in batches:
        for part, doc_id, n, frame in zip(*(c.to_pylist() for c in batch.columns)):
            ids.append(doc_id)
            counts.append(n)
            frames.append(frame)
            size += len(frame)
            if size >= PAGE_BYTES:
                yield full()
                page, ids, counts, frames, size = page + 1, [], [], [], 0
    if ids:
        yield full()


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int | None = None) -> None:
    """Encode each text of ``docs(doc_id, text)`` and write the ids to a new store at ``path``.

    ``end_id`` is appended to each document. A null or empty text has no other ids. Repeated ids are
    stored one after another, rows without an id first. An empty table gives a store without pages.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or default_tokenizer()
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    width = 2 if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 and (end_id or 0) < 1 << 16 else 4
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    dictionary = train_dictionary(texts, tokenizer_file, end_id, width)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary)], "hash string, bytes binary").coalesce(1).write.parquet(f"{path}/dictionary")

    shared = spark.sparkContext.broadcast((definition, None))
    frames = saved(texts.mapInArrow(partial(_frames, shared=shared, dictionary=dictionary, end_id=end_id, width=width),
                                    "doc_id long, n int, frame binary"), "frames")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (frames.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
               .select(F.spark_partition_id().alias("part"), "doc_id", "n", "frame"))
    ordered.mapInArrow(partial(_pages, width=width, dictionary=name), _PAGE).write.parquet(f"{path}/pages")
    sizes = spark.read.schema(_PAGE).parquet(f"{path}/pages").groupBy("part").agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")).write.parquet(f"{path}/starts")


def _read(batches: Batches, dictionaries: dict[str, bytes]) -> Batches:
    unpackers = {name: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(d) if d else None)
                 for name, d in dictionaries.items()}
    for batch in batches:
        for row in batch.to_pylist():
            ends, blob = [0, *row["ends"]], row["blob"]
            ids = [np.frombuffer(unpackers[row["dictionary"]].decompress(blob[a:b]), f"<u{row['width']}")
                   for a, b in zip(ends[:-1], ends[1:])]
            bounds = np.cumsum([0, *map(len, ids)])
            yield pa.record_batch(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(bounds[:-1] + row["start"]),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))],
                names=["doc_id", "start", "ids"])


def _read_into(batches: Batches, dictionaries: dict[str, bytes], function: Callable[[Batches], Batches]) -> Batches:
    return function(_read(batches, dictionaries))


def read_tokens(spark: SparkSession, path: str, first_doc: int | None = None, last_doc: int | None = None,
                function: Callable[[Batches], Batches] = iter, schema: str = _TOKENS) -> DataFrame:
    """``doc_id, start, ids`` of the stored documents; ``start`` counts the ids of all documents before.

    With bounds, only pages that hold documents between them are read. ``function`` may turn the batches of
    these columns into others of ``schema``, which must keep ``doc_id`` if there are bounds. It runs in the
    Python worker that unpacks the ids, so they are not sent through Spark to a second one.
    """
    dictionaries = {r.hash: bytes(r.bytes) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    pages = spark.read.schema(_PAGE).parquet(f"{path}/pages")
    starts = spark.read.schema("part int, start long").parquet(f"{path}/starts")
    earlier = Window.partitionBy("part").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pages.select("part", "page", F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("_n"))
    sizes = sizes.select("part", "page", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")).join(starts, "part")
    if first_doc is not None:
        pages = pages.where(F.col("last_doc") >= first_doc)
    if last_doc is not None:
        pages = pages.where(F.col("first_doc") <= last_doc)
    rows = pages.join(sizes, ["part", "page"]).select(
        "doc_ids", "ends", "width", "dictionary", "blob", (F.col("start") + F.col("_before")).alias("start"))
    docs = rows.mapInArrow(partial(_read_into, dictionaries=dictionaries, function=function), schema)
    if first_doc is not None:
        docs = docs.where(F.col("doc_id") >= first_doc)
    return docs if last_doc is None else docs.where(F.col("doc_id") <= last_doc)
