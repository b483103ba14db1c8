"""Byte-pair encoding and decoding by way of a table of distinct words.

The tokenizer never merges across white space, so a text's ids are those of its words, one after
another. Words are split and counted in Spark; the frequent ones form a table of bounded size, in which
each word is encoded once, and which is joined to every text by the position of its words. Words that
the table leaves out are rare. They are encoded where they stand, once for all documents that a Python
worker sees while it remembers them. Decoding joins each id to its piece.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer, pre_tokenizers

from firmpanel.llm.tables import saved
from firmpanel.session import in_small_batches

TABLE_WORDS = 200_000
LONGEST_TABLE_WORD = 48
REMEMBERED_WORDS = 1_000_000
WORDS_AT_ONCE = 4096
SLICE_BYTES = 4 << 20

# Words that the tokenizer neither splits nor changes, once they are in lower case.
_PLAIN = re.compile("[a-zà-öø-ÿ]+")
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_LATIN_END = "[a-zÀ-ÖØ-öø-ÿ]$"

WordIds = tuple[pa.StringArray, pa.ListArray]


def _tails(words: pa.StringArray, sizes: np.ndarray) -> pa.StringArray:
    """The last ``sizes`` bytes of each word."""
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, np.int32)[words.offset + 1:words.offset + len(words) + 1].astype(np.int64)
    bounds = np.r_[0, np.cumsum(sizes)]
    places = np.arange(bounds[-1]) + np.repeat(ends - bounds[1:], sizes)
    found = np.frombuffer(data, np.uint8)[places] if len(places) else np.zeros(0, np.uint8)
    return pa.StringArray.from_buffers(len(words), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(found))


def split_marks(words: pa.StringArray) -> WordIds:
    """Each word in lower case without the marks after its last letter, and those marks.

    The tokenizer lowers every text and never joins a letter with the marks that follow, so both parts can
    be encoded on their own. The last letter must be a Latin one; other bytes may belong to a mark. Only
    the exact spelling of a special token counts, so words like one stay as they are.
    """
    special = pc.match_substring(words, "<|")
    lower = pc.ascii_lower(words)
    stems = pc.ascii_rtrim(lower, characters=_MARKS)
    sizes = pc.subtract(pc.binary_length(lower), pc.binary_length(stems))
    apart = pc.and_(pc.and_(pc.greater(sizes, 0), pc.invert(special)), pc.match_substring_regex(stems, _LATIN_END))
    marks = _tails(lower, pc.if_else(apart, sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64))
    return pc.if_else(special, words, pc.if_else(apart, stems, lower)), marks


def _lists(ids: Sequence[Sequence[int]]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.fromiter(chain.from_iterable(ids), np.int32, int(ends[-1]))))


class WordEncoder:
    """Encodes texts by their distinct words, and remembers the words that it has met.

    ``table`` holds words whose ids are known from the start.
    """

    def __init__(self, definition: str, table: WordIds | None = None) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {code: as_bytes.pre_tokenize_str(chr(code))[0][0] for code in range(0xDF, 0x100)}
        self.table = table or (pa.array([], pa.string()), pa.array([], pa.list_(pa.int32())))
        self.words, self.ids = self.table

    def once(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of each word: plain words by the tokenizer's merges alone, others by all its steps."""
        ids: list[Sequence[int]] = []
        others = []
        for place, word in enumerate(words.to_pylist()):
            text = word.lower()
            if _PLAIN.fullmatch(text):
                ids.append([t.id for t in self.merges.tokenize(text if text.isascii() else text.translate(self.letters))])
            else:
                ids.append(())
                others.append((place, word))
        for first in range(0, len(others), WORDS_AT_ONCE):
            part = others[first:first + WORDS_AT_ONCE]
            encoded = self.tokenizer.encode_batch_fast([word for _, word in part], add_special_tokens=False)
            for (place, _), found in zip(part, encoded):
                ids[place] = found.ids
        return _lists(ids)

    def _places(self, words: pa.StringArray) -> pa.Array:
        """Where each of some distinct words is among the remembered ones; new ones are encoded once and added."""
        found = pc.index_in(words, value_set=self.words)
        if found.null_count:
            new = words.filter(found.is_null())
            places = np.where(found.is_null(), len(self.words) - 1 + np.cumsum(found.is_null()), found.fill_null(0))
            self.words, self.ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, self.once(new)])
            return pa.array(places)
        return found

    def _distinct(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of distinct words, each made of those of its stem and of its marks."""
        if len(self.words) > len(self.table[0]) + REMEMBERED_WORDS:
            self.words, self.ids = self.table
        stems, marks = (part.dictionary_encode() for part in split_marks(words))
        places = [self._places(part.dictionary).take(part.indices).to_numpy() for part in (stems, marks)]
        parts = self.ids.take(pa.array(np.stack(places, axis=1).ravel()))
        return pa.ListArray.from_arrays(parts.offsets.take(pa.array(np.arange(len(words) + 1) * 2)), parts.values)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text: split into words, encode the distinct ones, take their ids by position."""
        words = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
        coded = words.flatten().dictionary_encode()
        if not len(coded):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        ids = self._distinct(coded.dictionary).take(coded.indices)
        bounds = words.offsets.to_numpy()
        return pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy()[bounds - bounds[0]]), ids.values)


_worker: dict = {}


def worker_encoder(shared: Broadcast) -> WordEncoder:
    """This Python worker's encoder for a broadcast ``(definition, table)``, kept from task to task.

    The one before it is let go first, so that a worker never holds two.
    """
    definition, table = shared.value
    if "encoder" not in _worker or _worker["table"] is not table or _worker["definition"] != definition:
        _worker.clear()
        _worker.update(definition=definition, table=table, encoder=WordEncoder(definition, table))
    return _worker["encoder"]


def slices(batch: pa.RecordBatch, column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``size`` bytes of text, one row at least."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + size, "right")))
        yield batch.slice(first, last - first)
        first = last


def _encode(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    encoder = worker_encoder(shared)
    for batch in batches:
        for part in slices(batch, 1):
            yield pa.record_batch([part.column(0), encoder.encode(part.column(1))], names=["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], pieces: Broadcast) -> Iterator[pa.RecordBatch]:
    table = pa.array(pieces.value, pa.string())
    for batch in batches:
        ids = batch.column(1).fill_null([]) if batch.column(1).null_count else batch.column(1)
        found = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(pc.list_value_length(ids).to_numpy())], pa.int32()),
                                         table.take(ids.flatten()))
        yield pa.record_batch([batch.column(0), ids, pc.binary_join(found, " ")], names=["doc_id", "ids", "text"])


def _round_trip(batches: Iterator[pa.RecordBatch], shared: Broadcast, pieces: Broadcast) -> Iterator[pa.RecordBatch]:
    return _decode(_encode(batches, shared), pieces)


def _encode_words(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    encoder = worker_encoder(shared)
    for batch in batches:
        yield pa.record_batch([batch.column(0), encoder.once(batch.column(0))], names=["word", "ids"])


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def word_table(docs: DataFrame, definition: str, size: int = TABLE_WORDS) -> WordIds:
    """The ids of the most frequent words, at most ``size`` of them, each encoded once.

    Words are counted over all texts. The table takes those above the lowest power of two that fits
    the size, so that no sort of all words is needed.
    """
    words = docs.select(F.explode(F.split(F.lower("text"), r"[.,]?[\x20\x09-\x0D]+")).alias("word"))
    counts = saved(words.where("length(word) BETWEEN 1 AND " + str(LONGEST_TABLE_WORD) + " AND NOT contains(word, '<|')")
                   .groupBy("word").count().where("count > 1"), "words")
    sizes = counts.groupBy(F.floor(F.log2("count")).cast("int").alias("power")).count().orderBy(F.desc("power")).collect()
    total, least = 0, 1 << 62
    for power, n in sizes:
        total += n
        if total > size:
            break
        least = 1 << power
    shared = docs.sparkSession.sparkContext.broadcast((definition, None))
    rows = counts.where(F.col("count") >= least).select("word").mapInArrow(partial(_encode_words, shared=shared), "word string, ids array<int>")
    table = rows.toArrow().combine_chunks()
    words, ids = (table.column(i).combine_chunks() if table.num_rows else pa.array([], t) for i, t in enumerate((pa.string(), pa.list_(pa.int32()))))
    return words, ids.cast(pa.list_(pa.int32()))


def _shared_encoder(docs: DataFrame, tokenizer_file: str | None, table_words: int) -> tuple[Broadcast, Broadcast]:
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    pieces = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    table = word_table(docs, definition, table_words) if table_words else None
    context = docs.sparkSession.sparkContext
    return context.broadcast((definition, table)), context.broadcast(pieces)


def encode_texts(docs: DataFrame, tokenizer_file: str | None = None, table_words: int = TABLE_WORDS) -> DataFrame:
    """``doc_id, ids`` for each row of ``docs(doc_id, text)``: the ids the tokenizer gives the whole text.

    The tokenizer must be one that drops white space, lowers case and marks word ends. A null, empty or
    blank text has no ids. Rows are taken one by one, so repeated or null ids do no harm; other columns
    are ignored.
    """
    shared, _ = _shared_encoder(docs, tokenizer_file, table_words)
    return in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_encode, shared=shared), "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id, ids, text`` for each row of ``encoded(doc_id, ids)``: its pieces, joined by spaces.

    Each id is joined to its piece in the vocabulary. No ids, or null, give an empty text.
    """
    _, pieces = _shared_encoder(encoded, tokenizer_file, 0)
    return in_small_batches(encoded).select("doc_id", "ids").mapInArrow(partial(_decode, pieces=pieces), "doc_id long, ids array<int>, text string")


def round_trip(docs: DataFrame, tokenizer_file: str | None = None, table_words: int = TABLE_WORDS) -> DataFrame:
    """``encode_texts`` and ``decode_ids`` in one pass: ``doc_id, ids, text`` with the decoded text."""
    shared, pieces = _shared_encoder(docs, tokenizer_file, table_words)
    return in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_round_trip, shared=shared, pieces=pieces), "doc_id long, ids array<int>, text string")
