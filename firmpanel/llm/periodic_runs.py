"""Words that repeat in a fixed period, such as menus or phrases copied over and over, by a dictionary of basic factors.

A basic factor is a run of ``2**k`` neighbouring words. Each one that occurs again gets a number, equal for equal
factors: for single words that of the word, then that of the pair of halves. Where a text has period ``p``, a factor of at least ``p``
words occurs again exactly ``p`` words on, so its next occurrence ends within twice its length. Neighbouring places with
the same distance to the next occurrence form a progression and propose that distance as a period. The progression,
extended by the factor after it, is the whole run. A run shows at every length from its period on; it is taken at the
first, so that none comes twice.

Many texts are handled at once, with a word of its own between any two, so that short ones cost little.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from firmpanel.llm.word_bpe import slices

_RUN = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("period", pa.int32())])


def _occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each factor, and how far its next occurrence is, 0 if there is none.

    Equal keys are equal factors. A factor that occurs once gets -1, as does a key of -1: no longer one around it can
    occur again.
    """
    places = np.flatnonzero(keys >= 0)
    order = places[np.argsort(keys[places], kind="stable")]
    again = keys[order[1:]] == keys[order[:-1]]
    distance, names = np.zeros(len(keys), np.int64), np.full(len(keys), -1, np.int64)
    distance[order[:-1][again]] = (order[1:] - order[:-1])[again]
    shared = np.r_[False, again] | np.r_[again, False] if len(order) else again
    names[order[shared]] = np.cumsum(np.r_[False, ~again])[shared]
    return names, distance


def find_runs(words: np.ndarray, longest: int, least_length: int, least_repeats: int) -> np.ndarray:
    """``start, length, period`` of each run in a sequence of word numbers, by start and period.

    A run is a stretch with smallest period ``p`` of at least ``least_length`` words and ``least_repeats * p``, which no
    neighbouring word extends. ``longest`` bounds the words of a run; there must be three repeats at least.
    """
    found, size, keys = [np.zeros((0, 3), np.int64)], 1, words
    while size // 2 + 1 <= longest // least_repeats and len(keys):
        names, distance = _occurrences(keys)
        distance[(distance <= size // 2) | (distance > size)] = 0
        edges = np.flatnonzero(np.diff(distance, prepend=0, append=0))
        begin, end = edges[:-1], edges[1:]
        period = distance[begin]
        length = end - begin + size - 1 + period
        whole = (period > 0) & (length >= np.maximum(least_length, least_repeats * period))
        found.append(np.stack([begin, length, period], axis=1)[whole])
        first, second = names[:-size], names[size:]
        keys, size = np.where((first >= 0) & (second >= 0), first * len(words) + second, -1), 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _separated(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The word numbers of all texts with a number of its own after each text, where each text starts, and the words."""
    split = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
    flat = split.flatten()
    filled = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    offsets = split.offsets.to_numpy()
    bounds = np.r_[0, np.cumsum(filled)][offsets - offsets[0]]
    words = flat.filter(pa.array(filled))
    coded = words.dictionary_encode()
    names = np.full(len(words) + len(texts), -1, np.int64)
    names[np.arange(len(words)) + np.repeat(np.arange(len(texts)), np.diff(bounds))] = coded.indices.to_numpy(zero_copy_only=False)
    names[names < 0] = len(coded.dictionary) + np.arange(len(texts))
    return names, bounds, words


def _collapse(batches: Iterator[pa.RecordBatch], least_length: int, least_repeats: int) -> Iterator[pa.RecordBatch]:
    for part in (p for batch in batches for p in slices(batch, 1, 1 << 19)):
        names, bounds, words = _separated(part.column(1))
        counts = np.diff(bounds)
        runs = find_runs(names, int(counts.max(initial=0)), least_length, least_repeats)
        places = bounds[:-1] + np.arange(len(counts))
        owner = np.searchsorted(places, runs[:, 0], "right") - 1
        steps = np.zeros(len(names) + 1, np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
        kept = np.delete(np.cumsum(steps)[:-1] == 0, bounds[1:] + np.arange(len(counts)))
        left = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(kept)][bounds], pa.int32()), words.filter(pa.array(kept)))
        spans = pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in (runs[:, 0] - places[owner], runs[:, 1], runs[:, 2])], fields=list(_RUN))
        yield pa.record_batch(
            [part.column(0), pa.array(counts, pa.int64()),
             pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(counts) + 1)), pa.int32()), spans),
             pc.binary_join(left, " ")], names=["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, least_length: int = 6, least_repeats: int = 4) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for each row of ``docs(doc_id, text)``.

    ``runs`` holds ``(start, length, period)`` of each run in words from 0, by start and period: a stretch whose words
    repeat every ``period`` words, ``least_repeats`` times and ``least_length`` words at least, and which cannot be
    longer. ``collapsed`` is the text without the words that any run repeats, so that one period is left of it, with
    single spaces. Words are runs of characters other than ASCII white space and count as equal only if they are
    identical. A null, empty or blank text has no runs and collapses to an empty text. Rows are taken one by one, so
    repeated or null ids do no harm; other columns are ignored.
    """
    if least_repeats < 3:
        raise ValueError("a period must occur three times at least, or factors miss it")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_collapse, least_length=least_length, least_repeats=least_repeats),
        "doc_id long, n_words long, runs array<struct<start:int,length:int,period:int>>, collapsed string")
