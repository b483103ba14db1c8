"""Removal of passages that occur more than once, by seed and extend.

A window is a run of ``window`` words of one document. Winnowing picks a seed in each window: the
``seed`` consecutive words with the smallest hash, the rightmost at ties. The choice depends on the
window's words alone, so two equal windows hold the same seed at the same place, and documents need
to be joined on seeds only.

Neighbouring windows that share a seed form a stretch. The words of the whole stretch are the seed
extended both ways as far as its windows go. Stretches that are equal throughout are found by one
aggregation. Where a seed occurs in differing surroundings, one copy of each surrounding is cut into
its single windows, which shows how far the repeats reach. What is removed is the union of the
repeated windows, that is every maximal repeat of at least ``window`` words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from firmpanel.llm.tables import packed, saved, unpacked
from firmpanel.llm.word_arrays import Block, blocks, run_hashes

SEED_WORDS = 8


def rightmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values the place of the smallest, the rightmost one at ties."""
    place, span = np.arange(len(values)), 1
    while 2 * span <= width:
        left, right = place[:-span], place[span:]
        place, span = np.where(values[right] <= values[left], right, left), 2 * span
    if span < width:
        left, right = place[:len(place) - (width - span)], place[width - span:]
        place = np.where(values[right] <= values[left], right, left)
    return place


def _stretches(block: Block, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Per stretch of windows with one seed: document in the block, first window, windows, seed hash, stretch hash."""
    hashes = block.word_hashes()
    none = np.zeros(0, np.int64)
    if len(hashes) < window:
        return none, none, none, none, none
    seeds = run_hashes(hashes, np.arange(len(hashes) - seed + 1), seed)
    chosen = rightmost_minima(seeds, window - seed + 1)
    owner = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.bounds))
    inside = owner[:len(chosen)] == owner[window - 1:]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (chosen[1:] != chosen[:-1])
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | (chosen[1:] != chosen[:-1])
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    count, at = last - first + 1, chosen[first]
    whole = run_hashes(hashes, first, count + window - 1) + (at - first).astype(np.uint64)
    return owner[first], first - block.bounds[owner[first]], count, seeds[at].view(np.int64), whole.view(np.int64)


def _seeds(batches: Iterator[pa.RecordBatch], window: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            owner, first, count, seeds, whole = _stretches(block, window, seed)
            yield pa.record_batch([batch.column(0).take(pa.array(owner + block.first)), pa.array(first, pa.int32()),
                                   pa.array(count, pa.int32()), pa.array(seeds), pa.array(whole)],
                                  names=["doc_id", "first", "n", "seed", "stretch"])


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the single windows of the asked stretches."""
    for batch in batches:
        asked = batch.column(2).to_pylist()
        for block in blocks(unpacked(batch.column(1))):
            hashes = block.word_hashes()
            places, rows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i, begin in enumerate(block.bounds[:-1].tolist(), block.first):
                last = int(block.bounds[i - block.first + 1]) - begin - window
                for part in asked[i]:
                    place = np.arange(part["first"], min(part["first"] + part["n"], last + 1)) + begin
                    places.append(place)
                    rows.append(np.full(len(place), i))
            place, row = np.concatenate(places), np.concatenate(rows)
            yield pa.record_batch([batch.column(0).take(pa.array(row)), pa.array((place - block.bounds[row - block.first]).astype(np.int32)),
                                   pa.array(run_hashes(hashes, place, window).view(np.int64))],
                                  names=["doc_id", "first", "hash"])


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each text without the words that its repeated windows cover."""
    for batch in batches:
        repeats = batch.column(2).to_pylist()
        words_in, removed, kept_texts = [], [], []
        for text, parts in zip(unpacked(batch.column(1)).to_pylist(), repeats):
            words = text.encode().split()
            words_in.append(len(words))
            if parts:
                steps = np.zeros(len(words) + 1, np.int64)
                first = np.array([p["first"] for p in parts])
                last = first + np.array([p["n"] for p in parts]) + window - 1
                np.add.at(steps, np.minimum(first, len(words)), 1)
                np.add.at(steps, np.minimum(last, len(words)), -1)
                keep = np.cumsum(steps[:-1]) == 0
                words = [w for w, k in zip(words, keep.tolist()) if k]
            removed.append(words_in[-1] - len(words))
            kept_texts.append(b" ".join(words))
        yield pa.record_batch([batch.column(0), pa.array(words_in, pa.int64()), pa.array(removed, pa.int64()),
                               pa.array(kept_texts, pa.binary()).cast(pa.string())],
                              names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = 50, seed: int = SEED_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for each row of ``docs(doc_id, text)``.

    Every word covered by a window whose words also start at another place, in any document, is
    removed; all copies go. Repeats are judged on the texts as given, not on what is left of them.
    The kept words are joined by single spaces. A null or empty text has no words and an empty kept
    text; one with fewer than ``window`` words stays whole. Rows that repeat an id each lose the places
    found in any of them. A row without an id stays whole and is no copy of anything. Other columns are
    ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    stretches = saved(texts.where("doc_id IS NOT NULL").mapInArrow(partial(_seeds, window=window, seed=seed),
                                       "doc_id long, first int, n int, seed long, stretch long"), "stretches")
    kinds = saved(stretches.groupBy("seed", "stretch").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "n")).alias("one")), "kinds")
    whole = stretches.join(kinds.where("copies > 1").select("seed", "stretch"), ["seed", "stretch"], "left_semi") \
        .select("doc_id", "first", "n")
    mixed = kinds.groupBy("seed").agg(F.count("*").alias("_kinds")).where("_kinds > 1").select("seed")
    asked = (kinds.join(mixed, "seed", "left_semi").select("one.*")
             .groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("parts")))
    windows = saved(packed(texts).join(asked, "doc_id").select("doc_id", "body", "parts")
                    .mapInArrow(partial(_windows, window=window), "doc_id long, first int, hash long"), "windows")
    again = windows.groupBy("hash").agg(F.count("*").alias("_n")).where("_n > 1").select("hash")
    single = windows.join(again, "hash", "left_semi").select("doc_id", "first", F.lit(1).alias("n"))
    repeats = whole.union(single).groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("parts"))
    return (packed(texts).join(repeats, "doc_id", "left").select("doc_id", "body", "parts")
            .mapInArrow(partial(_cut, window=window), "doc_id long, n_words long, n_removed long, kept_text string"))
