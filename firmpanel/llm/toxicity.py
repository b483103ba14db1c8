"""Toxic documents by a weighted lexicon.

Texts are folded first: letters of other scripts that look Latin, accents, and digits or signs put in
place of letters all become plain letters. An Aho-Corasick automaton then finds every lexicon entry at
the start of a word in one pass. Hits inside an exception phrase do not count. The sum of weights is
divided by the text's length, and a calibration table turns it into a probability.

The lexicon is learned from labelled documents: word beginnings, and short words as a whole, that a far
larger share of toxic texts than of others holds, weighted by the logarithm of that ratio. Chance must
hardly explain the difference; some clean texts with an insult do no harm. For this, texts count once for
each different word that follows the entry: what merely comes with copies of one toxic text fails.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from firmpanel.llm.labelled import labelled_sample
from firmpanel.session import in_small_batches

SAMPLE_ROWS = 20_000
# Letters of a word beginning; a shorter word counts as a whole, with the space after it.
SHORTEST, LONGEST = 4, 12
CHANCE = 1e-6
LEAST_TEXTS = 3
LEAST_WEIGHT = 2.0

# Letters of other scripts and the Latin letter each looks like.
HOMOGLYPHS = {"а": "a", "в": "b", "е": "e", "з": "e", "і": "i", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
              "у": "y", "х": "x", "ѕ": "s", "ј": "j", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
              "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ß": "s", "ø": "o", "æ": "a", "œ": "o"}
# Digits and signs used in place of letters.
SUBSTITUTIONS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
# Harmless phrases that hold a word which is an insult elsewhere.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "pond scum", "soap scum", "sore loser")


class _Folding(dict):
    """A translation table that works out each character when it is first met; marks become spaces."""

    def __missing__(self, code: int) -> str | None:
        char = chr(code).lower()
        base = unicodedata.normalize("NFKD", char)[:1] or " "
        if unicodedata.combining(chr(code)) or code in (0xAD, 0x200B, 0x200C, 0x200D, 0xFEFF):
            folded = None
        else:
            folded = HOMOGLYPHS.get(char) or HOMOGLYPHS.get(base) or (base.lower() if base.isalnum() or base in SUBSTITUTIONS else " ")
        self[code] = folded
        return folded


_FOLDING = _Folding()
_SUBSTITUTED = str.maketrans(SUBSTITUTIONS)
# Words with a letter and with a digit or sign that may stand for one.
_MIXED = re.compile(r"(?<!\S)(?=\S*[^\W\d_])[^\s013457@$]*[013457@$]\S*")


def fold(text: str) -> str:
    """The text in plain lower-case letters, other signs as spaces; digits stand for letters only in words that have a letter."""
    return _MIXED.sub(lambda word: word[0].translate(_SUBSTITUTED), text.translate(_FOLDING))


@dataclass
class ToxicityModel:
    """Word beginnings with weights, exception phrases, and the calibration of weight per length."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    density: list[float] = field(default_factory=lambda: [0.0, 1.0])
    probability: list[float] = field(default_factory=lambda: [0.0, 1.0])

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            for ending in (" ", "s "):
                found.add_word(f" {fold(phrase)}{ending}", (len(phrase + ending), 0.0))
        for word, weight in self.weights.items():
            found.add_word(f" {word}", (len(word), weight))
        found.make_automaton()
        return found if len(found) else None


def weight_density(text: str, automaton: ahocorasick.Automaton | None) -> float:
    """The weight of lexicon entries per hundred words, on a logarithmic scale."""
    if automaton is None:
        return 0.0
    folded = f" {fold(text)} "
    hits, safe = {}, []
    for end, (length, weight) in automaton.iter(folded):
        if weight:
            hits[end - length] = max(weight, hits.get(end - length, 0.0))
        else:
            safe.append((end - length, end - 1))
    total = sum(w for at, w in hits.items() if not any(a <= at <= b for a, b in safe))
    return float(np.log1p(100 * total / folded.count(" "))) if total else 0.0


def _words(text: str, exceptions: tuple[str, ...]) -> list[str]:
    """The folded words of a text without its exception phrases."""
    folded = fold(text)
    if exceptions:
        folded = re.sub(rf"(?<!\S)(?:{'|'.join(re.escape(fold(e)) for e in exceptions)})s?(?!\S)", " ", folded)
    return folded.split()


def _beginnings(word: str) -> list[str]:
    return [word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1)] or [f"{word} "]


def _count(batches: Iterator[pa.RecordBatch], exceptions: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and how many other texts of this task each word beginning occurs."""
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for batch in batches:
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[label].update({b for word in set(_words(text, exceptions)) for b in _beginnings(word)})
    for label, own in enumerate(counts):
        n, none = pa.array(list(own.values()), pa.int64()), pa.array(np.zeros(len(own), np.int64))
        yield pa.record_batch([pa.array(list(own), pa.string()), *((n, none) if label else (none, n))], names=["word", "toxic", "clean"])


def _densities(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    automaton = model.automaton()
    for batch in batches:
        found = [weight_density(t or "", automaton) for t in batch.column(1).to_pylist()]
        yield pa.record_batch([batch.column(0), pa.array(found, pa.float64())], names=["doc_id", "density"])


def _by_chance(toxic: int, clean: int, share: float) -> bool:
    """Whether chance may explain that so many of the texts with a word are toxic, by Chernoff's bound."""
    found = toxic / max(1, toxic + clean)
    if found <= share:
        return True
    return toxic * np.log(found / share) + (clean * np.log((1 - found) / (1 - share)) if clean else 0.0) < -np.log(CHANCE)


def _weight(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    """The logarithm of the ratio of rates in toxic and in clean texts; 0 if it is small or due to chance."""
    weight = np.log((max(0, toxic) + 0.5) / (n_toxic + 1)) - np.log((max(0, clean) + 0.5) / (n_clean + 1))
    share = (n_toxic + 1) / (n_toxic + n_clean + 2)
    return 0.0 if weight <= LEAST_WEIGHT or _by_chance(max(0, toxic), max(0, clean), share) else float(weight)


def _marks(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Weights of the word beginnings that mark toxic texts; of nested ones the longest that loses little.

    A beginning that marks nothing beyond what its most frequent continuation does gives way to that one.
    """
    weights = {word: weight for word, n in toxic.items() if (weight := _weight(n, clean.get(word, 0), n_toxic, n_clean))}
    longer: dict[str, str] = {}
    for word in weights:
        if toxic[word] > toxic.get(longer.get(word[:-1], ""), 0):
            longer[word[:-1]] = word

    def stands(word: str) -> bool:
        if not (after := longer.get(word)):
            return True
        rest = toxic[word] - toxic[after], clean.get(word, 0) - clean.get(after, 0)
        return toxic[after] < 0.9 * toxic[word] and _weight(*rest, n_toxic, n_clean) > 0

    exact = {w: v for w, v in weights.items() if stands(w)}
    return {w: v for w, v in exact.items() if not any(w[:n] in exact for n in range(SHORTEST, len(w)))}


def _settings(batches: Iterator[pa.RecordBatch], only: frozenset[str], exceptions: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """Each entry of ``only`` that begins a word, with the word after its first place in each text."""
    found = set()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            words = _words(text, exceptions)
            first: dict[str, str] = {}
            for word, after in zip(words, [*words[1:], ""]):
                for entry in only.intersection(_beginnings(word)):
                    first.setdefault(entry, after)
            found.update(first.items())
    words, after = zip(*found) if found else ((), ())
    yield pa.record_batch([pa.array(words, pa.string()), pa.array(after, pa.string())], names=["word", "after"])


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE_ROWS,
                       exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learn the lexicon and its calibration from the texts of about ``sample`` labelled rows.

    An entry must stand in so many settings that chance would hardly put them all in toxic texts. Without
    toxic texts the lexicon is empty and every score the same.
    """
    rows = labelled_sample(in_small_batches(docs), labels, label, sample)
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    share = (n_toxic + 1) / (n_toxic + n_clean + 2)

    counts = rows.select("label", "text").mapInArrow(partial(_count, exceptions=exceptions), "word string, toxic long, clean long")
    counts = counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") >= LEAST_TEXTS)
    # Only beginnings that are frequent enough in toxic texts for a weight come to the Spark driver.
    ratio = (F.col("toxic") + 0.5) * (n_clean + 1) / ((F.col("clean") + 0.5) * (n_toxic + 1))
    found = counts.where(ratio > float(np.exp(LEAST_WEIGHT)) * (1 - 1e-9)).toArrow()
    words = found.column(0).to_pylist()
    toxic, clean = (dict(zip(words, found.column(i).to_pylist())) for i in (1, 2))
    weights = _marks(toxic, clean, n_toxic, n_clean)
    settings = rows.where("label = 1").select("text").mapInArrow(
        partial(_settings, only=frozenset(weights), exceptions=exceptions), "word string, after string")
    varied = settings.groupBy("word").agg(F.count_distinct("after").alias("n")).collect()
    entries = sorted((r.word for r in varied if not _by_chance(r.n, clean.get(r.word, 0), share)), key=lambda w: (-toxic[w], w))
    model = ToxicityModel({w: weights[w] for w in entries}, exceptions)

    found = rows.select(F.col("label").cast("long"), "text").mapInArrow(partial(_densities, model=model), "doc_id long, density double").toArrow()
    labels_found, density = (found.column(i).to_numpy() for i in (0, 1))
    order = np.argsort(density, kind="stable")
    some = order[density[order] > 0]
    parts = [order[density[order] == 0], *(i for i in np.array_split(some, 10) if len(i))]
    model.density = [float(density[p].mean()) if len(p) else 0.0 for p in parts]
    model.probability = np.maximum.accumulate([(labels_found[p].sum() + share) / (len(p) + 1) for p in parts]).tolist()
    return model


def _probability(texts: pa.Array, automaton: ahocorasick.Automaton | None, model: ToxicityModel) -> np.ndarray:
    density = np.array([weight_density(t or "", automaton) for t in texts.to_pylist()], float)
    # Any hit at all counts as the lightest group of hits does; more of them break ties.
    score = np.interp(density, model.density[1:], model.probability[1:]) if len(model.density) > 1 else np.full(len(density), model.probability[0])
    score = np.where(density > 0, score, model.probability[0])
    return score + 1e-6 * np.tanh(density) * (1 - score)


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    automaton = model.automaton()
    for batch in batches:
        yield pa.record_batch([batch.column(0), pa.array(_probability(batch.column(1), automaton, model), pa.float64())], names=["doc_id", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for each row of ``docs(doc_id, text)``: how likely the text is toxic, from 0 to 1.

    A null or empty text has no hits and the lowest score. Rows are taken one by one; other columns are
    ignored.
    """
    return in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_score, model=model), "doc_id long, score double")


def _drop(batches: Iterator[pa.RecordBatch], model: ToxicityModel, threshold: float) -> Iterator[pa.RecordBatch]:
    automaton = model.automaton()
    for batch in batches:
        yield batch.filter(pa.array(_probability(batch.column("text"), automaton, model) < threshold))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below ``threshold``, with all their columns."""
    docs = in_small_batches(docs).withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(partial(_drop, model=model, threshold=threshold), docs.schema)
