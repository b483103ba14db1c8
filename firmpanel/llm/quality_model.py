"""Text quality by a generalised additive model with pairwise interactions.

Every feature is cut into bins. Boosting goes round the features in turn; each step fits a tree of at
most three cuts to what is still unexplained and adds a little of it to the feature's lookup table. The
pairs of features that explain most of the rest get tables of their own in the same way. A score is the
sum of one table entry per feature and pair, so it can be read off and explained entry by entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from firmpanel.llm.labelled import labelled_sample
from firmpanel.llm.text_statistics import features, text_statistics

SAMPLE_ROWS = 20_000
BINS = 32
COARSE = 4
ROUNDS = 150
PAIRS = 6
RATE = 0.1
LEAST_WEIGHT = 2.0


@dataclass
class AdditiveModel:
    """Bin edges and tables; a pair's table is over bins ``COARSE`` times as wide."""

    names: list[str]
    edges: list[np.ndarray]
    base: float
    tables: np.ndarray                              # features x bins
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, "right") for e, v in zip(self.edges, values.T)]) if len(values) else \
            np.zeros((len(self.names), 0), np.int64)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of feature values."""
        bins = self.bins(values)
        total = self.base + sum(t[b] for t, b in zip(self.tables, bins))
        total = total + sum(t[bins[i] // COARSE, bins[j] // COARSE] for i, j, t in self.pairs)
        return 1 / (1 + np.exp(-total))


def _cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The cut of a row of bins that explains most, and what it explains."""
    g, h = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    rest_g, rest_h = gradient.sum() - g, weight.sum() - h
    gain = g ** 2 / (h + 1) + rest_g ** 2 / (rest_h + 1) - gradient.sum() ** 2 / (weight.sum() + 1)
    gain = np.where((h >= LEAST_WEIGHT) & (rest_h >= LEAST_WEIGHT), gain, 0)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow tree over a row of bins: the value of each bin."""
    gain, at = _cut(gradient, weight) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(gradient), gradient.sum() / (weight.sum() + 1))
    return np.concatenate([_tree(gradient[:at], weight[:at], depth - 1), _tree(gradient[at:], weight[at:], depth - 1)])


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A cut of the first feature and one of the second on either side; what it explains and its table."""
    best = (0.0, np.zeros_like(gradient))
    for at in range(1, len(gradient)):
        gain, rows = 0.0, []
        for part in (slice(0, at), slice(at, None)):
            g, h = gradient[part].sum(0), weight[part].sum(0)
            rows.append(np.broadcast_to(_tree(g, h, 1), gradient[part].shape))
            gain += _cut(g, h)[0]
        if gain > best[0]:
            best = gain, np.concatenate(rows)
    return best


def fit_additive_model(names: list[str], values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit on rows of feature values and 0/1 labels; without rows, or with one label only, scores are constant."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) if len(v) else np.zeros(0) for v in values.T]
    model = AdditiveModel(names, edges, float(np.log(share / (1 - share))), np.zeros((len(names), BINS)), [])
    bins = model.bins(values)
    total = np.full(len(labels), model.base)

    def rest() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for table, own in zip(model.tables, bins):
            gradient, weight = rest()
            step = RATE * _tree(np.bincount(own, gradient, BINS), np.bincount(own, weight, BINS))
            table += step
            total += step[own]

    side = BINS // COARSE
    cells = {(i, j): bins[i] // COARSE * side + bins[j] // COARSE for i, j in combinations(range(len(names)), 2)}

    def pair_step(cell: np.ndarray) -> tuple[float, np.ndarray]:
        gradient, weight = rest()
        return _pair_tree(*(np.bincount(cell, x, side * side).reshape(side, side) for x in (gradient, weight)))

    gains = {pair: pair_step(cell)[0] for pair, cell in cells.items()}
    model.pairs = [(*pair, np.zeros((side, side))) for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]]
    for _ in range(ROUNDS // 3):
        for i, j, table in model.pairs:
            step = RATE * pair_step(cells[i, j])[1]
            table += step
            total += step.ravel()[cells[i, j]]
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on the texts of about ``sample`` rows of ``labels(doc_id, label)``; only their counts reach the driver."""
    rows = text_statistics(labelled_sample(docs, labels, label, sample), "label").select(
        F.col("doc_id").alias("label"), *[c.alias(n) for n, c in features().items()]).toPandas()
    return fit_additive_model(list(features()), rows[list(features())].to_numpy(float), rows["label"].to_numpy(float))


def _score(batches: Iterator[pa.RecordBatch], model: AdditiveModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.stack([batch.column(n).to_numpy() for n in model.names], axis=1)
        yield pa.record_batch([batch.column(0), pa.array(model.score(values), pa.float64())], names=["doc_id", "score"])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id, score`` for each row of ``docs(doc_id, text)``: how likely label 1 is, from 0 to 1.

    A null or empty text is scored by its zero counts. Rows are taken one by one; other columns are ignored.
    """
    rows = text_statistics(docs).select("doc_id", *[c.alias(n) for n, c in features().items()])
    return rows.mapInArrow(partial(_score, model=model), "doc_id long, score double")
