"""Web addresses to keep or to leave out: rules for hosts and paths, and a language model for the rest.

Rules name a host and the beginning of a path. They judge every address that they fit, and these verdicts teach two
character models, one of allowed and one of blocked addresses. A model gives each character a probability after the
characters before it: contexts of zero to ``ORDER`` characters are mixed, each weighted by how often it was seen and how
varied its followers were (Witten-Bell smoothing). The mean difference of the logarithms per character, compared with a
threshold, judges the addresses that no rule fits. The threshold is calibrated on addresses the models have not seen.

Addresses are written in an alphabet of 40 signs, so that the counts of all contexts fit an array of fixed size however
many addresses are counted. Counting covers every address that a rule judges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from firmpanel.llm.word_arrays import text_bytes

ORDER = 3
SIGNS = 40
# Every tenth address, by a hash of its text, serves to calibrate the threshold.
CALIBRATION = 10
_BINS, _WIDEST = 4001, 10.0

# The sign of each byte: 0 ends an address, 1 stands for all bytes without a sign of their own.
_SIGN = np.ones(256, np.int64)
for _sign, _char in enumerate(b"abcdefghijklmnopqrstuvwxyz0/.-_?=&%#:+", 2):
    _SIGN[_char] = _sign
_SIGN[65:91] = _SIGN[97:123]
_SIGN[48:58] = _SIGN[48]


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` for a host with all its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass
class UrlModel:
    """The gain in log-likelihood as an allowed address for each context and next sign, and the least mean gain to allow."""

    gains: np.ndarray
    threshold: float


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of an address; both empty without a ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest of the rules that fit, by name, as a struct of ``name`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _contexts(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each sign of each address with the ``ORDER`` signs before it as one number, and where each address starts.

    The scheme is left out. An end sign follows each address; before its start there are only end signs.
    """
    data, offsets = text_bytes(urls)
    lengths = np.diff(offsets) + ORDER + 1
    starts = np.r_[0, np.cumsum(lengths)]
    signs = np.zeros(int(starts[-1]), np.int64)
    own = np.arange(offsets[-1] - offsets[0]) + np.repeat(starts[:-1] + ORDER - (offsets[:-1] - offsets[0]), np.diff(offsets))
    signs[own] = _SIGN[data[offsets[0]:offsets[-1]]]
    numbers = np.zeros(len(signs), np.int64)
    for back in range(ORDER + 1):
        numbers[back:] += signs[:len(signs) - back] * SIGNS ** back
    inside = np.ones(len(signs), bool)
    inside[(starts[:-1, None] + np.arange(ORDER)).ravel()] = False
    return numbers[inside], starts - ORDER * np.arange(len(starts))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each context and sign occurs in this task's allowed and blocked addresses."""
    totals = np.zeros((2, SIGNS ** (ORDER + 1)), np.int64)
    for batch in batches:
        numbers, starts = _contexts(batch.column(1))
        blocked = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), np.diff(starts))
        for kind in (0, 1):
            part = np.unique(numbers[blocked == kind], return_counts=True)
            totals[kind, part[0]] += part[1]
    seen = np.flatnonzero(totals.any(axis=0))
    yield pa.record_batch([pa.array(seen), *(pa.array(t[seen]) for t in totals)], names=["context", "allowed", "blocked"])


def _log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """The smoothed log-probability of each sign after each context of ``ORDER`` signs."""
    mixed = np.full((1, SIGNS), 1 / SIGNS)
    for order in range(ORDER + 1):
        own = counts.reshape(-1, SIGNS ** order, SIGNS).sum(axis=0).astype(float)
        # Without its earliest sign, a context is one of the shorter ones, which come in the same order for each such sign.
        shorter = np.tile(mixed, (len(own) // len(mixed), 1))
        varied = np.count_nonzero(own, axis=1)[:, None]
        mixed = np.where(varied > 0, (own + varied * shorter) / np.maximum(own.sum(axis=1)[:, None] + varied, 1), shorter)
    return np.log(mixed).ravel()


def _mean_gains(urls: pa.Array, gains: np.ndarray) -> np.ndarray:
    numbers, starts = _contexts(urls)
    sums = np.r_[0.0, np.cumsum(gains[numbers])]
    return (sums[starts[1:]] - sums[starts[:-1]]) / np.diff(starts)


def _bins(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many allowed and blocked addresses of this task have each mean gain, rounded."""
    totals = np.zeros((2, _BINS), np.int64)
    for batch in batches:
        places = np.rint((np.clip(_mean_gains(batch.column(1), gains), -_WIDEST, _WIDEST) / _WIDEST + 1) / 2 * (_BINS - 1)).astype(int)
        np.add.at(totals, (batch.column(0).to_numpy(zero_copy_only=False).astype(int), places), 1)
    seen = np.flatnonzero(totals.any(axis=0))
    yield pa.record_batch([pa.array(seen), *(pa.array(t[seen]) for t in totals)], names=["context", "allowed", "blocked"])


def _threshold(allowed: np.ndarray, blocked: np.ndarray) -> float:
    """The mean gain at which the shares of wrongly judged addresses of both kinds have the least sum; 0 without both kinds."""
    if not allowed.any() or not blocked.any():
        return 0.0
    wrong = np.r_[0, np.cumsum(allowed)] / allowed.sum() + 1 - np.r_[0, np.cumsum(blocked)] / blocked.sum()
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    edges = (np.arange(_BINS + 1) - 0.5) / (_BINS - 1) * 2 * _WIDEST - _WIDEST
    # Of equally good thresholds the one in the middle of the widest gap that holds the first.
    last = best[np.flatnonzero(np.diff(best, append=_BINS + 9) > 1)[0]]
    return float((edges[best[0]] + edges[last]) / 2)


def fit_url_model(urls: DataFrame) -> UrlModel:
    """Learn from ``urls(url, blocked)``, all of them; rows with a null in either column teach nothing.

    Without addresses of both kinds, no address is told from another and all are allowed.
    """
    rows = urls.where("url IS NOT NULL AND blocked IS NOT NULL").select(F.col("blocked").cast("int").alias("blocked"), _written("url").alias("url"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION)) == 0

    def total(rows: DataFrame, count: Callable, size: int) -> np.ndarray:
        found = rows.mapInArrow(count, "context long, allowed long, blocked long").groupBy("context").agg(F.sum("allowed"), F.sum("blocked"))
        table = found.toArrow()
        sums = np.zeros((2, size), np.int64)
        sums[:, table.column(0).to_numpy()] = [table.column(1).to_numpy(), table.column(2).to_numpy()]
        return sums

    allowed, blocked = total(rows.where(~held_out), _count, SIGNS ** (ORDER + 1))
    if not allowed.any() or not blocked.any():
        return UrlModel(np.zeros(SIGNS ** (ORDER + 1), np.float32), 0.0)
    gains = (_log_likelihoods(allowed) - _log_likelihoods(blocked)).astype(np.float32)
    shared = urls.sparkSession.sparkContext.broadcast(gains)
    return UrlModel(gains, _threshold(*total(rows.where(held_out), partial(_shared_bins, shared=shared), _BINS)))


def _shared_bins(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    return _bins(batches, shared.value)


def _written(url: str) -> Column:
    """An address without its scheme."""
    return F.regexp_replace(F.col(url).cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")


def _score(batches: Iterator[pa.RecordBatch], shared, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = _mean_gains(batch.column(batch.num_columns - 1), shared.value)
        yield pa.record_batch([*batch.columns[:-1], pa.array(found, pa.float64())], names=names)


def judge_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id") -> DataFrame:
    """``page_id, host, path, rule, score, verdict`` for each row of ``pages(page_id, url)``.

    ``rule`` names the longest rule that fits, whose verdict holds, and is null if none fits. Then the verdict is
    ``allow`` if ``score``, the mean gain per character of the address as an allowed one over the threshold, is 0 or
    more, else ``block``. The models learn from the addresses of ``pages`` that rules judge. A null or empty address has
    no host, path or characters and is judged by the end sign alone. Rows are taken one by one, so repeated or null ids
    do no harm; other columns are ignored.
    """
    host, path = url_parts(F.col("url").cast("string"))
    rows = pages.select(F.col(id_column), F.col("url").cast("string").alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("_found", longest_rule(F.col("host"), F.col("path"), rules)).select(
        id_column, "host", "path", F.col("_found.name").alias("rule"), F.col("_found.verdict").alias("_verdict"), "url")
    model = fit_url_model(rows.select("url", (F.col("_verdict") == "block").alias("blocked")))
    shared = pages.sparkSession.sparkContext.broadcast(model.gains)
    rows = rows.select(id_column, "host", "path", "rule", "_verdict", _written("url").alias("url"))
    names = [id_column, "host", "path", "rule", "_verdict", "_gain"]
    schema = f"`{id_column}` {rows.schema[id_column].dataType.simpleString()}, host string, path string, rule string, _verdict string, _gain double"
    scored = rows.mapInArrow(partial(_score, shared=shared, names=names), schema).withColumn("score", F.col("_gain") - F.lit(model.threshold))
    return scored.select(id_column, "host", "path", "rule", "score",
                         F.coalesce("_verdict", F.when(F.col("score") >= 0, "allow").otherwise("block")).alias("verdict"))
