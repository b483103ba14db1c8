"""Periodic runs, URL verdicts and whitening against plain versions of the same results. All inputs are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from firmpanel.llm import embedding_whitening, periodic_runs, spectrum, url_filter
from firmpanel.llm.url_filter import Rule

URLS = "page_id long, url string"
VECTORS = "vec_id long, embedding array<float>"


def runs_of(words: list[str], least_length: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """Every run by trying each period and each start."""
    found = []
    for period in range(1, len(words) // least_repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            shorter = any(all(words[i] == words[i + p] for i in range(at, at + length - p)) for p in range(1, period))
            if end > at and length >= max(least_length, least_repeats * period) and not shorter:
                found.append((at, length, period))
            at = max(end, at) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_texts() -> list[str | None]:
    chance = random.Random(2)
    texts: list[str | None] = [None, "", " \n", "a", "a " * 3000, "É É\tÉ É É É", "x\x1cy x\x1cy x\x1cy x\x1cy x\x1cy x\x1cy", "a a a a a a"]
    for _ in range(200):
        words: list[str] = []
        while len(words) < chance.randint(1, 90):
            unit = chance.choices("abc", k=chance.randint(1, 7))
            words += unit * chance.choice([1, 1, 2, 4, 5, 9]) + unit[:chance.randint(0, 3)]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("least_length, least_repeats", [(6, 4), (2, 3)])
def test_runs_match_a_search_of_every_period(spark, least_length, least_repeats):
    texts = repetitive_texts()
    # A repeated id, a missing one, and a column that clashes with one of the result.
    ids = [*range(len(texts) - 2), 5, None]
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(zip(ids, texts))], "doc_id long, text string, runs long")
    found = periodic_runs.collapse_runs(docs, least_length, least_repeats).collect()
    expected = []
    for doc_id, text in zip(ids, texts):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = [(0, 3000, 1)] if len(words) == 3000 else runs_of(words, least_length, least_repeats)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in repeated)))
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found), key=repr) == sorted(expected, key=repr)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_longest_rule_wins_and_parts_follow_the_address(spark):
    rules = [Rule("allow", "com"), Rule("block", "site.com", "/x/"), Rule("allow", "www.site.com", "/x/")]
    expected = {
        "http://WWW.Site.com/x/1?a#b": ("www.site.com", "/x/1", "www.site.com/x/", "allow"),
        "http://a.site.com/x/1": ("a.site.com", "/x/1", "site.com/x/", "block"),
        "http://notsite.com/x/": ("notsite.com", "/x/", "com/", "allow"),
        "http://site.com": ("site.com", "", None, None), "http://site.com?/x/": ("site.com", "", None, None),
        "site.com/x/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
        "x://a/b://c.com/x/": ("a", "/b://c.com/x/", None, None), "http://a.com/\n/é": ("a.com", "/\n/é", "com/", "allow")}
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(expected)], f"{URLS}, host string")
    found = {r.page_id: r for r in url_filter.judge_urls(rows, rules).collect()}
    for i, (host, path, rule, verdict) in enumerate(expected.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == (verdict or ("allow" if found[i].score >= 0 else "block"))
    assert url_filter.judge_urls(rows.limit(0), rules).count() == 0


def test_models_carry_the_rules_to_addresses_of_the_same_kind(spark):
    chance = random.Random(4)

    def address(kind: str, ending: str) -> str:
        topic = chance.choice(["garden-tips", "bread-recipes", "local-history"] if kind == "good" else ["win-cash-now", "xx-casino-xx", "free-pills"])
        return f"https://{chance.choice('abcdef')}{chance.randint(1, 99)}.{ending}/{topic}/{chance.randint(1, 9999)}"

    rows = [(0, address("good", "org")) for _ in range(400)] + [(1, address("bad", "biz")) for _ in range(400)]
    rows += [(2, address("good", "net")) for _ in range(200)] + [(3, address("bad", "net")) for _ in range(200)]
    found = url_filter.judge_urls(spark.createDataFrame(rows, URLS), [Rule("allow", "org"), Rule("block", "biz")]).collect()
    right = [r.verdict == ("allow" if r.page_id == 2 else "block") for r in found if r.page_id > 1]
    assert len(right) == 400 and sum(right) >= 380


def test_smoothed_probabilities_sum_to_one():
    counts = np.zeros(url_filter.SIGNS ** (url_filter.ORDER + 1), np.int64)
    counts[np.random.default_rng(1).integers(0, len(counts), 500)] = 3
    sums = np.exp(url_filter._log_likelihoods(counts)).reshape(-1, url_filter.SIGNS).sum(axis=1)
    assert np.allclose(sums, 1)


@pytest.mark.parametrize("scales", [np.ones(20), np.exp(-np.arange(20.0)), np.r_[np.ones(5), np.zeros(15)], np.r_[9.0, np.full(19, 1e-3)]])
def test_eigenvalues_are_complete(scales):
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((20, 20)))[0]
    matrix = (turn * scales) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = spectrum.largest_pairs(matrix, 12)
    expected = [v for v in sorted(scales, reverse=True)[:12] if v > 1e-10]
    assert np.allclose(values, expected, rtol=1e-4, atol=1e-14)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max(initial=0) < 1e-12


@pytest.mark.parametrize("seed", range(6))
def test_crowded_eigenvalues_are_found(seed):
    chance = np.random.default_rng(seed)
    turn = np.linalg.qr(chance.standard_normal((64, 64)))[0]
    scales = np.r_[10 + 100 * chance.random(9), 1 + 1e-3 * chance.random(55)]
    matrix = (turn * scales) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = spectrum.largest_pairs(matrix, 32)
    assert np.allclose(values, np.sort(scales)[:-33:-1], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11


def test_whitened_values_match_a_full_decomposition(spark):
    chance = np.random.default_rng(5)
    vectors = (chance.standard_normal((300, 6)) @ chance.standard_normal((6, 6))).astype(np.float32)
    vectors[7] = vectors[3]
    odd = [None, [], [1.0] * 5, [float("nan")] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("inf")] * 6]
    rows = [(i if i % 9 else None, [float(c) for c in v], "x") for i, v in enumerate(vectors)] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, f"{VECTORS}, whitened string").repartition(5)
    found, fitted = embedding_whitening.whiten_embeddings(table, most=4)
    found = found.collect()
    points = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    centred = points - points.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / 300)
    expected = (centred @ components[:, ::-1] / np.sqrt(values[::-1]))[:, :4]
    signs = np.sign((fitted.vectors * components[:, ::-1][:, :4]).sum(axis=0))
    exact = ((300 * points.astype(object) - points.sum(axis=0)) ** 2).sum(axis=1)

    def brief(vec_id, deviation, whitened):
        return vec_id is None, vec_id, deviation, [round(float(v), 6) + 0.0 for v in whitened]

    assert fitted.count == 300 and fitted.identity_error < 1e-9
    assert sorted(map(repr, (brief(r.vec_id, r.deviation, r.whitened) for r in found))) == sorted(
        map(repr, (brief(rows[i][0], exact[i], expected[i] * signs) for i in range(300))))


def test_whitening_of_few_or_equal_vectors(spark):
    same = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], VECTORS)
    found, fitted = embedding_whitening.whiten_embeddings(same)
    assert [(r.deviation, r.whitened) for r in found.collect()] == [(0, []), (0, [])] and fitted.count == 2
    assert embedding_whitening.whiten_embeddings(same.limit(0))[0].count() == 0
