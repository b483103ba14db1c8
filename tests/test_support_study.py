"""Matching, event study and effect estimate against plain Python versions. All firms are made up."""

from __future__ import annotations

import math
import random
from statistics import mean, stdev

import numpy as np
import pytest

from firmpanel.operators import matching, support_effects
from firmpanel.operators.statements import RATIOS
from firmpanel.operators.support import PANEL_COLUMNS
from firmpanel.session import saved

PANEL = ("inn string, year int, region string, prefer_category string, okved_section string, total_assets double, equity_ratio double, "
         "current_ratio double, roa double, debt_ratio double, first_support_year int, supported boolean, measures bigint, support_amount double")
PAIRS = "inn string, year int, control_inn string"


@pytest.fixture(scope="module")
def rows():
    """Firms whose size decides who gets support, and whose equity ratio support raises by a half."""
    chance, found = random.Random(6), []
    for i in range(600):
        size = chance.gauss(0, 1)
        chosen = chance.random() < 1 / (1 + math.exp(2 - 2 * size))
        first = chance.choice([2020, 2021, 2022]) if chosen else None
        for year in range(2018, 2025):
            if chance.random() < 0.1:
                continue
            after = first is not None and year >= first
            ratios = [chance.gauss(0.5 * after, 0.1), None if chance.random() < 0.3 else chance.gauss(1, 1), chance.gauss(0, 0.1), chance.gauss(0, 1)]
            found.append((f"{i:010}" if i else "0000000000", year, "77", chance.choice(["1", None]), chance.choice("ABC") if i % 50 else None,
                          math.exp(5 + size), *ratios, first, after, int(after), None))
    return found


@pytest.fixture(scope="module")
def panel(spark, rows):
    return spark.createDataFrame(rows, PANEL).select(*PANEL_COLUMNS)


@pytest.fixture(scope="module")
def scores(spark, panel):
    return saved(matching.propensity_scores(panel), "scores")


@pytest.fixture(scope="module")
def pairs(rows):
    """Supported firms in their baseline years, each with up to three firms that never had support."""
    chance = random.Random(8)
    never = sorted({r[0] for r in rows if r[10] is None})
    supported = sorted({(r[0], r[10] - 1) for r in rows if r[10]})
    return [(inn, year, other) for inn, year in supported for other in chance.sample(never[:40], chance.randint(1, 3))]


def test_scores_use_no_firm_with_support_and_rank_the_likely_higher(scores, rows):
    found = scores.collect()
    assert {(r.inn, r.year) for r in found} == {(r[0], r[1]) for r in rows if not r[11] and r[0] != "0000000000"}
    assert all(r.treated == (None if r.year >= 2022 else r.first_support_year == r.year + 1) for r in found)
    assert len({(r.inn, r.fold) for r in found}) == len({r.inn for r in found})
    known = [r for r in found if r.treated is not None and r.year >= 2019]
    yes, no = [r.score for r in known if r.treated], [r.score for r in known if not r.treated]
    assert mean(a > b for a in yes for b in no) > 0.7


def test_scores_without_any_support(spark, panel):
    none = panel.withColumn("first_support_year", panel.first_support_year * None).withColumn("supported", panel.year < 0)
    assert {(r.treated, r.score) for r in matching.propensity_scores(none).select("treated", "score").distinct().collect()} == {(None, 0.0)}
    assert matching.matched_controls(matching.propensity_scores(none)).count() == 0
    assert matching.propensity_scores(panel.limit(0)).count() == 0


def test_nearest_neighbours_match_a_full_comparison(spark):
    chance = random.Random(9)
    rows = [(f"f{i:04}", chance.choice("ab") if i % 7 else None, float(chance.randint(0, 60)) if i % 11 else None, chance.random() < 0.2)
            for i in range(900)] + [(f"g{i:04}", "one", 5.0, i == 3) for i in range(300)] + [("h", "alone", 1.0, True)]
    table = spark.createDataFrame(rows, "inn string, part string, x double, asks boolean").repartition(7)
    found = matching.nearest_on_number(table, ["part"], "x", "asks", 4, reach=2.0).collect()
    expected = []
    for inn, part, x, asks in rows:
        if asks and x is not None:
            near = sorted((abs(x - r[2]), r[2], r[0]) for r in rows if r[1] == part and r[2] is not None and not r[3])
            expected += [(part, inn, distance, rank) for rank, (distance, _, _) in enumerate(near[:4], 1) if distance <= 2]
    assert sorted(((r.part, r.inn, abs(r.x - r.other_number), r.rank) for r in found), key=repr) == sorted(expected, key=repr)
    assert len({(r.inn, r.other_inn) for r in found}) == len(found)


def test_controls_share_year_and_section_and_never_had_support(scores):
    known = {(r.inn, r.year): r for r in scores.collect()}
    found = matching.matched_controls(scores, k=2).collect()
    assert found and {r.rank for r in found} == {1, 2}
    for r in found:
        firm, control = known[r.inn, r.year], known[r.control_inn, r.year]
        assert firm.treated and control.first_support_year is None and firm.okved_section == control.okved_section


def _outcomes(rows):
    return {(r[0], r[1]): dict(zip(RATIOS, r[6:10])) for r in rows}


def test_event_study_matches_plain_python(spark, panel, rows, pairs):
    outcomes = _outcomes(rows)

    def change(inn, year, offset, ratio):
        now, then = outcomes.get((inn, year + offset), {}).get(ratio), outcomes.get((inn, year), {}).get(ratio)
        return None if now is None or then is None else now - then

    gaps: dict = {}
    for inn, year in sorted({p[:2] for p in pairs}):
        for offset in [o for o in range(-6, 7) if o]:
            for ratio in RATIOS:
                own = change(inn, year, offset, ratio)
                others = [c for p in pairs if p[:2] == (inn, year) and (c := change(p[2], year, offset, ratio)) is not None]
                if own is not None and others:
                    gaps.setdefault((ratio, offset), []).append(own - mean(others))
    found = {(r.outcome, r.offset): r for r in support_effects.event_study(spark.createDataFrame(pairs, PAIRS), panel).collect()}
    assert found.keys() == gaps.keys()
    for key, values in gaps.items():
        assert found[key].firms == len(values) and abs(found[key].mean_gap - mean(values)) < 1e-9
        error = stdev(values) / math.sqrt(len(values)) if len(values) > 1 else None
        assert found[key].std_error == pytest.approx(error) if error is not None else found[key].std_error is None


def test_effect_equals_a_weighted_regression_with_clustered_errors(spark, panel, rows, pairs):
    outcomes = _outcomes(rows)

    def difference(inn, year, ratio):
        def average(years):
            values = [v for y in years if (v := outcomes.get((inn, y), {}).get(ratio)) is not None]
            return mean(values) if values else None
        after, before = average(range(year + 1, year + 4)), average(range(year - 1, year + 1))
        return None if after is None or before is None else after - before

    found = {r.outcome: r for r in support_effects.effect_estimate(spark.createDataFrame(pairs, PAIRS), panel).collect()}
    assert set(found) == set(RATIOS)
    for ratio in RATIOS:
        sample = []
        for inn, year in sorted({p[:2] for p in pairs}):
            own = difference(inn, year, ratio)
            others = [(p[2], d) for p in pairs if p[:2] == (inn, year) and (d := difference(p[2], year, ratio)) is not None]
            if own is not None and others:
                sample += [(inn, 1.0, own, 1.0)] + [(other, 0.0, d, 1 / len(others)) for other, d in others]
        firms, treated, y, weight = (np.array(c) for c in zip(*sample))
        x = np.stack([np.ones(len(y)), treated], axis=1)
        bread = np.linalg.inv(x.T @ (x * weight[:, None]))
        beta = bread @ x.T @ (weight * y)
        scores = x * (weight * (y - x @ beta))[:, None]
        sums = np.array([scores[firms == f].sum(axis=0) for f in sorted(set(firms))])
        variance = (bread @ sums.T @ sums @ bread)[1, 1] * len(sums) / (len(sums) - 1)
        assert found[ratio].effect == pytest.approx(beta[1]) and found[ratio].std_error == pytest.approx(math.sqrt(variance))
    assert found["equity_ratio"].low < 0.5 < found["equity_ratio"].high and found["roa"].low < 0 < found["roa"].high
