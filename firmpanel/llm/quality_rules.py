"""Quality rules learned as a decision list.

Sequential covering: a rule is grown condition by condition on two thirds of the labelled rows, each
condition the threshold that makes the covered rows purest, and pruned on the last third. The rows it covers are set
aside and the next rule is grown on the rest. The ordered rules become one conditional expression over
counts of the text, so Spark applies them and a reader can check them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from firmpanel.llm.labelled import labelled_sample
from firmpanel.llm.text_statistics import features, text_statistics

SAMPLE_ROWS = 20_000
MOST_RULES = 12
MOST_CONDITIONS = 3
THRESHOLDS = 24
LEAST_ROWS = 5
PURITY = 0.9


@dataclass(frozen=True)
class Condition:
    """``feature > threshold``, or ``feature <= threshold`` unless ``above``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.feature] > self.threshold) == self.above

    def expression(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


def _covered(rule: list[Condition], values: dict[str, np.ndarray], n: int) -> np.ndarray:
    found = np.ones(n, bool)
    for condition in rule:
        found &= condition.holds(values)
    return found


def _worth(bad: np.ndarray, covered: np.ndarray) -> float:
    """How much purer the covered rows are than one would guess, times how many there are."""
    n, hits = covered.sum(), (covered & bad).sum()
    return 0.0 if not n else float(hits * (np.log2((hits + 0.5) / (n + 1)) - np.log2((bad.sum() + 0.5) / (len(bad) + 1))))


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    rule: list[Condition] = []
    covered, best = np.ones(len(bad), bool), 0.0
    while len(rule) < MOST_CONDITIONS and (covered & ~bad).any():
        options = []
        for name, column in values.items():
            for cut in np.unique(np.quantile(column[covered], np.linspace(0, 1, THRESHOLDS))):
                for above in (True, False):
                    condition = Condition(name, above, float(cut))
                    options.append((_worth(bad, covered & condition.holds(values)), name, above, condition))
        worth, _, _, condition = max(options, key=lambda x: x[:3])
        if worth <= best:
            break
        rule.append(condition)
        covered, best = covered & condition.holds(values), worth
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray) -> list[list[Condition]]:
    """Ordered rules for the rows marked ``bad``; none if no threshold tells them from the others."""
    rules = []
    growing = np.arange(len(bad)) % 3 != 0
    left = np.ones(len(bad), bool)
    while len(rules) < MOST_RULES and (left & bad).sum() >= LEAST_ROWS:
        grow, prune = left & growing, left & ~growing
        rule = _grow({k: v[grow] for k, v in values.items()}, bad[grow])
        if prune.any():
            own = {k: v[prune] for k, v in values.items()}
            while len(rule) > 1 and _worth(bad[prune], _covered(rule[:-1], own, prune.sum())) >= _worth(bad[prune], _covered(rule, own, prune.sum())):
                rule = rule[:-1]
        covered = left & _covered(rule, values, len(bad))
        if not rule or covered.sum() < LEAST_ROWS or (covered & bad).sum() < PURITY * covered.sum():
            break
        rules.append(rule)
        left &= ~covered
    return rules


def fit_quality_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE_ROWS) -> list[list[Condition]]:
    """Rules for label 0 from about ``sample`` labelled rows; only the rows' counts reach the driver."""
    rows = text_statistics(labelled_sample(docs, labels, label, sample), "label").select(
        F.col("doc_id").alias("label"), *[c.alias(n) for n, c in features().items()]).toPandas()
    rows = rows.sort_values(list(rows.columns))
    return learn_rules({n: rows[n].to_numpy(float) for n in features()}, rows["label"].to_numpy() == 0)


def failed_rule(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that a row of text statistics meets, from 1; null if it meets none."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for condition in rule:
            met &= condition.expression()
        verdict = F.when(met, F.lit(number)).otherwise(verdict)
    return verdict


def apply_rules(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Text statistics of each row of ``docs(doc_id, text)`` with ``failed_rule``, null where the text passes.

    A null or empty text is judged by its zero counts. Without rules every text passes. Rows are taken one
    by one; other columns are ignored.
    """
    return text_statistics(docs).withColumn("failed_rule", failed_rule(rules))
