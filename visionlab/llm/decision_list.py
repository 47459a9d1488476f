"""Ordered rules of thresholds, learned by sequential covering and written as Spark conditions.

Each rule rejects a document when all its thresholds hold. A rule grows on two
thirds of the labelled rows by the threshold with the greatest information
gain, loses the conditions that do not help on the other third, and is kept if
it is precise there; the rows that it covers then leave both parts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold

    def holds(self, values: np.ndarray) -> np.ndarray:
        return values > self.threshold if self.above else values <= self.threshold


def _covered(rule: list[Condition], rows: dict[str, np.ndarray]) -> np.ndarray:
    keep = np.ones(len(next(iter(rows.values()))), bool)
    for c in rule:
        keep &= c.holds(rows[c.feature])
    return keep


def _centred(condition: Condition, values: np.ndarray) -> Condition:
    """The same split of ``values`` with the threshold in the middle of the gap."""
    above = values > condition.threshold
    if above.all() or not above.any():
        return condition
    return Condition(condition.feature, condition.above, float(values[above].min() + values[~above].max()) / 2)


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, cuts: dict[str, np.ndarray], longest: int) -> list[Condition]:
    """Add the condition of greatest gain, weighted by the bad rows it keeps, while good rows remain."""
    rule, inside = [], np.ones(len(bad), bool)
    while len(rule) < longest and (~bad[inside]).any():
        share, best, gain = np.log2(bad[inside].mean()), None, 1e-9
        for feature, thresholds in cuts.items():
            # rows below each threshold, by label, from one histogram
            at = np.searchsorted(thresholds, rows[feature][inside], side="left")
            below = [np.cumsum(np.bincount(at[k], minlength=len(thresholds) + 1))[:-1] for k in (bad[inside], ~bad[inside])]
            for above in (False, True):
                p, n = ((bad[inside].sum() - below[0], (~bad[inside]).sum() - below[1]) if above else below)
                with np.errstate(divide="ignore", invalid="ignore"):
                    gains = np.where(p > 0, p * (np.log2(p / (p + n)) - share), 0)
                i = int(np.argmax(gains)) if len(gains) else 0
                if len(gains) and gains[i] > gain:
                    best, gain = Condition(feature, above, float(thresholds[i])), gains[i]
        if best is None:
            break
        best = _centred(best, rows[best.feature][inside])
        rule.append(best)
        inside &= best.holds(rows[best.feature])
    return rule


def _prune(rule: list[Condition], rows: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """The beginning of the rule that separates held-back rows best."""
    def worth(k: int) -> float:
        inside = _covered(rule[:k], rows)
        return (2 * bad[inside].mean() - 1) * (1 - 1 / (1 + bad[inside].sum())) if inside.any() else -1.0
    return rule[:max(range(1, len(rule) + 1), key=lambda k: (worth(k), -k))]


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, most_rules: int = 16,
                longest: int = 4, thresholds: int = 64) -> list[list[Condition]]:
    """Rules, in order, that recognise the rows marked ``bad``.

    ``rows`` holds one array per feature. Without bad rows, or when no rule is
    as precise as asked on the rows held back for pruning, the list is empty.
    """
    at = np.linspace(0, 1, thresholds + 1)[1:-1]
    # of all rows and of the different values, so that a feature that is mostly 0 still has other thresholds
    cuts = {f: np.unique([np.quantile(v, at), np.quantile(np.unique(v), at)]) if len(v) else v for f, v in rows.items()}
    part = np.arange(len(bad)) % 3 == 2
    found: list[list[Condition]] = []
    left = np.ones(len(bad), bool)
    while len(found) < most_rules:
        grow, prune = left & ~part, left & part
        if not bad[grow].any() or not bad[prune].any():
            break
        rule = _grow({f: v[grow] for f, v in rows.items()}, bad[grow], cuts, longest)
        if not rule:
            break
        held = {f: v[prune] for f, v in rows.items()}
        rule = _prune(rule, held, bad[prune])
        inside = _covered(rule, held)
        if not inside.any() or bad[prune][inside].mean() < precision:
            break
        found.append(rule)
        left &= ~_covered(rule, rows)
    return found


def first_rule(rules: list[list[Condition]]) -> Column:
    """Number of the first rule that a row meets, from 1, or null: a chain of conditions in order."""
    chain = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for c in rule:
            met = met & c.column()
        chain = F.when(met, i).otherwise(chain)
    return chain
