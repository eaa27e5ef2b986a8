"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray] | Mapping[str, Column]


@dataclass(frozen=True)
class Condition:
    """A measure lies `above` a threshold, or else does not."""

    measure: str
    above: bool
    threshold: float

    def holds(self, measures: Features) -> np.ndarray | Column:
        """Where it holds, among arrays or columns of measures."""
        values = measures[self.measure]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, measures: Features) -> np.ndarray | Column:
        """Where all conditions hold."""
        return reduce(
            operator.and_, (condition.holds(measures) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules that each reject what they cover. What none covers is accepted."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, measures: Mapping[str, Column]) -> Column:
        """One ``CASE WHEN`` that gives the text of the first rule to cover a row, or null."""
        verdict = F.when(F.lit(False), "")
        for rule in self.rules:
            verdict = verdict.when(rule.covers(measures), str(rule))
        return verdict


def learn_decision_list(
    measures: Mapping[str, np.ndarray],
    bad: np.ndarray,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_bad: int = 2,
) -> DecisionList:
    """Learn one rule after another, each on the examples that the earlier ones leave uncovered.

    A rule grows on two thirds of each class and is pruned on the rest. Learning ends with the first rule that covers
    fewer than `min_bad` bad examples, or more good than bad ones among those it did not grow on. Without examples of
    both classes there are no rules. Ties go to the earlier measure and the lower threshold.
    """
    rules: list[Rule] = []
    while len(rules) < max_rules:
        pruning = np.where(bad, np.cumsum(bad), np.cumsum(~bad)) % 3 == 0
        grown = _grow_rule(_rows(measures, ~pruning), bad[~pruning], max_conditions)
        if not grown:
            break
        rule, worth = _prune_rule(grown, _rows(measures, pruning), bad[pruning])
        covered = rule.covers(measures)
        if worth < 0 or bad[covered].sum() < min_bad or bad[covered].mean() <= 0.5:
            break
        rules.append(rule)
        measures = _rows(measures, ~covered)
        bad = bad[~covered]
    return DecisionList(tuple(rules))


def _rows(
    measures: Mapping[str, np.ndarray], wanted: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[wanted] for name, values in measures.items()}


def _grow_rule(
    measures: Mapping[str, np.ndarray], bad: np.ndarray, max_conditions: int
) -> list[Condition]:
    """Add the condition of the highest gain until no good example is covered."""
    conditions: list[Condition] = []
    while len(conditions) < max_conditions and bad.any() and not bad.all():
        splits = [
            split
            for name, values in measures.items()
            for split in _find_best_splits(name, values, bad)
        ]
        (gain, _), condition = max(
            splits, key=operator.itemgetter(0), default=((0, 0), None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(measures)
        measures, bad = _rows(measures, covered), bad[covered]
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, bad: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """The best condition on either side of a measure, with its FOIL gain and the relative gap that it cuts through."""
    levels, level_of = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return []
    bad_below = np.cumsum(np.bincount(level_of, bad))[:-1]
    all_below = np.cumsum(np.bincount(level_of))[:-1]
    splits = []
    for above, hits, covered in (
        (True, bad.sum() - bad_below, len(bad) - all_below),
        (False, bad_below, all_below),
    ):
        gains = hits * np.log2(np.maximum(hits, 1) / covered / bad.mean())
        low, high = levels[gains.argmax() :][:2]
        merit = (gains.max(), (high - low) / (abs(high) + abs(low)))
        splits.append((merit, Condition(name, above, float(low + high) / 2)))
    return splits


def _prune_rule(
    conditions: list[Condition], measures: Mapping[str, np.ndarray], bad: np.ndarray
) -> tuple[Rule, int]:
    """The fewest leading conditions of the highest worth, bad less good examples covered. Without evidence, all."""

    def worth(rule: Rule) -> int:
        covered = bad[rule.covers(measures)]
        return 2 * covered.sum() - len(covered)

    shortest_first = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    best = max(shortest_first, key=worth)
    best = best if worth(best) > 0 else shortest_first[-1]
    return best, worth(best)
