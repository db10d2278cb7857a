"""Learn an ordered list of interpretable rules by sequential covering.

A rule is a conjunction of threshold conditions. It is grown on two thirds of the examples using FOIL information gain
and pruned on the remaining third. The examples it covers are removed before the next rule is learned (Cohen, "Fast
Effective Rule Induction", 1995).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = Mapping[str, np.ndarray] | Mapping[str, Column]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: `feature > threshold` if `above` is true, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Features) -> np.ndarray | Column:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: float = 0.001,
    seed: int = 0,
) -> list[Rule]:
    """Learn rules that match the positive examples in `labels`, and return them in evaluation order.

    Learning stops at the first rule whose precision is below `min_precision`, or whose true positives number fewer
    than two or less than a `min_support` fraction of all examples. Returns no rules unless both classes are present.
    """
    rng = np.random.default_rng(seed)
    rules, uncovered = [], np.ones(len(labels), bool)
    while labels[uncovered].any():
        holdout_mask = np.zeros(len(labels), bool)
        for class_mask in (labels, ~labels):
            holdout_mask[
                rng.permutation(np.flatnonzero(uncovered & class_mask))[2::3]
            ] = True
        conditions = _grow_rule(features, labels, uncovered & ~holdout_mask)
        if not conditions:
            break
        rule = _prune_rule(conditions, features, labels, holdout_mask)
        covered = uncovered & rule.holds(features)
        if (
            labels[covered].sum() < max(2, min_support * len(labels))
            or labels[covered].mean() < min_precision
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _grow_rule(
    features: Mapping[str, np.ndarray], labels: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until only positives are covered or no condition has positive gain."""
    conditions = []
    while not labels[covered].all():
        candidates = [
            _find_best_threshold(name, above, values[covered], labels[covered])
            for name, values in features.items()
            for above in (True, False)
            if np.ptp(values[covered]) > 0
        ]
        (gain, _), condition = max(
            candidates, key=lambda candidate: candidate[0], default=((0, 0), None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return conditions


def _find_best_threshold(
    feature: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, float], Condition]:
    """Return `((gain, margin), condition)` for the best threshold on this feature and direction.

    The margin is the gap around the threshold in standard deviations, and is used to break ties.
    """
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    split_indices = np.flatnonzero(values[1:] != values[:-1])
    true_positives = np.cumsum(labels[order])[split_indices]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / (split_indices + 1) / labels.mean()
    )
    last_included, first_excluded = values[split_indices[gains.argmax()] :][:2]
    return (gains.max(), abs(last_included - first_excluded) / values.std()), Condition(
        feature, above, float(last_included + first_excluded) / 2
    )


def _prune_rule(
    conditions: list[Condition],
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    holdout_mask: np.ndarray,
) -> Rule:
    """Return the prefix of `conditions` that scores best on the holdout set, preferring the shortest on ties."""

    def score_rule(rule: Rule) -> int:
        covered_labels = labels[holdout_mask & rule.holds(features)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return max(
        (Rule(tuple(conditions[: last + 1])) for last in range(len(conditions))),
        key=score_rule,
    )
