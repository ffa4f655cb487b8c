"""Decision lists of threshold rules, learned by sequential covering with reduced-error pruning (Cohen, ICML 1995)."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Try several grow/prune splits per rule so that one bad random split does not stop training early.
_SPLITS_PER_RULE = 3


@dataclass(frozen=True)
class Condition:
    """A predicate on one feature: `statistic > threshold` or `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def holds(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string form is a SQL predicate."""

    conditions: tuple[Condition, ...]

    def holds(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_decision_list(
    examples: pd.DataFrame,
    is_positive: np.ndarray,
    min_precision: float = 0.75,
    seed: int = 0,
) -> list[Rule]:
    """Learn rules that match the positive examples and return them in evaluation order.

    Each rule is grown on two thirds of the examples not covered by earlier rules and pruned on the remaining third.
    Training stops when no rule reaches `min_precision` on the pruning set. The list is empty if there are no positives.
    """
    rng = np.random.default_rng(seed)
    rules = []
    failures = 0
    while is_positive.any() and failures < _SPLITS_PER_RULE:
        grow_mask = rng.permutation(len(examples)) % 3 > 0
        conditions = _grow_rule(examples[grow_mask], is_positive[grow_mask])
        rule = _prune_rule(
            conditions, examples[~grow_mask], is_positive[~grow_mask], min_precision
        )
        if rule is None:
            failures += 1
            continue
        rules.append(rule)
        is_uncovered = ~rule.holds(examples).to_numpy()
        examples = examples[is_uncovered]
        is_positive = is_positive[is_uncovered]
        failures = 0
    return rules


def _grow_rule(examples: pd.DataFrame, is_positive: np.ndarray) -> list[Condition]:
    """Greedily add the highest-gain condition until only positives are covered or there is no further gain."""
    conditions = []
    while is_positive.any() and not is_positive.all():
        candidates = [
            _best_condition(feature, examples[feature].to_numpy(), is_positive)
            for feature in examples
        ]
        gain, condition = max(candidates, key=operator.itemgetter(0))
        if gain <= 0:
            break
        conditions.append(condition)
        is_covered = condition.holds(examples).to_numpy()
        examples, is_positive = examples[is_covered], is_positive[is_covered]
    return conditions


def _best_condition(
    feature: str, values: np.ndarray, is_positive: np.ndarray
) -> tuple[float, Condition | None]:
    """Return `(gain, condition)` for the split on one feature that maximizes FOIL information gain."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cumulative_positives = np.cumsum(is_positive[order])
    splits = np.flatnonzero(np.diff(values) > 0)
    if not len(splits):
        return 0.0, None
    true_positives = np.stack(
        [
            cumulative_positives[splits],
            cumulative_positives[-1] - cumulative_positives[splits],
        ]
    )
    coverage = np.stack([splits + 1, len(values) - splits - 1])
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / coverage / is_positive.mean()
    )
    side, idx = np.unravel_index(gains.argmax(), gains.shape)
    return gains[side, idx], Condition(
        feature, bool(side), _round_between(*values[splits[idx] : splits[idx] + 2])
    )


def _round_between(low: float, high: float) -> float:
    """Return a threshold near the midpoint with few significant digits, to keep rules readable."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= tolerance and value < high
        ),
        float(low),
    )


def _prune_rule(
    conditions: list[Condition],
    examples: pd.DataFrame,
    is_positive: np.ndarray,
    min_precision: float,
) -> Rule | None:
    """Return the shortest rule prefix that meets `min_precision` and maximizes held-out true minus false positives."""
    best_rule, best_score = None, 0
    for length in range(1, len(conditions) + 1):
        rule = Rule(tuple(conditions[:length]))
        covered_labels = is_positive[rule.holds(examples).to_numpy()]
        true_positives = int(covered_labels.sum())
        score = 2 * true_positives - len(covered_labels)
        precision = (true_positives + 1) / (len(covered_labels) + 2)
        if precision >= min_precision and score > best_score:
            best_rule, best_score = rule, score
    return best_rule
