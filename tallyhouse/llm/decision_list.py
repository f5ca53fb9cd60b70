"""Decision lists learned by sequential covering with reduced-error pruning (Cohen, ICML 1995).

Each rule is grown on two thirds of the examples until it covers no negatives, then pruned on the
remaining third. Covered examples are removed before the next rule is learned.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_COMPARISONS = {">": operator.gt, "<=": operator.le}


@dataclass(frozen=True)
class Condition:
    feature: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of threshold conditions."""

    conditions: tuple[Condition, ...]

    def holds(
        self, features: Mapping[str, Column] | Mapping[str, np.ndarray]
    ) -> Column | np.ndarray:
        predicates = (
            _COMPARISONS[cond.comparison](features[cond.feature], cond.threshold)
            for cond in self.conditions
        )
        return reduce(operator.and_, predicates)

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE`` expression that returns the first matching rule as a string, or null if none matches."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr


@dataclass(frozen=True)
class Examples:
    """Training data: feature arrays keyed by name, and a boolean label per example."""

    features: Mapping[str, np.ndarray]
    positive: np.ndarray

    def where(self, mask: np.ndarray) -> Examples:
        return Examples(
            {name: values[mask] for name, values in self.features.items()},
            self.positive[mask],
        )

    def covered_by(self, rule: Rule) -> tuple[int, int]:
        """Return the counts of positive and negative examples covered by the rule."""
        covered_labels = self.positive[rule.holds(self.features)]
        return int(covered_labels.sum()), int((~covered_labels).sum())


def learn_decision_list(
    examples: Examples, min_precision: float = 0.8, min_support: int = 2
) -> DecisionList:
    """Learn rules for the positive class until the next rule falls below ``min_support`` or ``min_precision``.

    The examples should be in random order; the result is deterministic for a given order. The list is
    empty unless both classes are present.
    """
    rules = []
    while examples.positive.any():
        rank_in_class = np.where(
            examples.positive, examples.positive.cumsum(), (~examples.positive).cumsum()
        )
        holdout_mask = rank_in_class % 3 == 0
        unpruned_rule = _grow_rule(examples.where(~holdout_mask))
        if not unpruned_rule.conditions:
            break
        rule = _prune_rule(unpruned_rule, examples.where(holdout_mask))
        true_positives, false_positives = examples.covered_by(rule)
        if true_positives < min_support or true_positives < min_precision * (
            true_positives + false_positives
        ):
            break
        rules.append(rule)
        examples = examples.where(~rule.holds(examples.features))
    return DecisionList(tuple(rules))


def _grow_rule(examples: Examples) -> Rule:
    conditions = []
    while condition := _find_best_condition(examples):
        conditions.append(condition)
        examples = examples.where(Rule((condition,)).holds(examples.features))
    return Rule(tuple(conditions))


def _find_best_condition(examples: Examples) -> Condition | None:
    """Return the condition with the highest positive FOIL gain, or None. Ties are broken by the widest margin."""
    best_condition, best_score = None, (0.0, np.inf)
    n_examples = len(examples.positive)
    n_positives = examples.positive.sum()
    for feature, values in examples.features.items():
        sort_indices = np.argsort(values, kind="stable")
        values = values[sort_indices]
        splits = np.flatnonzero(np.diff(values)) + 1
        if not len(splits):
            continue
        margins = (values[splits] - values[splits - 1]) / values.std()
        positives_below = examples.positive[sort_indices].cumsum()[splits - 1]
        for comparison, true_positives, n_covered in (
            ("<=", positives_below, splits),
            (">", n_positives - positives_below, n_examples - splits),
        ):
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1) * n_examples / (n_covered * n_positives)
            )
            best_idx = np.lexsort((margins, gains))[-1]
            if (gains[best_idx], margins[best_idx]) > best_score:
                midpoint = (
                    float(values[splits[best_idx] - 1] + values[splits[best_idx]]) / 2
                )
                best_condition = Condition(feature, comparison, midpoint)
                best_score = (gains[best_idx], margins[best_idx])
    return best_condition


def _prune_rule(rule: Rule, holdout: Examples) -> Rule:
    """Return the shortest prefix of the rule that minimizes errors on the holdout set."""
    prefixes = (
        Rule(rule.conditions[:length]) for length in range(1, len(rule.conditions) + 1)
    )
    return max(prefixes, key=lambda prefix: operator.sub(*holdout.covered_by(prefix)))
