"""Decision list learned by sequential covering, with separate growing and pruning sets per rule.

See Cohen, "Fast effective rule induction", ICML 1995.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_RULES = 16
MAX_CONDITIONS = 4

# Minimum precision and number of true positives for a rule to be accepted.
MIN_PRECISION = 0.75
MIN_COVERED = 2


@dataclass(frozen=True)
class Condition:
    """A comparison of a statistic against a threshold."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values: pd.DataFrame | Mapping[str, Column]) -> pd.Series | Column:
        """Evaluate the condition on pandas or Spark columns."""
        value = values[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, values: pd.DataFrame | Mapping[str, Column]) -> pd.Series | Column:
        """Evaluate the rule on pandas or Spark columns."""
        return reduce(and_, (condition.holds(values) for condition in self.conditions))

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """Build a CASE WHEN expression that returns the first matching rule as a string, or null."""
    case_expr = F.when(F.lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.holds(statistics), str(rule))
    return case_expr


def learn_rules(statistics: pd.DataFrame, is_target: np.ndarray) -> list[Rule]:
    """Learn rules that cover the target rows, fitting each on the rows not yet covered.

    Rows should be in random order, because every third row of each class is held out for pruning.
    Returns no rules unless both classes are present.
    """
    rules: list[Rule] = []
    while len(rules) < MAX_RULES and is_target.any():
        is_holdout = (
            np.where(is_target, is_target.cumsum(), (~is_target).cumsum()) % 3 == 0
        )
        conditions = _grow_rule(statistics[~is_holdout], is_target[~is_holdout])
        if not conditions:
            break
        rule = _prune_rule(conditions, statistics[is_holdout], is_target[is_holdout])
        covered = rule.holds(statistics).to_numpy()
        covered_labels = is_target[covered]
        holdout_labels = is_target[covered & is_holdout]
        meets_thresholds = covered_labels.sum() >= max(
            MIN_COVERED, MIN_PRECISION * len(covered_labels)
        )
        if not meets_thresholds or 2 * holdout_labels.sum() < len(holdout_labels):
            break
        rules.append(rule)
        statistics = statistics[~covered]
        is_target = is_target[~covered]
    return rules


def _grow_rule(statistics: pd.DataFrame, is_target: np.ndarray) -> list[Condition]:
    """Greedily add conditions by information gain until only target rows are covered."""
    conditions: list[Condition] = []
    while len(conditions) < MAX_CONDITIONS and not is_target.all():
        candidates = [
            _find_best_split(name, statistics[name].to_numpy(), is_target, above)
            for name in statistics
            for above in (True, False)
        ]
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(statistics).to_numpy()
        statistics, is_target = statistics[covered], is_target[covered]
    return conditions


def _find_best_split(
    name: str, values: np.ndarray, is_target: np.ndarray, above: bool
) -> tuple[float, Condition]:
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(is_target[order])[:-1]
    precision = np.maximum(true_positives, 1) / np.arange(1, len(values))
    gains = (
        true_positives
        * np.log2(precision / is_target.mean())
        * (values[:-1] != values[1:])
    )
    best_idx = gains.argmax()
    return gains[best_idx], Condition(
        name, above, float(values[best_idx] + values[best_idx + 1]) / 2
    )


def _prune_rule(
    conditions: list[Condition], statistics: pd.DataFrame, is_target: np.ndarray
) -> Rule:
    """Prune a rule to the shortest prefix of its conditions that scores best on held-out rows."""

    def smoothed_precision(rule: Rule) -> float:
        covered_labels = is_target[rule.holds(statistics).to_numpy()]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    best_rule = max(
        (Rule(tuple(conditions[: end + 1])) for end in range(len(conditions))),
        key=smoothed_precision,
    )
    # Keep only the last condition per statistic and direction, since its threshold is the tightest.
    return Rule(
        tuple({(c.statistic, c.above): c for c in best_rule.conditions}.values())
    )
