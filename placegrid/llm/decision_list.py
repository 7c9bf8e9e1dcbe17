"""Decision lists learned by sequential covering, with each rule grown and then pruned on held-out rows.

See Cohen, "Fast effective rule induction", 1995.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Statistics = Mapping[str, np.ndarray]

_PRUNING_SPLIT_DIVISOR = 3


@dataclass(frozen=True)
class Condition:
    """A predicate: ``statistic > threshold`` if ``above`` is true, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, statistics: Statistics | Column) -> np.ndarray | Column:
        """Evaluate the condition on a mapping of named arrays or on a struct column."""
        values = statistics[self.statistic]
        return values > self.threshold if self.above else values <= self.threshold


def _matches_all(
    conditions: Sequence[Condition], statistics: Statistics | Column
) -> np.ndarray | Column:
    return functools.reduce(
        operator.and_, (condition.holds(statistics) for condition in conditions)
    )


@dataclass(frozen=True)
class Rule:
    """A rule that predicts the label ``verdict`` for rows matching all ``conditions``."""

    conditions: tuple[Condition, ...]
    verdict: bool

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules where the first match determines the label. Unmatched rows get ``default``."""

    rules: tuple[Rule, ...]
    default: bool

    def decide(self, statistics: Column) -> Column:
        """Build a CASE expression returning the ``verdict`` and the matching ``rule`` text (null if none matches)."""

        def make_prediction(label: bool, rule_text: str | None) -> Column:
            return F.struct(
                F.lit(label).alias("verdict"),
                F.lit(rule_text).cast("string").alias("rule"),
            )

        case_expr = F.when(F.lit(False), make_prediction(self.default, None))
        for rule in self.rules:
            case_expr = case_expr.when(
                _matches_all(rule.conditions, statistics),
                make_prediction(rule.verdict, str(rule)),
            )
        return case_expr.otherwise(make_prediction(self.default, None))


def _find_best_condition(
    statistics: Statistics, is_target: np.ndarray, row_mask: np.ndarray
) -> Condition | None:
    """Find the condition with the highest FOIL gain on the selected rows, breaking ties by the widest margin."""
    best_condition, best_score = None, (1e-9, 0.0)
    for name, column in statistics.items():
        for above in (False, True):
            order = np.argsort(
                -column[row_mask] if above else column[row_mask], kind="stable"
            )
            values = column[row_mask][order]
            true_positives = np.cumsum(is_target[row_mask][order])
            splits = np.flatnonzero(
                (values[:-1] != values[1:]) & (true_positives[:-1] > 0)
            )
            if not len(splits):
                continue
            gains = true_positives[splits] * np.log(
                true_positives[splits] / (splits + 1) * len(values) / true_positives[-1]
            )
            last_included, first_excluded = values[splits[gains.argmax()] :][:2]
            score = (gains.max(), abs(last_included - first_excluded) / values.std())
            if score > best_score:
                best_condition = Condition(
                    name, above, float(last_included + first_excluded) / 2
                )
                best_score = score
    return best_condition


def _grow_rule(
    statistics: Statistics,
    is_target: np.ndarray,
    row_mask: np.ndarray,
    max_conditions: int,
) -> list[Condition]:
    conditions: list[Condition] = []
    while len(conditions) < max_conditions and (
        condition := _find_best_condition(statistics, is_target, row_mask)
    ):
        conditions.append(condition)
        row_mask = row_mask & condition.holds(statistics)
    return conditions


def _smoothed_precision(covered: np.ndarray, is_target: np.ndarray) -> float:
    """Compute Laplace-smoothed precision, which shrinks towards 0.5 when few rows are covered."""
    return (np.sum(covered & is_target) + 1) / (np.sum(covered) + 2)


def _prune_rule(
    conditions: list[Condition],
    statistics: Statistics,
    is_target: np.ndarray,
    row_mask: np.ndarray,
) -> list[Condition]:
    """Return the shortest prefix of ``conditions`` that maximizes smoothed precision on the selected rows."""
    prefixes = [conditions[:length] for length in range(1, len(conditions) + 1)]
    return max(
        prefixes,
        key=lambda prefix: _smoothed_precision(
            row_mask & _matches_all(prefix, statistics), is_target
        ),
    )


def learn_decision_list(
    statistics: Statistics,
    labels: np.ndarray,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_precision: float = 0.7,
) -> DecisionList:
    """Learn rules for the minority class of the uncovered rows until no sufficiently precise rule remains.

    Labels are boolean. If the classes are tied, True is treated as the majority.
    """
    rng = np.random.default_rng(0)
    rules, uncovered = [], np.ones(len(labels), bool)

    def get_majority_label() -> bool:
        return bool(2 * labels[uncovered].sum() >= uncovered.sum())

    while len(rules) < max_rules:
        target_label = not get_majority_label()
        is_target = labels == target_label
        stratified_rank = np.argsort(
            np.lexsort((rng.random(len(labels)), ~is_target, ~uncovered))
        )
        holdout = (stratified_rank + 1) % _PRUNING_SPLIT_DIVISOR == 0
        unpruned = _grow_rule(
            statistics, is_target, uncovered & ~holdout, max_conditions
        )
        if not unpruned:
            break
        conditions = _prune_rule(unpruned, statistics, is_target, uncovered & holdout)
        covered = uncovered & _matches_all(conditions, statistics)
        if (
            _smoothed_precision(covered, is_target) < min_precision
            or _smoothed_precision(covered & holdout, is_target) < 0.5
        ):
            break
        rules.append(Rule(tuple(conditions), target_label))
        uncovered &= ~covered
    return DecisionList(tuple(rules), get_majority_label())
