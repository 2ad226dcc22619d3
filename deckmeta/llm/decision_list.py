"""Decision lists of threshold rules, learned by sequential covering and applied as a single CASE expression."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, value):
        """Evaluate the condition on a Spark column or a NumPy array."""
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in evaluation order. A row that matches no rule is accepted."""

    rules: tuple[Rule, ...] = ()

    def first_rule(self) -> Column:
        """Return a column with the description of the first matching rule, or null if none matches."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            predicate = reduce(
                and_,
                (condition.holds(F.col(condition.statistic)) for condition in rule),
            )
            case_expr = case_expr.when(predicate, _format_rule(rule))
        return case_expr

    def __str__(self) -> str:
        return (
            "".join(f"if {_format_rule(rule)}: reject\n" for rule in self.rules)
            + "otherwise: accept"
        )


def learn_decision_list(
    feature_names: Sequence[str],
    features: np.ndarray,
    rejected: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
    max_conditions: int = 4,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that predict ``rejected`` from ``features``, which has one column per entry in ``feature_names``.

    Each rule is grown on two thirds of the rows not covered by earlier rules and pruned on the held-out third.
    Training stops at the first rule that covers fewer than ``min_support`` of the remaining rows or whose precision
    on the holdout set is below ``min_precision``.
    """
    columns = dict(zip(feature_names, features.T))
    shuffled = np.random.default_rng(seed).permutation(len(rejected))
    uncovered = shuffled[np.argsort(rejected[shuffled], kind="stable")]
    rules = []
    while rejected[uncovered].any():
        prune_set = uncovered[::3]
        grow_set = np.delete(uncovered, np.s_[::3])
        rule = _prune_rule(
            _grow_rule(columns, rejected, grow_set, max_conditions),
            columns,
            rejected,
            prune_set,
        )
        covered = _filter_covered_rows(rule, columns, uncovered)
        holdout = _filter_covered_rows(rule, columns, prune_set)
        if (
            not rule
            or len(covered) < min_support
            or rejected[holdout].sum() < min_precision * max(len(holdout), 1)
        ):
            break
        rules.append(rule)
        uncovered = uncovered[~np.isin(uncovered, covered)]
    return DecisionList(tuple(rules))


def _grow_rule(
    columns: dict[str, np.ndarray],
    rejected: np.ndarray,
    indices: np.ndarray,
    max_conditions: int,
) -> Rule:
    """Greedily add conditions by information gain, up to ``max_conditions``, until only rejected rows are covered."""
    rule = ()
    while len(rule) < max_conditions and 0 < rejected[indices].sum() < len(indices):
        splits = [
            _find_best_split(name, column[indices], rejected[indices])
            for name, column in columns.items()
        ]
        gain, condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        rule += (condition,)
        indices = _filter_covered_rows(rule, columns, indices)
    return rule


def _find_best_split(
    name: str, values: np.ndarray, rejected: np.ndarray
) -> tuple[float, Condition | None]:
    """Return a feature's best FOIL gain and its condition. Thresholds are midpoints between adjacent values."""
    uniques, inverse = np.unique(values, return_inverse=True)
    if len(uniques) < 2:
        return 0.0, None
    n_below, n_pos_below = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, rejected)
    )
    n_rows = np.stack([n_below, len(values) - n_below])
    n_pos = np.stack([n_pos_below, rejected.sum() - n_pos_below])
    gains = n_pos * np.log2(np.maximum(n_pos, 1) / n_rows / rejected.mean())
    above, split = np.unravel_index(gains.argmax(), gains.shape)
    return gains[above, split], Condition(
        name, bool(above), float(uniques[split] + uniques[split + 1]) / 2
    )


def _prune_rule(
    rule: Rule,
    columns: dict[str, np.ndarray],
    rejected: np.ndarray,
    indices: np.ndarray,
) -> Rule:
    """Return the shortest prefix of ``rule`` that minimizes errors on the holdout rows."""

    def score_prefix(prefix: Rule) -> int:
        covered = _filter_covered_rows(prefix, columns, indices)
        return 2 * rejected[covered].sum() - len(covered)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=score_prefix,
        default=(),
    )


def _filter_covered_rows(
    rule: Rule, columns: dict[str, np.ndarray], indices: np.ndarray
) -> np.ndarray:
    for condition in rule:
        indices = indices[condition.holds(columns[condition.statistic][indices])]
    return indices


def _format_rule(rule: Rule) -> str:
    return " and ".join(map(str, rule))
