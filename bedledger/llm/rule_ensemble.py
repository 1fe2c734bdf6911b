"""Sparse rule ensembles (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Every path from the root of a small boosted tree is a conjunction of thresholds. A lasso logistic
regression over these rules keeps few of them, and those are compiled into one column expression.
"""

import functools
import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from bedledger.llm.logistic import fit_logistic, sigmoid

_LEARNING_RATE = 0.15
_ROWS_PER_TREE = 4000
_MIN_LEAF_ROWS = 2

Table = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A statistic lies above a threshold, or does not."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, statistics: Table | Column) -> np.ndarray | Column:
    """Where all conditions hold, for arrays by name or for a struct column."""
    tests = (
        statistics[name] > threshold if above else statistics[name] <= threshold
        for name, above, threshold in rule
    )
    return functools.reduce(operator.and_, tests)


@dataclass(frozen=True)
class RuleEnsemble:
    """Log odds as an intercept plus the weights of the rules that hold."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """The model as a plain expression over a struct of statistics."""
        terms = (
            F.when(evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    statistics: Table,
    labels: np.ndarray,
    trees: int,
    depth: int,
    lasso: float,
    seed: int,
) -> RuleEnsemble:
    """Learn rules for labels 0 and 1; if nothing separates them, the model is their frequency."""
    rules = list(
        dict.fromkeys(_generate_candidate_rules(statistics, labels, trees, depth, seed))
    )
    if not rules:
        return RuleEnsemble(_log_odds(labels), {})
    clearances = {rule: _rule_margin(rule, statistics) for rule in rules}
    # Of rules that split the rows alike, the lasso would keep all; the clearest stands for them.
    by_rows: dict[bytes, Rule] = {}
    for rule in sorted(rules, key=lambda rule: (-clearances[rule], len(rule))):
        rows = evaluate_rule(rule, statistics)
        by_rows.setdefault(np.packbits(rows ^ rows[0]).tobytes(), rule)
    rules = list(by_rows.values())
    packed = np.packbits([evaluate_rule(rule, statistics) for rule in rules], axis=0).T
    patterns, pattern_of, counts = np.unique(
        packed, axis=0, return_inverse=True, return_counts=True
    )
    # A larger scale is a smaller penalty, so the lasso prefers thresholds that lie in wide gaps.
    scales = np.array([1 + 4 * clearances[rule] for rule in rules])
    features = np.unpackbits(patterns, axis=1, count=len(rules)) * scales
    targets = np.bincount(pattern_of.ravel(), labels) / counts
    intercept, weights = fit_logistic(features, targets, counts, lasso=lasso)
    weighted = zip(rules, (weights * scales).tolist(), strict=True)
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in weighted if weight}
    )


def _rule_margin(rule: Rule, statistics: Table) -> float:
    """How far the nearest row is from changing sides, in standard deviations and at most 1."""
    leads = (
        (statistics[name] - threshold) * (1 if above else -1) / statistics[name].std()
        for name, above, threshold in rule
    )
    return min(float(np.abs(functools.reduce(np.minimum, leads)).min()), 1.0)


def _generate_candidate_rules(
    statistics: Table, labels: np.ndarray, trees: int, depth: int, seed: int
) -> Iterator[Rule]:
    """The path to every node of gradient-boosted trees on random rows and statistics."""
    random = np.random.default_rng(seed)
    names = list(statistics)
    log_odds = np.full(len(labels), _log_odds(labels))
    for _ in range(trees):
        predicted = sigmoid(log_odds)
        residuals = labels - predicted
        variances = predicted * (1 - predicted)
        drawn = random.permutation(len(labels))[
            : min(_ROWS_PER_TREE, 1 + 3 * len(labels) // 4)
        ]
        nodes: list[tuple[Rule, np.ndarray]] = [((), drawn)]
        while nodes:
            path, rows = nodes.pop()
            offered = random.permutation(names)[: (len(names) + 1) // 2].tolist()
            columns = {name: statistics[name][rows] for name in offered}
            split = (
                _find_best_split(columns, residuals[rows])
                if len(path) < depth
                else None
            )
            if split:
                for condition in (split, split._replace(above=False)):
                    longer = tuple(sorted((*path, condition)))
                    nodes.append((longer, rows[evaluate_rule((condition,), columns)]))
                    yield longer
            elif path:
                step = residuals[rows].sum() / (variances[rows].sum() + 1)
                log_odds[evaluate_rule(path, statistics)] += _LEARNING_RATE * step


def _find_best_split(columns: Table, residuals: np.ndarray) -> Condition | None:
    """The threshold, midway between two values, that removes the most squared error."""
    best = None
    best_gain = 1e-3 * float(residuals @ residuals)
    left = np.arange(_MIN_LEAF_ROWS, len(residuals) - _MIN_LEAF_ROWS + 1)
    if not len(left):
        return None
    for name, values in columns.items():
        order = np.argsort(values, kind="stable")
        below = values[order][left - 1]
        above = values[order][left]
        sums = np.cumsum(residuals[order] - residuals.mean())[left - 1]
        gains = (
            (below < above)
            * sums**2
            * len(residuals)
            / (left * (len(residuals) - left))
        )
        if gains[at := gains.argmax()] > best_gain:
            best = Condition(name, True, float(below[at] + above[at]) / 2)
            best_gain = gains[at]
    return best


def _log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def _balanced_sum(terms: list[Column]) -> Column:
    """A sum as a shallow tree, since Catalyst recurses over expressions."""
    half = len(terms) // 2
    return (
        _balanced_sum(terms[:half]) + _balanced_sum(terms[half:]) if half else terms[0]
    )
