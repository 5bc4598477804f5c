"""A sparse ensemble of rules (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008).

Shallow gradient-boosted trees generate the candidate rules: the path to each node is a conjunction of threshold
conditions. An L1-regularised (lasso) logistic regression then selects a few of them and fits their weights.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

NUM_TREES = 40
MAX_DEPTH = 3
L1_PENALTY = 0.003

_LEARNING_RATE = 0.4
_ROW_SUBSAMPLE_RATE = 0.7
_FEATURE_SUBSAMPLE_RATE = 0.5
_MIN_SAMPLES_LEAF = 2
_NEWTON_STEPS = 12
_COORDINATE_DESCENT_SWEEPS = 40


class Condition(NamedTuple):
    """A split condition: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def on(self, features):
        """Evaluate the condition on a struct column or a mapping of feature names to arrays."""
        return (operator.gt if self.above else operator.le)(
            features[self.feature], self.threshold
        )

    def tightens(self, ancestor: "Condition") -> bool:
        """Return whether this split makes an ancestor split in the same tree redundant."""
        return (self.feature, self.above) == (ancestor.feature, ancestor.above)

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds are ``intercept`` plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as a single column expression over a struct of features."""
        terms = (
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = NUM_TREES,
    penalty: float = L1_PENALTY,
) -> RuleEnsemble:
    """Fit to binary labels. If either class is missing, the model has no rules and predicts the smoothed base rate."""
    prior = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    if len(set(labels.tolist())) < 2:
        return RuleEnsemble(prior, {})
    # Deduplicate rules that split the rows identically, keeping the one with the largest margin.
    rules_by_split = {}
    candidates = _generate_boosted_rules(features, labels, prior, num_trees)
    for rule in sorted(
        candidates, key=lambda rule: (-_rule_margin(rule, features), len(rule))
    ):
        mask = _evaluate_rule(rule, features)
        rules_by_split.setdefault(np.packbits(mask ^ mask[0]).tobytes(), (rule, mask))
    rules = list(rules_by_split.values())
    intercept, *weights = _fit_lasso_logistic(
        [np.ones(len(labels), bool), *(mask for _, mask in rules)], labels, penalty
    )
    return RuleEnsemble(
        intercept, {rule: weight for (rule, _), weight in zip(rules, weights) if weight}
    )


def _evaluate_rule(rule: Rule, features):
    return reduce(operator.and_, (condition.on(features) for condition in rule))


def _rule_margin(rule: Rule, features: dict[str, np.ndarray]) -> float:
    """Return the distance from the rule's decision boundary to the nearest row, in feature standard deviations."""
    signed_distances = [
        (features[name] - threshold) / features[name].std() * (1 if above else -1)
        for name, above, threshold in rule
    ]
    return np.abs(np.min(signed_distances, axis=0)).min()


def _generate_boosted_rules(
    features: dict[str, np.ndarray], labels: np.ndarray, prior: float, num_trees: int
) -> Iterator[Rule]:
    """Yield a rule per non-root node, fitting each tree to the current residuals with row and feature subsampling."""
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), prior)
    for _ in range(num_trees):
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        feature_names = rng.permutation(list(features))[
            : math.ceil(_FEATURE_SUBSAMPLE_RATE * len(features))
        ].tolist()
        stack = [((), 0, np.flatnonzero(rng.random(len(labels)) < _ROW_SUBSAMPLE_RATE))]
        while stack:
            path, depth, rows = stack.pop()
            split = depth < MAX_DEPTH and _find_best_split(
                {name: features[name][rows] for name in feature_names}, residuals[rows]
            )
            if split:
                for condition in (split, split._replace(above=True)):
                    rule = (
                        *(
                            ancestor
                            for ancestor in path
                            if not condition.tightens(ancestor)
                        ),
                        condition,
                    )
                    stack.append((rule, depth + 1, rows[condition.on(features)[rows]]))
                    yield rule
            elif path:
                leaf_value = residuals[rows].sum() / (
                    (probs * (1 - probs))[rows].sum() + 1
                )
                log_odds[_evaluate_rule(path, features)] += _LEARNING_RATE * leaf_value


def _find_best_split(
    features: dict[str, np.ndarray], residuals: np.ndarray
) -> Condition | None:
    """Return the split that most reduces residual variance, with its threshold midway between adjacent values."""
    if len(residuals) < 2 * _MIN_SAMPLES_LEAF:
        return None
    best_split, best_gain = None, 1e-9
    left_counts = np.arange(1, len(residuals))
    right_counts = len(residuals) - left_counts
    for name, values in features.items():
        order = np.argsort(values, kind="stable")
        values = values[order]
        gains = np.cumsum(residuals[order] - residuals.mean())[:-1] ** 2 * (
            1 / left_counts + 1 / right_counts
        )
        gains[
            (values[1:] == values[:-1])
            | (np.minimum(left_counts, right_counts) < _MIN_SAMPLES_LEAF)
        ] = 0
        if gains[idx := gains.argmax()] > best_gain:
            best_split = Condition(
                name, False, float(values[idx] + values[idx + 1]) / 2
            )
            best_gain = gains[idx]
    return best_split


def _fit_lasso_logistic(
    columns: Sequence[np.ndarray], labels: np.ndarray, penalty: float
) -> list[float]:
    """Fit an L1-regularised logistic regression. The first column (the intercept) is not penalised.

    Each Newton step is solved by coordinate descent with soft thresholding.
    """
    data = np.column_stack([*columns, labels > 0])
    _, unique_indices, counts = np.unique(
        np.packbits(data, axis=1), axis=0, return_index=True, return_counts=True
    )
    design, labels, sample_weights = (
        data[unique_indices, :-1].astype(float),
        labels[unique_indices],
        counts / len(labels),
    )
    weights = np.zeros(len(columns))
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ weights)
        gradient = design.T @ (sample_weights * (probs - labels))
        hessian = design.T @ (
            design * (sample_weights * np.maximum(probs * (1 - probs), 1e-4))[:, None]
        )
        for j in list(range(len(columns))) * _COORDINATE_DESCENT_SWEEPS:
            rho = hessian[j, j] * weights[j] - gradient[j]
            new_weight = (
                math.copysign(max(abs(rho) - penalty * (j > 0), 0), rho) / hessian[j, j]
            )
            if new_weight != weights[j]:
                gradient += (new_weight - weights[j]) * hessian[j]
                weights[j] = new_weight
    return weights.tolist()


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
