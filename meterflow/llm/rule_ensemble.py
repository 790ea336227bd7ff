"""A sparse rule ensemble (RuleFit) classifier that evaluates as a single Spark expression.

Shallow gradient-boosted trees generate candidate rules: the path to each node is a conjunction of threshold
conditions. Logistic regression with a lasso penalty then selects a small subset. Based on Friedman and Popescu,
"Predictive learning via rule ensembles" (2008).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_NUM_BINS = 128
_LEARNING_RATE = 0.3
_ROW_SAMPLE_FRACTION = 0.7
_FEATURE_SAMPLE_FRACTION = 0.5
_MIN_LEAF_ROWS = 2
_LEAF_L2_PENALTY = 1.0
_MAX_NEWTON_STEPS = 12
_MAX_SWEEPS = 40
_TOLERANCE = 1e-3
_MIN_HESSIAN = 0.01


class Condition(NamedTuple):
    """A threshold test: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a mapping of arrays or a struct column."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds of label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a Spark expression over a struct column of features."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-reduce(add, terms, lit(self.intercept))))

    def to_dict(self) -> dict:
        """Serialize the model to a JSON-compatible dict."""
        rules = [
            {"when": list(map(list, rule)), "weight": weight}
            for rule, weight in self.weights.items()
        ]
        return {"intercept": self.intercept, "rules": rules}

    @classmethod
    def from_dict(cls, data: dict) -> "RuleEnsemble":
        """Deserialize a model from the output of ``to_dict``."""
        weights = {
            tuple(Condition(*fields) for fields in rule["when"]): rule["weight"]
            for rule in data["rules"]
        }
        return cls(data["intercept"], weights)

    def __str__(self) -> str:
        rules = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    *,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a model to labels in [0, 1]. With no rows or constant labels, it predicts the smoothed positive rate."""
    prior = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    has_variance = len(labels) and np.ptp(labels) > 0
    rules = (
        _generate_tree_rules(
            features, labels, prior, trees, depth, np.random.default_rng(seed)
        )
        if has_variance
        else []
    )
    if not rules:
        return RuleEnsemble(prior, {})
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules_by_mask = {
        np.packbits(_evaluate_rule(rule, features)).tobytes(): rule
        for rule in sorted(rules, key=len, reverse=True)
    }
    rules = sorted(rules_by_mask.values(), key=len)
    design = np.array(
        [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rule, features) for rule in rules),
        ],
        np.float32,
    )
    intercept, *weights = _fit_lasso_logistic(design, labels, prior, penalty).tolist()
    selected_rules = sorted(
        (pair for pair in zip(rules, weights) if pair[1]),
        key=lambda pair: -abs(pair[1]),
    )
    return RuleEnsemble(intercept, dict(selected_rules))


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _generate_tree_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    trees: int,
    depth: int,
    rng: np.random.Generator,
) -> list[Rule]:
    """Fit gradient-boosted trees with row and feature subsampling, and return the path to each node as a rule."""
    bin_edges = {name: _compute_bin_edges(values) for name, values in features.items()}
    bins = {
        name: np.searchsorted(bin_edges[name], values)
        for name, values in features.items()
    }
    log_odds, paths = np.full(len(labels), prior), []
    for _ in range(trees):
        predicted = _sigmoid(log_odds)
        residual = labels - predicted
        hessian = predicted * (1 - predicted)
        sample_mask = rng.random(len(labels)) < _ROW_SAMPLE_FRACTION
        names = rng.permutation(list(features))[
            : int(np.ceil(_FEATURE_SAMPLE_FRACTION * len(features)))
        ].tolist()
        nodes = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            sampled = rows[sample_mask[rows]]
            split = len(path) < depth and _find_best_split(
                names, bins, sampled, residual[sampled], hessian[sampled]
            )
            if not split:
                log_odds[rows] += (
                    _LEARNING_RATE
                    * residual[sampled].sum()
                    / (hessian[sampled].sum() + _LEAF_L2_PENALTY)
                )
                continue
            name, split_bin = split
            for above in (False, True):
                # Drop earlier conditions with the same feature and direction, since the new threshold is tighter.
                other_conditions = [
                    cond for cond in path if (cond.feature, cond.above) != (name, above)
                ]
                condition = Condition(name, above, float(bin_edges[name][split_bin]))
                paths.append(tuple(sorted([*other_conditions, condition])))
                nodes.append(
                    ((*path, condition), rows[(bins[name][rows] > split_bin) == above])
                )
    return list(dict.fromkeys(paths))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the midpoints between quantiles, so that any wide gap in the values is split in the middle."""
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, _NUM_BINS), method="nearest")
    )
    return (quantiles[:-1] + quantiles[1:]) / 2


def _find_best_split(
    names: Sequence[str],
    bins: dict[str, np.ndarray],
    rows: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
) -> tuple[str, int] | None:
    """Return the feature and last left-hand bin of the highest-gain split, or None if no split reduces the loss."""
    best_split = None
    best_gain = residual.sum() ** 2 / (hessian.sum() + _LEAF_L2_PENALTY) + _TOLERANCE
    for name in names:
        binned = bins[name][rows]
        left = np.array(
            [
                np.bincount(binned, weights, _NUM_BINS)
                for weights in (None, residual, hessian)
            ]
        ).cumsum(axis=1)
        right = left[:, -1:] - left
        gains = sum(
            side[1] ** 2 / (side[2] + _LEAF_L2_PENALTY) for side in (left, right)
        )
        gains[np.minimum(left[0], right[0]) < _MIN_LEAF_ROWS] = 0
        if gains.max() > best_gain:
            best_split = (name, int(gains.argmax()))
            best_gain = gains.max()
    return best_split


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, prior: float, penalty: float
) -> np.ndarray:
    """Fit one weight per row of ``design`` by damped Newton steps. The first row is the unpenalised intercept."""
    penalties = np.r_[0.0, np.full(len(design) - 1, penalty)]
    weights = np.r_[prior, np.zeros(len(design) - 1)]

    def loss(candidate: np.ndarray) -> float:
        log_odds = candidate.astype(np.float32) @ design
        return np.mean(
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalties @ np.abs(candidate)

    for _ in range(_MAX_NEWTON_STEPS):
        predicted = _sigmoid(weights.astype(np.float32) @ design)
        scaled = design * np.sqrt(
            np.maximum(predicted * (1 - predicted), _MIN_HESSIAN) / len(labels)
        )
        neg_gradient = design @ (labels - predicted).astype(np.float32) / len(labels)
        hessian = (scaled @ scaled.T).astype(float)
        step = (
            _run_coordinate_descent(
                hessian, neg_gradient.astype(float), weights, penalties
            )
            - weights
        )
        weights = min(
            (weights + step * step_size for step_size in (1, 0.5, 0.25, 0.1, 0)),
            key=loss,
        )
        if np.abs(step).max() < _TOLERANCE:
            break
    return np.where(np.abs(weights) < _TOLERANCE, 0, weights)


def _run_coordinate_descent(
    hessian: np.ndarray,
    neg_gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise a quadratic approximation of the loss plus the lasso penalty by coordinate-wise soft thresholding."""
    weights = initial_weights.copy()
    for _ in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        for j in np.flatnonzero((weights != 0) | (np.abs(neg_gradient) > penalties)):
            rho = neg_gradient[j] + hessian[j, j] * weights[j]
            new_weight = (
                np.copysign(max(abs(rho) - penalties[j], 0), rho) / hessian[j, j]
            )
            neg_gradient = neg_gradient - hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights
