"""A sparse ensemble of conjunctive rules (Friedman and Popescu, "RuleFit", 2008).

Candidate rules are the root-to-node paths of shallow boosted trees. L1-regularised logistic
regression selects a sparse subset, which is compiled into a single Spark expression.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.expressions import all_of

Sample = Mapping[str, np.ndarray]

_LEARNING_RATE = 0.3
_MIN_ROWS_PER_NODE = 3
_NEWTON_STEPS = 12
_MAX_SWEEPS = 60


@dataclass(frozen=True, order=True)
class Condition:
    """A predicate on one feature: ``> threshold`` if ``above``, otherwise ``<= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Sample | Column) -> np.ndarray | Column:
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A classifier whose log odds of label 1 are the intercept plus the matching rules' weights."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, features: Column) -> Column:
        """Build an expression for the probability of label 1 from a struct of features."""
        log_odds = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            is_match = all_of(condition.holds(features) for condition in rule)
            log_odds += F.when(is_match, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-log_odds))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def _residuals_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-row residuals and Hessians of the logistic loss."""
    probabilities = 0.5 + 0.5 * np.tanh(log_odds / 2)
    return labels - probabilities, np.maximum(probabilities * (1 - probabilities), 1e-4)


def _find_best_split(
    features: Sample, residuals: np.ndarray, hessians: np.ndarray
) -> Condition | None:
    """Return the midpoint split with the highest gain, or ``None`` if no split reduces the loss."""
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_split = None
    best_gain = residual_sum**2 / (hessian_sum + 1)
    for name, values in features.items():
        order = np.argsort(values, kind="stable")
        sorted_values = values[order]
        splits = np.flatnonzero(np.diff(sorted_values))
        splits = splits[
            (splits + 1 >= _MIN_ROWS_PER_NODE)
            & (splits < len(values) - _MIN_ROWS_PER_NODE)
        ]
        left_residual = np.cumsum(residuals[order])[splits]
        left_hessian = np.cumsum(hessians[order])[splits]
        gains = left_residual**2 / (left_hessian + 1) + (
            residual_sum - left_residual
        ) ** 2 / (hessian_sum - left_hessian + 1)
        if gains.max(initial=0) > best_gain:
            split_index = splits[gains.argmax()]
            best_gain = gains.max()
            best_split = Condition(
                name, True, float(sorted_values[split_index : split_index + 2].mean())
            )
    return best_split


def _evaluate_rule(rule: Rule, features: Sample) -> np.ndarray:
    mask = np.ones(len(next(iter(features.values()))), bool)
    for condition in rule:
        mask &= condition.holds(features)
    return mask


def _iter_leaf_rules(
    features: Sample,
    residuals: np.ndarray,
    hessians: np.ndarray,
    path: Rule,
    max_depth: int,
) -> Iterator[Rule]:
    """Grow a subtree from ``path`` and yield each root-to-leaf path."""
    mask = _evaluate_rule(path, features)
    node_features = {name: values[mask] for name, values in features.items()}
    split = (
        _find_best_split(node_features, residuals[mask], hessians[mask])
        if len(path) < max_depth
        else None
    )
    if split is None:
        yield path
        return
    for above in (False, True):
        branch = Condition(split.statistic, above, split.threshold)
        yield from _iter_leaf_rules(
            features, residuals, hessians, (*path, branch), max_depth
        )


def generate_tree_rules(
    features: Sample, labels: np.ndarray, num_trees: int, max_depth: int
) -> list[Rule]:
    """Return the distinct rules of boosted trees, each fitted on a random half of the features."""
    rng = np.random.default_rng(0)
    feature_names = list(features)
    log_odds, rules = np.zeros(len(labels)), set()
    for _ in range(num_trees):
        residuals, hessians = _residuals_and_hessians(labels, log_odds)
        sampled_names = rng.permutation(feature_names)[
            : (len(feature_names) + 1) // 2
        ].tolist()
        sampled_features = {name: features[name] for name in sampled_names}
        for path in _iter_leaf_rules(
            sampled_features, residuals, hessians, (), max_depth
        ):
            mask = _evaluate_rule(path, features)
            log_odds[mask] += (
                _LEARNING_RATE * residuals[mask].sum() / (hessians[mask].sum() + 1)
            )
            rules.update(tuple(sorted(path[: stop + 1])) for stop in range(len(path)))
    return sorted(rules, key=lambda rule: (len(rule), rule))


def fit_logistic_lasso(
    design_matrix: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise the total logistic loss with per-weight L1 ``penalties``.

    Each Newton step solves its quadratic subproblem by coordinate descent.
    """
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        residuals, row_hessians = _residuals_and_hessians(
            labels, design_matrix @ weights
        )
        neg_gradient = design_matrix.T @ residuals
        hessian = design_matrix.T @ (design_matrix * row_hessians[:, None])
        for _ in range(_MAX_SWEEPS):
            prev_weights = weights.copy()
            for index, (diagonal, penalty) in enumerate(
                zip(hessian.diagonal(), penalties)
            ):
                target = neg_gradient[index] + diagonal * weights[index]
                new_weight = (
                    max(target - penalty, 0) + min(target + penalty, 0)
                ) / diagonal
                if new_weight != weights[index]:
                    neg_gradient -= hessian[index] * (new_weight - weights[index])
                    weights[index] = new_weight
            if np.abs(weights - prev_weights).max() < 1e-4:
                break
    return weights


def fit_rule_ensemble(
    features: Sample,
    labels: np.ndarray,
    num_trees: int = 24,
    max_depth: int = 3,
    sparsity: float = 0.05,
) -> RuleEnsemble:
    """Fit an ensemble to binary (0/1) labels. A higher ``sparsity`` selects fewer rules.

    The penalty scales with the square root of the sample size, matching the gradient due to noise,
    and increases slightly with rule length. If a class is missing, predict the smoothed base rate.
    """
    num_positives = int(labels.sum())
    if num_positives in (0, len(labels)):
        return RuleEnsemble(
            float(np.log((num_positives + 1) / (len(labels) - num_positives + 1))), {}
        )
    rules = generate_tree_rules(features, labels, num_trees, max_depth)
    design_matrix = np.column_stack(
        [_evaluate_rule(rule, features) for rule in [(), *rules]]
    ).astype(float)
    base_penalty = sparsity * len(labels) ** 0.5
    penalties = np.array(
        [0, *(base_penalty * (0.9 + 0.1 * len(rule)) for rule in rules)]
    )
    intercept, *weights = fit_logistic_lasso(design_matrix, labels, penalties).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )
