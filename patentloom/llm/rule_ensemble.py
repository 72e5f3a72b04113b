"""Sparse rule ensemble (RuleFit; Friedman and Popescu, 2008): tree-path rules weighted by lasso logistic regression."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, exp, lit, when

from patentloom.functions.columns import all_of

# Candidate L1 penalties, as multiples of the square root of the row count.
_PENALTIES = (1.6, 0.8, 0.4, 0.2, 0.1, 0.05, 0.02)
_TOLERANCE = 1e-5


class Condition(NamedTuple):
    """A threshold predicate on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the predicate on features indexed by name, such as a struct column or a dict of arrays."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


class RuleEnsemble(NamedTuple):
    """Binary classifier whose log-odds for label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    rules: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a column expression over a struct of features."""
        terms = [
            when(
                all_of(condition.holds(features) for condition in rule), weight
            ).otherwise(0.0)
            for rule, weight in self.rules.items()
        ]
        log_odds = aggregate(
            array(lit(self.intercept), *terms), lit(0.0), lambda acc, term: acc + term
        )
        return 1 / (1 + exp(-log_odds))

    def __str__(self) -> str:
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules.items()
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 3,
) -> RuleEnsemble:
    """Fit shallow boosted trees, extract each node's path as a rule, and keep the rules with nonzero lasso weights.

    The L1 penalty is selected by the Bayesian information criterion (BIC). ``labels`` must contain both classes.
    """
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    sort_indices = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    candidates: dict[Rule, np.ndarray] = {}
    for _ in range(n_trees):
        sampled_features = rng.choice(
            sorted(features), (len(features) + 1) // 2, replace=False
        ).tolist()
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        curvature = probs * (1 - probs)
        nodes = _grow_tree(
            features,
            {name: sort_indices[name] for name in sampled_features},
            residuals,
            (),
            labels >= 0,
            depth,
        )
        for rule, row_mask, is_leaf in nodes:
            if rule:
                candidates[tuple(sorted(rule))] = row_mask
            if is_leaf:
                log_odds[row_mask] += (
                    0.2 * residuals[row_mask].sum() / (curvature[row_mask].sum() + 1)
                )

    rules = list(candidates)
    # Penalize longer rules slightly more so that the shorter of two equivalent rules is selected.
    penalty_factors = [np.sqrt(len(labels)) * (0.9 + 0.1 * len(rule)) for rule in rules]
    weights = _select_best_lasso(
        np.column_stack([labels >= 0, *candidates.values()]),
        labels,
        np.array([0, *penalty_factors]),
    )
    selected_indices = sorted(
        np.flatnonzero(weights[1:]), key=lambda i: -abs(weights[i + 1])
    )
    return RuleEnsemble(
        float(weights[0]), {rules[i]: float(weights[i + 1]) for i in selected_indices}
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _grow_tree(
    features: dict,
    sort_indices: dict,
    residuals: np.ndarray,
    rule: Rule,
    row_mask: np.ndarray,
    depth: int,
) -> Iterator[tuple[Rule, np.ndarray, bool]]:
    """Fit a regression tree to the residuals, yielding ``(rule, row_mask, is_leaf)`` for each node."""
    split = (
        _find_best_split(features, sort_indices, residuals, row_mask) if depth else None
    )
    yield rule, row_mask, split is None
    if split is not None:
        for condition in (split, split._replace(above=False)):
            child_rule = (
                *(existing for existing in rule if existing[:2] != condition[:2]),
                condition,
            )
            yield from _grow_tree(
                features,
                sort_indices,
                residuals,
                child_rule,
                row_mask & condition.holds(features),
                depth - 1,
            )


def _find_best_split(
    features: dict, sort_indices: dict, residuals: np.ndarray, row_mask: np.ndarray
) -> Condition | None:
    """Find the split that most reduces the squared error, using midpoints between feature values as thresholds.

    A minimum leaf size prevents overfitting to a few mislabelled rows.
    """
    best_split = None
    best_gain = 1e-9
    n = int(row_mask.sum())
    n_left = np.arange(1, n)
    meets_min_size = np.minimum(n_left, n - n_left) >= np.sqrt(len(row_mask)) / 4
    if not meets_min_size.any():
        return None
    for name, order in sort_indices.items():
        order = order[row_mask[order]]
        values = features[name][order]
        left_sums = np.cumsum(residuals[order] - residuals[order].mean())[:-1]
        gains = (
            left_sums**2
            * n
            / (n_left * (n - n_left))
            * (meets_min_size & (values[1:] > values[:-1]))
        )
        if gains[index := gains.argmax()] > best_gain:
            best_split = Condition(
                name, True, float(values[index] + values[index + 1]) / 2
            )
            best_gain = gains[index]
    return best_split


def _select_best_lasso(
    design: np.ndarray, labels: np.ndarray, penalty_factors: np.ndarray
) -> np.ndarray:
    """Fit the lasso regularization path and return the weights with the lowest BIC.

    The first column of the boolean ``design`` matrix is the intercept. Identical rows are aggregated before fitting.
    """
    packed = np.ascontiguousarray(np.packbits(design, axis=1))
    _, first_indices, codes = np.unique(
        packed.view(f"V{packed.shape[1]}").ravel(),
        return_index=True,
        return_inverse=True,
    )
    grouped_data = (
        design[first_indices].astype(float),
        np.bincount(codes),
        np.bincount(codes, labels),
    )
    path = [np.zeros(design.shape[1])]
    for penalty in _PENALTIES:
        path.append(_lasso_logistic(*grouped_data, penalty * penalty_factors, path[-1]))
    return min(
        path[1:],
        key=lambda weights: 2 * _logistic_loss(*grouped_data, weights)
        + np.count_nonzero(weights) * np.log(len(labels)),
    )


def _logistic_loss(
    design: np.ndarray, counts: np.ndarray, positives: np.ndarray, weights: np.ndarray
) -> float:
    log_odds = design @ weights
    return counts @ np.logaddexp(0, log_odds) - positives @ log_odds


def _lasso_logistic(
    design: np.ndarray,
    counts: np.ndarray,
    positives: np.ndarray,
    penalties: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Minimize the logistic loss with per-weight L1 ``penalties`` using proximal Newton steps."""

    def objective(weights: np.ndarray) -> float:
        return _logistic_loss(design, counts, positives, weights) + penalties @ np.abs(
            weights
        )

    while True:
        probs = _sigmoid(design @ weights)
        errors = counts * probs - positives
        curvature = counts * np.maximum(probs * (1 - probs), 1e-6)
        # Centring the columns decouples the intercept from the other weights.
        means = curvature @ design / curvature.sum()
        centred = design - means
        step = _lasso_step(
            centred.T @ (centred * curvature[:, None]),
            errors @ centred,
            weights,
            penalties,
        )
        step[0] = -errors.sum() / curvature.sum() - means[1:] @ step[1:]
        best_weights = min(
            (weights + step / 2**n_halvings for n_halvings in range(6)), key=objective
        )
        if objective(best_weights) >= objective(weights) * (1 - _TOLERANCE):
            return weights
        weights = best_weights


def _lasso_step(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the weight update that minimizes an L1-penalized quadratic, using greedy coordinate descent."""
    weights = initial_weights.copy()
    hessian_diag = np.diag(hessian) + 1e-9
    for _ in range(20 * len(weights)):
        unpenalized = weights - gradient / hessian_diag
        deltas = (
            np.sign(unpenalized)
            * np.maximum(np.abs(unpenalized) - penalties / hessian_diag, 0)
            - weights
        )
        gains = hessian_diag * deltas**2
        if gains[index := gains.argmax()] < _TOLERANCE**2:
            break
        weights[index] += deltas[index]
        gradient = gradient + deltas[index] * hessian[index]
    return weights - initial_weights
