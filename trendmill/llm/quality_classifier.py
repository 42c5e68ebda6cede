"""Score document quality with a sparse rule ensemble (RuleFit).

Based on Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008): every path in a set
of shallow boosted trees is a candidate rule, and lasso logistic regression selects a small subset.
The model is compiled to a column expression, so scoring needs no shuffle and no model file.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.llm.text_statistics import (
    FEATURES,
    MAX_TRAINING_ROWS,
    Condition,
    Rule,
    labelled_sample,
    rule_column,
    rule_mask,
    format_rule,
    with_statistics,
)

_FEATURES_PER_TREE = 6
_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 3

# L2 regularisation added to each node's Hessian sum to keep the values of pure nodes finite.
_LEAF_PENALTY = 1.0

# The lasso converges when every weight's optimality residual is below this fraction of the penalty.
_LASSO_TOLERANCE = 0.02


class RuleEnsemble(NamedTuple):
    """Logistic model whose log-odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Return the probability that a document is good. Requires the text statistics columns."""
        terms = (
            rule_column(rule).cast("int") * weight
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        lines = [
            f"{weight:+.3f} if {format_rule(rule)}"
            for rule, weight in self.weights.items()
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit a rule ensemble on a `labelled_sample` of at most `max_rows` documents.

    A higher lasso `penalty` selects fewer rules. Unless both classes are present, the model has no
    rules and always predicts the smoothed fraction of good rows (0.5 if there are no labels).
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    sample = labelled_sample(docs, labels, max_rows)
    y = sample["good"].to_numpy(float)
    prior = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    rules = (
        _extract_boosted_rules(sample, prior, n_trees, max_depth)
        if 0 < y.sum() < len(y)
        else []
    )
    if not rules:
        return RuleEnsemble(prior, {})
    rule_matrix = np.column_stack([rule_mask(rule, sample) for rule in rules])
    intercept, weights = fit_lasso_logistic(rule_matrix, y, penalty)
    nonzero_weights = {
        rule: weight for rule, weight in zip(rules, weights.tolist()) if weight
    }
    return RuleEnsemble(intercept, nonzero_weights)


def with_quality_scores(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add the text statistics, a `score` in [0, 1], and `predicted` (1 if score >= 0.5, else 0).

    Scores depend only on the text. Null and empty texts are scored normally, with zero counts.
    """
    scored = with_statistics(docs).withColumn("score", model.score())
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _extract_boosted_rules(
    sample: pd.DataFrame, prior: float, n_trees: int, max_depth: int
) -> list[Rule]:
    """Fit boosted trees and return their node paths, keeping the shortest per distinct split."""
    rng = np.random.default_rng(0)
    y = sample["good"].to_numpy(float)
    bins = {
        name: np.unique(sample[name].to_numpy(), return_inverse=True)
        for name in FEATURES
    }
    log_odds = np.full(len(sample), prior)
    paths = []
    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        residuals, hessians = y - probs, probs * (1 - probs)
        feature_subset = rng.choice(
            list(FEATURES), _FEATURES_PER_TREE, replace=False
        ).tolist()
        pending_paths: list[Rule] = [()]
        while pending_paths:
            path = pending_paths.pop()
            rows = np.flatnonzero(rule_mask(path, sample))
            splits = (
                split
                for name in (feature_subset if len(path) < max_depth else [])
                for split in _find_best_split(
                    name, *bins[name], rows, residuals, hessians
                )
            )
            gain, feature, threshold = max(splits, default=(0, "", 0))
            if gain > 0:
                children = [
                    (*path, Condition(feature, side, threshold))
                    for side in (True, False)
                ]
                pending_paths += children
                paths += children
            else:
                leaf_value = residuals[rows].sum() / (
                    hessians[rows].sum() + _LEAF_PENALTY
                )
                log_odds[rows] += _LEARNING_RATE * leaf_value
    unique_rules: dict[bytes, Rule] = {}
    for path in sorted(paths, key=len):
        mask = rule_mask(path, sample)
        unique_rules.setdefault(np.packbits(mask ^ mask[0]).tobytes(), path)
    return list(unique_rules.values())


def _find_best_split(
    feature: str,
    values: np.ndarray,
    bin_ids: np.ndarray,
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> Iterator[tuple[float, str, float]]:
    """Yield (gain, feature, threshold) for the valid split that reduces the loss most, if any."""
    counts = np.bincount(bin_ids[rows])
    nonempty = np.flatnonzero(counts)
    n_left = np.cumsum(counts[nonempty])
    candidates = np.flatnonzero(
        (n_left >= _MIN_LEAF_ROWS) & (n_left <= len(rows) - _MIN_LEAF_ROWS)
    )
    if len(candidates):
        cum_resid = np.cumsum(np.bincount(bin_ids[rows], residuals[rows])[nonempty])
        cum_hess = np.cumsum(np.bincount(bin_ids[rows], hessians[rows])[nonempty])
        scores = cum_resid**2 / (cum_hess + _LEAF_PENALTY)
        scores += (cum_resid[-1] - cum_resid) ** 2 / (
            cum_hess[-1] - cum_hess + _LEAF_PENALTY
        )
        best = candidates[scores[candidates].argmax()]
        yield scores[best] - scores[-1], feature, float(
            values[nonempty[best : best + 2]].mean()
        )


def fit_lasso_logistic(
    rule_matrix: np.ndarray, y: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights minimising mean log loss plus `penalty` times the L1 norm.

    Uses accelerated proximal gradient descent (FISTA) with restarts. Rows that match the same
    rules are collapsed into one weighted row.
    """
    packed = np.packbits(rule_matrix, axis=1)
    _, unique_idx, group_ids = np.unique(
        packed, axis=0, return_index=True, return_inverse=True
    )
    freq = np.bincount(group_ids) / len(y)
    positive_freq = np.bincount(group_ids, y) / len(y)
    means = rule_matrix.mean(axis=0)
    design = np.column_stack(
        [np.ones(len(unique_idx)), rule_matrix[unique_idx] - means]
    )
    penalties = np.append(0, np.full(len(means), penalty))
    step = 4 / np.linalg.eigvalsh((design.T * freq) @ design)[-1]
    weights = np.zeros(len(penalties))
    lookahead = np.zeros(len(penalties))
    n_steps = 0
    while True:
        updated = lookahead - step * (
            (freq * _sigmoid(design @ lookahead) - positive_freq) @ design
        )
        proximal = np.sign(updated) * np.maximum(np.abs(updated) - step * penalties, 0)
        if np.abs(proximal - lookahead).max() < _LASSO_TOLERANCE * penalty * step:
            sparse_weights = _drop_redundant_rules(design[:, 1:], proximal[1:])
            return float(proximal[0] - means @ sparse_weights), sparse_weights
        n_steps = (
            0 if (lookahead - proximal) @ (proximal - weights) > 0 else n_steps + 1
        )
        weights, lookahead = proximal, proximal + n_steps / (n_steps + 3) * (
            proximal - weights
        )


def _drop_redundant_rules(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Zero out linearly dependent rules without changing the fit.

    For example, a tree node is the sum of its two children. The lasso has no preference among such
    rules, and gradient descent spreads weight across all of them.
    """
    while len(active := np.flatnonzero(weights)):
        eigenvalues, eigenvectors = np.linalg.eigh(
            design[:, active].T @ design[:, active]
        )
        if eigenvalues[0] > 1e-10 * eigenvalues[-1]:
            break
        null_vector = eigenvectors[:, 0]
        pivot = np.abs(null_vector / weights[active]).argmax()
        weights[active] -= null_vector * weights[active[pivot]] / null_vector[pivot]
        weights[active[pivot]] = 0
    return weights
