"""Logistic regression on numeric features and G-test-selected terms, with calibration."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spindrift.llm.arrays import list_array_to_matrix, flatten_list_array

_MAX_STEPS = 200
_LOSS_TOLERANCE = 1e-6
# Critical value of the G statistic: a term independent of the label exceeds it with p = 1e-5.
_G_TEST_THRESHOLD = 19.5


@dataclass(frozen=True)
class LinearModel:
    """Linear log-odds model over a feature struct of hashed `terms` and numeric `measures`."""

    terms: pa.Int32Array
    term_weights: np.ndarray
    measure_weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: pa.StructArray, labels: np.ndarray, max_terms: int
    ) -> LinearModel:
        """Fit a model to binary (0/1) labels. Requires at least one row."""
        terms = _select_significant_terms(features.field("terms"), labels, max_terms)
        term_matrix = np.zeros((len(features), len(terms)), np.float32)
        term_matrix[_find_term_occurrences(features.field("terms"), terms)] = 1
        measures = list_array_to_matrix(features.field("measures"))
        mean = measures.mean(axis=0)
        scale = measures.std(axis=0) + 0.05
        weights, bias = fit_logistic(
            np.hstack([term_matrix, (measures - mean) / scale]), labels
        )
        measure_weights = weights[len(terms) :] / scale
        return cls(
            terms, weights[: len(terms)], measure_weights, bias - measure_weights @ mean
        )

    def log_odds(self, features: pa.StructArray) -> np.ndarray:
        """Return the log-odds of the positive class for each row. Requires at least one row."""
        row_indices, term_indices = _find_term_occurrences(
            features.field("terms"), self.terms
        )
        term_scores = np.bincount(
            row_indices, self.term_weights[term_indices], len(features)
        )
        return (
            term_scores
            + list_array_to_matrix(features.field("measures")) @ self.measure_weights
            + self.bias
        )

    def rescaled(self, slope: float, intercept: float) -> LinearModel:
        """Return a copy of the model that outputs `slope * log_odds + intercept`."""
        return replace(
            self,
            term_weights=slope * self.term_weights,
            measure_weights=slope * self.measure_weights,
            bias=slope * self.bias + intercept,
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the slopes and intercept that map columns of held-out scores to calibrated log-odds."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    smoothed_labels = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    return fit_logistic(scores, smoothed_labels)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float = 0.3
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias with Newton's method, minimising log-loss with an L2 `penalty`."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.full(features.shape[1], penalty), 1e-3)

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + ridge @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (probs - targets) + ridge * weights
        weighted_design = design * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(ridge), gradient
        )
        if gradient @ step < _LOSS_TOLERANCE:
            return weights[:-1], float(weights[-1])
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    raise ArithmeticError(f"A logistic regression did not settle in {_MAX_STEPS} steps")


def _find_term_occurrences(
    term_lists: pa.ListArray, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and term indices of all occurrences of `terms`."""
    term_indices = pc.index_in(term_lists.flatten(), terms)
    matches = pc.indices_nonzero(term_indices.is_valid()).to_numpy()
    row_ends = np.cumsum(term_lists.value_lengths().to_numpy(), dtype=np.uint64)
    return (
        np.searchsorted(row_ends, matches, side="right"),
        term_indices.drop_null().to_numpy(),
    )


def _select_significant_terms(
    term_lists: pa.ListArray, labels: np.ndarray, max_terms: int
) -> pa.Int32Array:
    """Select up to `max_terms` terms significantly associated with the label, ranked by G-test."""
    values, lengths = flatten_list_array(term_lists)
    terms, term_counts = np.unique(values, return_counts=True)
    negative_terms, negative_counts = np.unique(
        values[np.repeat(labels == 0, lengths)], return_counts=True
    )
    term_negatives = np.zeros(len(terms))
    term_negatives[np.searchsorted(terms, negative_terms)] = negative_counts

    def entropy(count: np.ndarray | float, total: np.ndarray | float) -> np.ndarray:
        return sum(
            -n * np.log(np.maximum(n, 1) / np.maximum(total, 1))
            for n in (count, total - count)
        )

    n_rows = len(labels)
    n_negative = (labels == 0).sum()
    split_entropy = entropy(term_negatives, term_counts) + entropy(
        n_negative - term_negatives, n_rows - term_counts
    )
    g_statistic = 2 * (entropy(n_negative, n_rows) - split_entropy)
    top_indices = np.argsort(-g_statistic, kind="stable")[:max_terms]
    return pa.array(
        terms[top_indices[g_statistic[top_indices] >= _G_TEST_THRESHOLD]], pa.int32()
    )
