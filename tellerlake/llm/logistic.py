"""Logistic regression on a sample that fits in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 50


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class Logistic:
    """A linear model of the log odds."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def then(self, calibrator: Logistic) -> Logistic:
        """Compose this model with `calibrator`, a single-feature model applied to its log odds."""
        return Logistic(
            self.weights * calibrator.weights[0],
            float(calibrator.log_odds([self.bias])),
        )


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weight: np.ndarray | float = 1.0,
    l2_penalty: float = 1.0,
) -> Logistic:
    """Fit a weighted logistic regression to 0/1 labels using damped Newton steps.

    The bias also gets a small L2 penalty, so single-class or empty input yields a finite model.
    """
    feature_means = features.sum(axis=0) / max(len(features), 1)
    design_matrix = np.column_stack([features - feature_means, np.ones(len(features))])
    penalties = np.append(np.full(features.shape[1], l2_penalty), 0.1)

    def compute_loss(coefs: np.ndarray) -> float:
        log_odds = design_matrix @ coefs
        log_losses = np.logaddexp(0, log_odds) - labels * log_odds
        return (sample_weight * log_losses).sum() + penalties @ coefs**2 / 2

    coefs = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_STEPS):
        probs = sigmoid(design_matrix @ coefs)
        gradient = (
            design_matrix.T @ (sample_weight * (probs - labels)) + penalties * coefs
        )
        hessian = (
            design_matrix.T * (sample_weight * probs * (1 - probs))
        ) @ design_matrix + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-6:
            break
        while compute_loss(coefs - step) > compute_loss(coefs):
            step /= 2
        coefs -= step
    return Logistic(coefs[:-1], float(coefs[-1] - feature_means @ coefs[:-1]))
