"""Logistic regression for samples that fit in memory."""

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 200
TOLERANCE = 1e-6

# Keeps the intercept finite when all labels are the same.
INTERCEPT_PENALTY = 0.1


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class Logistic:
    """A binary logistic regression model."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, penalty: float
    ) -> "Logistic":
        """Minimize the log loss with an L2 ``penalty`` using the damped Newton method.

        Targets may be fractional. Empty input gives a model that always predicts probability 0.5.
        """
        design = np.column_stack([features, np.ones(len(features))])
        ridge = np.append(np.full(features.shape[1], penalty), INTERCEPT_PENALTY)

        def loss(coefs: np.ndarray) -> float:
            margins = design @ coefs
            return (
                np.logaddexp(0, margins) - targets * margins
            ).sum() + ridge @ coefs**2 / 2

        coefs = np.zeros(len(ridge))
        for _ in range(MAX_ITERATIONS):
            probs = sigmoid(design @ coefs)
            gradient = design.T @ (probs - targets) + ridge * coefs
            weighted_design = design * np.sqrt(probs * (1 - probs))[:, None]
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + np.diag(ridge), gradient
            )
            if gradient @ step < TOLERANCE:
                return cls(coefs[:-1], float(coefs[-1]))
            current_loss = loss(coefs)
            while loss(coefs - step) > current_loss:
                step /= 2
            coefs -= step
        raise ArithmeticError(
            f"The regression did not converge in {MAX_ITERATIONS} steps"
        )

    @classmethod
    def calibrate(cls, margins: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Fit Platt scaling with smoothed targets to map margin columns to calibrated log-odds."""
        positives = labels.sum()
        negatives = len(labels) - labels.sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        return cls.fit(margins, targets, INTERCEPT_PENALTY)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row."""
        return features @ self.weights + self.intercept
