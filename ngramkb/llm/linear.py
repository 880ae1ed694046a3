"""Small linear classifiers fitted on samples of bounded size."""

from __future__ import annotations

import numpy as np

BLOCK = 2048


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Logistic:
    """Logistic regression on standardised columns, fitted by Newton steps with an L2 penalty.

    With labels of one class only it gives that class's smoothed share for every row.
    """

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, penalty: float = 1.0) -> Logistic:
        weight = np.ones(len(y)) if weight is None else weight
        self.mean = x.mean(0) if len(x) else np.zeros(x.shape[1])
        # Column by column, for the same reason as the blocks below.
        self.scale = np.array([column.std() if len(x) else 0.0 for column in x.T]) + 1e-9
        self.scale[self.scale < 1e-6] = 1e9  # a constant column says nothing
        share = (float((weight * y).sum()) + 0.5) / (float(weight.sum()) + 1)
        self.coef = np.zeros(x.shape[1] + 1)
        self.coef[-1] = np.log(share / (1 - share))
        if len(y) and 0 < y.sum() < len(y):
            ridge = np.full(len(self.coef), penalty)
            ridge[-1] = 1e-6
            for _ in range(50):
                slope, curve = -ridge * self.coef, np.diag(ridge)
                # Block by block, so there is no second table as large as x.
                for low in range(0, len(x), BLOCK):
                    rows = slice(low, low + BLOCK)
                    z = (x[rows] - self.mean) / self.scale
                    z = np.c_[z, np.ones(len(z))]
                    p = sigmoid(z @ self.coef)
                    slope += z.T @ (weight[rows] * (y[rows] - p))
                    curve += (z * (weight[rows] * p * (1 - p))[:, None]).T @ z
                step = np.linalg.solve(curve, slope)
                self.coef += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
                if np.abs(step).max() < 1e-6:
                    break
        return self

    def logit(self, x: np.ndarray) -> np.ndarray:
        blocks = [np.clip((x[low:low + BLOCK] - self.mean) / self.scale, -20, 20) @ self.coef[:-1]
                  for low in range(0, len(x), BLOCK)]
        return np.concatenate([np.zeros(0), *blocks]) + self.coef[-1]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.logit(x))


def folds(n: int, k: int = 5) -> np.ndarray:
    """A fold number per row; rows come in an order that does not depend on their label."""
    return np.arange(n) % k


def out_of_fold(x: np.ndarray, y: np.ndarray, k: int = 5, fit=None) -> np.ndarray:
    """Logit of each row under a model fitted without the row's fold."""
    fit = fit or (lambda a, b: Logistic().fit(a, b))
    out, fold = np.zeros(len(y)), folds(len(y), k)
    for f in range(k):
        if (fold == f).any():
            out[fold == f] = fit(x[fold != f], y[fold != f]).logit(x[fold == f])
    return out
