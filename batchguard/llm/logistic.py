"""Logistic regression on a bounded sample of labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most labelled rows that a fit reads; their features are a few numbers each.
SAMPLE_ROWS = 50_000


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Coefficients with the intercept first, by penalised Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge = np.full(x.shape[1], penalty)
    ridge[0] = 1e-3
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = predict_logistic(beta, x[:, 1:])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge),
                               x.T @ (y - p) - ridge * beta)
        beta += np.clip(step, -5, 5)
        if abs(step).max() < 1e-6:
            break
    return beta


def predict_logistic(beta: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(beta[0] + x @ beta[1:], -30, 30)))


def fit_on_sample(rows: DataFrame, features: str, label: str, order: str) -> np.ndarray | None:
    """Fit on at most SAMPLE_ROWS labelled rows, those with the least hashes of ``order``.

    ``features`` is an array column. Without a row of each label there is
    nothing to tell apart, and the result is None.
    """
    picked = (rows.filter(F.col(label).isNotNull()).orderBy(F.xxhash64(order)).limit(SAMPLE_ROWS)
              .select(features, label).toPandas())
    if picked[label].nunique() < 2:
        return None
    return fit_logistic(np.stack(picked[features]).astype(float), picked[label].to_numpy(float))
