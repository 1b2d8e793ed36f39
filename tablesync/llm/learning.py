"""Bounded training samples and the small linear models fitted to them on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, label: str, key: Column, most: int, salt: str = "sample") -> DataFrame:
    """About ``most`` rows of each value of ``label``, or all where there are fewer.

    Rows are picked by a hash of ``key``, so the same table gives the same sample.
    To sample a sample, use another ``salt``, or its rows are all picked again.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    luck = F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(1 << 30)) / float(1 << 30)
    share = F.lit(1.0)
    for value, count in counts.items():
        share = F.when(F.col(label).eqNullSafe(F.lit(value)), most / count).otherwise(share)
    return rows.where(luck < share)


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """``docs`` with their ``label``, for about ``most`` rows of each value of it.

    The rows are picked from the narrow ``labels`` table first; what is sent to every task is
    that sample of keys, whose size ``most`` bounds, so the texts are never shuffled.
    """
    picked = bounded_sample(labels.select(key, label), label, F.col(key), most)
    return docs.join(F.broadcast(picked), key)


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, weights: np.ndarray | None = None) -> np.ndarray:
    """Coefficients of a ridge-penalised logistic regression, the last one the intercept.

    Newton steps in the space of rows or of columns, whichever is smaller.  The
    intercept carries next to no penalty.
    """
    x = np.hstack([features, np.full((len(features), 1), 30.0, dtype=features.dtype)])
    y, w = labels.astype(np.float64), np.ones(len(x)) if weights is None else weights
    beta = np.zeros(x.shape[1])
    gram = (x @ x.T).astype(np.float64) if len(x) < x.shape[1] else None
    for _ in range(12):
        p = probability(x @ beta)
        h = np.maximum(w * p * (1 - p), 1e-6)
        z = x @ beta + w * (y - p) / h
        if gram is None:
            step = np.linalg.solve((x.T * h) @ x + ridge * np.eye(x.shape[1]), (x.T * h) @ z)
        else:
            step = x.T @ np.linalg.solve(gram + np.diag(ridge / h), z)
        if np.abs(step - beta).max() < 1e-6:
            break
        beta = step
    beta[-1] *= 30.0
    return beta


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
