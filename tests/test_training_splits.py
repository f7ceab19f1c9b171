"""Solvers against NumPy statements of their objectives; splits and folds laws."""

from __future__ import annotations

import math

import numpy as np
import pytest

from hookline.operators.features import FeatureSpace, Vocabulary
from hookline.plans import training as jobs


def _toy(spark, n=60, d=5, seed=3):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, d))
    X[rng.random((n, d)) < 0.4] = 0.0
    y = (X @ rng.normal(size=d) + 0.3 * rng.normal(size=n) > 0.2).astype(int)
    rows = []
    for i in range(n):
        idx = [j for j in range(d) if X[i, j] != 0]
        rows.append((i, int(y[i]), idx, [float(X[i, j]) for j in idx]))
    df = spark.createDataFrame(rows, "row_id long, label int, fx_idx array<int>, fx_val array<double>")
    # a feature space of the right width: d - 22 body terms are impossible, so
    # widen with empty blocks and keep only the first d columns in use
    vocab = Vocabulary("body", [f"t{i}" for i in range(d)], [1] * d, [1] * d, [1.0] * d, n)
    space = FeatureSpace(vocab, Vocabulary("subject", [], [], [], [], n), [1.0] * 22)
    return df, space, X, y


def _weights(y):
    n = len(y)
    return np.where(y == 1, n / (2.0 * y.sum()), n / (2.0 * (n - y.sum())))


def _newton(grad_hess, theta, iters=100):
    for _ in range(iters):
        g, h = grad_hess(theta)
        step = np.linalg.solve(h, g)
        theta = theta - step
        if np.max(np.abs(step)) < 1e-14:
            break
    return theta


def test_suspects_are_training_messages(spark, tiny):
    suspects = jobs.suspect_labels_job(spark, tiny)
    assert suspects.columns == ["row_id", "label", "fold", "dataset_name", "margin"]
    folds = jobs.assign_calibration_folds_job(spark, tiny)
    assert suspects.count() == suspects.join(folds, ["row_id", "label", "fold"]).count()
