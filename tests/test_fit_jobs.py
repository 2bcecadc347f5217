"""Fit jobs checked against a dense damped-Newton fit in NumPy over the same packed rows."""

import os
from dataclasses import replace

import numpy as np
import pytest

from hashlogit.plans import models


def dense_rows(rows):
    ids = sorted({i for r in rows for i in r["indices"]})
    col = {f: j for j, f in enumerate(ids)}
    x = np.zeros((len(rows), len(ids)))
    for i, r in enumerate(rows):
        for f, v in zip(r["indices"], r["values"]):
            x[i, col[f]] += v
    y = np.array([r["y"] for r in rows], dtype=float)
    line = np.array([r["row_id"] for r in rows])
    return x, y, line


def log_loss(t):
    return np.maximum(-t, 0) + np.log1p(np.exp(-np.abs(t)))


def newton_fit(x, y, l2, iters=200):
    """Minimise the summed log loss plus ``l2 / 2 |w|^2`` by Newton steps with backtracking."""
    w = np.zeros(x.shape[1])

    def objective(v):
        return float(np.sum(log_loss(y * (x @ v)))) + 0.5 * l2 * float(v @ v)

    f = objective(w)
    for _ in range(iters):
        t = y * (x @ w)
        a = np.exp(-np.abs(t))
        resid = np.where(t >= 0, a / (1 + a), 1 / (1 + a))
        grad = x.T @ (-y * resid) + l2 * w
        hess = (x * (a / (1 + a) ** 2)[:, None]).T @ x + l2 * np.eye(len(w))
        step = np.linalg.solve(hess, grad)
        decrement = 0.5 * float(grad @ step)
        if decrement <= 1e-13 * max(f, 1.0):
            break
        s = 1.0
        while True:
            trial = w - s * step
            ft = objective(trial)
            if ft <= f - 0.25 * s * 2 * decrement or s < 1e-12:
                break
            s *= 0.5
        w, f = trial, ft
    return w


@pytest.fixture(scope="module")
def small_root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def packed(spark, small_root):
    rows = models.log_examples(spark.read.parquet(os.path.join(small_root, "train_lines.parquet"))).collect()
    return dense_rows(rows)


def test_cross_validated_losses_match_separate_newton_fits(spark, small_root, packed):
    x, y, line = packed
    fold = line % models.CV_FOLDS
    expected = {}
    for lam in models.CV_LAMBDAS:
        total = 0.0
        for f in range(models.CV_FOLDS):
            keep = fold != f
            w = newton_fit(x[keep], y[keep], lam)
            total += float(np.sum(log_loss(y[~keep] * (x[~keep] @ w))))
        expected[lam] = total / len(y)
    got = {r["lambda"]: (r["heldout_loss"], r["chosen"]) for r in models.cross_validate_l2(spark, small_root).collect()}
    assert set(got) == set(models.CV_LAMBDAS)
    for lam, loss in expected.items():
        assert got[lam][0] == pytest.approx(loss, rel=1e-4)
    best = min(expected, key=lambda lam: (expected[lam], lam))
    assert [lam for lam, (_, chosen) in got.items() if chosen] == [best]


def test_training_trace_ends_at_the_newton_optimum(spark, small_root, packed):
    x, y, _ = packed
    l2 = models.FIT_PARAMS.l2
    w = newton_fit(x, y, l2)
    optimum = float(np.sum(log_loss(y * (x @ w)))) + 0.5 * l2 * float(w @ w)
    trace = models.training_trace(spark, small_root).toPandas()
    first, last = trace.iloc[0], trace.iloc[-1]
    assert first["loss"] == pytest.approx(len(y) * np.log(2.0), rel=1e-12)
    assert np.all(np.diff(trace["loss"].to_numpy()) <= 1e-9 * first["loss"])
    assert last["loss"] == pytest.approx(optimum, rel=1e-6)
    counted = trace[["wrong", "undecided", "correct"]].sum(axis=1)
    assert (counted == len(y)).all()
    margins = y * (x @ w)
    assert int(last["correct"]) == pytest.approx(int(np.sum(margins > 0)), abs=2)


def test_bucket_size_comparison_matches_newton_fits(spark, small_root):
    lines = spark.read.parquet(os.path.join(small_root, "train_lines.parquet"))
    got = {r["buckets"]: (r["features"], r["heldout_loss"])
           for r in models.compare_bucket_sizes(spark, small_root).collect()}
    assert set(got) == set(models.BUCKET_CHOICES)
    for buckets in models.BUCKET_CHOICES:
        spec = replace(models.SPEC, buckets=buckets)
        rows = models.log_examples(lines, spec).collect()
        x, y, line = dense_rows(rows)
        held = line % 5 == 0
        used = {i for r, h in zip(rows, held) if not h for i in r["indices"]}
        w = newton_fit(x[~held], y[~held], models.FIT_PARAMS.l2)
        features, loss = got[buckets]
        assert features == len(used)
        assert loss == pytest.approx(float(np.mean(log_loss(y[held] * (x[held] @ w)))), rel=1e-4)
