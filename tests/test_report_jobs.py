"""Jobs without an exact SQL statement, checked against exact or brute-force versions."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hashlogit.operators import encoding as E
from hashlogit.plans import clicklog, models


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_values_are_close_to_exact(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r["column"]: r["distinct_estimate"]
           for r in clicklog.approx_distinct_values_per_column(spark, root).collect()}
    cells = clicklog._cat_cells(E.filter_valid_rows(clicklog._train(spark, root), clicklog.SPEC))
    exact = {r["column"]: r["n"] for r in cells.groupBy("column").agg(F.countDistinct("value").alias("n")).collect()}
    assert set(got) == set(exact)
    for col, n in exact.items():
        assert got[col] == pytest.approx(n, rel=0.05, abs=1.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_are_within_the_rank_bound(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = clicklog.approx_numeric_quantiles(spark, root).collect()
    cells = clicklog._num_cells(E.filter_valid_rows(clicklog._train(spark, root), clicklog.SPEC))
    values = {}
    for r in cells.where(F.col("value").isNotNull()).select("column", "value").collect():
        values.setdefault(r["column"], []).append(r["value"])
    assert {r["column"] for r in got} == set(values)
    for r in got:
        xs = np.sort(np.array(values[r["column"]]))
        n = len(xs)
        assert r["parsed"] == n
        slack = n / 10000 + 1
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in set(xs.tolist())
            below = int(np.searchsorted(xs, v, side="left"))
            at_or_below = int(np.searchsorted(xs, v, side="right"))
            assert below <= p * n + slack
            assert at_or_below >= p * n - slack


@pytest.mark.parametrize("n", [1, 7, 10**9])
def test_sample_is_repeatable_and_drawn_from_valid_lines(spark, data_dir, n):
    root = os.path.join(data_dir, "odd")
    first = clicklog.sample_training_rows(spark, root, n=n).collect()
    second = clicklog.sample_training_rows(spark, root, n=n).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    valid = {r["line_id"]: r["line"] for r in
             E.filter_valid_rows(clicklog._train(spark, root), clicklog.SPEC, keep=("line",)).collect()}
    ids = [r["line_id"] for r in first]
    assert len(ids) == len(set(ids)) == min(n, len(valid))
    assert all(valid[r["line_id"]] == r["line"] for r in first)


@pytest.mark.parametrize("n", [1, 5, 40, 10**9])
def test_large_sample_path_equals_the_top_k(spark, data_dir, n):
    from hashlogit.operators.profiling import sample_rows

    root = os.path.join(data_dir, "odd")
    lines = spark.read.parquet(os.path.join(root, "train_lines.parquet")).select("line_id", "line")
    cut = sample_rows(lines, "line_id", n, 11, top_k_rows=0).collect()
    rows = lines.withColumn("h", F.xxhash64(F.lit(11), F.col("line_id"))).collect()
    want = [r["line_id"] for r in sorted(rows, key=lambda r: (r["h"], r["line_id"]))[:n]]
    assert sorted(r["line_id"] for r in cut) == sorted(want)
    if n <= len(rows):
        top = sample_rows(lines, "line_id", n, 11).collect()
        assert sorted(map(tuple, top)) == sorted(map(tuple, cut))


def test_sample_seed_changes_the_draw(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    a = {r["line_id"] for r in clicklog.sample_training_rows(spark, root, n=50, seed=1).collect()}
    b = {r["line_id"] for r in clicklog.sample_training_rows(spark, root, n=50, seed=2).collect()}
    assert len(a) == len(b) == 50 and a != b


def test_trained_click_model_is_optimal(spark, data_dir, scratch):
    """Recomputed with NumPy over the packed training rows, the Newton
    decrement ``g.H^-1.g / 2`` at the returned weights (the loss decrease a
    full Newton step would still make) is negligible against the loss."""
    root = os.path.join(data_dir, "sf0.01")
    weights = models.train_click_model(spark, root, out=os.path.join(scratch, "fit")).collect()
    rows = models.log_examples(spark.read.parquet(os.path.join(root, "train_lines.parquet"))).collect()
    ids = sorted({i for r in rows for i in r["indices"]})
    assert {r["feature_id"] for r in weights} == set(ids)
    col = {f: j for j, f in enumerate(ids)}
    x = np.zeros((len(rows), len(ids)))
    y = np.array([r["y"] for r in rows], dtype=float)
    for i, r in enumerate(rows):
        for f, v in zip(r["indices"], r["values"]):
            x[i, col[f]] += v
    w = np.zeros(len(ids))
    for r in weights:
        w[col[r["feature_id"]]] = r["weight"]
    l2 = models.FIT_PARAMS.l2
    t = y * (x @ w)
    loss = float(np.sum(np.maximum(-t, 0) + np.log1p(np.exp(-np.abs(t))))) + 0.5 * l2 * float(w @ w)
    a = np.exp(-np.abs(t))
    resid = np.where(t >= 0, a / (1 + a), 1 / (1 + a))
    grad = x.T @ (-y * resid) + l2 * w
    hess = (x * (a / (1 + a) ** 2)[:, None]).T @ x + l2 * np.eye(len(ids))
    decrement = 0.5 * float(grad @ np.linalg.solve(hess, grad))
    assert decrement <= 1e-6 * loss
