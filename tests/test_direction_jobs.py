"""Search directions and step sizes of a saved run against dense matrices and plain loops."""

from __future__ import annotations

import numpy as np
import pytest

from hashlogit.plans import snapshot


@pytest.fixture(scope="module")
def small_root(data_dir) -> str:
    return f"{data_dir}/sf0.001"


def dense_direction(rows, transposed: bool) -> np.ndarray:
    """``H g`` with the whole matrix ``H`` built pair by pair."""
    grad, h_inv = (np.array([r[c] for r in rows]) for c in ("grad", "h_inv"))
    h = np.diag(h_inv)
    for s, u in zip(np.array([r.s for r in rows]).T, np.array([r.u for r in rows]).T):
        if s @ u > 0:
            rho = 1 / (s @ u)
            left = h - rho * np.outer(s, u @ h) if transposed else h - rho * np.outer(u, s @ h)
            h = left - rho * np.outer(left @ u, s) + rho * np.outer(s, s)
    return h @ grad


@pytest.fixture(scope="module")
def saved(spark, small_root):
    return spark.read.parquet(f"{small_root}/solver_checkpoint.parquet").orderBy("feature_id").collect()


@pytest.mark.parametrize("job, transposed", [(snapshot.search_direction, True), (snapshot.search_direction_untransposed, False)])
def test_direction_equals_the_dense_matrix(spark, small_root, saved, job, transposed):
    found = job(spark, small_root).orderBy("feature_id").collect()
    expected = dense_direction(saved, transposed)
    assert [r.feature_id for r in found] == [r.feature_id for r in saved]
    np.testing.assert_allclose([r.direction for r in found], expected, rtol=1e-7, atol=1e-9 * abs(expected).max())


def test_line_search_takes_the_first_step_that_lowers_the_loss(spark, small_root, saved):
    rows = snapshot.training_examples(spark, small_root).collect()
    weights, along = snapshot.snapshot_dense(spark, small_root), np.zeros(snapshot.SPEC.dimension)
    along[[r.feature_id for r in saved]] = dense_direction(saved, True)

    def loss(w):
        return sum(np.logaddexp(0, -r.y * np.dot(w[r.indices], r["values"])) for r in rows) + w @ w / 2

    before, step = loss(weights), 1.0
    while step >= 1e-18 and not any(loss(weights + a * along) < before for a in (-step, step)):
        step /= 2
    found = snapshot.line_search_step(spark, small_root).first()
    assert found.loss_before == pytest.approx(before, rel=1e-9)
    if step < 1e-18:
        assert found.step is None and found.loss_after is None
    else:
        signed = next(a for a in (-step, step) if loss(weights + a * along) < before)
        assert (found.step, found.loss_after) == (signed, pytest.approx(loss(weights + signed * along), rel=1e-9))
