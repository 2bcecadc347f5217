"""Models by site against dense Newton fits, on a small made-up table."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hashlogit.operators import encoding as E
from hashlogit.plans.sites import compare_site_models
from hashlogit.spec import IMPRESSIONS_SPEC

NUMERIC = len(IMPRESSIONS_SPEC.numeric)


def _dense_own(x, y, offset):
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(y * (offset + x @ w)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), w - x.T @ (y * p))
    return w


@pytest.mark.parametrize("max_site_rows", [1000, 50])
def test_site_models_equal_dense_fits(spark, scratch, max_site_rows):
    pick = random.Random(8)
    names = [*IMPRESSIONS_SPEC.categorical, *IMPRESSIONS_SPEC.numeric, "imp_id", "label", "train"]
    rows = []
    for i in range(150):
        site = pick.choice(["hot", "hot", "hot", "Hot", "", None])
        texts = [site] + [pick.choice(["a", "b", None]) for _ in IMPRESSIONS_SPEC.categorical[1:]]
        rows.append((*texts, *(pick.choice([0.5, 2.0, None]) for _ in range(NUMERIC)), i, pick.randrange(2), pick.random() < 0.6))
    # a site that is only judged and one that is only trained on
    rows += [("new", *["a"] * 6, *[1.0] * NUMERIC, 900, 1, False), ("old", *["a"] * 6, *[1.0] * NUMERIC, 901, 0, True)]
    types = ["string"] * 7 + ["double"] * NUMERIC + ["long", "int", "boolean"]
    table = spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in zip(names, types)))
    shared = np.random.default_rng(1).normal(0, 0.5, IMPRESSIONS_SPEC.dimension)

    found = {r.site: r for r in compare_site_models(table, shared, scratch, max_site_rows).collect()}
    weights = {(r.site, r.feature_id): r.weight for r in spark.read.parquet(f"{scratch}/weights").collect()}
    examples = {r.row_id: r for r in E.table_examples(table, IMPRESSIONS_SPEC).collect()}
    assert set(found) == {"hot", "Hot", "", None, "new", "old"}
    for site, r in found.items():
        part = [row for row in rows if row[0] == site]
        x, y, train = np.zeros((len(part), IMPRESSIONS_SPEC.dimension)), np.array([2 * row[-2] - 1 for row in part]), np.array([row[-1] for row in part])
        for i, row in enumerate(part):
            x[i, examples[row[-3]].indices] = examples[row[-3]].values
        margin = x @ shared
        x[:, 1:NUMERIC + 1] = 0
        own = _dense_own(x[train], y[train], margin[train])
        assert (r.train_rows, r.test_rows) == (train.sum(), (~train).sum())
        for f in np.flatnonzero(x[train].any(0)):
            assert weights.pop((site, f)) == pytest.approx(own[f], abs=1e-5)
        if train.all():
            assert (r.shared_loss, r.own_loss) == (None, None)
        else:
            losses = [np.logaddexp(0, -(y * z)[~train]).mean() for z in (margin, margin + x @ own)]
            assert (r.shared_loss, r.own_loss) == (pytest.approx(losses[0], abs=1e-12), pytest.approx(losses[1], abs=1e-6))
    assert not weights
    assert found["new"].shared_loss == found["new"].own_loss


def test_no_rows_give_no_sites(spark, scratch):
    names = ", ".join([*(f"{c} string" for c in IMPRESSIONS_SPEC.categorical), *(f"{c} double" for c in IMPRESSIONS_SPEC.numeric)])
    table = spark.createDataFrame([], names + ", imp_id long, label int, train boolean")
    assert compare_site_models(table, np.zeros(IMPRESSIONS_SPEC.dimension), scratch).isEmpty()
