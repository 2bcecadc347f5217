from pathlib import Path

import numpy as np
import pytest

from hashlogit.operators import encoding as E
from hashlogit.plans import solver
from hashlogit.plans.solver import ModelState, fit_lockstep, gram_direction_coefficients, two_loop_direction
from hashlogit.plans.training import fit
from hashlogit.plans.warm_start import sgd_warm_start
from hashlogit.spec import LogSpec, TrainParams

SPEC = LogSpec(cat_cols=2, num_cols=2, buckets=100)
LOG = ["1,a,x,0.5,2", "0,b,x,1.5,", "1,a,,-1,1", "0,b,y,oops,0"]
IDS = [0, 1, 2, 100, 101, 123, 124]
OPTIMUM = [-0.097676, -0.429473, 0.621309, 0.412333, -0.510010, -0.011427, -0.289607]
WARM = [-0.035365, -0.433891, 0.628262, 0.411581, -0.446946, -0.014873, -0.215392]


def examples(spark):
    df = spark.createDataFrame([(i, "f", t) for i, t in enumerate(LOG)], "line_id long, file string, line string")
    return E.build_examples(E.training_records(df, SPEC), SPEC)


def dense_dir(h0, pairs, g, update):
    """Dense recurrence of the inverse-Hessian estimate, for checking."""
    n = len(g)
    H = np.diag(h0)
    for s, u in pairs:
        rho = 1.0 / (s @ u)
        A = np.eye(n) - rho * np.outer(u, s)
        H = (A.T if update == "standard" else A) @ H @ A + rho * np.outer(s, s)
    return H @ g


@pytest.mark.parametrize("h0,s,u,g,update,expected", [
    ([1, 1], [1, 0], [2, 1], [1, 1], "standard", [0.25, 0.5]),
    ([1, 1], [1, 0], [2, 1], [1, 1], "untransposed", [0.5, 0.5]),
    ([10, 1], [1, 1], [2, -1], [0, 1], "standard", [23, 45]),
    ([10, 1], [1, 1], [2, -1], [0, 1], "untransposed", [17, -15]),
])
def test_direction_with_one_pair(h0, s, u, g, update, expected):
    s, u, g, h0 = map(lambda x: np.array(x, float), (s, u, g, h0))
    d = two_loop_direction(g, [(s, u, 1.0 / (s @ u))], h0, update)
    np.testing.assert_allclose(d, expected, atol=1e-12)


@pytest.mark.parametrize("update", ["standard", "untransposed"])
def test_two_loop_and_gram_forms_match_dense_recurrence(update):
    rng = np.random.default_rng(7)
    for _ in range(20):
        n, p = 12, 4
        h0 = rng.uniform(0.5, 2.0, n)
        pairs = []
        while len(pairs) < p:
            s, u = rng.normal(size=n), rng.normal(size=n)
            if s @ u > 0:
                pairs.append((s, u))
        g = rng.normal(size=n)
        expected = dense_dir(h0, pairs, g, update)
        d = two_loop_direction(g, [(s, u, 1.0 / (s @ u)) for s, u in pairs], h0, update)
        np.testing.assert_allclose(d, expected, rtol=1e-9, atol=1e-9)
        vecs = [g] + [s for s, _ in pairs] + [u for _, u in pairs]
        V = np.stack(vecs)
        c = gram_direction_coefficients(V @ V.T, (V * h0) @ V.T, np.array([1 / (s @ u) for s, u in pairs]), update)
        basis = [h0 * g] + [h0 * u for _, u in pairs] + [s for s, _ in pairs] + [u for _, u in pairs]
        np.testing.assert_allclose(np.stack(basis).T @ c, expected, rtol=1e-9, atol=1e-9)


def test_fit_reaches_the_optimum(spark):
    result = fit(examples(spark), SPEC.dimension, TrainParams(l2=1.0, max_iter=200, gap_tol=1e-15))
    w = result.dense_weights(SPEC.dimension)
    np.testing.assert_allclose(w[IDS], OPTIMUM, atol=2e-6)
    assert list(result.ids) == IDS
    assert result.model.loss == pytest.approx(1.599763, abs=1e-6)


def test_default_stop_is_within_the_objective_tolerance(spark):
    tight = fit(examples(spark), SPEC.dimension, TrainParams(l2=1.0, max_iter=300, gap_tol=1e-15)).model.loss
    result = fit(examples(spark), SPEC.dimension, TrainParams(l2=1.0, max_iter=300))
    assert result.model.stop_reason == "optimal"
    assert (result.model.loss - tight) / tight < 1e-8
    losses = [t.loss for t in result.model.trace]
    assert all(b <= a for a, b in zip(losses, losses[1:]))
    got = {r["feature_id"] for r in result.weights.collect()}
    assert got == set(IDS)


def test_reference_style_fit_also_reaches_the_optimum(spark):
    params = TrainParams(l2=1.0, max_iter=300, update="untransposed", line_search="first_decrease",
                         refresh_diagonal=False, warm_start="sgd", shards=1, history_size=5, gap_tol=1e-12)
    result = fit(examples(spark), SPEC.dimension, params)
    assert result.model.loss == pytest.approx(1.599763, abs=1e-5)


def test_one_shard_warm_start_is_the_sequential_pass(spark):
    warm = {r["feature_id"]: r["weight"] for r in sgd_warm_start(examples(spark), SPEC.dimension, shards=1).collect()}
    assert sorted(warm) == IDS
    np.testing.assert_allclose([warm[i] for i in IDS], WARM, atol=1e-6)


def test_lockstep_models_equal_separate_fits(spark):
    from pyspark.sql import functions as F

    ex = examples(spark).withColumn("group", (F.col("row_id") % 2).cast("int")).cache()
    params = TrainParams(l2=1.0, max_iter=100)
    mask = np.array([[True, True], [True, False], [False, True]])
    models = [ModelState(w=np.zeros(SPEC.dimension), l2=l, params=params) for l in (1.0, 0.5, 2.0)]
    fit_lockstep(ex, models, membership=mask)
    for k, (l2, sel) in enumerate([(1.0, None), (0.5, 0), (2.0, 1)]):
        part = ex if sel is None else ex.where(F.col("group") == sel)
        alone = fit(part.drop("group"), SPEC.dimension, TrainParams(l2=l2, max_iter=100))
        assert models[k].loss == pytest.approx(alone.model.loss, rel=1e-9)
    ex.unpersist()


def test_no_training_rows_is_a_clear_error(spark):
    df = spark.createDataFrame([(0, "f", "header,line")], "line_id long, file string, line string")
    ex = E.build_examples(E.training_records(df, SPEC), SPEC)
    with pytest.raises(ValueError, match="no valid training row"):
        fit(ex, SPEC.dimension, TrainParams())


def test_all_zero_column_without_l2_keeps_zero_weight(spark):
    spec = LogSpec(cat_cols=1, num_cols=2, buckets=10)
    # Made-up log whose second numeric column holds only zeros.
    texts = ["1,a,1,0", "0,b,2,0", "1,b,-1,0", "0,a,0.5,0"]
    df = spark.createDataFrame([(i, "f", t) for i, t in enumerate(texts)], "line_id long, file string, line string")
    ex = E.build_examples(E.training_records(df, spec), spec)
    result = fit(ex, spec.dimension, TrainParams(l2=0.0, max_iter=10, tol=1e-12))
    w = result.dense_weights(spec.dimension)
    assert w[2] == 0.0
    assert np.all(np.isfinite(w))


def test_table_form_fit_reaches_the_same_optimum(spark):
    # A budget of one double forces the fit onto table-valued vectors.
    result = fit(examples(spark), SPEC.dimension, TrainParams(l2=1.0, max_iter=200, gap_tol=1e-15), max_broadcast=1)
    w = {r["feature_id"]: r["weight"] for r in result.weights.collect()}
    assert sorted(w) == IDS
    np.testing.assert_allclose([w[i] for i in IDS], OPTIMUM, atol=2e-6)
    assert result.loss == pytest.approx(1.599763, abs=1e-6)


def test_table_form_follows_the_broadcast_iterates(spark):
    params = TrainParams(l2=1.0, max_iter=6, update="untransposed", line_search="first_decrease",
                         refresh_diagonal=False, warm_start="sgd", shards=1, history_size=5, gap_tol=0.0)
    table = fit(examples(spark), SPEC.dimension, params, max_broadcast=1)
    dense = fit(examples(spark), SPEC.dimension, params)
    got = [(r["iteration"], r["loss"], r["step"]) for r in table.trace.orderBy("iteration").collect()]
    want = [(r["iteration"], r["loss"], r["step"]) for r in dense.trace.orderBy("iteration").collect()]
    assert [g[0] for g in got] == [w[0] for w in want]
    for (_, gl, gs), (_, wl, ws) in zip(got, want):
        assert gl == pytest.approx(wl, rel=1e-9)
        assert gs == ws


def test_models_in_budget_sized_chunks_equal_one_lockstep(spark):
    from pyspark.sql import functions as F

    from hashlogit.plans.training import fit_many

    ex = examples(spark).withColumn("group", (F.col("row_id") % 2).cast("int"))
    mask = np.array([[True, False], [False, True], [True, True]])
    held = ~mask
    params = TrainParams(l2=1.0, max_iter=100)
    together, loss_t, ids = fit_many(ex, [1.0, 0.5, 2.0], mask, params, held_out=held)
    # A budget of one model's weights puts each model in its own pass.
    alone, loss_a, _ = fit_many(ex, [1.0, 0.5, 2.0], mask, params, held_out=held, max_broadcast=len(ids))
    np.testing.assert_allclose(loss_a, loss_t, rtol=1e-9)
    for a, t in zip(alone, together):
        np.testing.assert_allclose(a.w, t.w, atol=1e-9)


def test_held_out_losses_past_the_budget_equal_the_broadcast_pass(spark):
    from pyspark.sql import functions as F

    from hashlogit.plans.training import held_out_losses

    ex = examples(spark).withColumn("group", (F.col("row_id") % 2).cast("int"))
    mask = np.array([[True, False], [False, True]])
    params = TrainParams(l2=1.0, max_iter=3, gap_tol=0.0)
    broadcast, seen_b = held_out_losses(ex, [1.0, 0.5], mask, ~mask, params)
    # A budget of one double puts every model on table-valued vectors.
    table, seen_t = held_out_losses(ex, [1.0, 0.5], mask, ~mask, params, max_broadcast=1)
    np.testing.assert_allclose(table, broadcast, rtol=1e-9)
    assert seen_t == seen_b
    assert all(loss > 0 for loss in table)


def test_subnormal_curvature_inverts_to_one(spark):
    from pyspark.sql import functions as F

    from hashlogit.operators.vectors import inverse_or_one
    from hashlogit.plans.solver import inverse_diagonal

    h = np.array([0.0, 1e-310, 4.0])
    np.testing.assert_array_equal(inverse_diagonal(h), [1.0, 1.0, 0.25])
    df = spark.createDataFrame([(float(x),) for x in h], "h double")
    got = [r[0] for r in df.select(inverse_or_one(F.col("h"))).collect()]
    assert got == [1.0, 1.0, 0.25]


def test_table_form_resumes_a_saved_state(spark, scratch):
    params = TrainParams(l2=1.0, max_iter=3, gap_tol=1e-15)
    fit(examples(spark), SPEC.dimension, params, state_path=f"{scratch}/state")
    saved = spark.read.parquet(f"{scratch}/state").where("iteration = 3")
    resumed = fit(examples(spark), SPEC.dimension, TrainParams(l2=1.0, max_iter=200, gap_tol=1e-15),
                  state=saved, max_broadcast=1)
    first = resumed.trace.orderBy("iteration").first()
    assert first["iteration"] == 3
    w = {r["feature_id"]: r["weight"] for r in resumed.weights.collect()}
    np.testing.assert_allclose([w[i] for i in IDS], OPTIMUM, atol=2e-6)


@pytest.mark.parametrize("max_broadcast", [1 << 23, 1])
def test_both_forms_start_from_given_weights(spark, max_broadcast):
    params = TrainParams(l2=1.0, max_iter=3, gap_tol=1e-15)
    start = spark.createDataFrame([(i, w) for i, w in zip(IDS, OPTIMUM)] + [(10**9, 5.0)], "feature_id long, weight double")
    fitted = fit(examples(spark), SPEC.dimension, params, w0=start, max_broadcast=max_broadcast)
    w = {r["feature_id"]: r["weight"] for r in fitted.weights.collect()}
    assert sorted(w) == sorted(IDS)
    np.testing.assert_allclose([w[i] for i in IDS], OPTIMUM, atol=2e-6)


@pytest.mark.parametrize("max_broadcast", [1 << 23, 1])
def test_only_the_newest_state_is_kept_and_resumes(spark, scratch, max_broadcast):
    params = TrainParams(l2=1.0, max_iter=3, gap_tol=1e-15)
    path = f"{scratch}/newest-{max_broadcast}"
    fit(examples(spark), SPEC.dimension, params, state_path=path, max_broadcast=max_broadcast)
    assert [p.name for p in Path(path).iterdir()] == ["iteration=3"]
    if max_broadcast > 1:
        resumed = fit(examples(spark), SPEC.dimension, TrainParams(gap_tol=1e-15), state=spark.read.parquet(path))
        assert resumed.trace.agg({"iteration": "min"}).first()[0] == 3
        w = {r["feature_id"]: r["weight"] for r in resumed.weights.collect()}
        np.testing.assert_allclose([w[i] for i in IDS], OPTIMUM, atol=2e-6)


def test_a_fit_that_must_reach_its_optimum_fails_when_cut_short(spark):
    for budget in ({}, {"max_broadcast": 1}):
        with pytest.raises(RuntimeError, match="optimum"):
            fit(examples(spark), SPEC.dimension, TrainParams(max_iter=1, to_optimum=True), **budget)


def test_nearly_collinear_columns_take_few_iterations(spark):
    # Made-up log: ten numeric columns of very different size that almost follow the first.
    rng = np.random.default_rng(3)
    base = rng.normal(size=400)
    columns = np.stack([(base + 0.01 * rng.normal(size=400)) * 10.0 ** (j % 5) for j in range(10)], axis=1)
    labels = (base + rng.normal(size=400) > 0).astype(int)
    lines = [(i, f"{y}," + ",".join(f"{v:.9f}" for v in row)) for i, (y, row) in enumerate(zip(labels, columns))]
    spec = LogSpec(cat_cols=0, num_cols=10)
    ex = E.build_examples(E.training_records(spark.createDataFrame(lines, "line_id long, line string"), spec), spec)
    model = fit(ex, spec.dimension, TrainParams(l2=0.01, gap_tol=1e-12, max_iter=12, to_optimum=True)).model
    assert model.stop_reason == "optimal"
    x = np.column_stack([np.ones(400), np.round(columns, 9)])
    y = 2 * labels - 1
    gradient = x.T @ (-y / (1 + np.exp(y * (x @ model.w)))) + 0.01 * model.w
    curve = 1 / (2 + 2 * np.cosh(x @ model.w))
    newton = np.linalg.solve((x * curve[:, None]).T @ x + 0.01 * np.eye(11), gradient)
    assert gradient @ newton / 2 < 1e-9 * model.loss


def test_a_start_far_from_the_optimum_takes_few_iterations(spark):
    rng = np.random.default_rng(3)
    # Made-up log: six columns of numbers up to 100,000, for which the given weights are far off.
    large = np.round(10 ** rng.uniform(0, 5, (300, 6)))
    lines = [f"{rng.integers(2)},{','.join(map(str, row))}" for row in large]
    spec = LogSpec(cat_cols=0, num_cols=6)
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    ex = E.build_examples(E.training_records(df, spec), spec)
    params = TrainParams(max_iter=1000, gap_tol=1e-12)
    near = fit(ex, spec.dimension, params).model
    w0 = spark.createDataFrame([(i, (-1.0) ** i * 3) for i in range(7)], "feature_id long, weight double")
    far = fit(ex, spec.dimension, TrainParams(max_iter=1000, to_optimum=True, gap_tol=1e-12), w0=w0).model
    assert far.loss == pytest.approx(near.loss, rel=1e-9)
    assert far.iteration <= 15


def test_a_fit_around_given_weights_takes_few_iterations(spark):
    # Made-up log: four text columns, three of numbers up to 10,000, and given weights that fit none of it.
    rng = np.random.default_rng(3)
    texts, numbers = rng.integers(0, 5, (400, 4)), np.round(10 ** rng.uniform(0, 4, (400, 3)))
    lines = [f"{int(rng.random() < 0.3)},{','.join(f'v{t}' for t in a)},{','.join(map(str, b))}" for a, b in zip(texts, numbers)]
    spec = LogSpec(cat_cols=4, num_cols=3)
    ex = E.build_examples(E.training_records(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string"), spec), spec)
    given = spark.createDataFrame([(i, float(w)) for i, w in enumerate(rng.normal(size=spec.dimension))], "feature_id long, weight double")
    model = fit(ex, spec.dimension, TrainParams(max_iter=1000, to_optimum=True, gap_tol=1e-13), centre=given).model
    assert model.stop_reason == "optimal"
    assert model.iteration <= 10


def test_one_model_follows_the_curvature_as_it_was_measured(monkeypatch):
    matrix = np.array([[4.0, 1.0], [1.0, 2.0]])
    monkeypatch.setattr(solver, "curvature_matrix", lambda *_: matrix)
    model = ModelState(w=np.zeros(2), l2=1.0, params=TrainParams(to_optimum=True), entries=np.ones(2))
    solver.share_shapes(None, [model], None)
    later, g = np.array([7.0, 0.1]), np.array([1.0, -2.0])
    np.testing.assert_allclose(model.shape.apply(later, g), np.linalg.solve(matrix + np.eye(2), g), atol=1e-9)
