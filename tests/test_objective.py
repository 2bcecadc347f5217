import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hashlogit.operators import encoding as E
from hashlogit.operators import objective as O
from hashlogit.plans.passes import PassRequest, run_pass
from hashlogit.spec import LogSpec

SPEC = LogSpec(cat_cols=2, num_cols=2, buckets=100)
D = SPEC.dimension
# A four-row training log and probe weights (made up for the test).
LOG = ["1,a,x,0.5,2", "0,b,x,1.5,", "1,a,,-1,1", "0,b,y,oops,0"]
PROBE = {0: 0.0, 1: -0.5, 2: 0.25, 100: 0.5, 101: -0.25, 123: 0.0, 124: 0.25}
G_PROBE = {0: 0.225420, 1: -0.034298, 2: -0.614343, 100: -0.043521, 101: 0.518941, 123: -0.051880, 124: 0.75}
H_PROBE = {0: 1.837612, 1: 1.669955, 2: 2.044685, 100: 1.391000, 101: 1.446612, 123: 1.414507, 124: 1.25}
G_ZERO = {0: 0.0, 1: 1.0, 2: -1.5, 100: -1.0, 101: 1.0, 123: 0.0, 124: 0.5}
H_ZERO = {0: 2.0, 1: 1.875, 2: 2.25, 100: 1.5, 101: 1.5, 123: 1.5, 124: 1.25}


@pytest.fixture()
def log(spark):
    return spark.createDataFrame([(i, "f", t) for i, t in enumerate(LOG)], "line_id long, file string, line string")


def dense(d):
    w = np.zeros(D)
    for k, v in d.items():
        w[k] = v
    return w


def test_join_form_at_probe(spark, log):
    feats, labels = E.encode_training_log(log, SPEC)
    w = spark.createDataFrame(list(PROBE.items()), "feature_id long, value double")
    margins = O.score_margins(feats, w, D)
    assert {r["row_id"]: round(r["margin"], 10) for r in margins.collect()} == {0: 0.75, 1: -1.0, 2: 1.25, 3: 0.0}
    scored = O.attach_labels(labels, margins)
    penalty = spark.createDataFrame([(0.5 * sum(v * v for v in PROBE.values()),)], "penalty double")
    assert O.logistic_loss(scored, penalty).first()["loss"] == pytest.approx(1.988959, abs=1e-6)
    assert tuple(O.outcome_counts(scored).first()) == (0, 1, 3)
    g = {r["feature_id"]: r["grad"] for r in O.loss_gradient(feats, scored, w, 1.0, D).collect()}
    h = {r["feature_id"]: r["hess"] for r in O.hessian_diagonal(feats, scored, 1.0).collect()}
    for k in PROBE:
        assert g[k] == pytest.approx(G_PROBE[k], abs=1e-6)
        assert h[k] == pytest.approx(H_PROBE[k], abs=1e-6)
    preds = {r["row_id"]: r["CLICK"] for r in O.predict_labels(margins).collect()}
    assert preds == {0: 1, 1: 0, 2: 1, 3: 0}


def test_broadcast_pass_matches_fixture(spark, log):
    ex = E.build_examples(E.training_records(log, SPEC), SPEC)
    for w, g_exp, h_exp, loss in ((dense(PROBE), G_PROBE, H_PROBE, 1.988959), (np.zeros(D), G_ZERO, H_ZERO, 2.772589)):
        res = run_pass(ex, PassRequest(w[None], None, np.zeros((1, 1)), np.array([0]), True))
        assert res.loss[0, 0] + 0.5 * w @ w == pytest.approx(loss, abs=1e-6)
        for k in PROBE:
            assert res.grad[0, k] + w[k] == pytest.approx(g_exp[k], abs=1e-6)
            assert res.hess[0, k] + 1.0 == pytest.approx(h_exp[k], abs=1e-6)
        assert set(np.nonzero(res.seen[0])[0]) == set(PROBE)


def test_batched_line_search_losses_match_direct_evaluation(spark, log):
    ex = E.build_examples(E.training_records(log, SPEC), SPEC)
    w, d = dense(PROBE), dense(G_PROBE)
    steps = [0.0, -1.0, 1.0, -0.5, 0.25]
    res = run_pass(ex, PassRequest(w[None], d[None], np.array([steps]), np.array([2]), False))
    for i, a in enumerate(steps):
        direct = run_pass(ex, PassRequest((w + a * d)[None], None, np.zeros((1, 1)), np.array([0]), False))
        assert res.loss[0, i] == pytest.approx(direct.loss[0, 0], rel=1e-12)
        if i == 2:
            np.testing.assert_allclose(res.grad[0], direct.grad[0], rtol=1e-12, atol=1e-12)


def test_pass_and_join_form_agree_on_real_log(spark, sf01):
    from hashlogit.plans import snapshot

    w = snapshot.snapshot_dense(spark, sf01)
    join_form = {r["feature_id"]: r["grad"] for r in snapshot.loss_gradient_at_weights(spark, sf01).collect()}
    entries = snapshot.training_entries(spark, sf01)
    scored = snapshot.score_training_margins(spark, sf01)
    wv = snapshot.clicklog_vector(spark, sf01)
    long_form = O.loss_gradient(entries.drop("y"), scored, wv, 1.0, SPEC.dimension if False else 3724)
    other = {r["feature_id"]: r["grad"] for r in long_form.collect()}
    assert set(join_form) == set(other)
    for k, v in join_form.items():
        assert v == pytest.approx(other[k], rel=1e-9, abs=1e-6)
    assert w.shape == (3724,)


def test_gradient_matches_finite_differences(spark, log):
    ex = E.build_examples(E.training_records(log, SPEC), SPEC)
    w = dense(PROBE)

    def f(v):
        r = run_pass(ex, PassRequest(v[None], None, np.zeros((1, 1)), np.array([-1]), False))
        return r.loss[0, 0] + 0.5 * v @ v

    res = run_pass(ex, PassRequest(w[None], None, np.zeros((1, 1)), np.array([0]), False))
    eps = 1e-6
    for k in PROBE:
        e = np.zeros(D)
        e[k] = eps
        fd = (f(w + e) - f(w - e)) / (2 * eps)
        assert res.grad[0, k] + w[k] == pytest.approx(fd, abs=1e-6)


def test_merged_rows_weigh_k_times(spark):
    from hashlogit.plans.models import merged_examples

    spec = LogSpec(cat_cols=1, num_cols=1, buckets=100)
    # One line twice (made up for the test); weight 0.5 on the numeric gives t = 0.5.
    df = spark.createDataFrame([(0, "f", "1,a,1"), (1, "f", "1,a,1")], "line_id long, file string, line string")
    w = np.zeros(spec.dimension)
    w[1] = 0.5
    plain = E.build_examples(E.training_records(df, spec), spec)
    merged = merged_examples(df, spec)
    r1 = run_pass(plain, PassRequest(w[None], None, np.zeros((1, 1)), np.array([-1]), False))
    r2 = run_pass(merged, PassRequest(w[None], None, np.zeros((1, 1)), np.array([-1]), False))
    assert r1.loss[0, 0] == pytest.approx(2 * math.log1p(math.exp(-0.5)), abs=1e-9)
    assert r1.loss[0, 0] == pytest.approx(0.948154, abs=1e-6)
    assert r2.loss[0, 0] == pytest.approx(0.626523, abs=1e-6)
    assert merged.count() == 1 and merged.first()["weight"] == 2.0
    assert F is not None


def test_frequent_features_stay_out_of_the_shuffle(spark):
    rows = 4000  # every row has the bias, half of them feature 1, and each has features of its own
    entries = spark.range(rows).selectExpr("id AS row_id", "explode(array(0L, id % 2, 2 + 3 * id, 3 + 3 * id, 4 + 3 * id)) AS feature_id", "1.0D AS value")
    weights = spark.range(2, 3 * rows, 2).selectExpr("id AS feature_id", "id / 10.0D AS value").union(spark.sql("SELECT 0L, 7.0D"))
    known = {r.feature_id: r["value"] for r in weights.collect()}
    assert {r.feature_id for r in O.frequent_features(entries).collect()} == {0, 1}
    found = {r.row_id: r.margin for r in O.score_margins(entries, weights).collect()}
    assert found == {i: pytest.approx(sum(known.get(f, 0.0) for f in (0, i % 2, 2 + 3 * i, 3 + 3 * i, 4 + 3 * i))) for i in range(rows)}
    assert O.score_margins(entries.limit(0), weights).isEmpty()

    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = O.join_features(entries.repartition(8, "row_id"), weights.withColumnRenamed("value", "w"), O.frequent_features(entries))
        tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(tasks) == 5 * rows and max(tasks) < 0.15 * 5 * rows  # the bias alone has a fifth of the entries


def test_partial_sums_grow_with_cores_not_partitions(spark):
    from hashlogit.plans.passes import TASKS_PER_CORE, _partials

    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    examples = spark.range(8 * tasks).repartition(4 * tasks).selectExpr("1.0D AS y", "array(0, 1) AS indices", "array(1.0D, 0.5D) AS values")
    req = PassRequest(np.zeros((1, 2)), None, np.zeros((1, 1)), np.array([0]), False)
    partial = _partials(examples, req, []).where("feature_id >= 0")
    assert partial.count() <= 2 * tasks
    seen = partial.groupBy("feature_id").agg(F.sum("seen")).orderBy("feature_id").collect()
    assert [tuple(r) for r in seen] == [(0, 8 * tasks), (1, 8 * tasks)]
