"""Publishing, column contribution and the daily backtest against plain Python, on small made-up logs."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from dense import newton_around
from hashlogit.operators import encoding as E
from hashlogit.plans import retraining as R
from hashlogit.sources.snapshots import publish_weights, published_versions, published_weights
from hashlogit.spec import IMPRESSIONS_SPEC, LogSpec

SPEC = LogSpec(cat_cols=2, num_cols=2, buckets=5)
WEIGHTS = "feature_id long, weight double"


def _lines(spark, texts):
    return spark.createDataFrame([(i, "f", t) for i, t in enumerate(texts)], "line_id long, file string, line string")


@pytest.fixture(scope="module")
def judged(spark):
    """Test log with a repeated id and a malformed line; outcomes with a repeated id, an unknown one and one that is neither 0 nor 1."""
    pick = random.Random(4)
    test = [f"{i % 25},{pick.choice(['a', 'b', 'cc', ''])},{pick.choice('xyz')},{pick.choice(['', '2', '-1.5'])}," for i in range(30)] + ["1,a"]
    labels = ["id,label"] + [f"{i},{pick.randrange(2)}" for i in range(22)] + ["3,1", "3,0", "23,7", "99,1"]
    return _lines(spark, test), _lines(spark, labels)


def _rescored(judged, weights: dict[int, float], without=()) -> tuple[int, float]:
    """Number of judged ids and their mean loss, from the encoded entries outside the ids ``without``."""
    truth = {}
    for r in judged[1].orderBy("line_id").collect()[1:]:
        truth.setdefault(*(r.line.split(",")))
    margins = {}
    for e in E.encode_test_log(judged[0], SPEC).collect():
        margins[e.ID] = margins.get(e.ID, 0.0) + (0 if e.feature_id in without else e.value * (weights.get(e.feature_id) or 0.0))
    losses = [np.logaddexp(0, -(2 * int(truth[i]) - 1) * z) for i, z in margins.items() if truth.get(i) in ("0", "1")]
    return len(losses), float(np.mean(losses))


def test_contribution_equals_rescoring_without_each_column(spark, judged):
    pick = random.Random(5)
    weights = {i: pick.uniform(-2, 2) for i in range(SPEC.dimension) if i != 5}
    found = R.losses_without_columns(*judged, spark.createDataFrame(list(weights.items()), WEIGHTS), SPEC).orderBy("column").collect()
    columns = [()] + [range(3 + 5 * c, 8 + 5 * c) for c in range(2)] + [(1,), (2,)]
    base = _rescored(judged, weights)[1]
    assert [r.column for r in found] == [0, 1, 2, 3, 4]
    for r, ids in zip(found, columns):
        loss = _rescored(judged, weights, ids)[1]
        assert (r.log_loss, r.increase) == (pytest.approx(loss, abs=1e-12), pytest.approx(loss - base, abs=1e-12))
    assert found[4].increase == 0  # the last column is always empty
    nothing = R.losses_without_columns(judged[0], judged[1].limit(0), spark.createDataFrame([(0, 1.0)], WEIGHTS), SPEC)
    assert [(r.log_loss, r.increase) for r in nothing.collect()] == [(None, None)] * 5


@pytest.mark.parametrize("better", [True, False])
def test_only_a_better_model_is_served(spark, scratch, judged, better):
    good = dict(enumerate(newton_around(_as_examples(judged), np.zeros(SPEC.dimension)).tolist()))
    bad = {0: 3.0, 4: None, 10**6: 5.0}
    frames = [spark.createDataFrame(list(w.items()), WEIGHTS) for w in (good, bad)]
    served, retrained = frames[::-1] if better else frames
    name = lambda w, model: w.select(F.lit(model).alias("model"), "feature_id", "weight")
    publish_weights(name(served, "clicks").unionByName(name(frames[1], "other")).unionByName(name(frames[1], None)), scratch, 0)
    reader = published_weights(spark, scratch)[0]
    before = sorted(reader.collect(), key=str)

    ids, losses = R.compare_models(*judged, served, retrained, SPEC)
    expected = [_rescored(judged, w) for w in ((bad, good) if better else (good, bad))]
    assert ids == expected[0][0] and list(losses.values()) == [pytest.approx(loss, abs=1e-12) for _, loss in expected]
    assert R.publish_if_better(scratch, retrained, "clicks", ids, losses) is better
    rows = name(retrained if better else served, "clicks").collect() + [r for r in before if r.model != "clicks"]
    assert sorted(published_weights(spark, scratch)[0].collect(), key=str) == sorted(rows, key=str)
    assert published_versions(spark, scratch) == ([0, 1] if better else [0])
    assert sorted(reader.collect(), key=str) == before  # who began with the old weights keeps them
    assert not R.publish_if_better(scratch, retrained, "clicks", 0, {"served": None, "retrained": None})


def _as_examples(judged):
    truth = dict(r.line.split(",") for r in judged[1].collect()[1:])
    rows = E.build_examples(E.filter_valid_rows(judged[0], SPEC), SPEC, id_col="head").collect()
    return [Row(y=2 * int(truth[r.row_id]) - 1, indices=r.indices, values=r.values) for r in rows if truth.get(r.row_id) in ("0", "1")]


def test_backtest_equals_dense_fits(spark):
    pick = random.Random(6)
    start, hour = dt.datetime(2026, 6, 6, tzinfo=dt.timezone.utc), dt.timedelta(hours=1)
    rows = []
    for i in range(160):
        at = start + pick.randrange(5 * 24) * hour
        if at.day == 9:
            continue  # a day without impressions gets no row
        row = {c: pick.choice(["a", "b", None]) for c in IMPRESSIONS_SPEC.categorical} | {c: pick.choice([0.5, 1.0, None]) for c in IMPRESSIONS_SPEC.numeric}
        rows.append(row | {"imp_id": f"i{i}", "ts": at, "arrival_ts": at + pick.choice([0, 1, 30]) * hour, "label": pick.choice([0, 1, 1, None])})
    types = {c: "string" for c in IMPRESSIONS_SPEC.categorical} | {c: "double" for c in IMPRESSIONS_SPEC.numeric}
    schema = ", ".join(f"{c} {t}" for c, t in (types | {"imp_id": "string", "ts": "timestamp", "arrival_ts": "timestamp", "label": "int"}).items())
    table = spark.createDataFrame([tuple(r[f.split()[0]] for f in schema.split(", ")) for r in rows], schema)

    examples = {r.row_id: r for r in E.table_examples(table.where("label is not null"), IMPRESSIONS_SPEC).collect()}
    labelled = [r for r in rows if r["label"] is not None]
    first = dt.datetime(2026, 6, 8, tzinfo=dt.timezone.utc)

    def fitted(day):
        known = [examples[r["imp_id"]] for r in labelled if r["arrival_ts"] < day]
        return len(known), newton_around(known, np.zeros(IMPRESSIONS_SPEC.dimension))

    def loss(w, part):
        return np.mean([np.logaddexp(0, -e.y * np.dot(w[e.indices], e.values)) for e in (examples[r["imp_id"]] for r in part)])

    expected = []
    for day in (first, first + 48 * hour):
        part = [r for r in labelled if day <= r["ts"] < day + 24 * hour]
        n, fresh = fitted(day)
        expected.append((day.date(), n, len(part), sum(r["label"] for r in part), pytest.approx(loss(fresh, part), abs=1e-6), pytest.approx(loss(fitted(first)[1], part), abs=1e-6)))
    assert [tuple(r) for r in R.backtest_daily(table).orderBy("day").collect()] == expected
    assert R.backtest_daily(table.where("ts < '2026-06-08'")).isEmpty()
    untrained = R.backtest_daily(table.where("ts >= '2026-06-10'")).first()
    assert (untrained.train_rows, untrained.fresh_log_loss, untrained.fixed_log_loss) == (0, pytest.approx(np.log(2)), pytest.approx(np.log(2)))
