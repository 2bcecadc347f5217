"""Refits wave by wave against dense Newton fits, on a small made-up log."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dense import newton_around
from hashlogit.plans.models import log_examples
from hashlogit.sources import snapshots
from hashlogit.spec import LogSpec
from hashlogit.streaming import refit
from hashlogit.streaming.common import run_available

SPEC = LogSpec(cat_cols=2, num_cols=1, buckets=6)


def test_waves_equal_dense_fits_across_a_stop(spark, scratch, monkeypatch):
    pick = random.Random(9)
    line = lambda: f"{pick.randrange(2)},{pick.choice('abc')},{pick.choice(['x', 'y', ''])},{pick.choice(['1', '2.5', '', 'oops'])}"
    waves = {f"log-{n}.csv": [line() for _ in range(20)] for n in range(3)} | {"log-3.csv": ["label,c,c,n"]}
    rows = [(100 * n + i, f"train/{i % 2}/{name}", text) for n, (name, lines) in enumerate(waves.items()) for i, text in enumerate(lines)]
    table = spark.createDataFrame(rows, "line_id long, file string, line string")
    first = [(0, 0.5), (1, None), (3, -0.25), (SPEC.dimension - 1, 2.0)]
    refit.start_serving(spark.createDataFrame(first, "feature_id long, weight double"), f"{scratch}/weights")

    def land(*names):
        table.where(F.substring_index("file", "/", -1).isin(*names)).write.mode("append").parquet(f"{scratch}/landing")

    start = lambda: refit.start_refits(spark, f"{scratch}/landing", f"{scratch}/weights", f"{scratch}/checkpoint", SPEC)
    publish, calls = snapshots.publish_weights, []

    def stopped_once(weights, path, version):
        calls.append(version)
        if len(calls) == 2:
            weights.limit(1).write.parquet(f"{path}/version={version}")  # the job dies while it writes
            raise RuntimeError("stopped")
        publish(weights, path, version)

    monkeypatch.setattr(refit, "publish_weights", stopped_once)
    land("log-0.csv", "log-1.csv")
    with pytest.raises(Exception, match="stopped"):
        run_available(start())
    assert snapshots.published_weights(spark, f"{scratch}/weights")[1] == 1
    run_available(start())
    land("log-2.csv", "log-3.csv")
    run_available(start())

    w, seen = np.zeros(SPEC.dimension), {i for i, _ in first}
    for i, weight in first:
        w[i] = weight or 0.0
    for version, name in enumerate(waves, 1):
        examples = log_examples(table.where(F.col("file").endswith(name)), SPEC).collect()
        w = newton_around(examples, w) if examples else w
        seen |= {i for r in examples for i in r.indices}
        served = {r.feature_id: r.weight for r in spark.read.parquet(f"{scratch}/weights/version={version}").collect()}
        assert served == {i: pytest.approx(w[i], abs=1e-5) for i in seen}
    assert calls == [1, 2, 2, 3, 4]
    assert {r.feature_id for r in refit.served_weights(spark, f"{scratch}/weights").collect()} == seen
