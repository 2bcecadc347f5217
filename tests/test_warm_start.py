"""The sharded SGD warm start against a plain sequential loop over collected rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from hashlogit.plans import models, warm_start


def brute_warm_start(rows, dimension: int, shards: int, rate: float = 0.1) -> dict[int, float]:
    total = np.zeros(dimension)
    seen: set[int] = set()
    for shard in range(shards):
        w = np.zeros(dimension)
        for r in sorted((r for r in rows if r["row_id"] % shards == shard), key=lambda r: r["row_id"]):
            idx = np.array(r["indices"], dtype=np.int64)
            val = np.array(r["values"], dtype=float)
            t = r["y"] * float(w[idx] @ val)
            resid = math.exp(-t) / (1 + math.exp(-t)) if t >= 0 else 1 / (1 + math.exp(t))
            for f, v in zip(idx, val):
                w[f] += rate * r["y"] * v * resid
            seen.update(int(i) for i in idx)
        total += w
    norm = np.linalg.norm(total)
    if norm > 0:
        total /= norm
    return {i: total[i] for i in seen}


@pytest.mark.parametrize("folder,shards", [("sf0.01", 256), ("sf0.01", 7), ("sf0.01", 1), ("odd", 3)])
def test_sharded_warm_start_equals_the_loop(spark, data_dir, folder, shards):
    root = os.path.join(data_dir, folder)
    rows = models.log_examples(spark.read.parquet(f"{root}/train_lines.parquet")).collect()
    expected = brute_warm_start(rows, models.SPEC.dimension, shards)
    got = {r["feature_id"]: r["weight"] for r in models.sgd_warm_start(spark, root, shards=shards).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_scaling_does_not_repeat_the_pass_over_the_rows(spark, capsys):
    examples = spark.createDataFrame([(i, 2 * (i % 2) - 1, [0, 1 + i % 3], [1.0, 0.5]) for i in range(9)], "row_id long, y int, indices array<long>, values array<double>")
    weights = warm_start.sgd_warm_start(examples, 4, shards=1)
    assert weights.count() == 4
    weights.explain()
    assert "MapInArrow" not in capsys.readouterr().out
