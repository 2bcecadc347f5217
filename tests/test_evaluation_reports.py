"""Calibration bins and bucket sizing against plain Python versions."""

import math
import os

import pytest
from pyspark.sql import functions as F

from hashlogit.plans import clicklog, scoring


def brute_bins(rows, bins):
    out = {}
    for m, label in rows:
        p = 1.0 / (1.0 + math.exp(-m)) if m >= 0 else math.exp(m) / (1.0 + math.exp(m))
        b = min(math.floor(p * bins), bins - 1)
        n, clicks, ps = out.get(b, (0, 0, 0.0))
        out[b] = (n + 1, clicks + (label == 1), ps + p)
    return {b: (n, c, ps / n, c / n) for b, (n, c, ps) in out.items()}


def test_calibration_bins_match_brute_force(spark):
    # Odd rows: huge margins of both signs (p rounds to 0 and 1), a zero
    # margin on a bin edge, and a label that is neither 0 nor 1.
    rows = [(800.0, 1), (-800.0, 0), (0.0, 1), (0.0, 0), (40.0, 0), (-0.1, 2), (2.2, 1)]
    rows += [((i % 23) / 3.0 - 4.0, i % 4 == 0) for i in range(300)]
    rows = [(float(m), int(label)) for m, label in rows]
    df = spark.createDataFrame(rows, "margin double, label int").repartition(4)
    got = {r["bin"]: r for r in scoring.calibration_bins(df, 10).collect()}
    want = brute_bins(rows, 10)
    assert set(got) == set(want)
    for b, (n, clicks, mean_p, rate) in want.items():
        r = got[b]
        assert (r["n"], r["clicks"]) == (n, clicks)
        assert r["mean_predicted"] == pytest.approx(mean_p, abs=1e-12)
        assert r["observed_rate"] == pytest.approx(rate, abs=1e-12)
        assert r["p_low"] == pytest.approx(b / 10) and r["p_high"] == pytest.approx((b + 1) / 10)
    assert sum(r["n"] for r in got.values()) == len(rows)


def test_calibration_rejects_no_bins(spark):
    df = spark.createDataFrame([(0.0, 1)], "margin double, label int")
    with pytest.raises(ValueError):
        scoring.calibration_bins(df, 0)


def test_bucket_sizing_formula(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 1.0), (3, 2.0), (4, 5000.0)], "column int, distinct_estimate double")
    rows = bucket_sizing_rows(df, (1, 7, 100))
    for (col, n, b), r in rows.items():
        if b == 1:
            occupied, share = min(n, 1.0), 1.0 if n >= 2 else 0.0
        else:
            occupied = b * (1 - (1 - 1 / b) ** n)
            share = 1 - (1 - 1 / b) ** (n - 1) if n >= 1 else 0.0
        assert r["expected_occupied"] == pytest.approx(occupied, rel=1e-9, abs=1e-12)
        assert r["expected_collision_share"] == pytest.approx(share, rel=1e-9, abs=1e-12)
    assert len(rows) == 12


def bucket_sizing_rows(df, buckets):
    out = clicklog.bucket_sizing(df, buckets).collect()
    return {(r["column"], r["distinct_estimate"], r["buckets"]): r for r in out}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_space_sizing_tracks_exact_distinct_counts(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = clicklog.feature_space_sizing(spark, root).collect()
    assert {r["buckets"] for r in got} == set(clicklog.BUCKET_OPTIONS)
    cells = clicklog._cat_cells(clicklog.E.filter_valid_rows(clicklog._train(spark, root), clicklog.SPEC))
    exact = {r["column"]: r["n"] for r in cells.groupBy("column").agg(F.countDistinct("value").alias("n")).collect()}
    seen = {r["column"] for r in got}
    assert seen == set(exact)
    for r in got:
        assert r["distinct_estimate"] == pytest.approx(exact[r["column"]], rel=0.05, abs=1.0)
        assert 0.0 <= r["expected_collision_share"] <= 1.0
        assert r["expected_occupied"] <= min(r["buckets"], r["distinct_estimate"]) + 1e-9
