import math

import pytest

from hashlogit.operators.metrics import classification_summary, roc_auc


def brute_auc(rows):
    pos = [m for m, l in rows if l == 1]
    neg = [m for m, l in rows if l == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_brute_force_with_ties(spark):
    rows = [(0.5, 1), (0.5, 0), (-1.0, 0), (2.0, 1), (2.0, 1), (0.0, 0), (0.0, 1), (-3.0, 1), (1.0, 0), (1.0, 0)]
    rows += [(float(i % 7) - 3, i % 3 == 0) for i in range(200)]
    rows = [(m, int(l)) for m, l in rows]
    df = spark.createDataFrame(rows, "margin double, label int").repartition(5)
    assert roc_auc(df).first()["auc"] == pytest.approx(brute_auc(rows), abs=1e-12)


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(0.1, 1), (0.2, 1)], "margin double, label int")
    assert roc_auc(df).first()["auc"] is None


def test_summary(spark):
    rows = [(1.0, 1), (-2.0, 0), (0.0, 1), (3.0, 0)]
    df = spark.createDataFrame(rows, "margin double, label int")
    r = classification_summary(df).first()
    assert r["n"] == 4
    assert r["accuracy"] == pytest.approx(0.5)
    expected = sum(math.log1p(math.exp(-(2 * l - 1) * m)) for m, l in rows) / 4
    assert r["log_loss"] == pytest.approx(expected)
