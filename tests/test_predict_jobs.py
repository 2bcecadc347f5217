"""Whole jobs against dense Newton fits: predictions from text files and tables, resumed and merged-row fits."""

import os
import random

import numpy as np
import pytest
from test_fit_jobs import dense_rows, log_loss, newton_fit

from hashlogit.operators import encoding
from hashlogit.plans import models, scoring
from hashlogit.spec import LogSpec


def expected_margins(spark, examples, test_lines, spec):
    """Margins per test id at the optimum of the training rows."""
    x, y, _ = dense_rows(examples)
    weights = dict(zip(sorted({i for r in examples for i in r["indices"]}), newton_fit(x, y, 1.0)))
    margins = {}
    for r in encoding.encode_test_log(test_lines, spec).collect():
        margins[r["ID"]] = margins.get(r["ID"], 0.0) + r["value"] * weights.get(r["feature_id"], 0.0)
    return margins


def assert_predicted(rows, margins):
    got = {r["ID"]: r["CLICK"] for r in rows}
    assert len(rows) == len(got) and set(got) == set(margins)
    assert [i for i, z in margins.items() if abs(z) > 1e-4 and got[i] != (z > 0)] == []


def test_text_files_to_predictions_in_their_own_delimiter(spark, scratch):
    # Both logs are made up for this test, with some broken lines.
    pick = random.Random(3)
    line = lambda head: f"{head};{pick.choice('abc')};{pick.choice(['x', 'y,z', ''])};{pick.choice(['1.5', '-2', 'bad', ''])}"
    logs = {"train": [line(pick.choice("01")) for _ in range(80)] + ["", "1;a", "no;a;x;1", "2;a;x;1"],
            "test": [line(f"{i % 25:03d}") for i in range(30)] + ["7;a;x", "ID;a;x;1"]}
    for name, lines in logs.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.write("\r\n".join(lines) + "\r\n")
    spec, out = LogSpec(cat_cols=2, num_cols=1, buckets=10, delimiter=";"), os.path.join(scratch, "out")
    rows = models.fit_predict_text(spark, *(os.path.join(scratch, n) for n in logs), out, spec).collect()
    frames = {n: spark.createDataFrame(list(enumerate(lines)), "line_id long, line string") for n, lines in logs.items()}
    assert_predicted(rows, expected_margins(spark, models.log_examples(frames["train"], spec).collect(), frames["test"], spec))
    assert {r["value"] for r in spark.read.text(f"{out}/predictions").collect()} == {"ID;CLICK"} | {f"{r['ID']};{r['CLICK']}" for r in rows}
    dropped = {(r["log"], r["reason"]): r["lines"] for r in spark.read.parquet(f"{out}/dropped_lines").collect()}
    assert dropped[("test", "field_count")] == 1 and dropped[("test", "bad_head")] == 1 and dropped[("train", "bad_head")] == 1


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def examples(spark, root):
    return models.log_examples(spark.read.parquet(f"{root}/train_lines.parquet")).collect()


def test_click_predictions_follow_the_optimum(spark, root, examples):
    test_lines = spark.read.parquet(f"{root}/test_lines.parquet")
    assert_predicted(models.train_and_predict_clicks(spark, root).collect(), expected_margins(spark, examples, test_lines, models.SPEC))


def assert_optimal(weights, x, y, ids):
    found = {r["feature_id"]: r["weight"] for r in weights.collect()}
    objective = lambda w: float(np.sum(log_loss(y * (x @ w)))) + 0.5 * float(w @ w)
    assert objective(np.array([found.get(i, 0.0) for i in ids])) <= objective(newton_fit(x, y, 1.0)) * (1 + 1e-8)


def test_resumed_fit_reaches_the_optimum(spark, root, examples):
    x, y, _ = dense_rows(examples)
    ids = sorted({i for r in examples for i in r["indices"]})
    assert_optimal(models.resume_training_from_checkpoint(spark, root), x, y, ids)


def test_merged_rows_weigh_as_many_copies(spark, root):
    merged = models.merged_examples(spark.read.parquet(f"{root}/train_lines.parquet")).collect()
    x, y, _ = dense_rows(merged)
    copies = np.array([int(r["weight"]) for r in merged])
    ids = sorted({i for r in merged for i in r["indices"]})
    assert_optimal(models.fit_with_content_hash_ids(spark, root), x.repeat(copies, 0), y.repeat(copies), ids)


def test_merging_weights_twice_changes_nothing(spark, root, scratch):
    table = os.path.join(scratch, "weights")
    # Snapshot and saved run are made up for this test.
    old = [("a", 1, 0.5), ("a", 2, None), ("b", 1, 7.0)]
    scoring.publish_weights(spark.createDataFrame(old, "model string, feature_id long, weight double"), table, 0)
    source = spark.createDataFrame([(1, 0.25), (3, 4.0)], "feature_id long, weight double")
    for _ in range(2):
        scoring.merge_into_published(spark, table, source, "a")
        now, _version = scoring.published_weights(spark, table)
        assert {tuple(r) for r in now.collect()} == {("a", 1, 0.25), ("a", 2, None), ("b", 1, 7.0), ("a", 3, 4.0)}
        assert now.count() == 4
