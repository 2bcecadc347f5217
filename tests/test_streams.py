"""Streams over two landings with a stop in between equal the batch result over the whole table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hashlogit.operators.vectors import snapshot_vector
from hashlogit.plans import scoring_sql
from hashlogit.plans.clicklog_sql import ENCODE_TRAINING_LOG_SQL
from hashlogit.plans.passes import dense_from_frame
from hashlogit.plans.snapshot import CLICKLOG_MODEL, IMPRESSIONS_MODEL
from hashlogit.spec import IMPRESSIONS_SPEC, LogSpec
from hashlogit.streaming import encode, hourly, labelling, scoring
from hashlogit.streaming.common import ALL_FILES, run_available
from oracle import compare


def _weights(spark, root, model, dimension):
    return dense_from_frame(snapshot_vector(spark.read.parquet(f"{root}/model_weights.parquet"), model, dimension), dimension)


def _run(spark, scratch, root, table, order, start, *given):
    """Process the earlier half of a table, stop, and go on when the rest has landed."""
    rows = spark.read.parquet(f"{root}/{table}.parquet").withColumn("_at", order)
    middle = rows.select(F.percentile_approx("_at", 0.5)).first()[0]
    for part in (F.col("_at") <= middle, F.col("_at") > middle):
        rows.where(part).drop("_at").write.mode("append").parquet(f"{scratch}/landing")
        run_available(start(spark, f"{scratch}/landing", *given, f"{scratch}/out", f"{scratch}/checkpoint", files_per_batch=ALL_FILES))


def test_log_encoder(spark, scratch, sf01):
    _run(spark, scratch, sf01, "train_lines", F.col("line_id"), encode.start_log_encoder)
    compare(encode.encoded_features(spark, f"{scratch}/out"), sf01, ENCODE_TRAINING_LOG_SQL)


def test_log_scorer(spark, scratch, sf01):
    w = _weights(spark, sf01, CLICKLOG_MODEL, LogSpec().dimension)
    _run(spark, scratch, sf01, "test_lines", F.col("line_id"), scoring.start_test_log_scorer, w)
    compare(scoring.current_test_predictions(spark, f"{scratch}/out"), sf01, scoring_sql.SCORE_TEST_LOG_SQL)


def test_impression_scorer(spark, scratch, sf01):
    w = _weights(spark, sf01, IMPRESSIONS_MODEL, IMPRESSIONS_SPEC.dimension)
    _run(spark, scratch, sf01, "impressions", F.unix_micros("arrival_ts"), scoring.start_impression_scorer, w)
    compare(scoring.impression_predictions(spark, f"{scratch}/out"), sf01, scoring_sql.SCORE_IMPRESSIONS_SQL)


@pytest.fixture()
def half_hour_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_hourly_counts_keep_to_utc(spark, scratch, sf01, half_hour_zone):
    _run(spark, scratch, sf01, "impressions", F.unix_micros("arrival_ts"), hourly.start_hourly_counts)
    compare(hourly.hourly_counts(spark, f"{scratch}/out"), sf01, hourly.HOURLY_CLICK_COUNTS_SQL)


@pytest.mark.parametrize("cuts", [[0.5], [0.2, 0.3, 0.9]])
def test_labels_do_not_depend_on_the_batches(spark, scratch, sf01, cuts):
    folders = {name: f"{scratch}/{name}" for name in ("impressions", "click_events")}
    tables = {name: spark.read.parquet(f"{sf01}/{name}.parquet") for name in folders}
    times = tables["impressions"].select(F.percentile_approx(F.unix_micros("arrival_ts"), cuts)).first()[0]
    bounds = [0, *times, 2**62]
    run = lambda: run_available(labelling.start_labelling(spark, *folders.values(), f"{scratch}/out", f"{scratch}/checkpoint", ALL_FILES))
    for start, end in zip(bounds, bounds[1:]):
        for name, table in tables.items():
            at = F.unix_micros("arrival_ts")
            table.where((at >= start) & (at < end)).write.mode("append").parquet(folders[name])
        run()
    labelling.advance_clocks(spark, *folders.values(), dt.datetime(2026, 8, 1))
    run()
    compare(labelling.labelled_impressions(spark, f"{scratch}/out"), sf01, labelling.LABELLED_IMPRESSIONS_SQL)
