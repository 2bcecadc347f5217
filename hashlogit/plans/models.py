"""Model-fitting jobs: train, resume, cross-validate, predict and evaluate.

The objective is ``sum ln(1 + e^(-y z)) + (l2 / 2) |w|^2`` with the bias
penalised, a sum over rows. Every fit runs on cached packed examples with the
lockstep solver; jobs that need several models (folds, strengths) fit them in
one set of passes.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlogit.operators import encoding as E
from hashlogit.operators import objective as O
from hashlogit.operators.metrics import split_evaluation
from hashlogit.plans.scoring import dedupe, dropped_test_lines, test_margins
from hashlogit.plans import warm_start as W
from hashlogit.plans.training import (
    FitResult,
    cache_examples,
    fit,
    held_out_losses,
)
from hashlogit.session import output_dir, read_log, read_table
from hashlogit.sources.logs import first_outcomes, parse_label_pairs, read_text_log, write_predictions, write_table
from hashlogit.spec import (
    DEFAULT_BUCKETS,
    DEFAULT_TOOL_PARAMS,
    IMPRESSIONS_SPEC,
    LAUNCHER_PARAMS,
    LogSpec,
    TrainParams,
)

SPEC = LogSpec()
# The optimum is wanted, so the solver stops by its own tests; the limit only ends a run that cannot converge.
FIT_PARAMS = TrainParams(l2=1.0, max_iter=100_000, to_optimum=True)
# Predictions turn on the sign of a margin, so the fit behind them stops nearer to the optimum.
PREDICT_PARAMS = replace(FIT_PARAMS, gap_tol=1e-12)
CV_LAMBDAS = (0.1, 1.0, 10.0, 100.0)
CV_FOLDS = 5
BUCKET_CHOICES = (100, 1000, DEFAULT_BUCKETS)
# First event time of the held-out impressions (UTC): 2026-06-11 00:00.
IMPRESSIONS_SPLIT_EPOCH_S = 1781136000


def _train_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, root, "train_lines")


def log_examples(lines: DataFrame, spec: LogSpec = SPEC, keep: tuple[str, ...] = ()) -> DataFrame:
    """Packed examples of the trainable lines, one row per line."""
    return E.build_examples(E.training_records(lines, spec, keep=keep), spec, keep=keep)


def merged_examples(lines: DataFrame, spec: LogSpec = SPEC) -> DataFrame:
    """Examples keyed by content hash: ``k`` identical lines become one row.

    The merged row's values are multiplied by ``k`` and its loss by ``k``, so
    it contributes ``k ln(1 + e^(-k y z))``, as when identical lines share a
    row id. Copies are counted with a partial aggregate, so a text repeated on
    a third of all lines still costs one row per partition before the shuffle.
    """
    records = E.training_records(lines, spec, keep=("line",))
    hashed = records.select(
        E.content_hash(F.col("line")).alias("row_hash"), "line_id", "head", "text"
    )
    grouped = hashed.groupBy("row_hash").agg(
        F.count(F.lit(1)).alias("k"),
        F.min("line_id").alias("first_line_id"),
        F.first(F.struct("head", "text")).alias("r"),
    )
    flat = grouped.select(
        F.col("row_hash").alias("line_id"), "k", "r.head", "r.text"
    )
    ex = E.build_examples(flat, spec, keep=("k",))
    return ex.select(
        "row_id", "y", "indices",
        F.transform("values", lambda v: v * F.col("k").cast("double")).alias("values"),
        F.col("k").cast("double").alias("weight"),
    )


def impression_examples(rows: DataFrame) -> DataFrame:
    """Packed examples of labelled, deduplicated impressions."""
    return E.table_examples(rows.where(F.col("label").isNotNull()), IMPRESSIONS_SPEC)


def _weights_as_vector(weights: DataFrame) -> DataFrame:
    return weights.select("feature_id", F.col("weight").alias("value"))


# ------------------------------------------------------------- fitting


def fit_click_log(spark: SparkSession, root: str, params: TrainParams = FIT_PARAMS,
                  spec: LogSpec = SPEC, state_path: str | None = None) -> FitResult:
    return fit(log_examples(_train_lines(spark, root), spec), spec.dimension, params,
               state_path=state_path)


def train_click_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit the L2 model on the training log; write weights, trace and solver state.

    Returns ``feature_id, weight`` for every feature seen in training.
    """
    out = out or output_dir(spark, "train_click_model")
    result = fit_click_log(spark, root, state_path=f"{out}/solver_state")
    write_table(result.weights, f"{out}/weights")
    write_table(result.trace, f"{out}/trace")
    return spark.read.parquet(f"{out}/weights")


def training_trace(spark: SparkSession, root: str) -> DataFrame:
    """Loss and wrong/undecided/correct counts at the start and after each accepted iteration."""
    return fit_click_log(spark, root).trace


def sgd_warm_start(spark: SparkSession, root: str, shards: int = 256) -> DataFrame:
    """Warm-start weights ``feature_id, weight`` for every feature seen in training.

    Rows are dealt to ``shards`` shards by ``line_id mod shards``; each shard
    makes one SGD pass (rate 0.1, no penalty) in ascending ``line_id`` order
    from zero, the shard vectors are summed and scaled to unit length. One
    shard is the single sequential pass of the original tool.
    """
    ex = log_examples(_train_lines(spark, root))
    return W.sgd_warm_start(ex, SPEC.dimension, order_col="row_id", shards=shards)


def fit_without_l2(spark: SparkSession, root: str) -> DataFrame:
    """Unregularised fit, stopped when the loss no longer falls by 1e-10 relative."""
    params = replace(FIT_PARAMS, l2=0.0, tol=1e-10)
    return fit_click_log(spark, root, params).weights


def fit_with_default_buckets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The L2 fit in the 131,072-bucket space (4,849,688 ids); weights written to ``out``."""
    out = out or output_dir(spark, "fit_with_default_buckets")
    spec = replace(SPEC, buckets=DEFAULT_BUCKETS)
    result = fit_click_log(spark, root, spec=spec)
    write_table(result.weights, f"{out}/weights")
    return spark.read.parquet(f"{out}/weights")


def fit_with_content_hash_ids(spark: SparkSession, root: str) -> DataFrame:
    """The L2 fit with identical training lines merged into one heavier row."""
    ex = merged_examples(_train_lines(spark, root))
    return fit(ex, SPEC.dimension, FIT_PARAMS).weights


def resume_training_from_checkpoint(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Continue a stopped run from its saved state to the optimum.

    The saved weights, inverse-Hessian diagonal and pairs seed the solver; the
    gradient is recomputed on the current log. Iterations continue the saved
    numbering, each accepted one writes the state under ``out``.
    """
    out = out or output_dir(spark, "resume_training_from_checkpoint")
    state = read_table(spark, root, "solver_checkpoint")
    ex = log_examples(_train_lines(spark, root))
    result = fit(ex, SPEC.dimension, FIT_PARAMS, state=state, state_path=f"{out}/solver_state")
    write_table(result.weights, f"{out}/weights")
    write_table(result.trace, f"{out}/trace")
    return spark.read.parquet(f"{out}/weights")


# -------------------------------------------------------- predictions


def predict_test(test_lines: DataFrame, weights: DataFrame, spec: LogSpec = SPEC) -> DataFrame:
    """``ID, margin, CLICK`` per distinct valid test id."""
    return O.predict_labels(test_margins(test_lines, _weights_as_vector(weights), spec))


def fit_predict(train: DataFrame, test: DataFrame, spec: LogSpec, params: TrainParams, out: str,
                content_ids: bool = False) -> DataFrame:
    """The whole job on two logs of lines ``line_id, line``: validate, encode, fit, predict each test id.

    Writes, under ``out``: invalid-line counts per log and reason, the fitted
    weights, the per-iteration trace and the ``ID, CLICK`` prediction folder in
    the logs' own delimiter. Returns ``ID, CLICK``. With ``content_ids``
    identical training lines merge into one heavier row.
    """
    spark = train.sparkSession
    quarantined = E.quarantine(train, spec).groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
    write_table(
        quarantined.withColumn("log", F.lit("train")).unionByName(
            dropped_test_lines(test, spec).withColumn("log", F.lit("test"))
        ),
        f"{out}/dropped_lines",
    )
    w0 = None
    if content_ids:
        ex = merged_examples(train, spec)
        if params.warm_start == "sgd":
            w0 = W.sgd_warm_start(log_examples(train, spec), spec.dimension, "row_id", params.shards, params.sgd_rate)
    else:
        ex = log_examples(train, spec)
    result = fit(ex, spec.dimension, params, w0=w0)
    write_table(result.weights, f"{out}/weights")
    write_table(result.trace, f"{out}/trace")
    weights = spark.read.parquet(f"{out}/weights")
    write_predictions(predict_test(test, weights, spec), f"{out}/predictions", spec.delimiter)
    written = spark.read.schema("ID string, CLICK int").option("header", True).option("sep", spec.delimiter)
    return written.csv(f"{out}/predictions")


def fit_predict_text(spark: SparkSession, train_path: str, test_path: str, out: str, spec: LogSpec,
                     params: TrainParams = PREDICT_PARAMS) -> DataFrame:
    """:func:`fit_predict` on delimited text files; ``spec`` gives the delimiter and column counts."""
    return fit_predict(read_text_log(spark, train_path), read_text_log(spark, test_path), spec, params, out)


def run_job(spark: SparkSession, root: str, params: TrainParams, spec: LogSpec = SPEC,
            content_ids: bool = False, out: str | None = None, name: str = "train_and_predict") -> DataFrame:
    """:func:`fit_predict` on the tables ``train_lines`` and ``test_lines`` under ``root``."""
    out = out or output_dir(spark, name)
    return fit_predict(_train_lines(spark, root), read_log(spark, root, "test_lines"), spec, params, out, content_ids)


def train_and_predict_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Train on the training log with L2 = 1 and predict every valid test id."""
    return run_job(spark, root, PREDICT_PARAMS, name="train_and_predict_clicks")


def launcher_run_reference_settings(spark: SparkSession, root: str) -> DataFrame:
    """The original launcher's run: 50 iterations, history 5, content-hash ids,
    one-shard warm start, untransposed update, first-decrease line search."""
    return run_job(spark, root, LAUNCHER_PARAMS, content_ids=True, name="launcher_run")


def default_settings_run(spark: SparkSession, root: str) -> DataFrame:
    """The original tool's defaults: 131,072 buckets, no L2, 20 iterations, history 4."""
    spec = replace(SPEC, buckets=DEFAULT_BUCKETS)
    return run_job(spark, root, DEFAULT_TOOL_PARAMS, spec=spec, content_ids=True, name="default_settings_run")


def one_step_click_predictor(spark: SparkSession, root: str) -> DataFrame:
    """From zero weights, one diagonal-Newton step ``d = g / h`` with the
    first-decrease line search, then predictions ``ID, margin, CLICK``."""
    params = replace(
        LAUNCHER_PARAMS, max_iter=1, warm_start="zero", history_size=0, refresh_diagonal=False
    )
    result = fit(log_examples(_train_lines(spark, root)), SPEC.dimension, params)
    test = read_log(spark, root, "test_lines")
    return predict_test(test, result.weights).select("ID", "margin", "CLICK")


# ---------------------------------------------------------- evaluation


def train_evaluate_click_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit, predict the test log and judge both splits against observed outcomes.

    One row per split (``train``, ``test``): rows, clicks, accuracy, majority
    share, mean log loss and the log loss of always predicting the training
    click share. Predictions and evaluation rows are written under ``out``.
    """
    out = out or output_dir(spark, "train_evaluate_click_log")
    train = _train_lines(spark, root)
    ex = cache_examples(log_examples(train))
    try:
        result = fit(ex, SPEC.dimension, FIT_PARAMS, cached=True)
        write_table(result.weights, f"{out}/weights")
        weights = spark.read.parquet(f"{out}/weights")
        entries = E.explode_examples(ex, keep=("y",))
        train_scored = O.score_margins(entries, _weights_as_vector(weights), SPEC.dimension,
                                       keep=("y",)).select(
            "margin", ((F.col("y") + 1) / 2).cast("int").alias("label")
        )
        stats = train_scored.agg(F.avg("label").alias("p")).first()
        p = float(stats["p"])
        test = read_log(spark, root, "test_lines")
        predictions = predict_test(test, weights)
        write_predictions(predictions, f"{out}/predictions")
        truth = first_outcomes(parse_label_pairs(read_table(spark, root, "label_lines")))
        test_scored = predictions.join(truth.withColumnRenamed("id", "ID"), "ID")
        evaluation = split_evaluation(train_scored, "train", p).unionByName(
            split_evaluation(test_scored, "test", p)
        )
        write_table(evaluation, f"{out}/evaluation")
    finally:
        ex.unpersist()
    return spark.read.parquet(f"{out}/evaluation")


def cross_validate_l2(spark: SparkSession, root: str) -> DataFrame:
    """Held-out loss of each L2 strength over five folds (``line_id mod 5``).

    All 20 (strength, fold) models train in lockstep on one cached table; one
    more pass scores every model on its held-out fold. When the active ids
    exceed the broadcast budget, each model is fitted and scored with
    table-valued vectors instead.
    """
    train = _train_lines(spark, root)
    ex = log_examples(train).withColumn("group", F.pmod(F.col("row_id"), F.lit(CV_FOLDS)).cast("int"))
    lambdas = [lam for lam in CV_LAMBDAS for _ in range(CV_FOLDS)]
    folds = [f for _ in CV_LAMBDAS for f in range(CV_FOLDS)]
    train_mask = np.array([[g != f for g in range(CV_FOLDS)] for f in folds])
    counts = {r["group"]: r["n"] for r in ex.groupBy("group").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_rows = sum(counts.values())
    if n_rows == 0:
        raise ValueError("no valid training row: check the delimiter, field counts and labels")
    losses, _ = held_out_losses(ex, lambdas, train_mask, ~train_mask, FIT_PARAMS)
    rows = []
    for i, lam in enumerate(CV_LAMBDAS):
        total = float(sum(losses[i * CV_FOLDS + f] for f in range(CV_FOLDS)))
        rows.append((lam, total / n_rows))
    best = min(rows, key=lambda r: (r[1], r[0]))[0]
    return spark.createDataFrame(
        [(lam, loss, lam == best) for lam, loss in rows], "lambda double, heldout_loss double, chosen boolean"
    )


def compare_bucket_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Held-out mean log loss (``line_id mod 5 = 0``) of L2 fits with 100, 1,000
    and 131,072 buckets per column, and how many ids the fit rows use."""
    train = _train_lines(spark, root)
    out = []
    for buckets in BUCKET_CHOICES:
        spec = replace(SPEC, buckets=buckets)
        ex = log_examples(train, spec).withColumn(
            "group", (F.pmod(F.col("row_id"), F.lit(5)) == 0).cast("int")
        )
        n_held = ex.where(F.col("group") == 1).count()
        losses, seen = held_out_losses(ex, [1.0], np.array([[True, False]]), np.array([[False, True]]),
                                       FIT_PARAMS)
        features = seen[0]
        out.append((buckets, features, float(losses[0]) / n_held if n_held else None))
    return spark.createDataFrame(out, "buckets int, features long, heldout_loss double")


# ---------------------------------------------------------- impressions


def fit_impressions(rows: DataFrame, params: TrainParams = FIT_PARAMS) -> FitResult:
    return fit(impression_examples(rows), IMPRESSIONS_SPEC.dimension, params)


def train_impressions_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit on all labelled impressions; write the snapshot ``model, feature_id, weight``."""
    out = out or output_dir(spark, "train_impressions_model")
    rows = dedupe(read_table(spark, root, "impressions"))
    result = fit_impressions(rows)
    snapshot = result.weights.select(F.lit("impressions_fit").alias("model"), "feature_id", "weight")
    write_table(snapshot, f"{out}/model_weights")
    return spark.read.parquet(f"{out}/model_weights")


def train_evaluate_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Fit on the first ten days of labelled impressions, judge on the last four."""
    rows = dedupe(read_table(spark, root, "impressions")).where(F.col("label").isNotNull())
    is_train = F.unix_seconds("ts") < F.lit(IMPRESSIONS_SPLIT_EPOCH_S)
    train_rows = rows.where(is_train)
    test_rows = rows.where(~is_train)
    result = fit_impressions(train_rows)
    w = _weights_as_vector(result.weights)

    def scored(part: DataFrame) -> DataFrame:
        entries = E.encode_table(part, IMPRESSIONS_SPEC, keep=("label",))
        return O.score_margins(entries, w, IMPRESSIONS_SPEC.dimension, id_col="imp_id", keep=("label",))

    p = float(train_rows.agg(F.avg("label")).first()[0])
    evaluation = split_evaluation(scored(train_rows), "train", p).unionByName(
        split_evaluation(scored(test_rows), "test", p)
    )
    return evaluation.sparkSession.createDataFrame(evaluation.collect(), evaluation.schema)
