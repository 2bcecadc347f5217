"""Jobs that evaluate a published weight snapshot or a saved solver state.

Inputs in ``root``: ``model_weights`` (``model, feature_id, weight``),
``solver_checkpoint`` (``feature_id, iteration, weight, grad, h_inv, s, u``)
and the raw line tables. Snapshot weights are read inside the feature space
of their model, which bounds what is broadcast by the space's dimension.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashlogit.operators import encoding as E
from hashlogit.operators import objective as O
from hashlogit.operators import vectors as V
from hashlogit.plans.direction import search_direction as table_direction
from hashlogit.plans.direction import update_history
from hashlogit.plans.passes import PassRequest, dense_from_frame, pass_frame, run_pass
from hashlogit.session import read_log, read_table
from hashlogit.spec import IMPRESSIONS_SPEC, LogSpec

SPEC = LogSpec()
CLICKLOG_MODEL = "clicklog_v100"
IMPRESSIONS_MODEL = "impressions_v100"
MODEL_DIMENSIONS = {CLICKLOG_MODEL: SPEC.dimension, IMPRESSIONS_MODEL: IMPRESSIONS_SPEC.dimension}
L2 = 1.0


def _weights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_weights")


def _checkpoint(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "solver_checkpoint")


def clicklog_vector(spark: SparkSession, root: str) -> DataFrame:
    """Clicklog snapshot inside its space, ``feature_id, value``, nulls as 0."""
    return V.snapshot_vector(_weights(spark, root), CLICKLOG_MODEL, SPEC.dimension)


def training_examples(spark: SparkSession, root: str, spec: LogSpec = SPEC) -> DataFrame:
    return E.build_examples(E.training_records(read_log(spark, root, "train_lines"), spec), spec)


def training_entries(spark: SparkSession, root: str, spec: LogSpec = SPEC) -> DataFrame:
    """Long-form training entries with their label: ``row_id, y, feature_id, value``."""
    records = E.training_records(read_log(spark, root, "train_lines"), spec)
    return E.encode_features(records.withColumn("y", E.signed_label(F.col("head"))), spec, keep=("y",))


# ------------------------------------------------------- feature map


def feature_kind(fid, spec: LogSpec = SPEC):
    """``kind, column, bucket`` of a feature id in a clicklog space."""
    n, v, d = spec.num_cols, spec.buckets, spec.dimension
    kind = (
        F.when(fid == 0, "bias")
        .when((fid >= 1) & (fid <= n), "numeric")
        .when((fid > n) & (fid < d), "categorical")
        .otherwise("outside")
    )
    column = (
        F.when((fid >= 1) & (fid <= n), fid.cast("int"))
        .when((fid > n) & (fid < d), (F.lit(1) + F.floor((fid - (n + 1)) / v)).cast("int"))
    )
    bucket = F.when((fid > n) & (fid < d), F.pmod(fid - (n + 1), F.lit(v)).cast("int"))
    return kind, column, bucket


def decode_feature_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each clicklog snapshot id as bias, numeric column, categorical column and bucket, or outside."""
    w = _weights(spark, root).where(F.col("model") == CLICKLOG_MODEL)
    kind, column, bucket = feature_kind(F.col("feature_id"))
    return w.select("feature_id", kind.alias("kind"), column.alias("column"), bucket.alias("bucket"))


def weight_importance_top(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` largest-magnitude clicklog weights inside the space, with their column."""
    w = _weights(spark, root).where(
        (F.col("model") == CLICKLOG_MODEL) & F.col("weight").isNotNull()
        & (F.col("feature_id") >= 0) & (F.col("feature_id") < SPEC.dimension)
    )
    top = w.orderBy(F.desc(F.abs("weight")), F.asc("feature_id")).limit(k)
    kind, column, bucket = feature_kind(F.col("feature_id"))
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc(F.abs("weight")), F.asc("feature_id")))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "feature_id", "weight",
        kind.alias("kind"), column.alias("column"), bucket.alias("bucket"),
    )


def model_size_report(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot model: space dimension, stored rows, rows inside the space, nulls."""
    return V.model_size(_weights(spark, root), MODEL_DIMENSIONS)


def l2_penalty(spark: SparkSession, root: str) -> DataFrame:
    """``(1/2) * sum(w^2)`` per snapshot model, over all its stored rows."""
    return V.l2_penalty(_weights(spark, root), L2, group_cols=("model",))


def unit_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Clicklog snapshot (non-null weights) scaled to unit Euclidean length."""
    v = V.snapshot_vector(_weights(spark, root), CLICKLOG_MODEL, keep_nulls=False)
    return V.unit_normalize(v)


# ------------------------------------------------- vector operators


def vector_dot(spark: SparkSession, root: str) -> DataFrame:
    """Inner product of the clicklog snapshot and the saved gradient: ``dot, shared``."""
    w = V.snapshot_vector(_weights(spark, root), CLICKLOG_MODEL)
    g = _checkpoint(spark, root).select("feature_id", F.col("grad").alias("value"))
    return V.vector_dot(w, g)


def vector_combine(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot minus saved weights over shared ids."""
    w = V.snapshot_vector(_weights(spark, root), CLICKLOG_MODEL)
    w0 = _checkpoint(spark, root).select("feature_id", F.col("weight").alias("value"))
    return V.vector_combine(1.0, w, -1.0, w0)


def rank_one_apply(spark: SparkSession, root: str) -> DataFrame:
    """``g - rho (u.g) s`` with the newest stored pair ``(s, u)`` of the saved state."""
    ck = _checkpoint(spark, root)
    newest = ck.select(
        "feature_id",
        F.element_at("s", -1).alias("s"),
        F.element_at("u", -1).alias("u"),
        F.col("grad").alias("g"),
    )
    left = newest.select("feature_id", F.col("s").alias("value"))
    right = newest.select("feature_id", F.col("u").alias("value"))
    v = newest.select("feature_id", F.col("g").alias("value"))
    b = newest.agg((F.lit(-1.0) / F.sum(F.col("s") * F.col("u"))).alias("b"))
    return V.rank_one_apply(1.0, b, left, right, v)


def diagonal_precondition(spark: SparkSession, root: str) -> DataFrame:
    """Saved gradient times saved inverse-Hessian diagonal."""
    ck = _checkpoint(spark, root)
    return V.diagonal_apply(
        ck.select("feature_id", F.col("h_inv").alias("value")),
        ck.select("feature_id", F.col("grad").alias("value")),
    )


def search_direction(spark: SparkSession, root: str) -> DataFrame:
    """``d = H g`` from the saved state, standard update."""
    return table_direction(_checkpoint(spark, root), "standard")


def search_direction_untransposed(spark: SparkSession, root: str) -> DataFrame:
    """``d = H g`` from the saved state with the untransposed update."""
    return table_direction(_checkpoint(spark, root), "untransposed")


# ------------------------------------------ objective at the snapshot


def score_training_margins(spark: SparkSession, root: str) -> DataFrame:
    """Each training row's margin under the snapshot: ``row_id, y, margin``."""
    entries = training_entries(spark, root)
    return O.score_margins(entries, clicklog_vector(spark, root), SPEC.dimension, keep=("y",))


def logistic_loss_at_weights(spark: SparkSession, root: str) -> DataFrame:
    """``data_loss, penalty, loss`` of the snapshot on the training rows."""
    scored = score_training_margins(spark, root)
    penalty = V.l2_penalty(clicklog_vector(spark, root), L2, col="value")
    return O.logistic_loss(scored, penalty)


def outcome_counts_at_weights(spark: SparkSession, root: str) -> DataFrame:
    """Wrong, undecided and correct training rows under the snapshot."""
    return O.outcome_counts(score_training_margins(spark, root))


def snapshot_dense(spark: SparkSession, root: str) -> np.ndarray:
    return dense_from_frame(clicklog_vector(spark, root), SPEC.dimension)


def _derivative_frame(spark: SparkSession, root: str, w: np.ndarray, want_hess: bool,
                      examples: DataFrame | None = None) -> tuple[DataFrame, list]:
    ex = examples if examples is not None else training_examples(spark, root)
    req = PassRequest(w[None, :], None, np.zeros((1, 1)), np.zeros(1, dtype=np.int64), want_hess)
    broadcasts: list = []
    frame = pass_frame(ex, req, broadcasts).where(F.col("cand") == -1)
    return frame, broadcasts


def loss_gradient_at_weights(spark: SparkSession, root: str) -> DataFrame:
    """Gradient of the regularised loss at the snapshot, per feature seen in training."""
    w = snapshot_dense(spark, root)
    frame, _ = _derivative_frame(spark, root, w, False)
    wv = clicklog_vector(spark, root).withColumnRenamed("value", "w")
    joined = frame.join(F.broadcast(wv), "feature_id", "left")
    return joined.select(
        "feature_id", (F.col("grad") + F.lit(L2) * F.coalesce(F.col("w"), F.lit(0.0))).alias("grad")
    )


def hessian_diagonal_at_weights(spark: SparkSession, root: str) -> DataFrame:
    """Hessian diagonal of the regularised loss at the snapshot, and its inverse."""
    w = snapshot_dense(spark, root)
    frame, _ = _derivative_frame(spark, root, w, True)
    h = F.col("hess") + F.lit(L2)
    return frame.select("feature_id", h.alias("hess"), V.inverse_or_one(h).alias("inv_hess"))


def update_solver_history(spark: SparkSession, root: str, history_size: int = 5) -> DataFrame:
    """Append ``(w1 - w0, g1 - g0)`` to the saved pairs when ``s.u > 0``.

    ``w1`` is the snapshot, ``g1`` its gradient on the training log (0 off
    training); ``w0, g0`` the saved weights and gradient. The newest
    ``history_size + 1`` pairs are kept.
    """
    g1 = loss_gradient_at_weights(spark, root).withColumnRenamed("grad", "value")
    return update_history(_checkpoint(spark, root), clicklog_vector(spark, root), g1, history_size)


def line_search_step(spark: SparkSession, root: str, max_step: float = 1.0, min_step: float = 1e-18,
                     divisor: float = 2.0, per_pass: int = 8) -> DataFrame:
    """First step ``-a`` then ``+a`` (``a = 1, 1/2, ...``) along the saved-state
    direction that strictly lowers the snapshot's regularised loss.

    Step sizes are evaluated in batches: one pass computes ``x.w`` and
    ``x.d`` per row and the loss at every step of the batch.
    """
    w = snapshot_dense(spark, root)
    d = dense_from_frame(search_direction(spark, root), SPEC.dimension, "direction")
    ex = training_examples(spark, root).persist()
    try:
        steps, a = [], max_step
        while a >= min_step:
            steps.extend([-a, a])
            a /= divisor

        def pen(v):
            return 0.5 * L2 * float(np.dot(v, v))

        before = None
        for start in range(0, len(steps), 2 * per_pass):
            batch = steps[start:start + 2 * per_pass]
            alphas = np.array([[0.0] + batch])
            res = run_pass(ex, PassRequest(w[None, :], d[None, :], alphas, np.array([-1]), False))
            base = float(res.loss[0, 0]) + pen(w)
            if before is None:
                before = base
            for i, step in enumerate(batch):
                value = float(res.loss[0, 1 + i]) + pen(w + step * d)
                if value < before:
                    return spark.createDataFrame([(step, before, value)],
                                                 "step double, loss_before double, loss_after double")
        return spark.createDataFrame([(None, before, None)], "step double, loss_before double, loss_after double")
    finally:
        ex.unpersist()
