"""Logistic objective on long-form feature tables (the join form).

These operators work for a feature space of any size: the weight vector is a
table joined on ``feature_id``. When the vector is bounded by a known
dimension it is broadcast (the planner's own size check also applies);
otherwise Spark shuffles both sides by ``feature_id``. Features on very many rows,
such as the bias on all of them, stay out of that shuffle: there are few, so
their weights are broadcast.

Per-row margins are summed with a partial aggregate, so each row's entries
collapse map-side before the shuffle on ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashlogit.functions import hessian_weight, logistic_loss_term, negative_residual
from hashlogit.operators.vectors import inverse_or_one

# Largest vector broadcast by the operators of this module: 2^22 ids is about
# 64 MB of (id, value) pairs, well inside an executor.
MAX_BROADCAST_FEATURES = 1 << 22

# A feature with this share of all entries counts as frequent, so there are at most 10,000.
FREQUENT_SHARE = 1e-4


def weights_side(w: DataFrame, dimension: int | None, col: str = "value") -> DataFrame:
    """Weights as ``feature_id, w`` of the ids below ``dimension``; broadcast when it is small enough."""
    side = w.select("feature_id", F.coalesce(F.col(col), F.lit(0.0)).alias("w"))
    if dimension is None:
        return side
    side = side.where((F.col("feature_id") >= 0) & (F.col("feature_id") < dimension))
    return F.broadcast(side) if dimension <= MAX_BROADCAST_FEATURES else side


def frequent_features(features: DataFrame) -> DataFrame:
    """``feature_id`` of the features that hold at least ``FREQUENT_SHARE`` of all entries."""
    counts = features.groupBy("feature_id").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= F.lit(FREQUENT_SHARE) * counts.select(F.sum("n")).scalar()).select("feature_id")


def join_features(entries: DataFrame, side: DataFrame, frequent: DataFrame) -> DataFrame:
    """``entries`` left-joined with ``side``, one row for each ``feature_id``.

    Entries of the ``frequent`` features meet theirs by broadcast where they are. Only the
    others are shuffled, so no task receives all rows because of the bias.
    """
    few = F.broadcast(frequent)
    often = entries.join(few, "feature_id", "left_semi").join(F.broadcast(side.join(few, "feature_id", "left_semi")), "feature_id", "left")
    return often.unionByName(entries.join(few, "feature_id", "left_anti").join(side, "feature_id", "left"))


def score_margins(features: DataFrame, w: DataFrame, dimension: int | None = None,
                  id_col: str = "row_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """``id, margin`` with ``margin = sum(value * w)``; ids without weight add 0.

    Weights too many to broadcast are joined after a count of the features, so ``features`` is read
    more than once; give it as a written or cached table then.
    """
    side = weights_side(w, dimension)
    if dimension is not None and dimension <= MAX_BROADCAST_FEATURES:
        joined = features.join(side, "feature_id", "left")
    else:
        joined = join_features(features, side, frequent_features(features))
    return joined.groupBy(id_col, *keep).agg(
        F.sum(F.col("value") * F.coalesce(F.col("w"), F.lit(0.0))).alias("margin")
    )


def attach_labels(labels: DataFrame, margins: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Scored rows ``row_id, y, margin`` (inner join on the row id)."""
    return labels.join(margins, id_col, "inner")


def predict_labels(margins: DataFrame) -> DataFrame:
    """``CLICK = 1`` when the margin is positive, else 0 (a zero margin gives 0)."""
    return margins.withColumn("CLICK", F.when(F.col("margin") > 0, 1).otherwise(0))


def logistic_loss(scored: DataFrame, penalty: DataFrame | None = None) -> DataFrame:
    """One row ``data_loss, penalty, loss``: a sum over rows, not a mean."""
    t = F.col("y") * F.col("margin")
    data = scored.agg(F.coalesce(F.sum(logistic_loss_term(t)), F.lit(0.0)).alias("data_loss"))
    if penalty is None:
        return data.select("data_loss", F.lit(0.0).alias("penalty"), F.col("data_loss").alias("loss"))
    pen = penalty.select("penalty").scalar()
    return data.select("data_loss", pen.alias("penalty"), (F.col("data_loss") + pen).alias("loss"))


def _entries_with_margins(features: DataFrame, scored: DataFrame) -> DataFrame:
    return features.join(scored.select("row_id", "y", "margin"), "row_id")


def loss_gradient(features: DataFrame, scored: DataFrame, w: DataFrame, l2: float,
                  dimension: int | None = None) -> DataFrame:
    """``feature_id, grad``: per feature seen in ``features``,
    ``sum(-value * y / (1 + e^t)) + l2 * w``."""
    e = _entries_with_margins(features, scored)
    t = F.col("y") * F.col("margin")
    partial = e.groupBy("feature_id").agg(
        F.sum(-F.col("value") * F.col("y") * negative_residual(t)).alias("data_grad")
    )
    if l2 == 0.0:
        return partial.select("feature_id", F.col("data_grad").alias("grad"))
    joined = partial.join(weights_side(w, dimension), "feature_id", "left")
    return joined.select(
        "feature_id",
        (F.col("data_grad") + F.lit(l2) * F.coalesce(F.col("w"), F.lit(0.0))).alias("grad"),
    )


def hessian_diagonal(features: DataFrame, scored: DataFrame, l2: float) -> DataFrame:
    """``feature_id, hess, inv_hess``: ``sum(value^2 y^2 e^t / (1+e^t)^2) + l2``."""
    e = _entries_with_margins(features, scored)
    t = F.col("y") * F.col("margin")
    h = e.groupBy("feature_id").agg(
        (
            F.sum(F.col("value") * F.col("value") * F.col("y") * F.col("y") * hessian_weight(t))
            + F.lit(l2)
        ).alias("hess")
    )
    return h.select("feature_id", "hess", inverse_or_one(F.col("hess")).alias("inv_hess"))


def outcome_counts(scored: DataFrame) -> DataFrame:
    """One row ``wrong, undecided, correct``; undecided means a zero margin."""
    t = F.col("y") * F.col("margin")
    return scored.agg(
        F.count_if((t < 0)).alias("wrong"),
        F.count_if(F.col("margin") == 0).alias("undecided"),
        F.count_if((t > 0)).alias("correct"),
    )
