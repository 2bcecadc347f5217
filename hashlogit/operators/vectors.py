"""Sparse vector algebra on ``feature_id, value`` tables.

A vector is a table with one row per stored feature id. Products and sums are
inner equi-joins on ``feature_id``: an id missing from either side is dropped,
and a null value counts as 0. Scalars such as dot products stay one-row
aggregates that the other side reads as scalar subqueries, so no operator
here collects a vector to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "feature_id"


def _v(df: DataFrame, col: str, alias: str) -> DataFrame:
    return df.select(KEY, F.coalesce(F.col(col), F.lit(0.0)).alias(alias))


def snapshot_vector(model_weights: DataFrame, model: str, dimension: int | None = None,
                    keep_nulls: bool = True) -> DataFrame:
    """One model's weights as a vector ``feature_id, value``.

    With ``dimension`` only ids in ``[0, dimension)`` are kept, which bounds the
    vector by the size of the feature space. Null weights read as 0 unless
    ``keep_nulls`` is false, in which case they are dropped.
    """
    w = model_weights.where(F.col("model") == model)
    if dimension is not None:
        w = w.where((F.col(KEY) >= 0) & (F.col(KEY) < dimension))
    if not keep_nulls:
        w = w.where(F.col("weight").isNotNull())
    return w.select(KEY, F.coalesce(F.col("weight"), F.lit(0.0)).alias("value"))


def vector_dot(v1: DataFrame, v2: DataFrame, c1: str = "value", c2: str = "value") -> DataFrame:
    """One row ``dot, shared``: the sum of products over shared ids."""
    joined = _v(v1, c1, "a").join(_v(v2, c2, "b"), KEY)
    return joined.agg(
        F.coalesce(F.sum(F.col("a") * F.col("b")), F.lit(0.0)).alias("dot"),
        F.count(F.lit(1)).alias("shared"),
    )


def vector_combine(a: float, v1: DataFrame, b: float, v2: DataFrame,
                   c1: str = "value", c2: str = "value") -> DataFrame:
    """``a * v1 + b * v2`` over the ids present in both vectors."""
    joined = _v(v1, c1, "x").join(_v(v2, c2, "y"), KEY)
    return joined.select(KEY, (F.lit(a) * F.col("x") + F.lit(b) * F.col("y")).alias("value"))


def rank_one_apply(a: float, b: float | DataFrame, left: DataFrame, right: DataFrame,
                   v: DataFrame, transposed: bool = False) -> DataFrame:
    """``a * v + b * (right . v) * left``.

    ``b`` is a literal or a one-row table with a column ``b`` (for example
    ``-rho`` computed by an aggregate). With ``a = 0`` the result has every id
    of ``left``; otherwise only ids shared by ``v`` and ``left``. ``transposed``
    swaps the two factors.
    """
    if transposed:
        left, right = right, left
    # Both scalars are one-row aggregates, evaluated once as scalar subqueries.
    rv = vector_dot(right, v).select("dot").scalar()
    coef = b.select("b").scalar() if isinstance(b, DataFrame) else F.lit(float(b))
    if a == 0.0:
        return _v(left, "value", "l").select(KEY, (coef * rv * F.col("l")).alias("value"))
    joined = _v(v, "value", "x").join(_v(left, "value", "l"), KEY)
    return joined.select(KEY, (F.lit(a) * F.col("x") + coef * rv * F.col("l")).alias("value"))


def inverse_or_one(h: Column) -> Column:
    """``1 / h``, or 1 where ``h`` is 0 (a feature with no curvature) or so
    small (subnormal) that ``1 / h`` overflows."""
    inv = F.lit(1.0) / h
    return F.when(h == 0, F.lit(1.0)).when(F.abs(inv) == F.lit(float("inf")), F.lit(1.0)).otherwise(inv)


def diagonal_apply(diag: DataFrame, v: DataFrame, invert: bool = False,
                   c_diag: str = "value", c_v: str = "value") -> DataFrame:
    """Element-wise product of a diagonal and a vector over shared ids."""
    d = _v(diag, c_diag, "d")
    if invert:
        d = d.select(KEY, inverse_or_one(F.col("d")).alias("d"))
    joined = d.join(_v(v, c_v, "x"), KEY)
    return joined.select(KEY, (F.col("d") * F.col("x")).alias("value"))


def unit_normalize(v: DataFrame, col: str = "value") -> DataFrame:
    """Divide a vector by its Euclidean norm; a zero vector stays zero."""
    vv = _v(v, col, "x")
    norm = vv.select(F.sqrt(F.sum(F.col("x") * F.col("x")))).scalar()
    # A zero (or empty) vector divides by 1 and stays as it is.
    return vv.select(KEY, (F.col("x") / F.coalesce(F.nullif(norm, F.lit(0.0)), F.lit(1.0))).alias("value"))


def l2_penalty(weights: DataFrame, l2: float, col: str = "weight",
               group_cols: tuple[str, ...] = ()) -> DataFrame:
    """``(l2 / 2) * sum(w^2)``, bias included; a null weight counts 0."""
    w = F.coalesce(F.col(col), F.lit(0.0))
    expr = (F.lit(l2 / 2.0) * F.coalesce(F.sum(w * w), F.lit(0.0))).alias("penalty")
    if group_cols:
        return weights.groupBy(*group_cols).agg(expr)
    return weights.agg(expr)


def zero_weights(features: DataFrame) -> DataFrame:
    """Weight 0 for each distinct feature id of a feature table."""
    return features.select(KEY).distinct().withColumn("value", F.lit(0.0))


def model_size(model_weights: DataFrame, dimensions: dict[str, int]) -> DataFrame:
    """Per model: dimension of its space, stored rows, rows inside it, null weights."""
    dims = F.create_map(*[x for m, d in dimensions.items() for x in (F.lit(m), F.lit(d).cast("long"))])
    staged = model_weights.withColumn("dimension", F.element_at(dims, F.col("model")))
    return staged.groupBy("model").agg(
        F.first("dimension").alias("dimension"),
        F.count(F.lit(1)).alias("stored"),
        F.count_if((F.col(KEY) >= 0) & (F.col(KEY) < F.col("dimension"))).alias("in_space"),
        F.count_if(F.col("weight").isNull()).alias("nulls"),
    )
