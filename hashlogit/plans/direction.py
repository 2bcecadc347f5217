"""Quasi-Newton direction computed on a distributed solver-state table.

The state table has one row per feature: ``feature_id, grad, h_inv`` and the
stored pairs as arrays ``s``, ``u`` (oldest first). The direction ``d = H g``
needs only inner products between these columns, so a single aggregate
computes the plain and ``h_inv``-weighted Gram matrices of
``[g, s_1..s_p, u_1..u_p]``; the driver runs the two-loop recursion on those
``O(p^2)`` scalars; one projection then forms ``d`` row by row. The vectors
never leave the executors, whatever the size of the feature space.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashlogit.plans.solver import gram_direction_coefficients


def _pair_count(state: DataFrame) -> int:
    row = state.agg(F.max(F.size("s")).alias("p")).first()
    return int(row["p"] or 0)


def state_gram(state: DataFrame, p: int) -> tuple[np.ndarray, np.ndarray]:
    """Plain and ``h_inv``-weighted Gram matrices of ``[g, s_k.., u_k..]``."""
    vecs = [F.coalesce(F.col("grad"), F.lit(0.0))]
    vecs += [F.coalesce(F.get(F.col("s"), k), F.lit(0.0)) for k in range(p)]
    vecs += [F.coalesce(F.get(F.col("u"), k), F.lit(0.0)) for k in range(p)]
    h = F.coalesce(F.col("h_inv"), F.lit(1.0))
    n = len(vecs)
    exprs = []
    for i in range(n):
        for j in range(i, n):
            exprs.append(F.coalesce(F.sum(vecs[i] * vecs[j]), F.lit(0.0)).alias(f"g_{i}_{j}"))
            exprs.append(F.coalesce(F.sum(h * vecs[i] * vecs[j]), F.lit(0.0)).alias(f"m_{i}_{j}"))
    row = state.agg(*exprs).first()
    gram = np.zeros((n, n))
    wgram = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            gram[i, j] = gram[j, i] = row[f"g_{i}_{j}"]
            wgram[i, j] = wgram[j, i] = row[f"m_{i}_{j}"]
    return gram, wgram


def search_direction(state: DataFrame, update: str = "standard", keep: tuple[str, ...] = (),
                     use_pairs: bool = True) -> DataFrame:
    """``feature_id, direction`` (+ ``keep``) with ``direction = (H g)`` at each id.

    Pairs with ``s.u <= 0`` are skipped. ``update`` selects the standard or
    the untransposed recursion; ``use_pairs=False`` gives ``h_inv * g``.
    """
    p = _pair_count(state) if use_pairs else 0
    gram, wgram = state_gram(state, p)
    kept = [k for k in range(p) if gram[1 + k, 1 + p + k] > 0]
    q = len(kept)
    sel = [0] + [1 + k for k in kept] + [1 + p + k for k in kept]
    g2, m2 = gram[np.ix_(sel, sel)], wgram[np.ix_(sel, sel)]
    rho = np.array([1.0 / g2[1 + i, 1 + q + i] for i in range(q)])
    c = gram_direction_coefficients(g2, m2, rho, update)
    h = F.coalesce(F.col("h_inv"), F.lit(1.0))
    g = F.coalesce(F.col("grad"), F.lit(0.0))
    expr = F.lit(float(c[0])) * h * g
    for i, k in enumerate(kept):
        s_k = F.coalesce(F.get(F.col("s"), k), F.lit(0.0))
        u_k = F.coalesce(F.get(F.col("u"), k), F.lit(0.0))
        expr = expr + F.lit(float(c[1 + i])) * h * u_k
        expr = expr + F.lit(float(c[1 + q + i])) * s_k
        expr = expr + F.lit(float(c[1 + 2 * q + i])) * u_k
    return state.select("feature_id", *keep, expr.alias("direction"))


def update_history(state: DataFrame, w1: DataFrame, g1: DataFrame, history_size: int) -> DataFrame:
    """Append the pair ``s = w1 - weight``, ``u = g1 - grad`` to the stored pairs.

    ``state``: ``feature_id, weight, grad, s, u``; ``w1`` and ``g1``:
    ``feature_id, value`` (missing ids read as 0). The pair is appended only
    when ``s.u > 0``, and the newest ``history_size + 1`` pairs are kept.
    Returns ``feature_id, s, u``. The inner product is a one-row aggregate
    read by every row as a scalar subquery.
    """
    staged = (
        state.join(w1.select("feature_id", F.col("value").alias("w1")), "feature_id", "left")
        .join(g1.select("feature_id", F.col("value").alias("g1")), "feature_id", "left")
        .select(
            "feature_id", "s", "u",
            (F.coalesce(F.col("w1"), F.lit(0.0)) - F.col("weight")).alias("s_new"),
            (F.coalesce(F.col("g1"), F.lit(0.0)) - F.col("grad")).alias("u_new"),
        )
    )
    su = staged.select(F.coalesce(F.sum(F.col("s_new") * F.col("u_new")), F.lit(0.0))).scalar()
    keep = history_size + 1

    def push(arr, new):
        appended = F.array_append(arr, new)
        start = F.greatest(F.size(appended) - F.lit(keep - 1), F.lit(1))
        return F.when(su > 0, F.slice(appended, start, keep)).otherwise(arr)

    return staged.select("feature_id", push(F.col("s"), F.col("s_new")).alias("s"),
                         push(F.col("u"), F.col("u_new")).alias("u"))
