"""Fitting L2-regularised logistic regression on packed examples.

``fit`` caches the examples once (memory first, spilling to disk), then runs the
lockstep solver of :mod:`hashlogit.plans.solver`; every accepted iteration can
write the solver state as a table in the shared checkpoint folder, in the same
layout a stopped run is resumed from.
"""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlogit.plans.passes import (
    MAX_BROADCAST_DOUBLES,
    PassRequest,
    check_broadcast_size,
    pack_blocks,
    pass_columns,
    run_pass,
)
from hashlogit.plans.solver import ModelState, fit_lockstep
from hashlogit.plans.table_solver import TableFitResult, fit_on_tables, held_out_loss
from hashlogit.plans.warm_start import sgd_warm_start
from hashlogit.session import discard
from hashlogit.spec import TrainParams

TRACE_SCHEMA = "iteration int, loss double, wrong long, undecided long, correct long, step double"
STATE_SCHEMA = (
    "feature_id long, iteration int, weight double, grad double, h_inv double, "
    "s array<double>, u array<double>"
)


def cache_examples(examples: DataFrame) -> DataFrame:
    """Persist examples for repeated passes, spread over at least every core.

    A large input already has many partitions and keeps them (no shuffle); a
    small one is spread round-robin so every executor core takes a share.
    """
    spark = examples.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    cached = examples.persist(StorageLevel.MEMORY_AND_DISK)
    # asked of the cached table, whose shuffles then run once
    if cached.rdd.getNumPartitions() >= parallelism:
        return cached
    cached.unpersist()
    return examples.repartition(parallelism).persist(StorageLevel.MEMORY_AND_DISK)


def active_features(examples: DataFrame) -> np.ndarray:
    """Sorted distinct feature ids of packed examples.

    A distinct over the exploded ids is a partial aggregate: each partition
    sends at most one row per id, so the result is bounded by the feature
    space, never by the row count.
    """
    ids = examples.select(F.explode("indices").alias("f")).distinct().toArrow()
    return np.sort(ids.column("f").to_numpy(zero_copy_only=False).astype(np.int64))


def _make_remap(bc_ids):
    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        ids = bc_ids.value

        def remapped():
            for batch in batches:
                ind = batch.column("indices")
                local = np.searchsorted(ids, pc.list_flatten(ind).to_numpy(zero_copy_only=False))
                offsets = pc.subtract(ind.offsets, ind.offsets[0]) if len(ind) else ind.offsets
                columns = [pa.ListArray.from_arrays(offsets, pa.array(local)) if name == "indices" else batch.column(name)
                           for name in batch.schema.names]
                yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

        yield from pack_blocks(remapped())

    return run


def compact_examples(examples: DataFrame, ids: np.ndarray) -> DataFrame:
    """Examples in packed blocks, with ``indices`` renumbered to positions in the sorted ``ids``.

    The solver then works in a space of the active ids only, so every vector,
    broadcast and per-task accumulator is sized by the features that occur,
    not by the hashed space.
    """
    check_broadcast_size(1, ids.size)
    bc = examples.sparkSession.sparkContext.broadcast(ids)
    columns = pass_columns(examples)
    schema = ", ".join(f"{c} binary" for c in sorted([*columns, "lengths"]))
    return examples.select(*columns).mapInArrow(_make_remap(bc), schema)


class CompactExamples:
    """Cached examples in the compact space of their active ids."""

    def __init__(self, examples: DataFrame, cached: bool = False) -> None:
        base = examples if cached else cache_examples(examples)
        try:
            require_rows(base)
            bad = base.where(~F.col("y").isin(-1, 1)).limit(1).count()
            if bad:
                raise ValueError("training labels must be 0 or 1")
            self.ids = active_features(base)
            self.frame = compact_examples(base, self.ids).persist(StorageLevel.MEMORY_AND_DISK)
            self.frame.count()
        finally:
            if not cached:
                base.unpersist()

    @property
    def size(self) -> int:
        return int(self.ids.size)

    def rows_of(self, frame: DataFrame) -> tuple[np.ndarray, pa.Table]:
        """Rows of a table keyed by ``feature_id`` whose id is active, and their compact positions."""
        active = frame.sparkSession.createDataFrame(pa.table({"feature_id": self.ids}))
        table = frame.join(active, "feature_id", "left_semi").toArrow()
        return np.searchsorted(self.ids, table["feature_id"].to_numpy()), table

    def vector(self, weights: DataFrame) -> np.ndarray:
        """``weights(feature_id, weight)`` at the active ids; 0 where they have none."""
        at, table = self.rows_of(weights.select("feature_id", F.coalesce("weight", F.lit(0.0)).alias("weight")))
        out = np.zeros(self.size)
        out[at] = table["weight"].to_numpy()
        return out

    def release(self) -> None:
        self.frame.unpersist()


def require_rows(examples: DataFrame) -> None:
    if examples.isEmpty():
        raise ValueError("no valid training row: check the delimiter, field counts and labels")


@dataclass
class FitResult:
    model: ModelState
    weights: DataFrame
    trace: DataFrame
    ids: np.ndarray | None = None

    def dense_weights(self, dimension: int) -> np.ndarray:
        """The fitted weights in the full space (0 off the active ids)."""
        w = np.zeros(dimension)
        if self.ids is None:
            w[: self.model.w.size] = self.model.w
        else:
            w[self.ids] = self.model.w
        return w


def weights_frame(spark: SparkSession, w: np.ndarray, mask: np.ndarray,
                  ids: np.ndarray | None = None) -> DataFrame:
    """Weights at the positions in ``mask`` as ``feature_id, weight``.

    ``ids`` maps compact positions back to feature ids.
    """
    pos = np.nonzero(mask)[0]
    fids = pos if ids is None else ids[pos]
    table = pa.table({"feature_id": pa.array(fids.astype(np.int64)), "weight": pa.array(w[pos].astype(np.float64))})
    return spark.createDataFrame(table)


def trace_frame(spark: SparkSession, model: ModelState) -> DataFrame:
    rows = [
        (t.iteration, float(t.loss), t.wrong, t.undecided, t.correct, t.step) for t in model.trace
    ]
    return spark.createDataFrame(rows, TRACE_SCHEMA)


def state_table(m: ModelState, id_map: np.ndarray | None = None) -> pa.Table:
    """Solver state in checkpoint layout as an Arrow table: one row per active id.

    The arrays are copied, so the table stays valid while the solver moves on;
    ``id_map`` maps compact positions back to feature ids.
    """
    active = m.seen.copy() if m.seen is not None else np.zeros_like(m.w, dtype=bool)
    active |= m.w != 0
    pairs = list(m.pairs)
    for s, u, _ in pairs:
        active |= (s != 0) | (u != 0)
    ids = np.nonzero(active)[0]
    p = len(pairs)

    def pairs_column(which: int) -> pa.Array:
        mat = np.stack([pair[which][ids] for pair in pairs], axis=1) if p else np.zeros((ids.size, 0))
        offsets = np.arange(0, (ids.size + 1) * p, p, dtype=np.int32) if p else np.zeros(ids.size + 1, np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(mat.reshape(-1), type=pa.float64()))

    fids = ids if id_map is None else id_map[ids]
    return pa.table(
        {
            "feature_id": pa.array(fids.astype(np.int64)),
            "iteration": pa.array(np.full(ids.size, m.iteration, np.int32)),
            "weight": pa.array(m.w[ids]),
            "grad": pa.array(m.g[ids]),
            "h_inv": pa.array(m.h_inv[ids]),
            "s": pairs_column(0),
            "u": pairs_column(1),
        }
    )


def state_frame(spark: SparkSession, m: ModelState, id_map: np.ndarray | None = None) -> DataFrame:
    """Solver state in checkpoint layout: one row per active feature id."""
    return spark.createDataFrame(state_table(m, id_map))


class StateWriter:
    """Writes each accepted iteration's state to ``path/iteration=N`` and keeps the newest only.

    The table is taken synchronously, the Spark write runs on a background
    thread while the solver's next pass proceeds; at most one write is in
    flight, and :meth:`close` waits for the last one.
    """

    def __init__(self, spark: SparkSession, path: str, id_map: np.ndarray | None = None) -> None:
        self.spark = spark
        self.id_map = id_map
        self.path = path.rstrip("/")
        self.pool = ThreadPoolExecutor(max_workers=1)
        self.pending: Future | None = None
        self.newest: str | None = None

    def _write(self, table: pa.Table, iteration: int) -> None:
        frame = self.spark.createDataFrame(table).drop("iteration")
        target = f"{self.path}/iteration={iteration}"
        frame.write.mode("overwrite").parquet(target)
        if self.newest not in (None, target):
            discard(self.spark, self.newest)
        self.newest = target

    def __call__(self, _k: int, m: ModelState) -> None:
        table = state_table(m, self.id_map)
        if self.pending is not None:
            self.pending.result()
        self.pending = self.pool.submit(self._write, table, m.iteration)

    def close(self) -> None:
        try:
            if self.pending is not None:
                self.pending.result()
        finally:
            self.pool.shutdown(wait=True)


def state_writer(spark: SparkSession, state_path: str, id_map: np.ndarray | None = None) -> StateWriter:
    return StateWriter(spark, state_path, id_map)


def resume_model(state: DataFrame, compact: CompactExamples, params: TrainParams) -> ModelState:
    """The solver as a saved ``state`` left it, restricted to the active ids.

    Ids without a saved row start from weight 0 and an inverse diagonal of 1. Pairs
    that no longer satisfy ``s.u > 0`` are left out.
    """
    if state.isEmpty():
        raise ValueError("empty solver state")
    iteration = int(state.agg(F.max("iteration")).first()[0] or 0) if "iteration" in state.columns else 0
    at, table = compact.rows_of(state.select("feature_id", "weight", "h_inv", "s", "u"))
    w, h_inv = np.zeros(compact.size), np.ones(compact.size)
    w[at], h_inv[at] = table["weight"].to_numpy(), table["h_inv"].to_numpy()
    saved = [np.array(table[c].to_pylist(), float).reshape(len(at), -1).T for c in ("s", "u")] if len(at) else [[], []]
    pairs = []
    for s_saved, u_saved in zip(*saved):
        s, u = np.zeros(compact.size), np.zeros(compact.size)
        s[at], u[at] = s_saved, u_saved
        su = float(np.dot(s, u))
        if su > 0:
            pairs.append((s, u, 1.0 / su))
    return ModelState(w=w, l2=params.l2, params=params, h_inv=h_inv, pairs=pairs, iteration=iteration)


def count_active(examples: DataFrame) -> int:
    """Number of distinct feature ids in packed examples (a partial aggregate)."""
    return examples.select(F.explode("indices").alias("f")).distinct().count()


def fit(examples: DataFrame, dimension: int, params: TrainParams, state: DataFrame | None = None,
        state_path: str | None = None, order_col: str = "row_id", cached: bool = False,
        w0: DataFrame | None = None, centre: DataFrame | None = None,
        max_broadcast: int = MAX_BROADCAST_DOUBLES) -> FitResult | TableFitResult:
    """Fit one model; returns weights of the features seen in training.

    ``examples``: ``row_id, y, indices, values`` and optionally ``weight``
    (loss multiplier of merged rows). ``state`` resumes a stopped run; the
    iteration count continues from the saved one. ``state_path`` receives the
    solver state after each accepted iteration. ``w0``
    (``feature_id, weight``) overrides the starting point chosen by ``params.warm_start``. The solver runs in the space of the
    ids that occur; ids that never occur have a zero gradient apart from the
    penalty, so their optimal weight is 0 and they are not returned. Only the
    active ids are broadcast: when the space is larger than ``max_broadcast``
    doubles their count is measured first, and past the budget the fit runs
    with table-valued vectors (:mod:`hashlogit.plans.table_solver`) instead.

    With ``centre`` (``feature_id, weight``) the penalty is on the distance from it, so a small
    log changes a model only as far as its rows ask for. The fit still starts from zero: there every row has
    its full curvature, while rows with large margins at the given weights have almost none and lead steps
    astray. The optimum is the same. Such a fit needs active ids within the broadcast budget.
    """
    spark = examples.sparkSession
    base = examples if cached else cache_examples(examples)
    try:
        if state is None and w0 is None and params.warm_start == "sgd":
            w0 = sgd_warm_start(base, dimension, order_col, params.shards, params.sgd_rate)
        if dimension > max_broadcast and count_active(base) > max_broadcast:
            if centre is not None:
                raise ValueError(f"a fit around given weights takes at most {max_broadcast} active features")
            return fit_on_tables(base, params, state=state, w0=w0, state_path=state_path)
        compact = CompactExamples(base, cached=True)
        try:
            if state is not None:
                model = resume_model(state, compact, params)
            else:
                around = None if centre is None else compact.vector(centre)
                start = compact.vector(w0) if w0 is not None else np.zeros(compact.size)
                model = ModelState(w=start, l2=params.l2, params=params, centre=around)
            callback = state_writer(spark, state_path, compact.ids) if state_path else None
            try:
                fit_lockstep(compact.frame, [model], on_iteration=callback)
            finally:
                if callback is not None:
                    callback.close()
        finally:
            compact.release()
    finally:
        if not cached:
            base.unpersist()
    return FitResult(
        model=model,
        weights=weights_frame(spark, model.w, model.seen, compact.ids),
        trace=trace_frame(spark, model),
        ids=compact.ids,
    )


def fit_many(examples: DataFrame, l2s: list[float], membership: np.ndarray, params: TrainParams,
             held_out: np.ndarray | None = None,
             max_broadcast: int = MAX_BROADCAST_DOUBLES) -> tuple[list[ModelState], np.ndarray | None, np.ndarray]:
    """Fit ``len(l2s)`` models in lockstep over one cached table.

    ``examples`` must carry an integer ``group`` column; model ``k`` trains on
    the rows whose group ``g`` has ``membership[k, g]``. With ``held_out``
    (same shape), one more pass returns each model's data loss summed over its
    held-out rows. Returns the models (in the compact space), the held-out
    losses and the active ids. Models share a pass in chunks whose weights fit
    ``max_broadcast`` doubles together, so more models cost more passes, not a
    larger broadcast.
    """
    compact = CompactExamples(examples)
    try:
        check_broadcast_size(1, compact.size, max_broadcast)
        per = max(1, max_broadcast // max(compact.size, 1))
        models = [ModelState(w=np.zeros(compact.size), l2=l, params=params) for l in l2s]
        losses = None if held_out is None else np.zeros(len(models))
        for lo in range(0, len(models), per):
            part = slice(lo, lo + per)
            chunk = models[part]
            fit_lockstep(compact.frame, chunk, membership=membership[part])
            if held_out is not None:
                k = len(chunk)
                weights = np.stack([m.w for m in chunk])
                res = run_pass(compact.frame, PassRequest(weights, None, np.zeros((k, 1)), np.full(k, -1), False,
                                                          held_out[part]))
                losses[part] = res.loss[:, 0]
    finally:
        compact.release()
    return models, losses, compact.ids


def held_out_losses(examples: DataFrame, l2s: list[float], membership: np.ndarray, held_out: np.ndarray,
                    params: TrainParams,
                    max_broadcast: int = MAX_BROADCAST_DOUBLES) -> tuple[np.ndarray, list[int]]:
    """Held-out data loss of ``len(l2s)`` models and how many ids each one's rows use.

    ``examples`` carries an integer ``group`` column; model ``k`` trains on the
    groups of ``membership[k]`` and is scored on those of ``held_out[k]``. The
    active ids are counted first: within ``max_broadcast`` the models train in
    lockstep over broadcast weights (:func:`fit_many`); past it each model is
    fitted and scored with table-valued vectors, so no vector of the feature
    space reaches the driver or a task.
    """
    base = cache_examples(examples)
    try:
        n_active = count_active(base)
        if n_active <= max_broadcast:
            models, losses, _ = fit_many(base, l2s, membership, params, held_out=held_out,
                                         max_broadcast=max_broadcast)
            return losses, [int(np.count_nonzero(m.seen)) for m in models]
        losses, seen = np.zeros(len(l2s)), []
        for k, l2 in enumerate(l2s):
            train_groups = [int(g) for g in np.flatnonzero(membership[k])]
            test_groups = [int(g) for g in np.flatnonzero(held_out[k])]
            res = fit_on_tables(base.where(F.col("group").isin(train_groups)), replace(params, l2=l2))
            losses[k] = held_out_loss(base.where(F.col("group").isin(test_groups)), res.weights)
            seen.append(int(res.weights.count()))
        return losses, seen
    finally:
        base.unpersist()
