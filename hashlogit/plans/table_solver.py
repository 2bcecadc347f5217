"""The quasi-Newton fit with every vector kept as a table.

The broadcast data pass (:mod:`hashlogit.plans.passes`) ships the weight vector
to every task, which needs the vector to fit the broadcast budget. Past that
budget this solver takes over: the weights, gradient, inverse-Hessian diagonal
and the stored pairs live in one state table keyed by ``feature_id``, and the
driver only ever sees scalars (inner products and the loss at a batch of step
sizes). It follows the same iteration as the broadcast solver: the direction of
:mod:`hashlogit.plans.direction`, a batch of step sizes per pass, the same
acceptance rules and stopping tests.

Per iteration the data work is two shuffles of the feature entries: entries
join the state on ``feature_id`` and are summed per row into the margins at the
current point and along the direction; after a step is accepted, entries join
the row residuals on ``row_id`` and are summed per feature into the gradient
and Hessian diagonal. Per-row and per-feature sums are partial aggregates, so
the bias id on every row is combined map-side. The few features on very many
rows are found once and never shuffled for the join. Each accepted state is written to the checkpoint folder (or to
``state_path``) and read back, which cuts the lineage every iteration.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashlogit.functions import hessian_weight, logistic_loss_term, negative_residual
from hashlogit.operators.objective import frequent_features, join_features
from hashlogit.operators.vectors import inverse_or_one
from hashlogit.plans.direction import search_direction
from hashlogit.plans.solver import ARMIJO_C1
from hashlogit.session import checkpoint_dir, discard
from hashlogit.spec import TrainParams

TRACE_SCHEMA = "iteration int, loss double, wrong long, undecided long, correct long, step double"


@dataclass
class TableFitResult:
    weights: DataFrame
    trace: DataFrame
    state: DataFrame
    loss: float
    iteration: int
    stop_reason: str


def feature_entries(examples: DataFrame) -> DataFrame:
    """``row_id, y, rw, feature_id, value``: one row per stored entry.

    ``rw`` is the loss multiplier of the row (``weight`` when the examples
    carry one, else 1).
    """
    rw = F.col("weight").cast("double") if "weight" in examples.columns else F.lit(1.0)
    zipped = examples.select(
        "row_id", F.col("y").cast("double").alias("y"), rw.alias("rw"),
        F.explode(F.arrays_zip("indices", "values")).alias("e"),
    )
    return zipped.select(
        "row_id", "y", "rw", F.col("e.indices").alias("feature_id"), F.col("e.values").alias("value")
    )


def step_sizes(params: TrainParams) -> list[float]:
    """Candidate steps ``a`` (the move is ``w + a d``), in the order they are tried."""
    out, alpha = [], params.max_step
    while alpha >= params.min_step:
        out.extend([-alpha, alpha] if params.line_search == "first_decrease" else [-alpha])
        alpha = alpha / params.step_divisor
    return out


def _margins(entries: DataFrame, frequent: DataFrame, state: DataFrame, with_direction: bool) -> DataFrame:
    """Per row: ``row_id, y, rw, mw`` (and ``md`` along the direction)."""
    cols = ["feature_id", "weight"] + (["direction"] if with_direction else [])
    joined = join_features(entries, state.select(*cols), frequent)
    aggs = [F.sum(F.col("value") * F.coalesce(F.col("weight"), F.lit(0.0))).alias("mw")]
    if with_direction:
        aggs.append(F.sum(F.col("value") * F.coalesce(F.col("direction"), F.lit(0.0))).alias("md"))
    return joined.groupBy("row_id", "y", "rw").agg(*aggs)


def _derivatives(entries: DataFrame, rows: DataFrame, margin: Column) -> DataFrame:
    """``feature_id, gdata, hdata``: data gradient and Hessian diagonal at ``margin``."""
    t = F.col("y") * margin
    per_row = rows.select(
        "row_id",
        (-F.col("rw") * F.col("y") * negative_residual(t)).alias("r"),
        (F.col("rw") * hessian_weight(t)).alias("h"),
    )
    joined = entries.select("row_id", "feature_id", "value").join(per_row, "row_id")
    return joined.groupBy("feature_id").agg(
        F.sum(F.col("value") * F.col("r")).alias("gdata"),
        F.sum(F.col("value") * F.col("value") * F.col("h")).alias("hdata"),
    )


def _row_totals(rows: DataFrame, margins: list[Column]) -> list[tuple[float, int, int, int]]:
    """``(data_loss, wrong, undecided, correct)`` at each margin, in one aggregate."""
    exprs = []
    for i, m in enumerate(margins):
        t = F.col("y") * m
        exprs += [
            F.coalesce(F.sum(F.col("rw") * logistic_loss_term(t)), F.lit(0.0)).alias(f"l{i}"),
            F.count_if(t < 0).alias(f"w{i}"),
            F.count_if(m == 0).alias(f"n{i}"),
            F.count_if(t > 0).alias(f"c{i}"),
        ]
    row = rows.agg(*exprs).first()
    return [(float(row[f"l{i}"]), int(row[f"w{i}"]), int(row[f"n{i}"]), int(row[f"c{i}"]))
            for i in range(len(margins))]


class _Store:
    """Writes each state table and reads it back, cutting the lineage.

    Only the newest state is kept: it is complete before the one it follows goes.
    """

    def __init__(self, spark, state_path: str | None) -> None:
        self.spark = spark
        self.path = state_path.rstrip("/") if state_path else None
        self.newest: str | None = None

    def save(self, frame: DataFrame, iteration: int) -> DataFrame:
        if self.path is None:
            checkpoint_dir(self.spark)
            return frame.checkpoint(eager=True)
        target = f"{self.path}/iteration={iteration}"
        frame.write.mode("overwrite").parquet(target)
        if self.newest not in (None, target):
            discard(self.spark, self.newest)
        self.newest = target
        return self.spark.read.parquet(target)


def fit_on_tables(examples: DataFrame, params: TrainParams, state: DataFrame | None = None,
                  w0: DataFrame | None = None, state_path: str | None = None) -> TableFitResult:
    """Fit one model with table-valued vectors.

    ``examples``: ``row_id, y, indices, values`` (and optionally ``weight``).
    ``state`` resumes from a saved solver state (``feature_id, weight, h_inv,
    s, u`` and optionally ``iteration``); ``w0`` (``feature_id, weight``) sets
    the start; otherwise the start is zero. Returns the weights of
    every feature seen in training, the trace and the final state table.
    """
    spark = examples.sparkSession
    store = _Store(spark, state_path)
    l2 = float(params.l2)
    entries = feature_entries(examples).persist(StorageLevel.MEMORY_AND_DISK)
    frequent = frequent_features(entries).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _run(spark, store, entries, frequent, params, l2, params.history_size, state, w0)
    finally:
        frequent.unpersist()
        entries.unpersist()


def _initial_state(entries: DataFrame, frequent: DataFrame, l2: float, state: DataFrame | None,
                   w0: DataFrame | None) -> tuple[DataFrame, DataFrame, int]:
    """State at the start (``feature_id, weight, grad, h_inv, s, u``), row margins, iteration."""
    active = entries.select("feature_id").distinct()
    iteration = 0
    if state is not None:
        if "iteration" in state.columns:
            iteration = int(state.agg(F.max("iteration")).first()[0] or 0)
        start = active.join(
            state.select("feature_id", "weight", "h_inv", "s", "u"), "feature_id", "left"
        )
    elif w0 is not None:
        start = active.join(w0.select("feature_id", "weight"), "feature_id", "left").select(
            "feature_id", "weight", F.lit(None).cast("double").alias("h_inv"),
            F.lit(None).cast("array<double>").alias("s"), F.lit(None).cast("array<double>").alias("u"),
        )
    else:
        start = active.select(
            "feature_id", F.lit(0.0).alias("weight"), F.lit(None).cast("double").alias("h_inv"),
            F.lit(None).cast("array<double>").alias("s"), F.lit(None).cast("array<double>").alias("u"),
        )
    start = start.select(
        "feature_id",
        F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight"),
        "h_inv",
        F.coalesce(F.col("s"), F.array().cast("array<double>")).alias("s"),
        F.coalesce(F.col("u"), F.array().cast("array<double>")).alias("u"),
    )
    rows = _margins(entries, frequent, start, with_direction=False)
    derivs = _derivatives(entries, rows, F.col("mw"))
    # A saved diagonal is kept; otherwise it starts from the Hessian diagonal.
    h_inv = F.coalesce(F.col("h_inv"), inverse_or_one(F.col("hdata") + F.lit(l2)))
    full = start.join(derivs, "feature_id", "left").select(
        "feature_id", "weight",
        (F.coalesce(F.col("gdata"), F.lit(0.0)) + F.lit(l2) * F.col("weight")).alias("grad"),
        h_inv.alias("h_inv"), "s", "u",
    )
    return full, rows, iteration


def _run(spark, store: _Store, entries: DataFrame, frequent: DataFrame, params: TrainParams, l2: float,
         history: int, state: DataFrame | None, w0: DataFrame | None) -> TableFitResult:
    full, rows0, iteration = _initial_state(entries, frequent, l2, state, w0)
    st = store.save(full, iteration)
    sums = st.agg(
        F.coalesce(F.sum(F.col("weight") * F.col("weight")), F.lit(0.0)).alias("ww"),
    ).first()
    (data_loss, wrong, undecided, correct), = _row_totals(rows0, [F.col("mw")])
    loss = data_loss + 0.5 * l2 * float(sums["ww"])
    trace = [(iteration, loss, wrong, undecided, correct, None)]
    start_iteration = iteration
    reason = "max_iter"
    steps = step_sizes(params)
    per = params.steps_per_pass * (2 if params.line_search == "first_decrease" else 1)
    reset = False
    while True:
        if params.check_stop(iteration - start_iteration):
            reason = "max_iter"
            break
        dframe = search_direction(st, params.update, keep=("weight", "grad", "h_inv", "s", "u"))
        dframe = dframe.persist(StorageLevel.MEMORY_AND_DISK)
        dots = dframe.agg(
            F.coalesce(F.sum(F.col("grad") * F.col("direction")), F.lit(0.0)).alias("gd"),
            F.coalesce(F.sum(F.col("weight") * F.col("direction")), F.lit(0.0)).alias("wd"),
            F.coalesce(F.sum(F.col("direction") * F.col("direction")), F.lit(0.0)).alias("dd"),
            F.coalesce(F.sum(F.col("weight") * F.col("weight")), F.lit(0.0)).alias("ww"),
        ).first()
        gd, wd, dd, ww = (float(dots[k]) for k in ("gd", "wd", "dd", "ww"))
        if params.line_search == "armijo" and not gd > 0 and not reset:
            # Not a descent direction: forget the stored pairs and use the diagonal alone.
            dframe.unpersist()
            empty = F.array().cast("array<double>")
            st = st.select("feature_id", "weight", "grad", "h_inv", empty.alias("s"), empty.alias("u"))
            reset = True
            continue
        reset = False
        if dd == 0.0 or gd != gd:
            dframe.unpersist()
            reason = "zero_direction"
            break
        if (iteration > start_iteration and params.gap_tol > 0
                and 0 <= 0.5 * gd <= params.gap_tol * max(abs(loss), 1e-300)):
            dframe.unpersist()
            reason = "optimal"
            break
        rows = _margins(entries, frequent, dframe, with_direction=True).persist(StorageLevel.MEMORY_AND_DISK)
        accepted = None
        for b in range(0, len(steps), per):
            batch = steps[b:b + per]
            totals = _row_totals(rows, [F.col("mw") + F.lit(a) * F.col("md") for a in batch])
            for a, (dl, wr, un, co) in zip(batch, totals):
                value = dl + 0.5 * l2 * (ww + 2.0 * a * wd + a * a * dd)
                if not value == value or not value < loss:
                    continue
                if params.line_search == "armijo" and value > loss + ARMIJO_C1 * a * gd:
                    continue
                accepted = (a, value, wr, un, co)
                break
            if accepted is not None:
                break
        if accepted is None:
            rows.unpersist()
            dframe.unpersist()
            reason = "no_decrease"
            break
        a, value, wr, un, co = accepted
        derivs = _derivatives(entries, rows, F.col("mw") + F.lit(a) * F.col("md"))
        w_new = F.col("weight") + F.lit(a) * F.col("direction")
        g_new = F.coalesce(F.col("gdata"), F.lit(0.0)) + F.lit(l2) * w_new
        h_new = inverse_or_one(F.col("hdata") + F.lit(l2)) if params.refresh_diagonal else F.col("h_inv")
        staged = dframe.join(derivs, "feature_id", "left").select(
            "feature_id", w_new.alias("weight"), g_new.alias("grad"),
            F.coalesce(h_new, F.lit(1.0)).alias("h_inv"), "s", "u",
            (F.lit(a) * F.col("direction")).alias("s_new"), (g_new - F.col("grad")).alias("u_new"),
        )
        staged = store.save(staged, iteration + 1)
        rows.unpersist()
        dframe.unpersist()
        prods = staged.agg(
            F.coalesce(F.sum(F.col("s_new") * F.col("u_new")), F.lit(0.0)).alias("su"),
            F.coalesce(F.sum(F.col("grad") * F.col("grad")), F.lit(0.0)).alias("gg"),
        ).first()
        su, gg = float(prods["su"]), float(prods["gg"])
        keep = history + 1

        def push(arr: str, new: str) -> Column:
            if not su > 0:
                return F.col(arr)
            appended = F.array_append(F.col(arr), F.col(new))
            start = F.greatest(F.size(appended) - F.lit(keep - 1), F.lit(1))
            return F.slice(appended, start, keep)

        st = staged.select("feature_id", "weight", "grad", "h_inv",
                           push("s", "s_new").alias("s"), push("u", "u_new").alias("u"))
        prev = loss
        loss = value
        iteration += 1
        trace.append((iteration, loss, wr, un, co, float(a)))
        if params.tol > 0 and prev - loss <= params.tol * abs(loss):
            reason = "tol"
            break
        if params.gap_tol > 0 and l2 > 0 and gg / (2.0 * l2) <= params.gap_tol * max(abs(loss), 1e-300):
            reason = "optimal"
            break
    result_state = st.select("feature_id", F.lit(iteration).alias("iteration"), "weight", "grad", "h_inv", "s", "u")
    return TableFitResult(
        weights=st.select("feature_id", "weight"),
        trace=spark.createDataFrame(trace, TRACE_SCHEMA),
        state=result_state,
        loss=loss,
        iteration=iteration,
        stop_reason=reason,
    )


def held_out_loss(examples: DataFrame, weights: DataFrame) -> float:
    """Data loss of ``examples`` at table-valued ``weights`` (``feature_id, weight``).

    Rows join the weights through their entries and are summed per row into
    margins, as in a solver pass; a row without entries has margin 0 and adds
    ``rw * ln 2``. Features missing from ``weights`` count as weight 0.
    """
    entries = feature_entries(examples)
    rows = _margins(entries, frequent_features(entries), weights, with_direction=False)
    data_loss = _row_totals(rows, [F.col("mw")])[0][0]
    rw = F.col("weight").cast("double") if "weight" in examples.columns else F.lit(1.0)
    empty = examples.where(F.coalesce(F.size("indices"), F.lit(0)) <= 0).agg(
        F.coalesce(F.sum(rw), F.lit(0.0)).alias("rw")
    ).first()["rw"]
    return data_loss + float(empty) * math.log(2.0)
