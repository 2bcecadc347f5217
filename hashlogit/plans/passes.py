"""One distributed pass over packed examples with broadcast weights.

This is the fast path for training and for evaluating a model whose feature
space is bounded: the weight matrix (``K`` models by ``D`` features) is shipped
once per pass as a broadcast variable, every task folds its share of the
cached examples with NumPy over Arrow batches, and only per-partition partial
sums leave the task. Each task takes several partitions of its executor, so a
pass has a few tasks per core however many partitions the examples have. Spark
then combines the partial sums per ``(model, feature)``, and the shuffle is
bounded by ``cores x active features``.

In one pass, each model ``k`` can evaluate:

* the loss at several points ``w_k + a * d_k`` along a direction (a batched
  line search: the margin is ``x.w + a * x.d``, so one scan serves all steps);
* the gradient, the Hessian diagonal and the outcome counts at one of them.

A per-row ``group`` column with a model-by-group membership mask lets several
models (cross-validation folds, regularisation strengths) share one scan, and
a per-row ``weight`` multiplies a row's loss (merged duplicate rows). A per-row
``offset`` is added to its margin, for weights on top of a model that stays as it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest broadcast weight matrix, in doubles (K * D). 2^23 doubles = 64 MB
# per matrix, and a pass returns at most 600 MB of partial sums, below Spark's default
# limit of 1 GB for results; a larger space must use the join-form operators instead.
MAX_BROADCAST_DOUBLES = 1 << 23

PASS_SCHEMA = (
    "model int, cand int, feature_id long, grad double, hess double, seen long, "
    "loss double, wrong long, undecided long, correct long"
)

# The sums of one task for one model, as bytes of NumPy arrays.
SUMS_SCHEMA = "model int, at binary, seen binary, grad binary, hess binary, loss binary, counts binary"

# Types of the arrays in a block of examples.
BLOCK_TYPES = {
    "y": np.float64, "lengths": np.int32, "indices": np.int64, "values": np.float64,
    "group": np.int64, "weight": np.float64, "offset": np.float64,
}
# Packed blocks hold positions in a vector that is broadcast, which need half the space.
PACKED_TYPES = BLOCK_TYPES | {"indices": np.int32}

# Rows of a packed block, few enough for its arrays to stay in a core's cache.
BLOCK_ROWS = 1000

CAND_FEATURE = -1
CAND_COUNTS = -2

# Largest number of partial rows gathered without a shuffle
# (tasks x models x features). Beyond it the partial sums are combined
# by a partial-then-final aggregate on the executors first.
MAX_DIRECT_PARTIALS = 1 << 22

# Entries of a curvature matrix that tasks exchange in one piece (4 MB).
CURVATURE_PART = 1 << 19

# Tasks of a pass for each core of the cluster; each returns a vector of the feature space. More partitions share a task, which adds them up.
TASKS_PER_CORE = 1


def check_broadcast_size(k: int, d: int, budget: int = MAX_BROADCAST_DOUBLES) -> None:
    if k * d > budget:
        raise ValueError(
            f"{k} x {d} weights exceed the broadcast budget of {budget} doubles; "
            "use the join-form operators"
        )


def _log1pexp_neg(t: np.ndarray) -> np.ndarray:
    """Stable ``ln(1 + e^-t)``."""
    return np.maximum(-t, 0.0) + np.log1p(np.exp(-np.abs(t)))


def _neg_residual(t: np.ndarray) -> np.ndarray:
    """Stable ``1 / (1 + e^t)``."""
    a = np.exp(-np.abs(t))
    return np.where(t >= 0, a / (1.0 + a), 1.0 / (1.0 + a))


def _curvature(t: np.ndarray) -> np.ndarray:
    a = np.exp(-np.abs(t))
    return a / ((1.0 + a) * (1.0 + a))


def _curvature_bound(t: np.ndarray) -> np.ndarray:
    """Curvature of the parabola that touches the loss at ``t`` and ``-t`` and lies above it everywhere: ``tanh(|t| / 2) / (2 |t|)``."""
    a = np.maximum(np.abs(t), 1e-6)
    return np.tanh(a / 2) / (2 * a)


def _numbers(column, dtype) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(dtype, copy=False)


def example_blocks(batches):
    """The rows of packed examples or of :func:`pack_blocks` as blocks of NumPy arrays.

    Each block has ``y``, the ``lengths`` of its rows, their ``indices`` and ``values`` one after the other, and
    ``group``, ``weight`` and ``offset`` where the table has them.
    """
    import pyarrow.compute as pc

    for batch in batches:
        names = batch.schema.names
        if "lengths" in names:
            for r in range(batch.num_rows):
                yield {name: np.frombuffer(batch.column(name)[r].as_buffer(), PACKED_TYPES[name]) for name in names}
        elif batch.num_rows:
            block = {"lengths": pc.fill_null(pc.list_value_length(batch.column("indices")), 0).to_numpy(zero_copy_only=False)}
            for name in names:
                column = batch.column(name)
                block[name] = _numbers(pc.list_flatten(column) if name in ("indices", "values") else column, BLOCK_TYPES[name])
            yield block


def pack_blocks(batches):
    """One row of binary columns per block, which repeated passes read without converting every entry."""
    import pyarrow as pa

    small = (batch.slice(lo, BLOCK_ROWS) for batch in batches for lo in range(0, batch.num_rows, BLOCK_ROWS))
    for block in example_blocks(small):
        names = sorted(block)
        yield pa.RecordBatch.from_arrays(
            [pa.array([block[c].astype(PACKED_TYPES[c]).tobytes()], pa.binary()) for c in names], names=names
        )


def row_sums(entries: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each row's entries; rows without entries sum to 0."""
    out = np.zeros(len(lengths))
    filled = lengths > 0
    if entries.size:
        out[filled] = np.add.reduceat(entries, (np.cumsum(lengths) - lengths)[filled])
    return out


def _add_at(total: np.ndarray, idx: np.ndarray, entries: np.ndarray | None = None) -> None:
    """Add the entries, or 1 for each, to the totals of their ids."""
    if total.size <= 4 * idx.size:
        total += np.bincount(idx, entries, total.size)
    else:
        np.add.at(total, idx, 1 if entries is None else entries)


def _make_pass(bc_w, bc_d, alphas, grad_at, want_hess, membership, sums_only=False):
    def run(batches):
        import pyarrow as pa

        w = bc_w.value
        d = bc_d.value if bc_d is not None else None
        k_models, dim = w.shape
        n_cand = alphas.shape[1]
        loss = np.zeros((k_models, n_cand))
        want_grad = grad_at >= 0
        grad = np.zeros((k_models, dim)) if want_grad.any() else None
        hess = np.zeros((k_models, dim)) if want_hess and want_grad.any() else None
        # entries are counted once for each group of rows, whatever the number of models
        group_seen = np.zeros((1 if membership is None else membership.shape[1], dim), dtype=np.int64)
        counts = np.zeros((k_models, 3), dtype=np.int64)
        any_rows = False
        for block in example_blocks(batches):
            any_rows = True
            y, lengths, val = block["y"], block["lengths"], block["values"]
            n = len(y)
            idx = block["indices"].astype(np.int64)
            if idx.size and (idx.min() < 0 or idx.max() >= dim):
                raise ValueError(f"feature id outside [0, {dim})")
            rw = block["weight"] if "weight" in block else np.ones(n)
            offset = block.get("offset", 0.0)
            grp = block["group"] if membership is not None and "group" in block else np.zeros(n, dtype=np.int64)
            if membership is None:
                _add_at(group_seen[0], idx)
            else:
                of_entry = np.repeat(grp, lengths)
                for g in np.unique(grp):
                    _add_at(group_seen[g], idx[of_entry == g])
            for k in range(k_models):
                m = np.ones(n, dtype=bool) if membership is None else membership[k, grp]
                if not m.any():
                    continue
                rwk = rw * m
                z0 = offset + row_sums(val * w[k][idx], lengths)
                zd = row_sums(val * d[k][idx], lengths) if d is not None else None
                for a in range(n_cand):
                    alpha = alphas[k, a]
                    if np.isnan(alpha):
                        continue
                    z = z0 if zd is None or alpha == 0.0 else z0 + alpha * zd
                    loss[k, a] += float(np.dot(rwk, _log1pexp_neg(y * z)))
                if want_grad[k]:
                    alpha = alphas[k, grad_at[k]]
                    z = z0 if zd is None or alpha == 0.0 else z0 + alpha * zd
                    t = y * z
                    _add_at(grad[k], idx, val * np.repeat(-y * _neg_residual(t) * rwk, lengths))
                    if hess is not None:
                        _add_at(hess[k], idx, val * val * np.repeat(y * y * _curvature(t) * rwk, lengths))
                    counts[k, 0] += int(np.count_nonzero(m & (t < 0)))
                    counts[k, 1] += int(np.count_nonzero(m & (z == 0)))
                    counts[k, 2] += int(np.count_nonzero(m & (t > 0)))
        if not any_rows:
            return
        seen = np.repeat(group_seen, k_models, 0) if membership is None else membership.astype(np.int64) @ group_seen
        if sums_only:
            for k in range(k_models):
                at = np.flatnonzero(seen[k])
                parts = [at, seen[k, at], *(np.zeros(0) if v is None else v[k, at] for v in (grad, hess)), loss[k], counts[k]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k], pa.int32()), *(pa.array([p.tobytes()], pa.binary()) for p in parts)],
                    names=["model", "at", "seen", "grad", "hess", "loss", "counts"],
                )
            return
        cols = {c: [] for c in ("model", "cand", "feature_id", "grad", "hess", "seen",
                                "loss", "wrong", "undecided", "correct")}

        def emit(model, cand, fid, g, h, s, lo, wr, un, co):
            cols["model"].append(model)
            cols["cand"].append(cand)
            cols["feature_id"].append(fid)
            cols["grad"].append(g)
            cols["hess"].append(h)
            cols["seen"].append(s)
            cols["loss"].append(lo)
            cols["wrong"].append(wr)
            cols["undecided"].append(un)
            cols["correct"].append(co)

        for k in range(k_models):
            nz = np.nonzero(seen[k])[0]
            m = nz.size
            if m:
                emit(
                    np.full(m, k, np.int32), np.full(m, CAND_FEATURE, np.int32), nz.astype(np.int64),
                    grad[k, nz] if grad is not None else np.full(m, np.nan),
                    hess[k, nz] if hess is not None else np.full(m, np.nan),
                    seen[k, nz], np.full(m, np.nan), np.zeros(m, np.int64), np.zeros(m, np.int64),
                    np.zeros(m, np.int64),
                )
            ca = np.nonzero(~np.isnan(alphas[k]))[0]
            if ca.size:
                c = ca.size
                emit(
                    np.full(c, k, np.int32), ca.astype(np.int32), np.full(c, -1, np.int64),
                    np.full(c, np.nan), np.full(c, np.nan), np.zeros(c, np.int64), loss[k, ca],
                    np.zeros(c, np.int64), np.zeros(c, np.int64), np.zeros(c, np.int64),
                )
            if want_grad[k]:
                emit(
                    np.array([k], np.int32), np.array([CAND_COUNTS], np.int32), np.array([-1], np.int64),
                    np.array([np.nan]), np.array([np.nan]), np.zeros(1, np.int64), np.array([np.nan]),
                    counts[k, :1], counts[k, 1:2], counts[k, 2:3],
                )
        arrays = {name: np.concatenate(parts) for name, parts in cols.items()}
        types = {
            "model": pa.int32(), "cand": pa.int32(), "feature_id": pa.int64(), "grad": pa.float64(),
            "hess": pa.float64(), "seen": pa.int64(), "loss": pa.float64(), "wrong": pa.int64(),
            "undecided": pa.int64(), "correct": pa.int64(),
        }
        yield pa.RecordBatch.from_arrays(
            [pa.array(arrays[c], type=types[c]) for c in types], names=list(types)
        )

    return run


@dataclass
class PassRequest:
    """What one pass evaluates for each of ``K`` models."""

    weights: np.ndarray                 # (K, D) base points
    direction: np.ndarray | None        # (K, D) or None
    alphas: np.ndarray                  # (K, A) steps, NaN where unused
    grad_at: np.ndarray                 # (K,) candidate index for gradient, or -1
    want_hess: bool = False
    membership: np.ndarray | None = None  # (K, G) rows of group g feed model k


def _most_tasks(examples: DataFrame) -> int:
    return TASKS_PER_CORE * examples.sparkSession.sparkContext.defaultParallelism


def pass_columns(examples: DataFrame) -> list[str]:
    return [c for c in examples.columns if c in BLOCK_TYPES]


def _partials(examples: DataFrame, req: PassRequest, broadcasts: list, sums_only: bool = False) -> DataFrame:
    k, d = req.weights.shape
    check_broadcast_size(k, d)
    sc = examples.sparkSession.sparkContext
    bc_w = sc.broadcast(np.ascontiguousarray(req.weights, dtype=np.float64))
    broadcasts.append(bc_w)
    bc_d = None
    if req.direction is not None:
        bc_d = sc.broadcast(np.ascontiguousarray(req.direction, dtype=np.float64))
        broadcasts.append(bc_d)
    fn = _make_pass(
        bc_w, bc_d, np.asarray(req.alphas, dtype=np.float64), np.asarray(req.grad_at, dtype=np.int64),
        req.want_hess, req.membership, sums_only,
    )
    rows = examples.select(*pass_columns(examples)).coalesce(_most_tasks(examples))
    return rows.mapInArrow(fn, SUMS_SCHEMA if sums_only else PASS_SCHEMA)


def pass_frame(examples: DataFrame, req: PassRequest, broadcasts: list) -> DataFrame:
    """The aggregated pass as a lazy DataFrame.

    Rows: per ``(model, feature)`` the gradient, Hessian diagonal and count of
    entries (``cand = -1``); per ``(model, cand)`` the data loss; per model the
    wrong, undecided and correct counts (``cand = -2``). Broadcast handles are
    appended to ``broadcasts`` so the caller can release them.
    """
    return _partials(examples, req, broadcasts).groupBy("model", "cand", "feature_id").agg(
        F.sum("grad").alias("grad"),
        F.sum("hess").alias("hess"),
        F.sum("seen").alias("seen"),
        F.sum("loss").alias("loss"),
        F.sum("wrong").alias("wrong"),
        F.sum("undecided").alias("undecided"),
        F.sum("correct").alias("correct"),
    )


@dataclass
class PassResult:
    loss: np.ndarray        # (K, A) data loss per candidate (NaN where unused)
    grad: np.ndarray        # (K, D) data gradient at the chosen candidate
    hess: np.ndarray        # (K, D) data Hessian diagonal (zeros unless asked)
    seen: np.ndarray        # (K, D) entry counts per feature
    counts: np.ndarray      # (K, 3) wrong, undecided, correct


def _add_sums(table, k: int, d: int, a: int) -> PassResult:
    """The result of a pass from the sums of its tasks."""
    out = PassResult(np.full((k, a), np.nan), np.zeros((k, d)), np.zeros((k, d)), np.zeros((k, d), np.int64), np.zeros((k, 3), np.int64))
    for batch in table.to_batches():
        for r in range(batch.num_rows):
            part = {c: batch.column(c)[r] for c in table.column_names}
            m = part.pop("model").as_py()
            types = {"grad": np.float64, "hess": np.float64, "loss": np.float64}
            part = {c: np.frombuffer(v.as_buffer(), types.get(c, np.int64)) for c, v in part.items()}
            out.seen[m, part["at"]] += part["seen"]
            for total, name in ((out.grad, "grad"), (out.hess, "hess")):
                if part[name].size:
                    total[m, part["at"]] += part[name]
            out.loss[m] = np.where(np.isnan(out.loss[m]), 0.0, out.loss[m]) + part["loss"]
            out.counts[m] += part["counts"]
    return out


def run_pass(examples: DataFrame, req: PassRequest) -> PassResult:
    """Run one pass and gather its bounded result on the driver.

    When ``tasks x K x (D + A + 1)`` partial rows are within
    :data:`MAX_DIRECT_PARTIALS`, the partial sums of the tasks are gathered
    directly and added on the driver (one stage, no shuffle); otherwise Spark
    combines them first and the driver receives at most ``K x (D + A + 1)``
    rows.
    """
    k, d = req.weights.shape
    a = req.alphas.shape[1]
    tasks = min(examples.rdd.getNumPartitions(), _most_tasks(examples))
    direct = tasks * k * (d + a + 1) <= MAX_DIRECT_PARTIALS
    broadcasts: list = []
    try:
        frame = _partials(examples, req, broadcasts, sums_only=True) if direct else pass_frame(examples, req, broadcasts)
        table = frame.toArrow()
    finally:
        for b in broadcasts:
            b.destroy()
    if direct:
        result = _add_sums(table, k, d, a)
        result.loss[np.isnan(req.alphas)] = np.nan
        return result
    cols = {name: table.column(name).to_numpy(zero_copy_only=False) for name in table.column_names}
    model, cand, fid = cols["model"], cols["cand"], cols["feature_id"]
    loss = np.full((k, a), np.nan)
    grad = np.zeros((k, d))
    hess = np.zeros((k, d))
    seen = np.zeros((k, d), dtype=np.int64)
    counts = np.zeros((k, 3), dtype=np.int64)
    f = cand == CAND_FEATURE
    np.add.at(grad, (model[f], fid[f]), np.nan_to_num(cols["grad"][f]))
    np.add.at(hess, (model[f], fid[f]), np.nan_to_num(cols["hess"][f]))
    np.add.at(seen, (model[f], fid[f]), cols["seen"][f])
    lrows = cand >= 0
    lsum = np.zeros((k, a))
    present = np.zeros((k, a), dtype=bool)
    np.add.at(lsum, (model[lrows], cand[lrows]), cols["loss"][lrows])
    present[model[lrows], cand[lrows]] = True
    loss[present] = lsum[present]
    c = cand == CAND_COUNTS
    np.add.at(counts, (model[c], 0), cols["wrong"][c])
    np.add.at(counts, (model[c], 1), cols["undecided"][c])
    np.add.at(counts, (model[c], 2), cols["correct"][c])
    return PassResult(loss=loss, grad=grad, hess=hess, seen=seen, counts=counts)


def _make_curvature(bc, dim: int):
    """Sums over a task's rows of ``c x x^T`` for the chosen features, ``c`` being the loss curvature of the row."""

    def run(batches):
        import pyarrow as pa

        w, place, members, bound = bc.value
        total = np.zeros((dim + 1) ** 2)
        for block in example_blocks(batches):
            lengths, idx, val = block["lengths"], block["indices"].astype(np.int64), block["values"]
            y = block["y"]
            t = y * (block.get("offset", 0.0) + row_sums(val * w[idx], lengths))
            c = (_curvature_bound if bound else _curvature)(t) * y * y * block.get("weight", 1.0)
            if members is not None:
                c = c * members[block["group"]]
            # entries side by side; the place after the last feature takes what isn't wanted
            width = int(lengths.max(initial=0))
            at = np.arange(width) < lengths[:, None]
            ids, values = np.full(at.shape, dim), np.zeros(at.shape)
            ids[at], values[at] = place[idx], val
            # one pair of columns after the other, so that the sums being added to lie close together
            ids, values = np.ascontiguousarray(ids.T), np.ascontiguousarray(values.T)
            for j in range(width):
                pairs = c * values[j] * values[j:]
                pairs[0] *= 0.5
                np.add.at(total, (ids[j] * (dim + 1) + ids[j:]).ravel(), pairs.ravel())
        half = total.reshape(dim + 1, dim + 1)[:dim, :dim]
        step = max(1, CURVATURE_PART // max(dim, 1))
        for lo in range(0, dim, step):
            yield pa.RecordBatch.from_arrays(
                [pa.array([lo], pa.int32()), pa.array([half[lo:lo + step].tobytes()], pa.binary())], names=["row", "sums"]
            )

    return run


def _add_parts(parts):
    import pyarrow as pa

    total = sum(np.frombuffer(v.as_buffer()) for v in parts["sums"])
    return pa.table({"row": pa.array([parts["row"][0].as_py()], pa.int32()), "sums": pa.array([total.tobytes()], pa.binary())})


def curvature_matrix(examples: DataFrame, w: np.ndarray, features: np.ndarray, members: np.ndarray | None = None,
                     bound: bool = False) -> np.ndarray:
    """Second derivatives of the data loss at ``w`` between the chosen ``features``, over all rows.

    With ``bound``, those of the quadratic function that touches the loss at ``w`` and is nowhere below it.
    ``members[g]`` weighs the rows of group ``g``. Every task sums its rows; Spark adds the tasks' matrices part by part.
    """
    dim = len(features)
    place = np.full(len(w), dim)
    place[features] = np.arange(dim)
    sc = examples.sparkSession.sparkContext
    bc = sc.broadcast((w, place, members, bound))
    try:
        rows = examples.select(*pass_columns(examples)).coalesce(sc.defaultParallelism)
        schema = "row int, sums binary"
        table = rows.mapInArrow(_make_curvature(bc, dim), schema).groupBy("row").applyInArrow(_add_parts, schema).toArrow()
    finally:
        bc.destroy()
    half = np.zeros((dim, dim))
    for row, sums in zip(table["row"].to_pylist(), table["sums"]):
        part = np.frombuffer(sums.as_buffer()).reshape(-1, dim)
        half[row:row + len(part)] = part
    return half + half.T


def dense_from_frame(vec: DataFrame, dimension: int, col: str = "value") -> np.ndarray:
    """Gather a vector bounded by ``dimension`` into a dense array on the driver.

    Only ids in ``[0, dimension)`` are read, so the transfer is bounded by the
    size of the feature space.
    """
    check_broadcast_size(1, dimension)
    table = (
        vec.where((F.col("feature_id") >= 0) & (F.col("feature_id") < dimension))
        .select("feature_id", F.coalesce(F.col(col), F.lit(0.0)).alias("v"))
        .toArrow()
    )
    out = np.zeros(dimension)
    fid = table.column("feature_id").to_numpy(zero_copy_only=False)
    out[fid] = table.column("v").to_numpy(zero_copy_only=False)
    return out


def _make_scorer(bc_w, keep: list[str]):
    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        w = bc_w.value
        dim = w.shape[0]
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            ind = batch.column("indices")
            parent = pc.list_parent_indices(ind).to_numpy(zero_copy_only=False)
            idx = pc.list_flatten(ind).to_numpy(zero_copy_only=False).astype(np.int64)
            val = pc.list_flatten(batch.column("values")).to_numpy(zero_copy_only=False).astype(np.float64)
            inside = (idx >= 0) & (idx < dim)
            contrib = np.where(inside, val * w[np.where(inside, idx, 0)], 0.0)
            margin = np.bincount(parent, weights=contrib, minlength=n)
            cols = [batch.column(c) for c in keep] + [pa.array(margin)]
            yield pa.RecordBatch.from_arrays(cols, names=keep + ["margin"])

    return run


def score_packed(rows: DataFrame, w: np.ndarray, keep: list[str]) -> DataFrame:
    """Margin of each packed row (``indices, values``) under a dense weight vector.

    A stateless per-partition map with the weights broadcast once: no join and
    no shuffle, so it also runs inside a stream. Ids outside the vector weigh 0.
    """
    check_broadcast_size(1, w.shape[0])
    bc = rows.sparkSession.sparkContext.broadcast(np.ascontiguousarray(w, dtype=np.float64))
    fields = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    schema = ", ".join(f"`{c}` {fields[c]}" for c in keep) + ", margin double"
    return rows.select(*keep, "indices", "values").mapInArrow(_make_scorer(bc, list(keep)), schema)
