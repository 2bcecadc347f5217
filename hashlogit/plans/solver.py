"""Limited-memory quasi-Newton solver for L2-regularised logistic regression.

The data work of every iteration is one distributed pass
(:mod:`hashlogit.plans.passes`): it returns the loss at a batch of step sizes
and the gradient at one of them. The driver only steers: it keeps the weight
vector and a bounded history of ``(s, u)`` pairs, whose size is fixed by the
feature space (never by the row count), and turns them into a direction.

Several models advance in lockstep, so one scan of the cached examples serves
all folds and regularisation strengths of a cross-validation.

Direction ``d = H g`` for the inverse-Hessian estimate ``H``: it starts at
``H0 = diag(1 / h)`` with ``h`` the Hessian diagonal at the starting point
(1 where ``h`` is 0), or, in fits that run to their optimum, at a matrix that also
knows how the most frequent features act together (:class:`Shape`). Each stored pair with ``rho = 1 / (s.u)`` and
``A = I - rho u s^T`` updates

* ``standard``:      ``H <- A^T H A + rho s s^T``  (textbook recursion)
* ``untransposed``:  ``H <- A H A + rho s s^T``    (same factor on both sides)

Pairs with ``s.u <= 0`` are not stored. Steps move to ``w + a d`` with ``a``
negative for descent.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from hashlogit.plans.passes import PassRequest, curvature_matrix, run_pass
from hashlogit.spec import TrainParams

ARMIJO_C1 = 1e-4

# Most features whose joint curvature shapes the steps (a matrix of 72 MB).
MAX_SHAPED = 3000

# Passes that one such matrix serves: few where it covers all features, since each then brings the optimum close.
SHAPE_PASSES = 5
PARTIAL_SHAPE_PASSES = 25

# A fit that starts from given weights counts as far from its optimum while each step brings the loss below this share of what it was.
FAR_DROP = 0.9


def inverse_diagonal(h: np.ndarray) -> np.ndarray:
    """``1 / h``; 1 where ``h`` is 0 or so small (subnormal) that ``1 / h`` overflows."""
    with np.errstate(divide="ignore", over="ignore"):
        inv = 1.0 / np.where(h > 0, h, 1.0)
    return np.where((h > 0) & np.isfinite(inv), inv, 1.0)


@dataclass
class Shape:
    """How features act together: the inverse ``C`` of their correlations in the curvature of the loss.

    ``H0 = R C R`` with ``R`` the square root of the inverse diagonal is close to the inverse Hessian, so a fit
    takes few steps even when columns are nearly collinear. Features outside ``features`` keep their diagonal.
    With ``root``, ``features`` are scaled by it instead of the present diagonal.
    """

    features: np.ndarray
    inverse: np.ndarray
    root: np.ndarray | None = None

    @classmethod
    def of(cls, matrix: np.ndarray, features: np.ndarray, l2: float, own_scale: bool = False) -> Shape:
        diagonal = np.diag(matrix) + l2
        root = np.sqrt(inverse_diagonal(diagonal))
        correlation = matrix * root * root[:, None]
        # the ridge keeps exactly collinear columns apart where there is no penalty
        np.fill_diagonal(correlation, 1.0 + 1e-12)
        return cls(features, np.linalg.inv(correlation), root if own_scale else None)

    def apply(self, h_inv: np.ndarray, q: np.ndarray) -> np.ndarray:
        root = np.sqrt(h_inv)
        if self.root is not None:
            root[self.features] = self.root
        r = root * q
        r[self.features] = self.inverse @ r[self.features]
        return root * r


def two_loop_direction(g: np.ndarray, pairs: list, h_inv: np.ndarray, update: str, shape: Shape | None = None) -> np.ndarray:
    """``H g`` for the stored pairs (oldest first) over ``H0``, which is diagonal without a ``shape``."""
    q = g.copy()
    alphas = []
    for s, u, rho in reversed(pairs):
        a = rho * float(np.dot(s, q))
        alphas.append(a)
        q -= a * u
    alphas.reverse()
    r = h_inv * q if shape is None else shape.apply(h_inv, q)
    for (s, u, rho), a in zip(pairs, alphas):
        if update == "standard":
            r += (a - rho * float(np.dot(u, r))) * s
        else:
            sr = float(np.dot(s, r))
            r += a * s - rho * sr * u
    return r


def gram_direction_coefficients(gram: np.ndarray, wgram: np.ndarray, rho: np.ndarray,
                                update: str) -> np.ndarray:
    """Coefficients of ``d = H g`` over the basis
    ``[H0 g, H0 u_1..H0 u_p, s_1..s_p, u_1..u_p]``.

    ``gram`` and ``wgram`` are the plain and ``H0``-weighted inner products of
    the vectors ``[g, s_1..s_p, u_1..u_p]``. Only these ``O(p^2)`` scalars are
    needed, so the vectors themselves can stay distributed.
    """
    p = len(rho)
    gi, si, ui = 0, (lambda i: 1 + i), (lambda i: 1 + p + i)
    alphas = np.zeros(p)
    for i in reversed(range(p)):
        sq = gram[si(i), gi] - sum(alphas[j] * gram[si(i), ui(j)] for j in range(i + 1, p))
        alphas[i] = rho[i] * sq
    c = np.zeros(1 + 3 * p)
    c[0] = 1.0
    for j in range(p):
        c[1 + j] = -alphas[j]

    def dot(x: int) -> float:
        v = c[0] * wgram[x, gi]
        for j in range(p):
            v += c[1 + j] * wgram[x, ui(j)]
            v += c[1 + p + j] * gram[x, si(j)]
            v += c[1 + 2 * p + j] * gram[x, ui(j)]
        return v

    for i in range(p):
        if update == "standard":
            beta = rho[i] * dot(ui(i))
            c[1 + p + i] += alphas[i] - beta
        else:
            sr = dot(si(i))
            c[1 + p + i] += alphas[i]
            c[1 + 2 * p + i] -= rho[i] * sr
    return c


@dataclass
class TraceRow:
    iteration: int
    loss: float
    wrong: int
    undecided: int
    correct: int
    step: float | None


@dataclass
class ModelState:
    """State of one model in a lockstep fit.

    The penalty pulls the weights towards ``centre``, or towards zero without one.
    """

    w: np.ndarray
    l2: float
    params: TrainParams
    h_inv: np.ndarray | None = None
    pairs: list = field(default_factory=list)
    iteration: int = 0
    g: np.ndarray | None = None
    loss: float | None = None
    seen: np.ndarray | None = None
    entries: np.ndarray | None = None
    trace: list = field(default_factory=list)
    done: bool = False
    stop_reason: str | None = None
    phase: str = "init"
    d: np.ndarray | None = None
    steps: list = field(default_factory=list)
    batch_start: int = 0
    pending_w: np.ndarray | None = None
    pending_step: float | None = None
    start_iteration: int = 0
    centre: np.ndarray | None = None
    shape: Shape | None = None
    far: bool = False

    def __post_init__(self) -> None:
        self.start_iteration = self.iteration
        # at zero weights the curvature is at its bound anyway
        self.far = bool(np.any(self.w))
        self.history = self.params.history_size

    def pull(self, w: np.ndarray) -> np.ndarray:
        """Gradient of the penalty at ``w``."""
        return self.l2 * (w if self.centre is None else w - self.centre)

    def penalty(self, w: np.ndarray) -> float:
        away = w if self.centre is None else w - self.centre
        return 0.5 * self.l2 * float(np.dot(away, away)) if self.l2 else 0.0

    # ------------------------------------------------------ step sizes
    def _all_steps(self) -> list[float]:
        p = self.params
        out, alpha = [], p.max_step
        while alpha >= p.min_step:
            out.extend([-alpha, alpha] if p.line_search == "first_decrease" else [-alpha])
            alpha = alpha / p.step_divisor
        return out

    def _batch(self) -> list[float]:
        per = self.params.steps_per_pass * (2 if self.params.line_search == "first_decrease" else 1)
        return self.steps[self.batch_start:self.batch_start + per]

    # -------------------------------------------------------- requests
    def request(self):
        """(weights, direction, alphas, grad_at, want_hess) for the next pass."""
        if self.phase == "init":
            return self.w, None, [0.0], 0, self.h_inv is None
        refresh = self.params.refresh_diagonal
        if self.phase == "regrad":
            return self.pending_w, None, [0.0], 0, refresh
        batch = self._batch()
        return self.w, self.d, [0.0] + batch, 1, refresh

    def _start_search(self) -> None:
        if self.params.check_stop(self.iteration - self.start_iteration):
            self._finish("max_iter")
            return
        d = two_loop_direction(self.g, self.pairs, self.h_inv, self.params.update, self.shape)
        gd = float(np.dot(self.g, d))
        if self.params.line_search == "armijo" and not gd > 0:
            self.pairs, self.shape = [], None
            d = self.h_inv * self.g
            gd = float(np.dot(self.g, d))
        if not np.any(d) or not np.isfinite(gd):
            self._finish("zero_direction")
            return
        self.d = d
        self.steps = self._all_steps()
        self.batch_start = 0
        self.phase = "search"

    def take_shape(self, shape: Shape) -> None:
        """Follow ``shape`` from the next search on, or at once if the present one has not begun."""
        self.shape, self.pairs = shape, []
        if self.phase == "search" and not self.batch_start:
            self._start_search()
            self._stop_at_optimum()

    def _stop_at_optimum(self) -> None:
        if self.done or not self.params.gap_tol > 0:
            return
        decrement = 0.5 * float(np.dot(self.g, self.d))
        if 0 <= decrement <= self.params.gap_tol * max(abs(self.loss), 1e-300):
            self._finish("optimal")

    def _finish(self, reason: str) -> None:
        self.done = True
        self.stop_reason = reason

    def receive(self, loss: np.ndarray, grad: np.ndarray, hess: np.ndarray, seen: np.ndarray,
                counts: np.ndarray) -> None:
        if self.phase == "init":
            self.seen, self.entries = seen > 0, seen
            self.loss = float(loss[0]) + self.penalty(self.w)
            self.g = grad + self.pull(self.w)
            if self.h_inv is None:
                self.h_inv = inverse_diagonal(hess + self.l2)
            self.trace.append(TraceRow(self.iteration, self.loss, *map(int, counts), None))
            if self.params.max_iter <= 0:
                self._finish("max_iter")
                return
            self._start_search()
            return
        if self.phase == "regrad":
            self._accept(self.pending_w, float(loss[0]), grad, hess, counts, self.pending_step)
            return
        batch = self._batch()
        base = float(loss[0]) + self.penalty(self.w)
        gd = float(np.dot(self.g, self.d))
        for i, a in enumerate(batch):
            cand = self.w + a * self.d
            value = float(loss[1 + i]) + self.penalty(cand)
            if not np.isfinite(value) or not value < base:
                continue
            if self.params.line_search == "armijo" and value > base + ARMIJO_C1 * a * gd:
                continue
            if i == 0:
                self._accept(cand, float(loss[1]), grad, hess, counts, a)
            else:
                self.pending_w, self.pending_step = cand, a
                self.phase = "regrad"
            return
        self.batch_start += len(batch)
        if self.batch_start >= len(self.steps):
            self._finish("no_decrease")

    def _accept(self, w_new, data_loss, grad, hess, counts, step) -> None:
        g_new = grad + self.pull(w_new)
        if self.params.refresh_diagonal:
            self.h_inv = inverse_diagonal(hess + self.l2)
        loss_new = data_loss + self.penalty(w_new)
        s = w_new - self.w
        u = g_new - self.g
        su = float(np.dot(s, u))
        if su > 0:
            self.pairs.append((s, u, 1.0 / su))
            while len(self.pairs) > self.history + 1:
                self.pairs.pop(0)
        prev = self.loss
        self.far = self.far and loss_new < FAR_DROP * prev
        self.w, self.g, self.loss = w_new, g_new, loss_new
        self.iteration += 1
        self.trace.append(TraceRow(self.iteration, loss_new, *map(int, counts), step))
        self.phase = "search"
        p = self.params
        if p.tol > 0 and prev - loss_new <= p.tol * abs(loss_new):
            self._finish("tol")
            return
        if p.gap_tol > 0 and self.l2 > 0:
            gap = float(np.dot(g_new, g_new)) / (2.0 * self.l2)
            if gap <= p.gap_tol * max(abs(loss_new), 1e-300):
                self._finish("optimal")
                return
        self._start_search()
        self._stop_at_optimum()


def share_shapes(examples: DataFrame, models: list[ModelState], membership: np.ndarray | None) -> None:
    """Give the models that run to their optimum a new shape, from the curvature at their mean weights over their rows.

    One matrix serves all of them: a model's own diagonal scales it, and models of one penalty share an inverse.
    A single model keeps the matrix as it was measured: scaled by the diagonal of later weights it would no longer
    match any curvature of the loss, and steps along it would be far too long.
    As long as one of them is far from its optimum, the matrix bounds the curvature instead: rows with large margins
    have almost none where they are, and steps that trust it go much too far.
    """
    due = [k for k, m in enumerate(models) if not m.done and m.params.to_optimum]
    if not due:
        return
    members = None if membership is None else membership[due].mean(0)
    frequent = np.argsort(-sum(models[k].entries for k in due), kind="stable")[:MAX_SHAPED]
    features = np.sort(frequent)
    far = any(models[k].far for k in due)
    matrix = curvature_matrix(examples, np.mean([models[k].w for k in due], axis=0), features, members, far)
    own = far or len(due) == 1
    shapes = {l2: Shape.of(matrix, features, l2, own) for l2 in {models[k].l2 for k in due}}
    for k in due:
        models[k].take_shape(shapes[models[k].l2])


def fit_lockstep(examples: DataFrame, models: list[ModelState],
                 membership: np.ndarray | None = None, on_iteration=None) -> list[ModelState]:
    """Advance all models until each stops; one pass per round.

    ``membership[k, g]`` says whether rows of group ``g`` train model ``k``.
    ``on_iteration(k, model)`` runs after every accepted iteration.
    """
    if not models:
        return models
    dim = models[0].w.shape[0]
    k_models = len(models)
    passes = 0
    while not all(m.done for m in models):
        reqs = [None if m.done else m.request() for m in models]
        n_cand = max(len(r[2]) for r in reqs if r is not None)
        weights = np.zeros((k_models, dim))
        direction = None
        alphas = np.full((k_models, n_cand), np.nan)
        grad_at = np.full(k_models, -1, dtype=np.int64)
        want_hess = False
        mem = None if membership is None else membership.copy()
        if mem is None and any(r is None for r in reqs):
            mem = np.ones((k_models, 1), dtype=bool)
        for k, r in enumerate(reqs):
            if r is None:
                if mem is not None:
                    mem[k, :] = False
                continue
            w, d, al, ga, wh = r
            weights[k] = w
            if d is not None:
                if direction is None:
                    direction = np.zeros((k_models, dim))
                direction[k] = d
            alphas[k, :len(al)] = al
            grad_at[k] = ga
            want_hess = want_hess or wh
        res = run_pass(examples, PassRequest(weights, direction, alphas, grad_at, want_hess, mem))
        before = [m.iteration for m in models]
        for k, m in enumerate(models):
            if reqs[k] is None:
                continue
            m.receive(res.loss[k], res.grad[k], res.hess[k], res.seen[k], res.counts[k])
            if on_iteration is not None and m.iteration != before[k]:
                on_iteration(k, m)
        moved = any(m.far and m.iteration != before[k] for k, m in enumerate(models))
        if moved or passes % (SHAPE_PASSES if dim <= MAX_SHAPED else PARTIAL_SHAPE_PASSES) == 0:
            share_shapes(examples, models, membership)
        passes += 1
    return models
