"""Feature-space and training settings.

A delimited click log row is ``head, c1..cC, n1..nN``. Its feature space has the
bias at id 0, numeric column j at id j, and categorical column i owns the block
``1 + N + V*(i-1) .. N + V*i`` of ``V`` hash buckets, so values collide only
within their own column.
"""

from __future__ import annotations

from dataclasses import dataclass

# Settings of the published launcher run: 37 categorical and 23 numeric columns,
# 100 buckets per categorical column.
LAUNCHER_CAT_COLS = 37
LAUNCHER_NUM_COLS = 23
LAUNCHER_BUCKETS = 100

# Default number of hash buckets per categorical column.
DEFAULT_BUCKETS = 2**17

# Modulus of the content-hash row id.
ROW_HASH_MODULUS = 10**15 + 7

# Base of the polynomial byte hash.
HASH_BASE = 179


@dataclass(frozen=True)
class LogSpec:
    """Layout of a delimited click log and its hashed feature space."""

    cat_cols: int = LAUNCHER_CAT_COLS
    num_cols: int = LAUNCHER_NUM_COLS
    buckets: int = LAUNCHER_BUCKETS
    delimiter: str = ","

    @property
    def n_fields(self) -> int:
        return 1 + self.cat_cols + self.num_cols

    @property
    def dimension(self) -> int:
        return 1 + self.num_cols + self.cat_cols * self.buckets

    def cat_base(self, i: int) -> int:
        """First feature id of categorical column ``i`` (1-based)."""
        return 1 + self.num_cols + self.buckets * (i - 1)


@dataclass(frozen=True)
class TableSpec:
    """Named-column feature spec for typed tables such as impressions.

    Numerics take ids ``1..len(numeric)`` in order; categoricals follow in
    blocks of ``buckets`` ids, in order, after the numerics.
    """

    id_col: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    buckets: int = 100

    @property
    def dimension(self) -> int:
        return 1 + len(self.numeric) + len(self.categorical) * self.buckets

    def cat_base(self, i: int) -> int:
        return 1 + len(self.numeric) + self.buckets * (i - 1)


# Feature space of the impressions weight snapshot.
IMPRESSIONS_SPEC = TableSpec(
    id_col="imp_id",
    numeric=("position", "bid", "floor_price", "dwell_ms"),
    categorical=("site", "app", "device_type", "os", "country", "campaign", "slot"),
    buckets=100,
)


@dataclass(frozen=True)
class TrainParams:
    """Solver settings.

    ``update`` is ``"standard"`` (textbook inverse-Hessian recursion) or
    ``"untransposed"`` (the variant that applies the same factor on both sides).
    ``line_search`` is ``"armijo"`` (sufficient decrease, descent direction) or
    ``"first_decrease"`` (first step size, either sign, that strictly lowers the
    loss). ``tol`` stops when the relative loss change falls below it.
    ``gap_tol`` stops once the estimated distance to the optimum, half the
    quasi-Newton decrement ``g.Hg``, or the bound ``|g|^2 / (2 l2)``, falls below
    ``gap_tol`` relative to the loss. The solver stores ``history_size + 1`` pairs, whatever the
    number of features. With ``to_optimum``, a fit that ``max_iter`` would stop fails instead.
    """

    l2: float = 1.0
    max_iter: int = 100
    to_optimum: bool = False
    history_size: int = 19
    update: str = "standard"
    line_search: str = "armijo"
    max_step: float = 1.0
    min_step: float = 1e-18
    step_divisor: float = 2.0
    steps_per_pass: int = 8
    tol: float = 0.0
    gap_tol: float = 1e-10
    refresh_diagonal: bool = True
    warm_start: str = "zero"
    shards: int = 256
    sgd_rate: float = 0.1

    def __post_init__(self) -> None:
        if self.history_size < 0:
            raise ValueError("history_size must be >= 0")
        if self.step_divisor <= 1.0:
            raise ValueError("step_divisor must be > 1")
        if self.update not in ("standard", "untransposed"):
            raise ValueError("update must be 'standard' or 'untransposed'")
        if self.line_search not in ("armijo", "first_decrease"):
            raise ValueError("line_search must be 'armijo' or 'first_decrease'")
        if self.warm_start not in ("zero", "sgd"):
            raise ValueError("warm_start must be 'zero' or 'sgd'")

    def check_stop(self, iterations: int) -> bool:
        """Whether ``max_iter`` ends the fit after so many iterations."""
        if iterations < self.max_iter:
            return False
        if self.to_optimum:
            raise RuntimeError(f"the fit has not reached its optimum after {iterations} iterations")
        return True


# Settings of the published launcher run, for reproducing its iterates.
LAUNCHER_PARAMS = TrainParams(
    l2=1.0,
    max_iter=50,
    history_size=5,
    update="untransposed",
    line_search="first_decrease",
    refresh_diagonal=False,
    warm_start="sgd",
    shards=1,
    tol=0.0,
    gap_tol=0.0,
)

# Defaults of the original command-line tool: no L2, 20 iterations, history 4. The warm start is sharded.
DEFAULT_TOOL_PARAMS = TrainParams(
    l2=0.0,
    max_iter=20,
    history_size=4,
    update="untransposed",
    line_search="first_decrease",
    refresh_diagonal=False,
    warm_start="sgd",
    tol=0.0,
    gap_tol=0.0,
)
