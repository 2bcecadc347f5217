"""Comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "train_lines", "test_lines", "label_lines", "impressions", "click_events", "model_weights", "solver_checkpoint",
)


def duckdb_result(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def canonical(rows, cols, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(r[c] if isinstance(r, dict) else r[i], digits) for i, c in enumerate(cols))
                   for r in rows)


def compare(spark_df, root: str, sql: str, digits: int = 6, rel: float | None = None) -> None:
    """Assert that the Spark rows equal the SQL rows as a multiset.

    Floats are rounded to ``digits`` places; with ``rel`` they are instead
    matched per position after sorting on the non-float columns.
    """
    cols, rows = duckdb_result(root, sql)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    if rel is None:
        a, b = canonical(got, cols, digits), canonical(rows, cols, digits)
        if a != b:
            extra = list((a - b).items())[:5]
            missing = list((b - a).items())[:5]
            raise AssertionError(f"{len(got)} vs {len(rows)} rows; extra {extra}; missing {missing}")
        return
    assert len(got) == len(rows), f"{len(got)} vs {len(rows)} rows"

    def key(r):
        return tuple(str(x) for x in r if not isinstance(x, float))

    for g, e in zip(sorted(got, key=key), sorted(rows, key=key)):
        for x, y in zip(g, e):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (g, e)
                assert math.isclose(x, y, rel_tol=rel, abs_tol=rel), (g, e)
            else:
                assert _norm(x, digits) == _norm(y, digits), (g, e)
