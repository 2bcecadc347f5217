"""Similarity searches between vectors, one bounded block at a time.

Rows are dealt out to units. A unit's residents come first and stay in memory; its
visitors follow in batches and are compared with the residents by a matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Residents that a unit is sized for, and visitors compared with them at once.
RESIDENTS, VISITORS = 4096, 512


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``(id, vector)`` of the rows that have a key and a vector with finite components, not all 0.

    Of rows that share a key, the smallest vector counts. Vectors of different lengths
    are compared as if the shorter ones ended in zeros.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    return usable.groupBy(F.col(key).alias("id")).agg(F.min(vector).alias("vector"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of a list column as rows of doubles, filled up with zeros to ``width``."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def by_unit(rows: DataFrame, unit: list[str]) -> DataFrame:
    """Bring each unit of ``rows(*unit, visitor, ...)`` into one task, residents first."""
    return rows.repartition(*unit).sortWithinPartitions(*unit, "visitor")


def units(batches: Iterator[pa.RecordBatch], unit: list[str], width: int) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """Pieces ``(first, ids, vectors)`` of each unit in turn: all residents (``first``), then visitors."""
    current, held = None, []
    for batch in batches:
        keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in [*unit, "visitor"]], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            key, part = keys[start], batch.slice(start, end - start)
            piece = part["id"].to_numpy(), matrix(part["vector"], width)
            if held and tuple(key) != current:
                yield True, *map(np.concatenate, zip(*held))
                held = []
            if not key[-1]:
                held.append(piece)
            elif current is not None and tuple(key[:-1]) == current[:-1]:
                for at in range(0, end - start, VISITORS):
                    yield False, piece[0][at : at + VISITORS], piece[1][at : at + VISITORS]
            else:
                continue  # visitors of a unit without residents
            current = tuple(key)
    if held:
        yield True, *map(np.concatenate, zip(*held))
