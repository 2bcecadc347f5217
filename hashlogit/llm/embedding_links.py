"""Embedding near-duplicates by an exact metric range join.

Angles between vectors are a metric. Every vector belongs to the cell of its nearest
pivot; by the triangle inequality it can only have near neighbours in cells whose
pivot is close enough, so it visits those and no others, and each cell is joined alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlogit.llm.blocks import RESIDENTS, VISITORS, by_unit, matrix, units, usable_vectors
from hashlogit.llm.components import connected_components, merge_labels
from hashlogit.llm.tables import staged
from hashlogit.session import read_table

MIN_COSINE = 0.9
#: Pivots are a sample of the vectors, one for each RESIDENTS rows, and never more than this.
MAX_PIVOTS = 1024


def link_near_vectors(table: DataFrame, key: str, vector: str, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(id, n_links, component_id)`` for every usable vector of ``table``.

    Two vectors are linked if their cosine is at least ``min_cosine`` (above 0); a
    component is named by the smallest id that links reach. Cells with more rows than a
    task should hold are cut into units of their own. Every pair of units meets once, in
    the one or the other by turns. Tasks count links and return a spanning forest of
    them, so a group of copies never becomes a list of pairs.
    """
    vectors = staged(usable_vectors(table, key, vector), "vectors")
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    reach = float(np.arccos(min_cosine))
    sampled = vectors.orderBy(F.xxhash64("id"), "id").limit(min(MAX_PIVOTS, -(-count // RESIDENTS)) or 1).select("vector").toArrow()
    pivots = _unit_rows(matrix(sampled["vector"].combine_chunks(), width or 0))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = _angles(matrix(batch["vector"], width), pivots)
            yield pa.record_batch({"cell": angles.argmin(1), "angle": angles.min(1)})

    cells = vectors.select("vector").mapInArrow(nearest, "cell long, angle double").groupBy("cell").agg(F.count("*").alias("n"), F.max("angle").alias("radius"))
    found = {r.cell: r for r in cells.collect()}  # at most one row for each pivot
    chunks = np.array([-(-found[c].n // RESIDENTS) if c in found else 0 for c in range(len(pivots))], np.int64)
    radius = np.array([found[c].radius if c in found else 0.0 for c in range(len(pivots))])
    cell_of = np.repeat(np.arange(len(pivots)), chunks)
    first_unit = np.cumsum(chunks) - chunks

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = np.arange(len(cell_of))
        for batch in batches:
            angles = _angles(matrix(batch["vector"], width), pivots)
            cell = angles.argmin(1)
            own = first_unit[cell] + batch["spread"].to_numpy() % chunks[cell]
            near = (angles <= angles.min(1)[:, None] + 2 * reach + 1e-9) & (angles <= radius + reach + 1e-9)
            turn = (own[:, None] < every) == ((own[:, None] + every) % 2 == 0)
            visits = near[:, cell_of] & turn & (own[:, None] != every)
            row, unit = np.nonzero(visits)
            rows = np.concatenate([np.arange(len(own)), row])
            out = batch.take(pa.array(rows))
            yield pa.record_batch({
                "unit": np.concatenate([own, unit]), "visitor": (np.arange(len(rows)) >= len(own)).astype(np.int32), "id": out["id"], "vector": out["vector"],
            })

    spread = vectors.withColumn("spread", F.pmod(F.xxhash64("id"), F.lit(1 << 30)))
    kind = vectors.schema["vector"].dataType.simpleString()
    dealt = by_unit(spread.mapInArrow(deal, f"unit long, visitor int, id long, vector {kind}"), ["unit"])
    links = staged(dealt.mapInArrow(lambda batches: _join_units(batches, width, min_cosine), "id long, n long, up long"), "near")
    counts = links.groupBy("id").agg(F.sum("n").alias("n_links"))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("up").alias("b")))
    return counts.join(groups, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))


def _unit_rows(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _angles(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_unit_rows(rows) @ pivots.T, -1, 1))


def _join_units(batches: Iterator[pa.RecordBatch], width: int, min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Links of each resident and visitor, and one linked id that connects it."""

    def near(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cosine = rows @ residents.T
        at = np.nonzero(np.abs(cosine - min_cosine) < 1e-12)
        cosine[at] = np.einsum("ij,ij->i", rows[at[0]], residents[at[1]])  # the same sum wherever the pair stands
        return np.nonzero(cosine >= min_cosine)

    def home() -> pa.RecordBatch:
        return pa.record_batch({"id": ids, "n": links, "up": ids[label]})

    ids = None
    for first, some, rows in units(batches, ["unit"], width):
        rows = _unit_rows(rows)
        if first:
            if ids is not None:
                yield home()
            ids, residents = some, rows
            links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for start in range(0, len(ids), VISITORS):
                a, b = near(rows[start : start + VISITORS])
                a, b = a[a + start != b] + start, b[a + start != b]
                links += np.bincount(a, minlength=len(ids))
                merge_labels(label, a, b)
            continue
        a, b = near(rows)
        if len(a):
            visitors, at, n = np.unique(a, return_index=True, return_counts=True)
            links += np.bincount(b, minlength=len(ids))
            merge_labels(label, np.repeat(b[at], n), b)
            yield pa.record_batch({"id": some[visitors], "n": n, "up": ids[b[at]]})
    if ids is not None:
        yield home()


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links, group and survivor mark of every embedding; unusable vectors stand alone."""
    table = read_table(spark, root, "embeddings")
    found = link_near_vectors(table, "vec_id", "embedding")
    rows = table.select("vec_id").join(found.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    return rows.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
