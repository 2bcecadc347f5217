"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

A table hashes a vector by random projections, each cut into cells of equal width. A
query visits the cells around its own in the order in which they are expected to hold
a neighbour, until the expected success is high enough. The candidates of all tables
are compared by their exact inner products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashlogit.llm.blocks import RESIDENTS, by_unit, matrix, units, usable_vectors
from hashlogit.llm.tables import staged
from hashlogit.session import read_table

NEIGHBOURS, TABLES = 20, 2
#: Expected share of neighbours that the visited cells of one table hold.
SUCCESS = 0.88
#: A bucket holds about so many rows; the number of projections follows from it.
BUCKET_ROWS = 1000
#: Vectors sampled to estimate how similar a neighbour is, and the quantile that no query is taken to exceed.
SAMPLED, LOW = 4000, 0.1
#: Candidates that a task holds before it reduces them to the best of each query.
HELD = 1_000_000
SEED = 5
_OFFSET, _CELLS = 32, 64


class ProbedHash:
    """Hash tables for unit vectors."""

    def __init__(self, width: int, projections: int, seed: int = SEED):
        random = np.random.default_rng(seed)
        self.axes = [np.linalg.qr(random.normal(size=(width, min(projections, width))))[0] for _ in range(TABLES)]
        self.cell = 2 / math.sqrt(width)
        self.shifts = [random.uniform(0, self.cell, axes.shape[1]) for axes in self.axes]

    def buckets(self, table: int, rows: np.ndarray) -> np.ndarray:
        """Bucket of each row; the outermost cells are open."""
        cells = np.floor((rows @ self.axes[table] + self.shifts[table]) / self.cell).astype(np.int64) + _OFFSET
        return _packed(np.clip(cells, 0, _CELLS - 1))

    def probes(self, table: int, query: np.ndarray, similarity: float, success: float = SUCCESS) -> np.ndarray:
        """Buckets to visit for neighbours with a cosine near ``similarity``, likeliest first.

        Along each axis, a neighbour's projection is normal around the query's own,
        drawn in by its similarity; a bucket's chance is the product over the axes.
        """
        middles = query @ self.axes[table] * similarity + self.shifts[table]
        spread = math.sqrt(max(1 - similarity**2, 1e-12) / len(query))
        codes, chances = np.zeros(1, np.int64), np.ones(1)
        edges = np.arange(1, _CELLS) - _OFFSET
        for middle in middles:
            below = np.array([0.5 * math.erfc(-(e * self.cell - middle) / spread / math.sqrt(2)) for e in edges])
            chance = np.diff(below, prepend=0.0, append=1.0)
            likely = np.flatnonzero(chance > 1e-3)
            codes = (codes[:, None] * _CELLS + likely).ravel()
            chances = (chances[:, None] * chance[likely]).ravel()
            kept = chances > 1e-3 * chances.max()
            codes, chances = codes[kept], chances[kept]
        order = np.argsort(-chances, kind="stable")
        return codes[order[: 1 + np.searchsorted(np.cumsum(chances[order]), success * chances.sum())]]


def _packed(cells: np.ndarray) -> np.ndarray:
    code = np.zeros(len(cells), np.int64)
    for column in cells.T:
        code = code * _CELLS + column
    return code


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of ``vectors`` with the largest inner products.

    Both tables have ``(id, vector)`` as :func:`usable_vectors` makes them; a row is no
    neighbour of the query with its id. Ties go to the smaller id. Inner products become
    angles by an extra component that fills every vector up to the largest length, so
    longer vectors stay nearer. Buckets with more rows than a task should hold are cut
    up, and their queries visit every part. A query whose buckets hold fewer than ``k``
    others is compared with all rows instead.

    Only distinct vectors are searched, each named by its smallest id. The nearest ``k + 1`` of them hold
    a query's ``k`` nearest rows, as of equal vectors only those with the smallest ids can be among them. So
    the work doesn't grow with the square of a group of copies.
    """
    order = Window.partitionBy("vector").orderBy("id")
    lowest = vectors.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    distinct = staged(lowest.groupBy("vector").agg(F.min("id").alias("id"), F.array_sort(F.collect_list("id")).alias("copies")), "distinct")
    asked = staged(queries.groupBy("vector").agg(F.min("id").alias("id")), "queries")
    found = nearest_distinct(distinct.select("id", "vector"), asked.select("id", "vector"), k + 1)
    rows = found.join(distinct.select(F.col("id").alias("vec_id"), "copies"), "vec_id").select("query_id", "score", F.explode("copies").alias("vec_id"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rows = rows.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k + 1)
    lists = rows.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("found"))
    each = queries.join(asked.withColumnRenamed("id", "query_id"), "vector").select("id", "query_id").join(lists, "query_id")
    others = F.slice(F.filter("found", lambda r: r["vec_id"] != F.col("id")), 1, k)
    return each.select(F.col("id").alias("query_id"), F.posexplode(others).alias("place", "r")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "r.vec_id", "r.score"
    )


def nearest_distinct(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: as :func:`nearest_neighbours`, for distinct vectors and with the query's own among them.

    How widely a query probes follows from its own similarity to a sample of the vectors.
    """
    count, width, longest = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(_length("vector"))).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = max(width, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    sampled = vectors.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(SAMPLED).toArrow()
    sample = matrix(sampled["vector"].combine_chunks(), width)
    typical, rank = _lifted(sample, longest), k * len(sample) / count
    low = float(np.quantile(_similarities(_lifted(sample[:200], 0.0), typical, rank), LOW))
    projections = min(10, max(1, round(math.log(max(count / BUCKET_ROWS, 1), 4))))
    hashed = ProbedHash(width + 1, projections)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _lifted(matrix(batch["vector"], width), longest)
            for table in range(TABLES):
                yield pa.record_batch({"tbl": np.full(len(rows), table, np.int32), "bucket": hashed.buckets(table, rows), "id": batch["id"], "vector": batch["vector"]})

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _lifted(matrix(batch["vector"], width), 0.0)
            similar = np.minimum(_similarities(rows, typical, rank), low)
            for table in range(TABLES):
                found = [hashed.probes(table, row, near) for row, near in zip(rows, similar)]
                out = batch.take(pa.array(np.repeat(np.arange(len(rows)), [len(f) for f in found])))
                yield pa.record_batch({"tbl": np.full(len(out), table, np.int32), "bucket": np.concatenate([np.zeros(0, np.int64), *found]), "id": out["id"], "vector": out["vector"]})

    kind = vectors.schema["vector"].dataType.simpleString()
    schema = f"tbl int, bucket long, id long, vector {kind}"
    rows, probes = vectors.mapInArrow(index, schema), queries.mapInArrow(probe, schema)
    large = rows.groupBy("tbl", "bucket").count().where(F.col("count") > RESIDENTS)
    large = staged(large.select("tbl", "bucket", F.ceil(F.col("count") / RESIDENTS).alias("parts")), "large")
    parts = F.coalesce("parts", F.lit(1))
    found = staged(_best(
        rows.join(large, ["tbl", "bucket"], "left").withColumn("part", F.pmod(F.xxhash64("id"), parts)),
        probes.join(large, ["tbl", "bucket"], "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))),
        ["tbl", "bucket", "part"], width, k,
    ), "neighbours")
    enough = found.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") >= min(k, count))
    short = staged(queries.join(enough.select("id"), "id", "left_anti"), "short")
    blocks = -(-count // RESIDENTS)
    rest = _best(
        vectors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(blocks))),
        short.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))), ["part"], width, k,
    )
    return found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(rest) if short.take(1) else found


def _length(vector: str):
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda z, x: z + x.cast("double") * x))


def _lifted(rows: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors whose angles order like inner products: fill up to ``longest``, or scale a query (0)."""
    sizes = np.linalg.norm(rows, axis=1)
    full = np.maximum(longest, 1e-300) if longest else np.maximum(sizes, 1e-300)[:, None]
    rest = np.sqrt(np.maximum(0, 1 - (sizes / longest) ** 2)) if longest else np.zeros(len(rows))
    return np.column_stack([rows / full, rest])


def _similarities(queries: np.ndarray, sample: np.ndarray, rank: float) -> np.ndarray:
    """Cosine of each query to its neighbour of the given rank in the sample, which may hold the query itself."""
    at = min(math.ceil(rank) + 1, len(sample))
    cosines = [np.partition(queries[i : i + 500] @ sample.T, -at, axis=1)[:, -at] for i in range(0, len(queries), 500)]
    return np.clip(np.concatenate([np.zeros(0), *cosines]), 0.0, 0.99)


def _best(rows: DataFrame, queries: DataFrame, unit: list[str], width: int, k: int) -> DataFrame:
    """The best ``k`` rows for each query over all units that both are dealt to."""
    columns = [*(F.col(c).cast("long") for c in unit), "visitor", "id", "vector"]
    both = rows.withColumn("visitor", F.lit(0)).select(columns).union(queries.withColumn("visitor", F.lit(1)).select(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], 0
        for first, ids, vectors in units(batches, unit, width):
            if first:
                residents, resident_ids = vectors, ids
                continue
            scores = vectors @ residents.T
            least = np.partition(scores, -min(k, len(resident_ids)), axis=1)[:, -min(k, len(resident_ids)), None]
            q, r = np.nonzero(scores >= least - 1e-12 * np.abs(least))
            exact = np.einsum("ij,ij->i", vectors[q], residents[r])  # the same sum wherever the pair stands
            held.append(_top(ids[q], resident_ids[r], exact, k))
            size += len(held[-1][0])
            if size > HELD:
                held = [_top(*map(np.concatenate, zip(*held)), k)]
                size = len(held[0][0])
                if size > HELD // 2:
                    yield pa.record_batch(dict(zip(("query_id", "vec_id", "score"), held.pop())))
                    held, size = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], 0
        yield pa.record_batch(dict(zip(("query_id", "vec_id", "score"), _top(*map(np.concatenate, zip(*held)), k))))

    found = by_unit(both, unit).mapInArrow(run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = found.repartition("query_id").dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
    return merged.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _top(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows of each query with the ``k`` largest scores, ties to the smaller id."""
    order = np.lexsort([ids, -scores, queries])
    queries, ids, scores = queries[order], ids[order], scores[order]
    new = np.ones(len(ids), bool)
    new[1:] = (queries[1:] != queries[:-1]) | (ids[1:] != ids[:-1])
    queries, ids, scores = queries[new], ids[new], scores[new]
    place = np.arange(len(ids)) - np.searchsorted(queries, queries)
    return queries[place < k], ids[place < k], scores[place < k]


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = staged(usable_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding"), "vectors")
    return nearest_neighbours(vectors, vectors.where("id % 20 = 0"))
