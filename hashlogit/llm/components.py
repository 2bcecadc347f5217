"""Connected components: inside one task with NumPy, across the cluster with joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashlogit.llm.tables import staged


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of ``a[i]`` and ``b[i]`` in place.

    ``label`` holds, for each index, the smallest index of its component; start
    from ``np.arange(n)``.
    """
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(above := label[label], label):
            label[:] = above


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``links(a, b)``; the component is its smallest id.

    Alternates two steps until nothing changes: every id above ``u`` among the
    neighbours of ``u`` moves to the smallest neighbour, then every id keeps only
    its smallest parent and passes the others on. Both are an aggregate and a join
    on that aggregate, so no neighbour list is ever gathered, and an id with very
    many links is split like any skewed join key. Each round is a written table.
    Links with a null end and links of an id to itself are ignored.
    """
    pairs = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("up")).distinct(),
        "links",
    )
    before = None
    while (now := _signature(pairs)) != before:
        before = now
        both = pairs.union(pairs.select("up", "id"))
        low = both.groupBy("id").agg(F.min("up").alias("low"))
        raised = (
            both.join(low, "id").where("up > id")
            .select(F.col("up").alias("id"), F.least("id", "low").alias("up")).distinct()
        )
        low = raised.groupBy("id").agg(F.min("up").alias("low"))
        passed = raised.join(low, "id").where("up > low").select(F.col("up").alias("id"), F.col("low").alias("up"))
        pairs = staged(low.union(passed).toDF("id", "up").distinct(), "links")
    roots = pairs.select(F.col("up").alias("id")).distinct().withColumn("component_id", F.col("id"))
    return pairs.withColumnRenamed("up", "component_id").union(roots)


def _signature(pairs: DataFrame) -> tuple:
    mixed = F.xxhash64("id", "up").cast("decimal(38,0)")
    return tuple(pairs.agg(F.count("*"), F.sum(mixed)).first())
