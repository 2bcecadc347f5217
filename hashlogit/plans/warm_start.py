"""Sharded stochastic-gradient warm start.

Rows are dealt to ``S`` shards by ``order mod S``. Each shard makes one ordered
pass of ``w += rate * y * x / (1 + e^(y * x.w))`` from zero, independently of
the others (parallel SGD); the shard vectors are summed and scaled to unit
length. One shard gives the single sequential pass. Spark co-locates each
shard with a hash repartition and orders it with a sort inside the partition,
so no shard ever meets the driver; only the per-shard sparse vectors are
shuffled into the final sum.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashlogit.operators.vectors import unit_normalize
from hashlogit.session import output_dir


def _make_sgd(dimension: int, rate: float):
    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        w = np.zeros(dimension)
        touched = np.zeros(dimension, dtype=bool)
        current = None
        out_shard, out_fid, out_w = [], [], []

        def flush(shard):
            nz = np.nonzero(touched)[0]
            if nz.size:
                out_shard.append(np.full(nz.size, shard, np.int64))
                out_fid.append(nz.astype(np.int64))
                out_w.append(w[nz].copy())

        for batch in batches:
            if batch.num_rows == 0:
                continue
            shards = batch.column("shard").to_numpy(zero_copy_only=False)
            y = batch.column("y").to_numpy(zero_copy_only=False).astype(np.float64)
            ind = batch.column("indices")
            offsets = ind.offsets.to_numpy() - ind.offsets[0].as_py() if len(ind) else np.zeros(1, int)
            idx_all = pc.list_flatten(ind).to_numpy(zero_copy_only=False).astype(np.int64)
            val_all = pc.list_flatten(batch.column("values")).to_numpy(zero_copy_only=False).astype(np.float64)
            for r in range(batch.num_rows):
                if shards[r] != current:
                    if current is not None:
                        flush(current)
                        w[touched] = 0.0
                        touched[:] = False
                    current = shards[r]
                lo, hi = offsets[r], offsets[r + 1]
                idx = idx_all[lo:hi]
                val = val_all[lo:hi]
                t = y[r] * float(np.dot(w[idx], val))
                a = np.exp(-abs(t))
                resid = a / (1.0 + a) if t >= 0 else 1.0 / (1.0 + a)
                np.add.at(w, idx, rate * y[r] * resid * val)
                touched[idx] = True
        if current is not None:
            flush(current)
        if out_fid:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(out_shard)), pa.array(np.concatenate(out_fid)),
                 pa.array(np.concatenate(out_w))],
                names=["shard", "feature_id", "weight"],
            )

    return run


def shard_vectors(examples: DataFrame, dimension: int, order_col: str = "row_id",
                  shards: int = 256, rate: float = 0.1) -> DataFrame:
    """Per-shard SGD vectors ``shard, feature_id, weight`` (every touched id)."""
    if shards < 1:
        raise ValueError("shards must be >= 1")
    spark = examples.sparkSession
    parts = max(1, min(shards, spark.sparkContext.defaultParallelism * 4))
    staged = (
        examples.select(
            F.pmod(F.col(order_col), F.lit(shards)).alias("shard"), order_col, "y", "indices", "values"
        )
        .repartition(parts, "shard")
        .sortWithinPartitions("shard", order_col)
        .select("shard", "y", "indices", "values")
    )
    return staged.mapInArrow(_make_sgd(dimension, rate), "shard long, feature_id long, weight double")


def sgd_warm_start(examples: DataFrame, dimension: int, order_col: str = "row_id",
                   shards: int = 256, rate: float = 0.1) -> DataFrame:
    """Warm-start weights ``feature_id, weight``: shard vectors summed, unit length.

    The sums are written first: scaling reads them twice, and a shard's pass over its rows has to run once only.
    """
    summed = shard_vectors(examples, dimension, order_col, shards, rate).groupBy("feature_id").agg(
        F.sum("weight").alias("value")
    )
    path = output_dir(examples.sparkSession, "warm_start")
    summed.write.parquet(path)
    return unit_normalize(examples.sparkSession.read.parquet(path)).withColumnRenamed("value", "weight")
