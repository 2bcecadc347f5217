"""Per-feature summaries and sampling of feature and line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashlogit.session import checkpoint_dir


def max_abs_by_feature(features: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Per feature, the entry of largest magnitude with its sign and row.

    Among equal magnitudes the larger row id wins (so ``-x`` ties with ``x``).
    ``max_by`` is a partial aggregate: each partition keeps one candidate per
    feature before the shuffle, however hot the feature.
    """
    best = features.groupBy("feature_id").agg(
        F.max_by(
            F.struct(F.col(id_col).alias("row_id"), F.col("value")),
            F.struct(F.abs("value").alias("a"), F.col(id_col).alias("r")),
        ).alias("best")
    )
    return best.select("feature_id", "best.row_id", "best.value")


# Largest sample drawn by a per-partition top-k; each task buffers this many rows.
TOP_K_ROWS = 1_000_000


def sample_rows(df: DataFrame, key: str, n: int, seed: int, top_k_rows: int = TOP_K_ROWS) -> DataFrame:
    """A repeatable sample of ``min(n, rows)`` rows without replacement.

    Rows are ranked by a seeded 64-bit hash of ``key`` (ties broken by
    ``key``) and the first ``n`` kept. Up to ``top_k_rows`` this is a
    distributed top-k (each partition keeps its own top ``n``); a larger
    sample is cut from a range-partitioned copy instead, so no task ever
    buffers ``n`` rows.
    """
    if n <= 0:
        return df.limit(0)
    ranked = df.withColumn("_rank", F.xxhash64(F.lit(seed), F.col(key)))
    if n <= top_k_rows:
        return ranked.orderBy("_rank", key).limit(n).drop("_rank")
    return _first_rows_in_order(ranked, ["_rank", key], n).drop("_rank")


def _first_rows_in_order(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` (a total order), exactly.

    The rows are range-partitioned and sorted within partitions, then written
    to the checkpoint folder so the counts and the cut see the same
    partitions. Per-partition counts (one row per partition) give each
    partition's offset; a row is kept when its offset plus its position in
    the partition is below ``n``.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    staged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.col("_pid").cast("long") * F.lit(1 << 33))
        .checkpoint(eager=True)
    )
    counts = sorted((r["_pid"], r["n"]) for r in staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for pid, count in counts:
        offsets.extend([F.lit(pid), F.lit(total)])
        total += count
    if not offsets:
        return staged.drop("_pid", "_pos")
    offset = F.element_at(F.create_map(*offsets), F.col("_pid")).cast("long")
    return staged.where(offset + F.col("_pos") < F.lit(n)).drop("_pid", "_pos")
