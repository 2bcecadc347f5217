"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hashlogit.plans.scoring import dedupe

#: Days after which a redelivered event is no longer looked for.
REDELIVERY_DAYS = 30
#: Takes all files that are there into one micro-batch.
ALL_FILES = 2**31 - 1


def file_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """New Parquet files under ``source`` as a stream, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(source)
    )


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Idempotent write of one micro-batch's rows."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def run_available(query: StreamingQuery) -> None:
    """Process everything available, then stop."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Current rows of an update log: for each key, the row of the newest batch."""
    cols = [c for c in updates.columns if c not in keys and c != "batch_id"]
    best = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("r")
    )
    return best.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


def first_copies(batch: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """First-arriving copy of each event of a micro-batch that no earlier batch held.

    The ids are kept in the table ``seen``. A replayed batch ignores what it wrote there
    itself, so it gives the same rows again.
    """
    first = dedupe(batch)
    if batch_id:
        since = F.lit(batch.agg(F.min("arrival_ts")).first()[0]) - F.expr(f"interval {REDELIVERY_DAYS} days")
        known = batch.sparkSession.read.parquet(seen).where((F.col("batch_id") < batch_id) & (F.col("arrival_ts") >= since))
        first = first.join(known.select("imp_id"), "imp_id", "left_anti")
    write_batch(first.select("imp_id", "arrival_ts"), seen, batch_id)
    return first
