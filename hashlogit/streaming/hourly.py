"""Hourly impression and click counts maintained from the impression stream.

Each event counts once, with the values of its first-arriving copy. A micro-batch
appends what it adds to each hour, however late its rows are; the current table
sums these increments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import _parse_datatype_string

from hashlogit.plans.scoring import utc_hour
from hashlogit.streaming.common import file_stream, first_copies, write_batch
from hashlogit.streaming.scoring import IMPRESSIONS_SCHEMA

# Reference SQL (DuckDB) of the final hourly table over the whole stream.
HOURLY_CLICK_COUNTS_SQL = """
WITH d AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER
           (PARTITION BY imp_id ORDER BY arrival_ts) AS rn FROM impressions) WHERE rn = 1)
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, count(*) AS impressions,
       count(label) AS labelled, count(*) FILTER (WHERE label = 1) AS clicks,
       count(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(ts) > 3600000000) AS late
FROM d GROUP BY 1
"""


def start_hourly_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                        files_per_batch: int = 1) -> StreamingQuery:
    rows = file_stream(spark, source, _parse_datatype_string(IMPRESSIONS_SCHEMA), files_per_batch)
    late = (F.unix_micros("arrival_ts") - F.unix_micros("ts")) > F.lit(3600 * 10**6)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = first_copies(batch, f"{out}/seen", batch_id).groupBy(utc_hour(F.col("ts")).alias("hour")).agg(
            F.count(F.lit(1)).alias("impressions"),
            F.count(F.col("label")).alias("labelled"),
            F.count_if(F.col("label") == 1).alias("clicks"),
            F.count_if(late).alias("late"),
        )
        write_batch(counts, f"{out}/updates", batch_id)

    return rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).start()


def hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current table: each hour's increments added up."""
    updates = spark.read.parquet(f"{out}/updates")
    return updates.groupBy("hour").agg(*[F.sum(c).alias(c) for c in ("impressions", "labelled", "clicks", "late")])
