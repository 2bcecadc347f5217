"""Label impressions with the clicks that follow them, both read as streams.

Impressions wait in Spark's state store for their clicks, and clicks for impressions that
reach the log after them. Watermarks on both streams end the waiting and free the state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hashlogit.streaming.common import file_stream

IMPRESSIONS_SCHEMA = "imp_id long, ts timestamp, arrival_ts timestamp"
CLICKS_SCHEMA = "imp_id long, click_ts timestamp, arrival_ts timestamp"
#: Hours after an impression within which a click must happen, and within which it must reach the log.
CLICK_HOURS, REPORT_HOURS = 24, 72
#: Hours by which an impression reaches the log at the latest.
LATE_HOURS = 48
#: Id of the rows that only move the streams' clocks.
CLOCK = -(2**63)


def start_labelling(spark: SparkSession, impressions: str, clicks: str, out: str, checkpoint: str,
                    files_per_batch: int = 1) -> StreamingQuery:
    """Append each impression to the table ``out`` once no further click can count for it.

    ``impressions`` and ``clicks`` are folders where Parquet files land in order of arrival. An
    impression is clicked if a click follows it within ``CLICK_HOURS`` and reaches the log within ``REPORT_HOURS`` of
    it. A click that Spark drops as too late for its watermark could not count either: what had happened
    ``REPORT_HOURS`` after it was in the log before.
    """
    shown = file_stream(spark, impressions, StructType.fromDDL(IMPRESSIONS_SCHEMA), files_per_batch)
    shown = shown.withWatermark("ts", f"{LATE_HOURS} hours").withColumnRenamed("arrival_ts", "arrived")
    clicked = file_stream(spark, clicks, StructType.fromDDL(CLICKS_SCHEMA), files_per_batch).withWatermark("click_ts", f"{REPORT_HOURS} hours")
    clicked = clicked.select(F.col("imp_id").alias("clicked_id"), "click_ts", "arrival_ts", F.unix_micros("click_ts").alias("clicked"))
    counts = F.expr(f"""
        imp_id = clicked_id and click_ts >= ts and click_ts <= ts + interval {CLICK_HOURS} hours
        and arrival_ts <= ts + interval {REPORT_HOURS} hours""")
    matched = shown.join(clicked, counts, "left").select("imp_id", "ts", "arrived", "clicked")
    labelled = matched.groupBy("imp_id", "ts").agg(F.min("arrived").alias("arrived"), F.min("clicked").alias("clicked"))
    return labelled.writeStream.format("parquet").outputMode("append").option("path", out).option("checkpointLocation", checkpoint).start()


def advance_clocks(spark: SparkSession, impressions: str, clicks: str, now: dt.datetime) -> None:
    """Tell the streams that everything up to ``now`` has landed.

    Waiting impressions are labelled when both streams are past them. If one falls silent or ends, a
    row without an event moves its clock on.
    """
    for folder, schema in ((impressions, IMPRESSIONS_SCHEMA), (clicks, CLICKS_SCHEMA)):
        spark.createDataFrame([(CLOCK, now, now)], schema).coalesce(1).write.mode("append").parquet(folder)


def labelled_impressions(spark: SparkSession, out: str) -> DataFrame:
    """``imp_id, ts, label, click_ts`` of all impressions labelled so far, by the first-arriving copy of each."""
    rows = spark.read.parquet(out).where(F.col("imp_id") != CLOCK)
    first = rows.groupBy("imp_id").agg(F.min_by(F.struct("ts", "clicked"), "arrived").alias("r"))
    return first.select("imp_id", "r.ts", F.col("r.clicked").isNotNull().cast("int").alias("label"), F.timestamp_micros("r.clicked").alias("click_ts"))


# Reference SQL (DuckDB) of the table after the end of both streams.
LABELLED_IMPRESSIONS_SQL = """
WITH d AS (SELECT imp_id, arg_min(ts, arrival_ts) AS ts FROM impressions GROUP BY imp_id),
c AS (SELECT d.imp_id, min(k.click_ts) AS click_ts FROM d JOIN click_events k ON k.imp_id = d.imp_id AND k.click_ts >= d.ts
      AND k.click_ts <= d.ts + INTERVAL 24 HOUR AND k.arrival_ts <= d.ts + INTERVAL 72 HOUR GROUP BY d.imp_id)
SELECT d.imp_id, d.ts, (c.click_ts IS NOT NULL)::INTEGER AS label, c.click_ts FROM d LEFT JOIN c USING (imp_id)
"""
