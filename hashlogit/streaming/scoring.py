"""Score arriving test lines and impressions with a published snapshot.

Per-row margins come from a stateless Arrow map with the snapshot broadcast
(bounded by its feature space). Test ids that span several lines keep a
running sum in Spark's state store; of each impression the first-arriving copy
counts, told apart by the ids that earlier batches held.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import _parse_datatype_string

from hashlogit.operators import encoding as E
from hashlogit.plans.passes import score_packed
from hashlogit.spec import IMPRESSIONS_SPEC, LogSpec
from hashlogit.streaming.common import file_stream, first_copies, latest_per_key, write_batch

LINES_SCHEMA = "line_id long, file string, line string"
IMPRESSIONS_SCHEMA = (
    "imp_id long, ts timestamp, arrival_ts timestamp, user_id long, site string, app string, "
    "device_type string, os string, country string, ad_id long, campaign string, slot string, "
    "position int, bid double, floor_price double, dwell_ms long, label int"
)


def start_test_log_scorer(spark: SparkSession, source: str, w: np.ndarray, out: str, checkpoint: str,
                          spec: LogSpec = LogSpec(), files_per_batch: int = 1) -> StreamingQuery:
    """Running ``ID, margin, CLICK`` per test id; each batch's changed ids land in ``out/updates``."""
    lines = file_stream(spark, source, _parse_datatype_string(LINES_SCHEMA), files_per_batch)
    records = E.filter_valid_rows(lines, spec)
    packed = records.select(F.col("head").alias("ID"), E.feature_entries(spec).alias("_entries")).select("ID", *E.unpacked_entries())
    scored = score_packed(packed, w, ["ID"])
    running = scored.groupBy("ID").agg(F.sum("margin").alias("margin"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("CLICK", F.when(F.col("margin") > 0, 1).otherwise(0)),
                    f"{out}/updates", batch_id)

    return (
        running.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", checkpoint).start()
    )


def current_test_predictions(spark: SparkSession, out: str) -> DataFrame:
    """The prediction table: the newest running margin of every id."""
    updates = spark.read.parquet(f"{out}/updates")
    return latest_per_key(updates, ["ID"]).select("ID", "margin", "CLICK")


def start_impression_scorer(spark: SparkSession, source: str, w: np.ndarray, out: str, checkpoint: str,
                            files_per_batch: int = 1) -> StreamingQuery:
    """Append ``imp_id, margin, CLICK, label`` per first-arriving impression to ``out/predictions``."""
    rows = file_stream(spark, source, _parse_datatype_string(IMPRESSIONS_SCHEMA), files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        unique = first_copies(batch, f"{out}/seen", batch_id)
        packed = unique.select("imp_id", "label", E.typed_entries(IMPRESSIONS_SPEC).alias("_entries"))
        scored = score_packed(packed.select("imp_id", "label", *E.unpacked_entries()), w, ["imp_id", "label"])
        click = F.when(F.col("margin") > 0, 1).otherwise(0).alias("CLICK")
        write_batch(scored.select("imp_id", "margin", click, "label"), f"{out}/predictions", batch_id)

    return rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).start()


def impression_predictions(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/predictions").select("imp_id", "margin", "CLICK", "label")
