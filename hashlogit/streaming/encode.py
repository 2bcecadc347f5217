"""Encode training-log lines as they arrive.

Each micro-batch is validated and encoded exactly like the batch encoder:
feature rows and label rows of the valid lines are appended to their tables,
and every line that is not trained on goes to the quarantine with its reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hashlogit.operators import encoding as E
from hashlogit.spec import LogSpec
from hashlogit.streaming.common import file_stream, write_batch

LINES_SCHEMA = "line_id long, file string, line string"


def start_log_encoder(spark: SparkSession, source: str, out: str, checkpoint: str,
                      spec: LogSpec = LogSpec(), files_per_batch: int = 1) -> StreamingQuery:
    """Start the stream; tables land in ``out/features``, ``out/labels`` and ``out/quarantine``."""
    from pyspark.sql.types import _parse_datatype_string

    lines = file_stream(spark, source, _parse_datatype_string(LINES_SCHEMA), files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            features, labels = E.encode_training_log(batch, spec)
            write_batch(features, f"{out}/features", batch_id)
            write_batch(labels, f"{out}/labels", batch_id)
            write_batch(E.quarantine(batch, spec), f"{out}/quarantine", batch_id)
        finally:
            batch.unpersist()

    return lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).start()


def encoded_features(spark: SparkSession, out: str) -> DataFrame:
    """The feature table written so far: ``row_id, feature_id, value``."""
    return spark.read.parquet(f"{out}/features").select("row_id", "feature_id", "value")
