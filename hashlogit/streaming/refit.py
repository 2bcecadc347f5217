"""Keep a served click model fresh: refit it from its own weights whenever training files land.

Files with the same base name land together and form a wave. After each wave the model moves to
the optimum of that wave's rows under a penalty on the distance from the weights before, and the
result is published. A wave's name is published with its weights in one step, so after a stop at any
point the stream goes on with the first wave that isn't served yet.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hashlogit.plans.models import PREDICT_PARAMS, log_examples
from hashlogit.plans.training import fit
from hashlogit.sources.snapshots import publish_weights, published_weights
from hashlogit.spec import LogSpec, TrainParams
from hashlogit.streaming.common import ALL_FILES, file_stream
from hashlogit.streaming.encode import LINES_SCHEMA

#: Margins are wanted exactly even for columns with large numbers, so each refit stops very near to its optimum.
REFIT_PARAMS = replace(PREDICT_PARAMS, gap_tol=1e-13)


def refit(lines: DataFrame, weights: DataFrame, spec: LogSpec, params: TrainParams = REFIT_PARAMS) -> DataFrame:
    """``feature_id, weight`` after training on ``lines``, each weight held near that of ``weights``.

    Features that no row has keep their weight; null weights count as 0. Without training rows nothing changes.
    """
    before = weights.select("feature_id", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    examples = log_examples(lines, spec)
    if examples.isEmpty():
        return before
    after = fit(examples, spec.dimension, params, centre=before).weights
    return before.join(after, "feature_id", "left_anti").unionByName(after)


def start_serving(weights: DataFrame, table: str) -> None:
    """Publish the weights that the first wave starts from."""
    publish_weights(weights.select("feature_id", "weight", F.lit("").alias("wave")), table, 0)


def start_refits(spark: SparkSession, source: str, table: str, checkpoint: str, spec: LogSpec = LogSpec(),
                 params: TrainParams = REFIT_PARAMS) -> StreamingQuery:
    """Start the stream over files of ``line_id, file, line``; it publishes to ``table`` after each wave.

    Waves must land whole and in ascending order of their names.
    """

    def handle(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.withColumn("wave", F.substring_index("file", "/", -1)).persist()
        try:
            for wave in sorted(r.wave for r in batch.select("wave").distinct().collect()):
                served, version = published_weights(spark, table)
                if wave > (served.agg(F.max("wave")).first()[0] or ""):
                    weights = refit(batch.where(F.col("wave") == wave), served, spec, params)
                    publish_weights(weights.withColumn("wave", F.lit(wave)), table, version + 1)
        finally:
            batch.unpersist()

    # a wave must not be split between micro-batches
    lines = file_stream(spark, source, StructType.fromDDL(LINES_SCHEMA), ALL_FILES)
    return lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).start()


def served_weights(spark: SparkSession, table: str) -> DataFrame:
    """``feature_id, weight`` as served now."""
    return published_weights(spark, table)[0].select("feature_id", "weight")
