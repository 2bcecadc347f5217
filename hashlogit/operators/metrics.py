"""Model-quality metrics over scored rows ``margin, label`` (label 0 or 1).

The ROC area is exact: it counts, for every positive, the negatives with a
lower margin (ties count one half). Margins are first reduced to one row per
distinct value, then range-partitioned and prefix-summed: each task scans its
sorted range once and adds the negatives of all earlier ranges, which a small
per-partition total supplies. No step gathers the rows in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashlogit.functions import logistic_loss_term


def roc_auc(scored: DataFrame, margin: str = "margin", label: str = "label") -> DataFrame:
    """One row ``auc`` (null when either class is empty).

    Runs eagerly: the range-partitioned counts are cached for the two scans
    and released before returning.
    """
    spark = scored.sparkSession
    per_value = scored.groupBy(F.col(margin).alias("m")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    parts = max(1, spark.sparkContext.defaultParallelism)
    ranged = (
        per_value.repartitionByRange(parts, "m")
        .sortWithinPartitions("m")
        .withColumn("pid", F.spark_partition_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        totals = ranged.groupBy("pid").agg(F.sum("neg").alias("neg"), F.sum("pos").alias("pos")).toPandas()
        n_pos = int(totals["pos"].sum()) if len(totals) else 0
        n_neg = int(totals["neg"].sum()) if len(totals) else 0
        if n_pos == 0 or n_neg == 0:
            return spark.createDataFrame([(None,)], "auc double")
        totals = totals.sort_values("pid")
        offsets = dict(zip(totals["pid"].tolist(), (totals["neg"].cumsum() - totals["neg"]).tolist()))

        def prefix(batches):
            carry = None
            acc = 0.0
            for pdf in batches:
                if pdf.empty:
                    continue
                if carry is None:
                    carry = float(offsets.get(int(pdf["pid"].iloc[0]), 0))
                neg = pdf["neg"].to_numpy(np.float64)
                pos = pdf["pos"].to_numpy(np.float64)
                below = carry + np.cumsum(neg) - neg
                acc += float(np.sum(pos * (below + 0.5 * neg)))
                carry += float(neg.sum())
            yield pd.DataFrame({"wins": [acc]})

        wins = ranged.select("pid", "m", "pos", "neg").mapInPandas(prefix, "wins double")
        total = wins.agg(F.sum("wins")).first()[0] or 0.0
        return spark.createDataFrame([(float(total) / (float(n_pos) * float(n_neg)),)], "auc double")
    finally:
        ranged.unpersist()


def classification_summary(scored: DataFrame, margin: str = "margin", label: str = "label") -> DataFrame:
    """One row ``n, log_loss, accuracy``: mean ``ln(1 + e^(-y z))`` and share right."""
    y = F.lit(2) * F.col(label) - F.lit(1)
    t = y * F.col(margin)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(logistic_loss_term(t)).alias("log_loss"),
        F.avg(((F.col(margin) > 0) == (F.col(label) == 1)).cast("double")).alias("accuracy"),
    )


def split_evaluation(scored: DataFrame, split: str, base_rate: float,
                     margin: str = "margin", label: str = "label") -> DataFrame:
    """One row per split: rows, clicks, accuracy, majority share, log loss and
    the log loss of always predicting ``base_rate``."""
    y = F.lit(2) * F.col(label) - F.lit(1)
    t = y * F.col(margin)
    p = min(max(base_rate, 1e-300), 1 - 1e-16)
    base = F.when(F.col(label) == 1, F.lit(-float(np.log(p)))).otherwise(F.lit(-float(np.log1p(-p))))
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 1).alias("clicks"),
        F.avg(((F.col(margin) > 0) == (F.col(label) == 1)).cast("double")).alias("accuracy"),
        F.avg(logistic_loss_term(t)).alias("log_loss"),
        F.avg(base).alias("base_loss"),
    )
    return agg.select(
        F.lit(split).alias("split"), "rows", "clicks", "accuracy",
        (F.greatest(F.col("clicks"), F.col("rows") - F.col("clicks")) / F.col("rows")).alias("majority_share"),
        "log_loss", "base_loss",
    )
