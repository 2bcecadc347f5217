"""Decide when a new click model replaces the served one, how often to retrain and what each column is worth."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlogit.functions import logistic_loss_term
from hashlogit.operators import encoding as E
from hashlogit.operators.objective import MAX_BROADCAST_FEATURES
from hashlogit.plans.models import FIT_PARAMS, PREDICT_PARAMS, SPEC, fit_click_log
from hashlogit.plans.scoring import dedupe, utc_day
from hashlogit.plans.snapshot import CLICKLOG_MODEL
from hashlogit.plans.training import fit_many
from hashlogit.session import output_dir, read_log, read_table
from hashlogit.sources.logs import first_outcomes, parse_label_pairs, write_table
from hashlogit.sources.snapshots import publish_weights, published_weights
from hashlogit.spec import IMPRESSIONS_SPEC, LogSpec

#: First day that the models are judged on; what had arrived before it trains the fixed model.
FIRST_JUDGED_DAY = dt.date(2026, 6, 8)


def _loss(margin: Column, label: str = "label") -> Column:
    return logistic_loss_term((F.lit(2) * F.col(label) - F.lit(1)) * margin)


def judged_entries(test_lines: DataFrame, weights: DataFrame, names: list[str], spec: LogSpec = SPEC) -> DataFrame:
    """Entries ``ID, feature_id, value`` of the test log with the columns ``names`` of ``weights``, 0 where it has none."""
    side = weights.where((F.col("feature_id") >= 0) & (F.col("feature_id") < spec.dimension))
    side = F.broadcast(side) if spec.dimension <= MAX_BROADCAST_FEATURES // len(names) else side
    joined = E.encode_test_log(test_lines, spec).join(side, "feature_id", "left")
    return joined.withColumns({name: F.coalesce(name, F.lit(0.0)) for name in names})


def outcomes(label_lines: DataFrame) -> DataFrame:
    """``ID, label`` of the ids whose observed outcome is 0 or 1."""
    return first_outcomes(parse_label_pairs(label_lines)).where("label in (0, 1)").withColumnRenamed("id", "ID")


# ------------------------------------------------------- publishing


def compare_models(test_lines: DataFrame, label_lines: DataFrame, served: DataFrame, retrained: DataFrame,
                   spec: LogSpec = SPEC) -> tuple[int, dict[str, float | None]]:
    """Number of judged test ids, and each model's mean log loss over them (null without ids).

    Both models (``feature_id, weight``) are scored in one pass over the log.
    """
    sides = [w.select("feature_id", F.col("weight").alias(name)) for w, name in ((served, "served"), (retrained, "retrained"))]
    names = ["served", "retrained"]
    entries = judged_entries(test_lines, sides[0].join(sides[1], "feature_id", "full"), names, spec)
    margins = entries.groupBy("ID").agg(*(F.sum(F.col("value") * F.col(name)).alias(name) for name in names))
    row = margins.join(outcomes(label_lines), "ID").agg(F.count("*").alias("ids"), *(F.avg(_loss(F.col(name))).alias(name) for name in names)).first()
    return row.ids, {name: row[name] for name in names}


def publish_if_better(table: str, retrained: DataFrame, model: str, ids: int, losses: dict[str, float | None]) -> bool:
    """Replace the served weights of ``model`` by ``retrained`` if its loss is strictly lower; other models' rows stay.

    Readers of ``table`` see the old weights or the new ones, never both.
    """
    if not ids or not losses["retrained"] < losses["served"]:
        return False
    served, version = published_weights(retrained.sparkSession, table)
    others = served.where(~F.col("model").eqNullSafe(model))
    publish_weights(others.unionByName(retrained.select(F.lit(model).alias("model"), "feature_id", "weight")), table, version + 1)
    return True


def retrain_and_publish(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Retrain on the training log and serve the new model only if it predicts the observed outcomes better.

    ``table`` is the served weight table; without one, ``model_weights`` is published to a new table
    first. The retrained weights are written apart from it. Returns ``candidate, ids, log_loss, published``.
    """
    out = output_dir(spark, "retrain_and_publish")
    if table is None:
        table = f"{out}/served"
        publish_weights(read_table(spark, root, "model_weights").select("model", "feature_id", "weight"), table, 0)
    write_table(fit_click_log(spark, root, PREDICT_PARAMS).weights, f"{out}/retrained")
    retrained = spark.read.parquet(f"{out}/retrained")
    served = published_weights(spark, table)[0].where(F.col("model") == CLICKLOG_MODEL)
    ids, losses = compare_models(read_log(spark, root, "test_lines"), read_table(spark, root, "label_lines"), served, retrained)
    better = publish_if_better(table, retrained, CLICKLOG_MODEL, ids, losses)
    rows = [(name, ids, losses[name], better == (name == "retrained")) for name in ("served", "retrained")]
    return spark.createDataFrame(rows, "candidate string, ids long, log_loss double, published boolean")


# ------------------------------------------------------ contribution


def losses_without_columns(test_lines: DataFrame, label_lines: DataFrame, weights: DataFrame, spec: LogSpec = SPEC) -> DataFrame:
    """``column, log_loss, increase``: mean loss of the judged test ids when margins leave out one column.

    Column 0 leaves out nothing. One scoring pass gives each id's margin by column; a column changes the loss
    only of ids that have it, so all columns follow from the total and these differences.
    """
    weights = weights.select("feature_id", F.col("weight").alias("w"))
    entries = judged_entries(test_lines, weights, ["w"], spec)
    parts = entries.groupBy("ID", E.feature_column(spec).alias("column")).agg(F.sum(F.col("value") * F.col("w")).alias("part"))
    scored = parts.groupBy("ID").agg(F.sum("part").alias("margin"), F.collect_list(F.struct("column", "part")).alias("parts")).join(outcomes(label_lines), "ID")
    # the bias stands for column 0: every id has it once, and leaving out nothing adds its whole loss
    change = F.when(F.col("p.column") == 0, _loss(F.col("margin"))).otherwise(_loss(F.col("margin") - F.col("p.part")) - _loss(F.col("margin")))
    sums = scored.select("margin", "label", F.explode("parts").alias("p")).groupBy(F.col("p.column").alias("column")).agg(F.sum(change).alias("change"), F.count("*").alias("n"))
    found = {r.column: (r.change, r.n) for r in sums.collect()}  # a row for each column
    total, ids = found.get(0, (0.0, 0))
    rows = [(0, total / ids if ids else None, 0.0 if ids else None)]
    for column in range(1, spec.n_fields):
        more = found.get(column, (0.0, 0))[0]
        rows.append((column, (total + more) / ids if ids else None, more / ids if ids else None))
    return test_lines.sparkSession.createDataFrame(rows, "column int, log_loss double, increase double")


def column_contribution(spark: SparkSession, root: str) -> DataFrame:
    """What each column of the log adds to the predictions of the fitted click model."""
    weights = fit_click_log(spark, root, PREDICT_PARAMS).weights
    return losses_without_columns(read_log(spark, root, "test_lines"), read_table(spark, root, "label_lines"), weights)


# ---------------------------------------------------------- backtest


def backtest_daily(impressions: DataFrame, first_day: dt.date = FIRST_JUDGED_DAY) -> DataFrame:
    """Mean loss by UTC day, from ``first_day`` on, of a model retrained every day and of one fitted once.

    ``impressions`` has one row per ``imp_id``; rows without a label take no part. A day's fresh model knows the rows that had
    arrived before the day began, the fixed one those before ``first_day``. Returns ``day, train_rows, rows, clicks,
    fresh_log_loss, fixed_log_loss``.

    The training sets are nested, so rows are encoded once, numbered by the first day whose model may know them, and
    all models are fitted in the same passes. One more pass scores each row under both of its models.
    """
    spark = impressions.sparkSession
    rows = impressions.where("label in (0, 1)").withColumn("day", utc_day(F.col("ts")))
    start = F.lit(first_day)
    days = [r.day for r in rows.where(F.col("day") >= start).select("day").distinct().orderBy("day").collect()]
    schema = "day date, train_rows long, rows long, clicks long, fresh_log_loss double, fixed_log_loss double"
    if not days:
        return spark.createDataFrame([], schema)
    cuts = sorted({first_day, *days})
    # a row that arrived before cut k, and not before cut k - 1, trains the models from k on
    arrived = utc_day(F.col("arrival_ts"))
    group = sum((F.coalesce((arrived >= F.lit(cut)).cast("int"), F.lit(1)) for cut in cuts), F.lit(0))
    examples = E.table_examples(rows.withColumn("group", group), IMPRESSIONS_SPEC, keep=("group",))
    sizes = dict(rows.groupBy(group.alias("group")).count().collect())
    known = np.tri(len(cuts), len(cuts) + 1, dtype=bool)
    fitted = [k for k in range(len(cuts)) if any(sizes.get(g, 0) for g in range(k + 1))]
    dense = np.zeros((len(cuts), IMPRESSIONS_SPEC.dimension))
    if fitted:
        models, _, ids = fit_many(examples, [FIT_PARAMS.l2] * len(fitted), known[fitted], PREDICT_PARAMS)
        for k, model in zip(fitted, models):
            dense[k, ids] = model.w
    table = [(f, weights.tolist()) for f, weights in enumerate(dense.T)]
    weights = spark.createDataFrame(table, "feature_id long, w array<double>")

    place = sum(((F.col("day") > F.lit(cut)).cast("int") for cut in cuts), F.lit(0))
    judged = rows.where(F.col("day") >= start).withColumn("k", place)
    entries = E.encode_table(judged, IMPRESSIONS_SPEC, keep=("day", "k", "label")).join(F.broadcast(weights), "feature_id")
    margins = entries.groupBy("imp_id", "day", "k", "label").agg(
        F.sum(F.col("value") * F.get("w", F.col("k"))).alias("fresh"), F.sum(F.col("value") * F.get("w", F.lit(0))).alias("fixed")
    )
    before = F.element_at(F.array(*(F.lit(sum(sizes.get(g, 0) for g in range(k + 1))) for k in range(len(cuts)))), F.col("k") + 1)
    return margins.groupBy("day", "k").agg(
        F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("clicks"), *(F.avg(_loss(F.col(m))).alias(f"{m}_log_loss") for m in ("fresh", "fixed"))
    ).select("day", before.cast("long").alias("train_rows"), "rows", "clicks", "fresh_log_loss", "fixed_log_loss")


def daily_retrain_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Replay the impressions day by day with a model retrained daily and one fitted once."""
    path = output_dir(spark, "backtest_impressions")
    write_table(dedupe(read_table(spark, root, "impressions")), path)
    return backtest_daily(spark.read.parquet(path))
