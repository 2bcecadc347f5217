"""Scoring and evaluation jobs: the test log and the typed impression table.

Scoring is a broadcast join of the feature entries with a snapshot that is
bounded by its feature space, then a partial-then-final sum per id; no step
holds more than one id's entries. Predictions are ``CLICK = 1`` when the
margin is positive; a zero margin gives 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlogit.functions import logistic_loss_term
from hashlogit.operators import encoding as E
from hashlogit.operators import objective as O
from hashlogit.operators import vectors as V
from hashlogit.operators.metrics import classification_summary, roc_auc
from hashlogit.plans.snapshot import CLICKLOG_MODEL, IMPRESSIONS_MODEL, SPEC, clicklog_vector
from hashlogit.session import output_dir, read_log, read_table
from hashlogit.sources.logs import first_outcomes, parse_label_pairs, write_predictions, write_table
from hashlogit.sources.snapshots import publish_weights, published_weights
from hashlogit.spec import IMPRESSIONS_SPEC

IMPRESSION_COLUMNS = (
    "imp_id", "ts", "arrival_ts", "user_id", "site", "app", "device_type", "os", "country",
    "ad_id", "campaign", "slot", "position", "bid", "floor_price", "dwell_ms", "label",
)


# ------------------------------------------------------------ test log


def test_margins(test_lines: DataFrame, w: DataFrame, spec=SPEC) -> DataFrame:
    """``ID, margin`` summed over all valid lines of each test id."""
    entries = E.encode_test_log(test_lines, spec)
    return O.score_margins(entries, w, spec.dimension, id_col="ID")


def dropped_test_lines(test_lines: DataFrame, spec=SPEC) -> DataFrame:
    """Invalid test lines per reason: ``reason, lines``."""
    staged = E.with_validation(test_lines, spec)
    return staged.where(F.col("reason") != E.REASON_VALID).groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines")
    )


def score_test_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clicklog-snapshot predictions per distinct valid test id: ``ID, margin, CLICK``.

    Writes the ``ID,CLICK`` prediction folder (header, overwriting) and the
    count of dropped invalid test lines per reason under ``out``.
    """
    out = out or output_dir(spark, "score_test_log")
    test = read_log(spark, root, "test_lines")
    scored = O.predict_labels(test_margins(test, clicklog_vector(spark, root)))
    write_predictions(scored, f"{out}/predictions")
    write_table(dropped_test_lines(test), f"{out}/dropped_lines")
    return scored.select("ID", "margin", "CLICK")


def matched_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot margins joined with observed outcomes: ``ID, margin, CLICK, label``."""
    test = read_log(spark, root, "test_lines")
    scored = O.predict_labels(test_margins(test, clicklog_vector(spark, root)))
    truth = first_outcomes(parse_label_pairs(read_table(spark, root, "label_lines")))
    return scored.join(truth.withColumnRenamed("id", "ID"), "ID", "inner")


def evaluate_model_on_test(spark: SparkSession, root: str) -> DataFrame:
    """Confusion table ``CLICK, label, n`` over test ids with an outcome."""
    return matched_outcomes(spark, root).groupBy("CLICK", "label").agg(F.count(F.lit(1)).alias("n"))


def test_loss_and_auc(spark: SparkSession, root: str) -> DataFrame:
    """``n, log_loss, accuracy, auc`` of the snapshot on matched test ids."""
    matched = matched_outcomes(spark, root).persist()
    try:
        summary = classification_summary(matched)
        auc = roc_auc(matched)
        return _materialize(summary.select("n", "log_loss", "accuracy", auc.select("auc").scalar().alias("auc")))
    finally:
        matched.unpersist()


CALIBRATION_BINS = 10


def click_probability(margin) -> "F.Column":
    """Logistic of a margin, ``1 / (1 + e^-z)``, without overflow for any z."""
    a = F.exp(-F.abs(margin))
    return F.when(margin >= 0, F.lit(1.0) / (F.lit(1.0) + a)).otherwise(a / (F.lit(1.0) + a))


def calibration_bins(scored: DataFrame, bins: int = CALIBRATION_BINS,
                     margin: str = "margin", label: str = "label") -> DataFrame:
    """Equal-width probability bins of scored rows.

    ``bin, p_low, p_high, n, clicks, mean_predicted, observed_rate``; only
    bins holding rows appear. Each row falls in ``floor(p * bins)``, with
    ``p = 1`` in the top bin, so the grouping is a partial aggregate into at
    most ``bins`` groups and needs no global ordering of the rows.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    p = click_probability(F.col(margin))
    binned = scored.select(
        F.least(F.floor(p * F.lit(bins)).cast("int"), F.lit(bins - 1)).alias("bin"),
        p.alias("p"),
        F.col(label).alias("label"),
    )
    agg = binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == 1).alias("clicks"),
        F.avg("p").alias("mean_predicted"),
        F.avg((F.col("label") == 1).cast("double")).alias("observed_rate"),
    )
    return agg.select(
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("p_low"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("p_high"),
        "n", "clicks", "mean_predicted", "observed_rate",
    )


def calibration_by_probability_bin(spark: SparkSession, root: str,
                                   bins: int = CALIBRATION_BINS) -> DataFrame:
    """Clicklog-snapshot click probability against the observed click rate of
    matched test ids, per equal-width probability bin.

    A calibrated model has ``mean_predicted`` close to ``observed_rate`` in
    every populated bin; the logistic loss alone does not show which range of
    probabilities is over- or under-confident.
    """
    return calibration_bins(matched_outcomes(spark, root), bins)


def _materialize(df: DataFrame) -> DataFrame:
    """Gather a one-row result so it outlives the cached inputs it was built from."""
    rows = df.collect()
    return df.sparkSession.createDataFrame(rows, df.schema)


# --------------------------------------------------------- explanation


def explain_margins(test_lines: DataFrame, w: DataFrame, spec=SPEC, top: int = 5) -> DataFrame:
    """``ID, rank, column, text, contribution, margin``: the ``top`` columns that moved each test id's margin most.

    A column's contribution is what its entries add to the margin over all valid lines of the id; those
    that add nothing are left out, and ties go to the smaller column. Column 0 is the bias. ``text`` is the
    column's field in the id's first line, null for the bias.

    Contributions are summed by id and column before the shuffle, so an id brings at most one row for each column.
    """
    entries = E.encode_test_log(test_lines, spec).join(O.weights_side(w, spec.dimension), "feature_id", "left")
    parts = entries.groupBy("ID", E.feature_column(spec).alias("column")).agg(
        F.sum(F.col("value") * F.coalesce("w", F.lit(0.0))).alias("contribution")
    )
    moved = F.collect_list(F.when(F.col("contribution") != 0, F.struct((-F.abs("contribution")).alias("order"), "column", "contribution")))
    ranked = parts.groupBy("ID").agg(F.sum("contribution").alias("margin"), F.slice(F.sort_array(moved), 1, top).alias("moved"))
    fields = E.filter_valid_rows(test_lines, spec).groupBy(F.col("head").alias("ID")).agg(F.min_by(F.concat("cats", "nums"), "line_id").alias("fields"))
    return ranked.join(fields, "ID").select("ID", "margin", "fields", F.posexplode("moved").alias("place", "m")).select(
        "ID", (F.col("place") + 1).alias("rank"), "m.column", F.get("fields", F.col("m.column") - 1).alias("text"), "m.contribution", "margin"
    )


def explain_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The five columns that moved each prediction of the clicklog snapshot most."""
    return explain_margins(read_log(spark, root, "test_lines"), clicklog_vector(spark, root))


# --------------------------------------------------------- impressions


def dedupe(impressions: DataFrame) -> DataFrame:
    """One row per ``imp_id``: the copy with the earliest ``arrival_ts``.

    A ``min_by`` aggregate keeps one candidate per id and partition before the
    shuffle, so redelivered copies collapse map-side.
    """
    cols = [c for c in IMPRESSION_COLUMNS if c != "imp_id"]
    best = impressions.groupBy("imp_id").agg(
        F.min_by(F.struct(*cols), F.col("arrival_ts")).alias("r")
    )
    return best.select("imp_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def dedupe_impressions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Impressions without redelivered copies, written as a table under ``out``."""
    out = out or output_dir(spark, "dedupe_impressions")
    write_table(dedupe(read_table(spark, root, "impressions")), f"{out}/impressions")
    return spark.read.parquet(f"{out}/impressions")


def encode_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Sparse entries ``imp_id, feature_id, value`` of every impression row."""
    return E.encode_table(read_table(spark, root, "impressions"), IMPRESSIONS_SPEC)


def impressions_vector(spark: SparkSession, root: str) -> DataFrame:
    return V.snapshot_vector(read_table(spark, root, "model_weights"), IMPRESSIONS_MODEL,
                             IMPRESSIONS_SPEC.dimension)


def score_impression_rows(rows: DataFrame, w: DataFrame, keep: tuple[str, ...] = ("label",)) -> DataFrame:
    """``imp_id, margin, CLICK`` (+ keep) for deduplicated impression rows."""
    entries = E.encode_table(rows, IMPRESSIONS_SPEC, keep=keep)
    margins = O.score_margins(entries, w, IMPRESSIONS_SPEC.dimension, id_col="imp_id", keep=keep)
    return O.predict_labels(margins)


def score_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Impressions-snapshot margin and prediction per distinct impression."""
    rows = dedupe(read_table(spark, root, "impressions"))
    scored = score_impression_rows(rows, impressions_vector(spark, root))
    return scored.select("imp_id", "margin", "CLICK", "label")


def site_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per site: labelled impressions, clicks, predicted clicks and outcome counts."""
    rows = dedupe(read_table(spark, root, "impressions")).where(F.col("label").isNotNull())
    scored = score_impression_rows(rows, impressions_vector(spark, root), keep=("label", "site"))
    t = (F.lit(2) * F.col("label") - F.lit(1)) * F.col("margin")
    return scored.groupBy("site").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(F.col("label") == 1).alias("clicks"),
        F.count_if(F.col("CLICK") == 1).alias("predicted"),
        F.count_if(t < 0).alias("wrong"),
        F.count_if(F.col("margin") == 0).alias("undecided"),
        F.count_if(t > 0).alias("correct"),
    )


def utc_day(ts) -> "F.Column":
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts) -> "F.Column":
    """Timestamp truncated to the UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC event day: events, arrivals over 1 h and 24 h late, largest delay in seconds."""
    rows = dedupe(read_table(spark, root, "impressions"))
    delay_us = F.unix_micros("arrival_ts") - F.unix_micros("ts")
    return rows.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay_us > F.lit(3600 * 10**6)).alias("late_1h"),
        F.count_if(delay_us > F.lit(86400 * 10**6)).alias("late_24h"),
        F.floor(F.max(delay_us) / F.lit(10**6)).cast("long").alias("max_delay_s"),
    )


WAIT_HOURS = (1, 6, 24, 72, 168)


def delayed_feedback(scored: DataFrame, clicks: DataFrame, waits: tuple[int, ...] = WAIT_HOURS) -> DataFrame:
    """``day, wait_hours, impressions, clicks, log_loss`` of ``scored(imp_id, ts, margin)`` for each UTC day and wait.

    After a wait, an impression counts as clicked if one of its clicks had reached the log by then. Only the
    first arrival of ``clicks(imp_id, arrival_ts)`` matters, so clicks are reduced to it before the join, and
    all waits are counted in one pass over the impressions.
    """
    known = clicks.where("imp_id is not null").groupBy("imp_id").agg(F.min("arrival_ts").alias("known"))
    delay = F.unix_micros("known") - F.unix_micros("ts")
    sums = []
    for hours in waits:
        clicked = F.coalesce(delay <= hours * 3600 * 10**6, F.lit(False))
        loss = logistic_loss_term(F.when(clicked, F.col("margin")).otherwise(-F.col("margin")))
        sums += [F.count_if(clicked).alias(f"clicks_{hours}"), F.avg(loss).alias(f"loss_{hours}")]
    days = scored.join(known, "imp_id", "left").groupBy(utc_day(F.col("ts")).alias("day")).agg(F.count("*").alias("impressions"), *sums)
    rows = F.array(*(
        F.struct(F.lit(hours).alias("wait_hours"), "impressions", F.col(f"clicks_{hours}").alias("clicks"), F.col(f"loss_{hours}").alias("log_loss"))
        for hours in waits
    ))
    return days.select("day", F.inline(rows))


def delayed_feedback_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """How the impressions snapshot is judged by the clicks known after 1 hour to 7 days."""
    scored = score_impression_rows(dedupe(read_table(spark, root, "impressions")), impressions_vector(spark, root), keep=("ts",))
    return delayed_feedback(scored, read_table(spark, root, "click_events"))


def approx_top_sites(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Sites carrying at least ``share`` of distinct impressions, with their counts.

    Sites are counted with a partial aggregate over deduplicated rows, so a
    dominant site costs one row per partition; only sites above the threshold
    are kept. The counts are exact, well within the required accuracy.
    """
    rows = dedupe(read_table(spark, root, "impressions")).select("site")
    counts = rows.groupBy("site").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total).select(
        "site", F.col("n").cast("double").alias("est_count")
    )


def merge_weights(target: DataFrame, source: DataFrame, model: str) -> DataFrame:
    """Upsert ``source`` (``feature_id, weight``) into ``target`` as ``model``.

    Target rows of that model whose id is in the source take the source
    weight; new ids are inserted; every other row is kept as it is.
    """
    src = source.select(F.lit(model).alias("model"), "feature_id", "weight")
    kept = target.join(src.select("model", "feature_id"), ["model", "feature_id"], "left_anti")
    return kept.select("model", "feature_id", "weight").unionByName(src)


def merge_into_published(spark: SparkSession, table: str, source: DataFrame, model: str) -> DataFrame:
    """Upsert ``source`` into the weight table at ``table`` and return its new content.

    Merging the same source again leaves the content as it is.
    """
    target, version = published_weights(spark, table)
    publish_weights(merge_weights(target, source, model), table, version + 1)
    return published_weights(spark, table)[0]


def merge_weights_into_snapshot(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Upsert the saved run's weights into the clicklog snapshot.

    ``table`` is a weight table written by :func:`publish_weights`; without one,
    ``model_weights`` is published to a new table first.
    """
    if table is None:
        table = output_dir(spark, "merge_weights_into_snapshot")
        publish_weights(read_table(spark, root, "model_weights"), table, 0)
    source = read_table(spark, root, "solver_checkpoint").select("feature_id", "weight")
    return merge_into_published(spark, table, source, CLICKLOG_MODEL)
