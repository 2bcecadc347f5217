"""Jobs over the raw click logs: parsing, validation, encoding and profiling.

Every job takes a ``root`` folder holding the line tables ``train_lines``,
``test_lines`` and ``label_lines`` (``line_id, file, line``) and returns a
DataFrame. All of them are one scan plus narrow transforms, followed, where a
report groups rows, by a partial-then-final aggregate: hot keys such as the
bias feature, a dominant site or a header repeated in every file collapse
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashlogit.functions import parse_decimal, poly_hash
from hashlogit.operators import encoding as E
from hashlogit.operators.profiling import max_abs_by_feature, sample_rows
from hashlogit.session import output_dir, read_log, read_table
from hashlogit.sources import logs as L
from hashlogit.sources.logs import write_table
from hashlogit.spec import LogSpec

SPEC = LogSpec()

# Fixed parameters of the repeatable training sample.
SAMPLE_SIZE = 1000
SAMPLE_SEED = 57179


def _train(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, root, "train_lines")


def _test(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, root, "test_lines")


# ----------------------------------------------------------- parsing


def split_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every training line split literally on ``,``: ``line_id, n_fields, fields``."""
    return E.split_log_lines(_train(spark, root), SPEC.delimiter)


def filter_valid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid training lines as ``line_id, head, cats, nums``."""
    return E.filter_valid_rows(_train(spark, root), SPEC).select("line_id", "head", "cats", "nums")


def assign_content_hash_ids(spark: SparkSession, root: str) -> DataFrame:
    """Content-hash row id of each valid training line: ``line_id, row_hash``."""
    return E.assign_content_hash_ids(_train(spark, root), SPEC)


def extract_click_labels(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, y`` with ``y = 2 * head - 1`` for every valid training line."""
    return E.extract_labels(E.filter_valid_rows(_train(spark, root), SPEC))


def hash_categorical_features(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, column, value, feature_id`` per non-empty categorical field."""
    return E.hash_categoricals(E.filter_valid_rows(_train(spark, root), SPEC), SPEC)


def parse_numeric_features(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, feature_id, value`` per parsable numeric cell of valid lines."""
    return E.parse_numerics(E.filter_valid_rows(_train(spark, root), SPEC))


def parse_label_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Outcome lines parsed as ``line_id, id, y``."""
    return L.parse_label_pairs(read_table(spark, root, "label_lines"))


# ---------------------------------------------------------- encoding


def encode_training_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Long-form feature table of every valid line: ``row_id, feature_id, value``.

    Writes the feature table and the label table ``row_id, y`` under ``out``
    (a fresh output folder when not given) and returns the written features.
    """
    out = out or output_dir(spark, "encode_training_log")
    features, labels = E.encode_training_log(_train(spark, root), SPEC)
    write_table(features, f"{out}/features")
    write_table(labels, f"{out}/labels")
    return spark.read.parquet(f"{out}/features")


def encode_test_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Feature table of valid test lines ``line_id, ID, feature_id, value``, written to ``out``."""
    out = out or output_dir(spark, "encode_test_log")
    write_table(E.encode_test_log(_test(spark, root), SPEC), f"{out}/test_features")
    return spark.read.parquet(f"{out}/test_features")


def build_examples(spark: SparkSession, root: str) -> DataFrame:
    """Packed training rows ``row_id, y, indices, values``."""
    return E.build_examples(E.training_records(_train(spark, root), SPEC), SPEC)


def zero_weight_init(spark: SparkSession, root: str) -> DataFrame:
    """Weight 0 for every feature id seen in the training entries."""
    features = E.encode_features(E.training_records(_train(spark, root), SPEC), SPEC)
    return features.groupBy("feature_id").agg(F.lit(0.0).alias("value"))


# -------------------------------------------------------- validation


def _reasons(lines: DataFrame, log: str) -> DataFrame:
    staged = E.with_validation(lines, SPEC)
    return staged.groupBy(F.lit(log).alias("log"), "file", "reason").agg(F.count(F.lit(1)).alias("lines"))


def log_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines per ``(log, file, reason)``: blank, field_count, bad_head or valid."""
    return _reasons(_train(spark, root), "train").unionByName(_reasons(_test(spark, root), "test"))


def quarantine_invalid_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every training line not trained on, with its reason, written aside.

    The quarantine table goes to ``out/quarantine`` and the trainable lines,
    unchanged, to ``out/valid_lines``; the quarantine is returned.
    """
    out = out or output_dir(spark, "quarantine_invalid_lines")
    lines = _train(spark, root)
    write_table(E.quarantine(lines, SPEC), f"{out}/quarantine")
    staged = E.with_validation(lines, SPEC)
    valid = staged.where(
        (F.col("reason") == E.REASON_VALID) & E.is_trainable(F.get(F.col("fields"), 0))
    ).select(*lines.columns)
    write_table(valid, f"{out}/valid_lines")
    return spark.read.parquet(f"{out}/quarantine")


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Valid training lines per label text, its signed label and trainability."""
    valid = E.filter_valid_rows(_train(spark, root), SPEC)
    return valid.groupBy("head").agg(F.count(F.lit(1)).alias("lines")).select(
        "head", "lines", E.signed_label(F.col("head")).alias("y"),
        E.is_trainable(F.col("head")).alias("trainable"),
    )


def duplicate_training_lines(spark: SparkSession, root: str) -> DataFrame:
    """Texts held by two or more valid lines: ``first_line_id, copies, row_hash``.

    The text is the line without its ending, so CRLF and LF copies match.
    """
    valid = E.filter_valid_rows(_train(spark, root), SPEC, keep=("line",))
    texts = valid.select("line_id", E.strip_line_ending(F.col("line")).alias("text"))
    grouped = texts.groupBy("text").agg(
        F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.where(F.col("copies") >= 2).select(
        "first_line_id", "copies", poly_hash(F.col("text"), 10**15 + 7).alias("row_hash")
    )


def test_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Test ids on two or more valid lines: ``ID, lines, first_line_id``."""
    valid = E.filter_valid_rows(_test(spark, root), SPEC)
    grouped = valid.groupBy(F.col("head").alias("ID")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_id").alias("first_line_id")
    )
    return grouped.where(F.col("lines") >= 2)


def truth_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids per status: matched, no_outcome (test only), no_test (outcome only)."""
    test_ids = E.filter_valid_rows(_test(spark, root), SPEC).select(F.col("head").alias("id")).distinct()
    outcome_ids = L.parse_label_pairs(read_table(spark, root, "label_lines")).select("id").distinct()
    both = test_ids.withColumn("t", F.lit(True)).join(
        outcome_ids.withColumn("o", F.lit(True)), "id", "full_outer"
    )
    status = (
        F.when(F.col("t") & F.col("o"), "matched")
        .when(F.col("t"), "no_outcome")
        .otherwise("no_test")
    )
    counts = both.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("ids"))
    spark_ = test_ids.sparkSession
    all_status = spark_.createDataFrame([("matched",), ("no_outcome",), ("no_test",)], "status string")
    return all_status.join(F.broadcast(counts), "status", "left").select(
        "status", F.coalesce(F.col("ids"), F.lit(0)).cast("long").alias("ids")
    )


def outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One observed outcome per id, ``id, label`` (the earliest line counts)."""
    return L.first_outcomes(L.parse_label_pairs(read_table(spark, root, "label_lines")))


# --------------------------------------------------------- profiling


def feature_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per hashed feature: training rows with it, clicks among them, non-zero entries."""
    records = E.training_records(_train(spark, root), SPEC)
    entries = E.encode_features(records.withColumn("y", E.signed_label(F.col("head"))), SPEC, keep=("y",))
    return entries.groupBy("feature_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("y") == 1).alias("clicks"),
        F.count_if(F.col("value") != 0).alias("nonzero"),
    )


def _cat_cells(records: DataFrame) -> DataFrame:
    cells = records.select("line_id", "head", F.posexplode("cats").alias("pos", "value"))
    return cells.where(F.col("value") != "").select(
        "line_id", "head", (F.col("pos") + 1).alias("column"), "value"
    )


def categorical_value_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows and clicks per ``(column, raw value)`` of the training rows."""
    cells = _cat_cells(E.training_records(_train(spark, root), SPEC))
    agg = cells.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(E.label_value(F.col("head")) == 1).alias("clicks"),
    )
    return agg.withColumn("ctr", F.col("clicks") / F.col("rows"))


def top_values_per_column(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent raw values of each categorical column.

    Ties go to the smaller value in UTF-8 byte order. The rank filter lets
    Spark keep only a per-partition top ``k`` before the shuffle by column.
    """
    cells = _cat_cells(E.filter_valid_rows(_train(spark, root), SPEC))
    counts = cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("column").orderBy(F.desc("lines"), F.asc("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("column", "rank", "value", "lines")


def hash_collision_report(spark: SparkSession, root: str) -> DataFrame:
    """Buckets holding two or more distinct raw values, per column."""
    cells = _cat_cells(E.filter_valid_rows(_train(spark, root), SPEC))
    per_value = cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("lines"))
    per_value = per_value.withColumn("bucket", poly_hash(F.col("value"), SPEC.buckets).cast("int"))
    buckets = per_value.groupBy("column", "bucket").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.sum("lines").alias("lines")
    )
    return buckets.where(F.col("distinct_values") >= 2).select(
        "column", "bucket",
        (F.lit(SPEC.cat_base(1)) + F.lit(SPEC.buckets) * (F.col("column") - 1) + F.col("bucket"))
        .cast("long").alias("feature_id"),
        "distinct_values", "lines",
    )


def _num_cells(records: DataFrame) -> DataFrame:
    cells = records.select("line_id", F.posexplode("nums").alias("pos", "cell"))
    return cells.select(
        "line_id", (F.col("pos") + 1).alias("column"), "cell", parse_decimal(F.col("cell")).alias("value")
    )


def numeric_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per numeric column: empty, unparsable and parsed cells, zeros and range."""
    cells = _num_cells(E.filter_valid_rows(_train(spark, root), SPEC))
    return cells.groupBy("column").agg(
        F.count_if(F.col("cell") == "").alias("empty"),
        F.count_if((F.col("cell") != "") & F.col("value").isNull()).alias("bad"),
        F.count(F.col("value")).alias("parsed"),
        F.count_if(F.col("value") == 0).alias("zeros"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def max_abs_value_per_feature(spark: SparkSession, root: str) -> DataFrame:
    """Per feature the entry of largest magnitude, sign kept; ties to the later line."""
    records = E.filter_valid_rows(_train(spark, root), SPEC)
    return max_abs_by_feature(E.encode_features(records, SPEC))


def approx_distinct_values_per_column(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct non-empty raw values per categorical column (HyperLogLog++)."""
    records = E.filter_valid_rows(_train(spark, root), SPEC)
    cells = records.select(F.posexplode("cats").alias("pos", "value")).withColumn("column", F.col("pos") + 1)
    return cells.groupBy("column").agg(
        F.approx_count_distinct(F.nullif("value", F.lit("")), rsd=0.01).cast("double").alias("distinct_estimate")
    )


# Bucket counts per categorical column a sizing report compares: the launcher's
# 100, an intermediate 1,000 and the default 131,072.
BUCKET_OPTIONS = (100, 1000, 131072)


def bucket_sizing(distinct: DataFrame, buckets: tuple[int, ...] = BUCKET_OPTIONS) -> DataFrame:
    """Expected hashing outcome of ``n`` distinct values in ``B`` uniform buckets.

    Input ``column, distinct_estimate``; output one row per column and bucket
    count: ``column, distinct_estimate, buckets, expected_occupied,
    expected_collision_share`` where occupied is ``B (1 - (1 - 1/B)^n)`` and
    the collision share, the chance that a value shares its bucket with
    another, is ``1 - (1 - 1/B)^(n - 1)``.
    """
    if not buckets or min(buckets) < 1:
        raise ValueError("bucket counts must be positive")
    options = F.explode(F.array(*[F.lit(int(b)).cast("long") for b in buckets])).alias("buckets")
    rows = distinct.select("column", "distinct_estimate", options)
    n, b = F.col("distinct_estimate"), F.col("buckets").cast("double")
    keep = F.log1p(-F.lit(1.0) / b)
    occupied = b * (F.lit(1.0) - F.exp(n * keep))
    share = F.when(n >= 1, F.lit(1.0) - F.exp((n - F.lit(1.0)) * keep)).otherwise(F.lit(0.0))
    return rows.select(
        "column", "distinct_estimate", "buckets",
        F.when(b == 1, F.least(n, F.lit(1.0))).otherwise(occupied).alias("expected_occupied"),
        F.when(b == 1, F.when(n >= 2, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(share)
        .alias("expected_collision_share"),
    )


def feature_space_sizing(spark: SparkSession, root: str,
                         buckets: tuple[int, ...] = BUCKET_OPTIONS) -> DataFrame:
    """Estimated distinct raw values per categorical column against candidate
    bucket counts, with the expected occupied buckets and collision share.

    The distinct counts are HyperLogLog++ sketches merged per column, so the
    job is one scan and a 37-group partial aggregate whatever the vocabulary.
    """
    return bucket_sizing(approx_distinct_values_per_column(spark, root), buckets)


def approx_numeric_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each numeric column."""
    cells = _num_cells(E.filter_valid_rows(_train(spark, root), SPEC)).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], 10000)
    agg = cells.groupBy("column").agg(F.count(F.lit(1)).alias("parsed"), q.alias("q"))
    return agg.select(
        "column", "parsed", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def sample_training_rows(spark: SparkSession, root: str, n: int = SAMPLE_SIZE,
                         seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable sample of ``min(n, valid lines)`` valid lines without replacement.

    The same table, ``n`` and ``seed`` give the same lines, and any line can
    be drawn.
    """
    valid = E.filter_valid_rows(_train(spark, root), SPEC, keep=("line",))
    return sample_rows(valid.select("line_id", "line"), "line_id", n, seed)
