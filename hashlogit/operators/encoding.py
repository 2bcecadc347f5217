"""From raw delimited log lines to hashed sparse feature tables.

Every transform here is narrow: one scan, then filters and projections, so the
encoding of a log runs as a single stage with no shuffle. The feature layout is
described in :mod:`hashlogit.spec`.

Tables produced:

* Records  ``line_id, head, cats array<string>, nums array<string>, text``
* Features ``row_id, feature_id, value`` (long form, one row per entry)
* Labels   ``row_id, y``
* Examples ``row_id, y, indices array<bigint>, values array<double>``
  (entries packed per row, ascending ids, so repeated passes need no join)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashlogit.functions import (
    count_fields,
    is_digits,
    line_entries,
    packed_line_entries,
    parse_decimal,
    poly_hash,
    split_literal,
    strip_line_ending,
)
from hashlogit.spec import ROW_HASH_MODULUS, LogSpec, TableSpec

REASON_BLANK = "blank"
REASON_FIELD_COUNT = "field_count"
REASON_BAD_HEAD = "bad_head"
REASON_BAD_LABEL = "bad_label"
REASON_VALID = "valid"

_ENTRY = "struct<feature_id:bigint,value:double>"


def split_log_lines(lines: DataFrame, delimiter: str = ",", line_col: str = "line") -> DataFrame:
    """Split each raw line into its fields: ``line_id, n_fields, fields``."""
    fields = split_literal(strip_line_ending(F.col(line_col)), delimiter)
    return lines.select("line_id", F.size(fields).alias("n_fields"), fields.alias("fields"))


def validation_reason(clean: Column, spec: LogSpec) -> Column:
    """First failing check of a cleaned line, or ``valid``; none of them needs the line split."""
    return (
        F.when(clean == "", F.lit(REASON_BLANK))
        .when(count_fields(clean, spec.delimiter) != spec.n_fields, F.lit(REASON_FIELD_COUNT))
        .when(~is_digits(F.substring_index(clean, spec.delimiter, 1)), F.lit(REASON_BAD_HEAD))
        .otherwise(F.lit(REASON_VALID))
    )


def with_validation(lines: DataFrame, spec: LogSpec, line_col: str = "line") -> DataFrame:
    """Add ``clean``, ``fields`` and ``reason`` columns to raw lines."""
    clean = strip_line_ending(F.col(line_col))
    return (
        lines.withColumn("clean", clean)
        .withColumn("fields", split_literal(F.col("clean"), spec.delimiter))
        .withColumn("reason", validation_reason(F.col("clean"), spec))
    )


def filter_valid_rows(lines: DataFrame, spec: LogSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep lines with ``1 + C + N`` fields and an all-digit head.

    Returns ``line_id, head, cats, nums, text`` plus any ``keep`` columns of the input; ``text`` is the
    line without its ending, from which entries are made.
    Invalid lines are dropped silently; :func:`quarantine` keeps them instead.
    """
    clean = strip_line_ending(F.col("line"))
    # filters move before the projection and before shuffles, where each use of a column computes it anew: they need no split
    staged = lines.select(
        "line_id", *keep, F.substring_index(clean, spec.delimiter, 1).alias("head"), split_literal(clean, spec.delimiter).alias("fields"),
        count_fields(clean, spec.delimiter).alias("n_fields"), clean.alias("text"),
    )
    valid = staged.where(is_digits(F.col("head")) & (F.col("n_fields") == spec.n_fields))
    return valid.select(
        "line_id",
        "head",
        F.slice("fields", 2, spec.cat_cols).alias("cats")
        if spec.cat_cols
        else F.array().cast("array<string>").alias("cats"),
        F.slice("fields", 2 + spec.cat_cols, spec.num_cols).alias("nums")
        if spec.num_cols
        else F.array().cast("array<string>").alias("nums"),
        "text",
        *keep,
    )


def label_value(head: Column) -> Column:
    """Integer value of an all-digit head; null when it overflows a long."""
    return head.try_cast("long")


def signed_label(head: Column) -> Column:
    """``2 * value - 1``: 0 and 00 give -1, 1 and 01 give +1, 2 gives 3; null when that overflows."""
    return F.try_subtract(F.try_multiply(F.lit(2), label_value(head)), F.lit(1)).try_cast("int")


def is_trainable(head: Column) -> Column:
    return F.coalesce(label_value(head).isin(0, 1), F.lit(False))


def training_records(lines: DataFrame, spec: LogSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid lines whose label value is 0 or 1, the rows a model trains on."""
    return filter_valid_rows(lines, spec, keep).where(is_trainable(F.col("head")))


def extract_labels(records: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Recode the head of each record as ``y = 2 * value - 1``."""
    return records.select(F.col(id_col).alias(id_col), signed_label(F.col("head")).alias("y"))


def content_hash(line: Column) -> Column:
    """Content id of a line: the byte hash of its text without the line ending."""
    return poly_hash(strip_line_ending(line), ROW_HASH_MODULUS)


def assign_content_hash_ids(lines: DataFrame, spec: LogSpec) -> DataFrame:
    """``line_id, row_hash`` for every valid line; identical texts share a hash."""
    valid = filter_valid_rows(lines, spec, keep=("line",))
    return valid.select("line_id", content_hash(F.col("line")).alias("row_hash"))


# ---------------------------------------------------------------- entries


def bias_entry() -> Column:
    return F.array(F.struct(F.lit(0).cast("long").alias("feature_id"), F.lit(1.0).alias("value")))


def feature_entries(spec: LogSpec, text: str = "text") -> Column:
    """All entries of a record in ascending id order: bias, numerics, categoricals."""
    return line_entries(F.col(text), spec)


def feature_column(spec: LogSpec) -> Column:
    """Position of the log column that a ``feature_id`` comes from: categoricals, then numerics; 0 for the bias."""
    at = F.col("feature_id")
    return F.when(at == 0, 0).when(at <= spec.num_cols, at + spec.cat_cols).otherwise(F.floor((at - 1 - spec.num_cols) / spec.buckets) + 1).cast("int")


def hash_categoricals(records: DataFrame, spec: LogSpec) -> DataFrame:
    """One row per non-empty categorical field: ``line_id, column, value, feature_id``."""
    exploded = records.select("line_id", F.posexplode("cats").alias("pos", "value"))
    return exploded.where(F.col("value") != "").select(
        "line_id",
        (F.col("pos") + 1).alias("column"),
        "value",
        (
            F.lit(1 + spec.num_cols)
            + F.lit(spec.buckets) * F.col("pos").cast("long")
            + poly_hash(F.col("value"), spec.buckets)
        ).alias("feature_id"),
    )


def parse_numerics(records: DataFrame) -> DataFrame:
    """One row per parsable numeric cell: ``line_id, feature_id, value``."""
    exploded = records.select("line_id", F.posexplode("nums").alias("pos", "cell"))
    parsed = exploded.select(
        "line_id",
        (F.col("pos") + 1).cast("long").alias("feature_id"),
        parse_decimal(F.col("cell")).alias("value"),
    )
    return parsed.where(F.col("value").isNotNull())


def encode_features(records: DataFrame, spec: LogSpec, id_col: str = "line_id",
                    out_id: str = "row_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Long-form feature table ``row_id, feature_id, value`` of the records."""
    return records.select(
        F.col(id_col).alias(out_id), *keep, F.inline(feature_entries(spec))
    )


def build_examples(records: DataFrame, spec: LogSpec, id_col: str = "line_id",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Pack each record's label and entries into one row.

    ``row_id, y, indices, values`` (+ keep) with ids ascending, bias first.
    """
    packed = records.select(
        F.col(id_col).alias("row_id"), signed_label(F.col("head")).alias("y"), packed_line_entries(F.col("text"), spec).alias("_entries"), *keep
    )
    return packed.select("row_id", "y", *unpacked_entries(), *keep)


def unpacked_entries(entries: str = "_entries") -> list[Column]:
    """``indices`` and ``values`` of a column of entries, packed or not.

    Reading both from one column keeps Spark from hashing every row twice.
    """
    return [F.col(f"{entries}.feature_id").alias("indices"), F.col(f"{entries}.value").alias("values")]


def explode_examples(examples: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Long form of packed examples: ``row_id, feature_id, value`` (+ keep)."""
    return examples.select(
        "row_id",
        *keep,
        F.inline(F.arrays_zip(F.col("indices").alias("feature_id"), F.col("values").alias("value"))),
    )


def encode_training_log(lines: DataFrame, spec: LogSpec) -> tuple[DataFrame, DataFrame]:
    """Feature table and label table of every valid line, keyed by line_id; training picks labels 0 and 1."""
    records = filter_valid_rows(lines, spec)
    return encode_features(records, spec), extract_labels(records).withColumnRenamed("line_id", "row_id")


def encode_test_log(lines: DataFrame, spec: LogSpec) -> DataFrame:
    """Feature table of valid test lines: ``line_id, ID, feature_id, value``.

    The id is field 0 kept as a string, so ``007`` and ``7`` differ; lines
    sharing an id stay separate rows, told apart by ``line_id``.
    """
    records = filter_valid_rows(lines, spec)
    return records.select(
        "line_id", F.col("head").alias("ID"), F.inline(feature_entries(spec))
    )


def quarantine(lines: DataFrame, spec: LogSpec) -> DataFrame:
    """Every line that is not trained on, with the first reason that fails it.

    ``line_id, file, reason, line`` where ``line`` has its ending removed.
    Valid lines whose label is not 0 or 1 get ``bad_label``.
    """
    staged = with_validation(lines, spec)
    reason = F.when(
        (F.col("reason") == REASON_VALID) & ~is_trainable(F.substring_index("clean", spec.delimiter, 1)),
        F.lit(REASON_BAD_LABEL),
    ).otherwise(F.col("reason"))
    return staged.select(
        "line_id", "file", reason.alias("reason"), F.col("clean").alias("line")
    ).where(F.col("reason") != REASON_VALID)


# ------------------------------------------------------- typed tables


def typed_entries(spec: TableSpec) -> Column:
    """Entries of a typed row under a named-column spec, ascending ids."""
    parts = [bias_entry()]
    if spec.numeric:
        nums = F.array(
            *[
                F.struct(F.lit(j + 1).cast("long").alias("feature_id"), F.col(c).cast("double").alias("value"))
                for j, c in enumerate(spec.numeric)
            ]
        )
        parts.append(F.filter(nums, lambda e: e["value"].isNotNull()))
    if spec.categorical:
        cats = F.array(
            *[
                F.when(
                    F.col(c).isNotNull() & (F.col(c) != ""),
                    F.struct(
                        (F.lit(spec.cat_base(i + 1)) + poly_hash(F.col(c), spec.buckets)).alias("feature_id"),
                        F.lit(1.0).alias("value"),
                    ),
                )
                for i, c in enumerate(spec.categorical)
            ]
        )
        parts.append(F.filter(cats, lambda e: e.isNotNull()))
    return F.concat(*parts).cast(f"array<{_ENTRY}>")


def encode_table(df: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Long-form features of a typed table: ``<id_col>, feature_id, value``."""
    return df.select(spec.id_col, *keep, F.inline(typed_entries(spec)))


def table_examples(df: DataFrame, spec: TableSpec, label_col: str = "label",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Packed examples of a typed table with a 0/1 label column."""
    packed = df.select(
        F.col(spec.id_col).alias("row_id"),
        (F.lit(2) * F.col(label_col) - F.lit(1)).cast("int").alias("y"),
        typed_entries(spec).alias("_entries"),
        *keep,
    )
    return packed.select("row_id", "y", *unpacked_entries(), *keep)
