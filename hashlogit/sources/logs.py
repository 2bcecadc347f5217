"""Reading raw click logs and outcome lines; writing prediction and weight tables.

A log is a table of physical lines ``line_id, file, line``. It comes either from
a Parquet table that already holds them, or from delimited text files, where
the reader records the source file and a line id. Nothing is parsed here:
validation and encoding live in :mod:`hashlogit.operators.encoding`, so both
inputs share one path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashlogit.functions import is_digits, split_literal, strip_line_ending
from hashlogit.operators.encoding import signed_label


def read_text_log(spark: SparkSession, path: str) -> DataFrame:
    """Lines of delimited text files as ``line_id, file, line``.

    ``line_id`` counts the lines in order of the file's path and of their position in
    it. It follows from the files alone: lines are counted for each block that a task
    reads, and each block starts where those before it end.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return raw.join(starts, ["file", "block"]).select((F.col("before") + F.col("at") - F.col("first")).alias("line_id"), "file", "line")


def parse_label_pairs(lines: DataFrame) -> DataFrame:
    """Outcome lines ``id,label`` as ``line_id, id, y`` with ``y = 2 * label - 1``.

    One trailing CR is removed; fields after the second are ignored. Lines
    without a second all-digit field (headers, malformed lines) are dropped.
    Repeated lines stay repeated.
    """
    fields = split_literal(strip_line_ending(F.col("line")), ",")
    staged = lines.select("line_id", fields.alias("f"))
    kept = staged.where((F.size("f") >= 2) & is_digits(F.get(F.col("f"), 1)))
    return kept.select(
        "line_id",
        F.get(F.col("f"), 0).alias("id"),
        signed_label(F.get(F.col("f"), 1)).alias("y"),
    )


def first_outcomes(pairs: DataFrame) -> DataFrame:
    """One outcome per id: the line with the smallest ``line_id``.

    ``id, label`` with ``label`` 0 or 1 recovered from ``y``. A partial
    aggregate (``min_by``) keeps the shuffle to one row per id and partition,
    so an id repeated on many lines costs no more than one.
    """
    return pairs.groupBy("id").agg(
        F.min_by(F.col("y"), F.col("line_id")).alias("y")
    ).select("id", ((F.col("y") + 1) / 2).cast("int").alias("label"))


def write_predictions(predictions: DataFrame, path: str, delimiter: str = ",",
                      sort_ids: bool = False) -> None:
    """Overwrite ``path`` with delimited text: header ``ID<delim>CLICK``, one line per id.

    ``sort_ids`` orders by the string id, as the original tool's output was.
    """
    out = predictions.select(F.col("ID").cast("string").alias("ID"), F.col("CLICK").cast("int").alias("CLICK"))
    if sort_ids:
        out = out.orderBy("ID")
    out.write.mode("overwrite").option("header", True).option("sep", delimiter).csv(path)


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a Parquet table."""
    df.write.mode("overwrite").parquet(path)


def read_click_log(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """A delimited text log as ``line_id, file, line, fields``.

    Fields are split literally on ``delimiter`` after removing one trailing
    CR; empty fields are kept and quotes mean nothing.
    """
    lines = read_text_log(spark, path)
    return lines.withColumn("fields", split_literal(strip_line_ending(F.col("line")), delimiter))


def read_label_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Outcome lines ``id,label`` of a text file, parsed as ``line_id, id, y``."""
    return parse_label_pairs(read_text_log(spark, path))
