"""Running totals over ordered groups of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashlogit.session import output_dir

#: How two partial results of an aggregate become one, and what an empty one is.
JOINED = {F.sum: lambda a, b: a + b, F.bit_xor: lambda a, b: a.bitwiseXOR(b)}


def running_totals(
    rows: DataFrame, keys: list[str], order: list[str], totals: dict[str, tuple[Callable[[Column], Column], Column]]
) -> DataFrame:
    """Add to each row the totals of its group's rows up to and including itself.

    ``totals`` maps a new column to an aggregate (``F.sum`` or ``F.bit_xor``) and the whole
    number it adds up. Rows are grouped by ``keys`` (nulls are equal) and taken in ascending
    ``order``, nulls first; name columns that tell rows apart, as ties are taken in any order.

    The rows are written in ranges of keys and order, so a group with very many rows spreads
    over many tasks. Each range adds up its own rows. Only the last group of a range can go
    on in the next, so what the ranges carry over is at most one row for each, and broadcast.
    """
    spark, path = rows.sparkSession, output_dir(rows.sparkSession, "ranges")
    added = {name: column.cast("long") for name, (_, column) in totals.items()}
    rows.withColumns(added).repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)

    group = F.struct(*keys)
    ends = ranged.groupBy("_range").agg(F.min(group).alias("first"), F.max(group).alias("last"))
    same = lambda other: F.col("_range").eqNullSafe(F.col("_at")) & group.eqNullSafe(F.col(other))
    ends = ends.select(F.col("_range").alias("_at"), F.explode(F.array_distinct(F.array("first", "last"))).alias("_group"))
    parts = ranged.join(F.broadcast(ends), same("_group")).groupBy("_at", "_group").agg(*(of(name).alias(name) for name, (of, _) in totals.items()))
    before = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("_at", "_group", *(of(name).over(before).alias(f"_{name}") for name, (of, _) in totals.items()))
    carried = carried.where(F.col(f"_{next(iter(totals))}").isNotNull())

    here = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumns({name: of(name).over(here) for name, (of, _) in totals.items()})
    whole = {name: JOINED[of](F.col(name), F.coalesce(f"_{name}", F.lit(0))) for name, (of, _) in totals.items()}
    return summed.join(F.broadcast(carried), same("_group"), "left").withColumns(whole).select(*rows.columns, *totals)
