"""Mixing sources to target weights by capped water-filling and seeded repetition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashlogit.llm.tables import staged
from hashlogit.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: The mix holds this share of all words, and no source more than this many times its own.
SHARE, MAX_EPOCHS = 1.5, 2.0
#: Weights by a source's place in code point order, repeating; the null source comes last.
WEIGHTS = (3, 1, 2)
SEED = 17
#: Ranges of the seeded order in which a source's words are summed before the cut is placed.
BINS = 4096


def source_targets(sources: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size, weight)``: the words each source gives to the mix.

    The mix of ``share`` times all words is dealt out by weight. Sources above
    ``max_epochs`` times their size are clamped there, and what they leave is dealt
    to the rest by weight, until none is above. If all are clamped, the mix is smaller.
    Weights must be positive.
    """
    cap = F.col("source_size") * max_epochs
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * level > cap if clamped >= 0 else F.lit(False)
        row = sources.agg(
            F.sum(F.when(full, cap).otherwise(0.0)).alias("given"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
            F.count_if(full).alias("clamped"),
        ).first()
        if row.clamped == clamped or not row.open:
            break
        clamped, level = row.clamped, (share * total - row.given) / row.open
    return sources.withColumn("target", F.least(cap, F.col("weight") * level) if row.open else cap)


def mix_documents(docs: DataFrame, weights=None, share: float = SHARE, max_epochs: float = MAX_EPOCHS, seed: int = SEED, row_key: str | None = None) -> DataFrame:
    """``(doc_id, source, size, source_size, target, repeats)`` for every document.

    A document is repeated ``floor(target / source_size)`` times; one more time if it
    stands early enough in its source's seeded order for the source to come within
    half a document of its target. The order depends on ``seed`` and ``doc_id`` alone
    (on the text where the id is null), so reruns agree. Words of each source are summed in ranges of that order first, and
    only the range that holds the cut is sorted, so a large source never meets in one task.

    ``weights`` turns the column with a source's place (0, 1, ... in code point order,
    null last) into its weight; by default sources weigh 3, 1, 2, repeating. Null and empty texts
    have size 0, and a source without words has target 0. ``row_key`` names a column that
    tells rows with equal or null ids apart; it is returned first.
    """
    ids = [row_key, "doc_id"] if row_key else ["doc_id"]
    marked = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), "text")).otherwise(F.xxhash64(F.lit(seed), "doc_id"))
    sized = staged(
        docs.select(*ids, "source", marked.alias("place"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("place", F.pmod("place", F.lit(1 << 40)))
        .withColumn("bin", F.floor(F.col("place") / ((1 << 40) // BINS))),
        "sizes",
    )
    bins = staged(sized.groupBy("source", "bin").agg(F.sum("size").alias("words")), "bins")
    sources = bins.groupBy("source").agg(F.sum("words").alias("source_size"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weigh = weights or (lambda place: F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int")))
    targets = staged(source_targets(staged(sources.withColumn("weight", weigh(position)), "sources"), share, max_epochs), "targets")
    targets = targets.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)).withColumn(
        "part", F.col("target") - F.col("whole") * F.col("source_size")
    ).withColumnRenamed("source", "of")
    same = F.col("source").eqNullSafe(F.col("of"))

    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        bins.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .join(targets, same).where("before <= part and part < before + words")
        .select("of", F.col("bin").alias("cut"), "before")
    )
    placed = targets.join(cuts.withColumnRenamed("of", "at"), F.col("of").eqNullSafe(F.col("at")), "left").drop("at")
    # joined by range as well as source, so that the rows of a large source spread over many tasks
    ranges = staged(bins.select("source", F.col("bin").alias("range")).join(placed, same).drop("source"), "ranges")
    rows = sized.join(ranges, same & (F.col("bin") == F.col("range"))).drop("of", "range")
    cut = F.col("bin") == F.col("cut")
    ordered = Window.partitionBy("source", "bin").orderBy("place", *reversed(ids)).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.where(cut).withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(ordered), F.lit(0)))
    outside = rows.where(~cut | F.col("cut").isNull())
    once_more = F.when(cut, F.col("before") + F.col("size") / 2 <= F.col("part")).otherwise(F.col("bin") < F.col("cut"))
    return inside.unionByName(outside).select(
        *ids, "source", "size", "source_size", "target",
        (F.col("whole") + F.coalesce(once_more, F.lit(False)).cast("int")).cast("int").alias("repeats"),
    )


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document gives to the default mix of all documents."""
    return mix_documents(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )
