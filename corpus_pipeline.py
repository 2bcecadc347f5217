"""Corpus pipeline: from raw documents to encoded training text.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table that is written before
the next stage reads it. All but the last return the columns of ``documents``. The first
adds a key for each row, by which later stages tell rows with equal or null ids apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlogit.llm import bpe, language, mixing, simhash, toxicity
from hashlogit.llm.tables import staged
from hashlogit.session import read_table


ROW = "row_key"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a written key for each row, if they have none."""
    return docs if ROW in docs.columns else staged(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed")


def hashed(keys: DataFrame) -> DataFrame:
    """Row keys to join documents with. Each task holds its keys in a hash table, so whole texts are never sorted."""
    return keys.hint("shuffle_hash")


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    # the rows are written as a table before any join, so the key needs no copy of its own
    return language.keep_identified(docs.withColumn(ROW, F.monotonically_increasing_id()), language.train_text_model(docs))


def civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier, trained on the labels, calls toxic."""
    return toxicity.score_toxicity(docs, toxicity.train_on_labels(spark, sf_dir)).where("predicted = 0").select(*docs.columns)


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, a null id last."""
    rows = keyed(docs)
    groups = simhash.near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", ROW))
    kept = rows.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(first.alias("first")).select(f"first.{ROW}")
    return rows.join(hashed(kept), ROW, "left_semi").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source comes near its share of the mix."""
    rows = keyed(docs)
    repeats = mixing.mix_documents(rows, row_key=ROW).where("repeats > 0")
    copies = repeats.select(ROW, F.explode(F.sequence(F.lit(1), "repeats"))).select(ROW)
    return rows.join(hashed(copies), ROW).select(*docs.drop(ROW).columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts into token ids."""
    tokenizer = bpe.read_tokenizer()
    lexicon = bpe.ship_lexicon(spark, bpe.frequent_words(docs), tokenizer)
    return bpe.encode_documents(docs, tokenizer, lexicon).select("doc_id", "source", "token_ids")


STAGES = [
    ("language", identified),
    ("toxicity", civil),
    ("near duplicates", deduplicated),
    ("mix", mixed),
    ("encode", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each on the written result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
