"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlogit.llm.grams import Distinct, gram_buckets
from hashlogit.llm.tables import extended, portions, staged
from hashlogit.session import read_table

GRAM_SIZES = (4, 5, 6)
BITS = 20
#: Occurrences added to each n-gram, dealt to the classes by their share of rows, so that rare n-grams have a ratio near 1.
PRIOR_COUNT = 5
#: N-grams whose log ratio is nearer to 0 than this stay out of the classifier.
MIN_RATIO = 2.0
#: The classifier learns from at most this many labelled documents, the first by a hash of their id.
MAX_LABELLED = 30_000
L2, STEPS = 1e-3, 150


def log_count_ratios(labelled: DataFrame) -> np.ndarray:
    """Log ratio of each n-gram's rate in rows with ``label`` 1 to its rate in rows with 0.

    A row counts once for an n-gram. Each task adds up its rows and returns only the
    n-grams it saw; what reaches the driver is bounded by the number of buckets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, distinct = np.zeros((2, (1 << BITS) + 1), np.int64), Distinct(BITS)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                counts[label, distinct(gram_buckets(text.as_py(), GRAM_SIZES, BITS))] += 1
                counts[label, -1] += 1
        seen = np.flatnonzero(counts.sum(0))
        yield pa.record_batch({"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]})

    rows = labelled.select("text", "label").mapInArrow(run, "bucket long, clean long, toxic long")
    table = rows.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    clean, toxic = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    clean[table["bucket"].to_numpy()] = table["clean"].to_numpy()
    toxic[table["bucket"].to_numpy()] = table["toxic"].to_numpy()
    rows = clean[-1] + toxic[-1]
    if not clean[-1] or not toxic[-1]:
        return np.zeros(1 << BITS, np.float32)
    ratios = np.log((toxic / toxic[-1] + PRIOR_COUNT / rows) / (clean / clean[-1] + PRIOR_COUNT / rows))[:-1]
    return np.where(np.abs(ratios) < MIN_RATIO, 0, ratios).astype(np.float32)


def fit_toxicity(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Weight of each bucket and bias, learnt from ``labelled(text, label)``, a table of bounded size.

    Rows whose label is not 0 or 1 are ignored. Without rows of both labels every text
    scores the share of label 1, or 0 for an empty table.
    """
    labelled = labelled.where("label in (0, 1)")
    ratios = log_count_ratios(labelled)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distinct = Distinct(BITS)
        for batch in portions(batches):
            found = (distinct(gram_buckets(t.as_py(), GRAM_SIZES, BITS)) for t in batch["text"])
            found = [f[ratios[f] != 0] for f in found]
            yield pa.record_batch({"label": batch["label"], "buckets": pa.array(found, pa.list_(pa.int32()))})

    table = labelled.select("text", F.col("label").cast("int")).mapInArrow(features, "label int, buckets array<int>").toArrow()
    y = table["label"].to_numpy().astype(float)
    if not y.any() or y.all():
        return np.zeros_like(ratios), 40.0 if y.any() else -40.0
    lists = table["buckets"].combine_chunks()
    used, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    row = np.repeat(np.arange(len(y)), lists.value_lengths().to_numpy())
    scale = ratios[used].astype(float)
    weights, bias = _logistic(row, column, scale[column], y, len(used))
    full = np.zeros_like(ratios)
    full[used] = weights * scale
    return full, bias


def _logistic(row, column, value, y, width) -> tuple[np.ndarray, float]:
    """L2-regularised logistic regression by accelerated gradient steps with restarts."""
    reach = np.bincount(row, value**2, len(y)).max() / 4 + 1 + L2
    w, last, momentum = np.zeros(width + 1), np.zeros(width + 1), 1.0
    for _ in range(STEPS):
        grown = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = w + (momentum - 1) / grown * (w - last)
        margin = np.bincount(row, value * ahead[column], len(y)) + ahead[-1]
        miss = (1 / (1 + np.exp(-margin)) - y) / len(y)
        slope = np.append(np.bincount(column, value * miss[row], width) + L2 / len(y) * ahead[:-1], miss.sum())
        step = ahead - slope / reach * 4
        momentum = 1.0 if slope @ (step - w) > 0 else grown
        last, w = w, step
    return w[:-1], float(w[-1])


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5) to ``docs``, replacing columns of those names.

    Only ``text`` is read. Null and empty texts score as a text without any n-gram.
    """
    weights, bias = model
    kept = docs.drop("score", "predicted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distinct = Distinct(BITS)
        for batch in portions(batches):
            margin = np.array([weights[distinct(gram_buckets(t.as_py(), GRAM_SIZES, BITS))].sum(dtype=float) for t in batch["text"]])
            score = 1 / (1 + np.exp(-np.clip(margin + bias, -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score), pa.array((score >= 0.5).astype(np.int32))], [*batch.schema.names, "score", "predicted"]
            )

    return kept.mapInArrow(run, extended(kept, "score double, predicted int"))


def held_out(doc_id: str) -> Column:
    """Whether a document stays out of training: a fifth of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(text, label)`` of at most ``MAX_LABELLED`` documents with a row in ``labels(doc_id, label)``.

    The ids are chosen first, so the broadcast side has a fixed bound and the texts
    stay where they are.
    """
    chosen = labels.where("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(MAX_LABELLED)
    return staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"), "labelled")


def train_on_labels(spark: SparkSession, root: str) -> tuple[np.ndarray, float]:
    """Fit on the ``toxic`` labels of documents that are not held out."""
    labels = read_table(spark, root, "labels").where(~held_out("doc_id")).select("doc_id", F.col("toxic").alias("label"))
    return fit_toxicity(labelled_sample(read_table(spark, root, "documents"), labels))


def score_document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a classifier trained on the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text").withColumn("held_out", held_out("doc_id"))
    return score_toxicity(docs, train_on_labels(spark, root)).drop("text")
