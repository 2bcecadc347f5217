"""A click model of its own for every site, held near the model that all sites share.

A site's model adds its own weights for the bias and the categorical features to the shared
margin. The penalty on them pulls a site with few rows towards the shared model. Numeric
features are unscaled and keep their shared weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlogit.functions import logistic_loss_term
from hashlogit.operators import encoding as E
from hashlogit.plans.models import IMPRESSIONS_SPLIT_EPOCH_S, PREDICT_PARAMS, fit_impressions
from hashlogit.plans.passes import score_packed
from hashlogit.plans.scoring import dedupe
from hashlogit.plans.training import fit
from hashlogit.session import output_dir, read_table
from hashlogit.sources.logs import write_table
from hashlogit.spec import IMPRESSIONS_SPEC

#: A site with more rows is fitted by all tasks together, others by one task each.
MAX_SITE_ROWS = 100_000

SITE_SCHEMA = (
    "site string, train_rows long, test_rows long, shared_loss double, own_loss double, "
    "weights array<struct<feature_id: long, weight: double>>"
)


def own_weights(columns: np.ndarray, y: np.ndarray, offset: np.ndarray, size: int, l2: float) -> np.ndarray:
    """Minimiser of the log loss of ``offset`` plus each row's weights, plus ``l2 / 2`` times their squares, by Newton's method.

    ``columns[i]`` holds the positions, below ``size``, of the weights that row ``i`` adds up; ``size`` stands for none.
    """
    def objective(w: np.ndarray) -> float:
        return np.logaddexp(0, -y * (offset + np.append(w, 0)[columns].sum(1))).sum() + l2 / 2 * (w @ w)

    w, pairs = np.zeros(size), columns[:, :, None] * (size + 1) + columns[:, None, :]
    for _ in range(200):
        margin = offset + np.append(w, 0)[columns].sum(1)
        miss = np.exp(-np.logaddexp(0, y * margin))
        slope = np.bincount(columns.ravel(), np.repeat(-y * miss, columns.shape[1]), size + 1)[:-1] + l2 * w
        curve = np.bincount(pairs.ravel(), np.repeat(miss * (1 - miss), columns.shape[1] ** 2), (size + 1) ** 2)
        step = np.linalg.solve(curve.reshape(size + 1, -1)[:-1, :-1] + l2 * np.eye(size), slope)
        now, gain, part = objective(w), slope @ step, 1.0
        if gain <= 1e-13 * (1 + now):
            return w - step
        while objective(w - part * step) > now - 1e-4 * part * gain:
            part /= 2
        w = w - part * step
    raise RuntimeError("the site's model has not reached its optimum")


def _fit_site(table: pa.Table) -> pa.Table:
    """The row of one site whose rows fit in a task."""
    lists = table["indices"].combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    ids, y, shared = lists.flatten().to_numpy(), table["y"].to_numpy().astype(float), table["margin"].to_numpy()
    train = table["train"].to_numpy(zero_copy_only=False)
    used = np.unique(ids[np.repeat(train, lengths)])
    columns = np.full((len(y), max(lengths)), len(used))
    place = np.minimum(np.searchsorted(used, ids), max(len(used) - 1, 0))
    known = used[place] == ids if len(used) else np.zeros(len(ids), bool)
    columns[np.arange(columns.shape[1]) < lengths[:, None]] = np.where(known, place, len(used))
    w = own_weights(columns[train], y[train], shared[train], len(used), PREDICT_PARAMS.l2) if len(used) else np.zeros(0)
    own = shared + np.append(w, 0)[columns].sum(1)
    losses = [float(np.logaddexp(0, -(y * z)[~train]).mean()) if not train.all() else None for z in (shared, own)]
    row = {"site": table["site"][0].as_py(), "train_rows": int(train.sum()), "test_rows": int((~train).sum()), "shared_loss": losses[0],
           "own_loss": losses[1], "weights": [{"feature_id": int(f), "weight": float(x)} for f, x in zip(used, w)]}
    weights = pa.list_(pa.struct({"feature_id": pa.int64(), "weight": pa.float64()}))
    types = {"site": pa.string(), "train_rows": pa.int64(), "test_rows": pa.int64(), "shared_loss": pa.float64(), "own_loss": pa.float64(), "weights": weights}
    return pa.Table.from_pylist([row], pa.schema(types))


def _fit_large_site(rows: DataFrame, site: str | None) -> tuple:
    """The row of one site, from passes over all partitions that hold it."""
    part = rows.where(F.col("site").eqNullSafe(F.lit(site))).withColumn("values", F.array_repeat(F.lit(1.0), F.size("indices")))
    train, test = part.where("train"), part.where("not train")
    dense, weights = np.zeros(IMPRESSIONS_SPEC.dimension), []
    n = train.count()
    if n:
        found = fit(train.select("y", "indices", "values", F.col("margin").alias("offset")), IMPRESSIONS_SPEC.dimension, PREDICT_PARAMS)
        dense = found.dense_weights(IMPRESSIONS_SPEC.dimension)
        weights = [(int(f), float(dense[f])) for f in found.ids]
    scored = score_packed(test.withColumnRenamed("margin", "shared"), dense, ["y", "shared"])
    loss = lambda margin: F.avg(logistic_loss_term(F.col("y") * margin))
    judged = scored.agg(F.count("*").alias("n"), loss(F.col("shared")).alias("shared"), loss(F.col("shared") + F.col("margin")).alias("own")).first()
    return site, n, judged.n, judged.shared, judged.own, weights


def compare_site_models(rows: DataFrame, shared: np.ndarray, out: str, max_site_rows: int = MAX_SITE_ROWS) -> DataFrame:
    """Mean loss of each site's test rows under the ``shared`` weights and under the site's own.

    ``rows`` are labelled impressions with a boolean ``train``. Returns ``site, train_rows, test_rows, shared_loss, own_loss``;
    losses are null without test rows. The weights that each site adds to the shared ones are written to ``out/weights``
    as ``site, feature_id, weight``.

    A site of up to ``max_site_rows`` rows is fitted within a task. The others, at most one for each ``max_site_rows`` rows
    of the table, are fitted one after the other by passes over all their partitions. Both ways reach the same optimum.
    """
    spark = rows.sparkSession
    examples = E.table_examples(rows, IMPRESSIONS_SPEC, keep=("site", "train"))
    own = F.filter("indices", lambda f: (f == 0) | (f > len(IMPRESSIONS_SPEC.numeric))).alias("own")
    write_table(score_packed(examples.select("*", own), shared, ["site", "train", "y", "own"]).withColumnRenamed("own", "indices"), f"{out}/rows")
    scored = spark.read.parquet(f"{out}/rows")

    large = [r.site for r in scored.groupBy("site").count().where(F.col("count") > max_site_rows).collect()]
    sites = F.broadcast(spark.createDataFrame([(s,) for s in large], "large string"))
    small = scored.join(sites, F.col("site").eqNullSafe(F.col("large")), "left_anti")
    write_table(small.groupBy("site").applyInArrow(_fit_site, SITE_SCHEMA), f"{out}/small_sites")
    found = spark.read.parquet(f"{out}/small_sites")
    if large:
        found = found.unionByName(spark.createDataFrame([_fit_large_site(scored, site) for site in large], SITE_SCHEMA))
    write_table(found.select("site", F.inline("weights")), f"{out}/weights")
    return found.drop("weights")


def fit_site_models(spark: SparkSession, root: str) -> DataFrame:
    """Which sites gain from weights of their own: fitted on the first ten days of impressions, judged on the rest."""
    out = output_dir(spark, "site_models")
    labelled = dedupe(read_table(spark, root, "impressions")).where("label in (0, 1)")
    write_table(labelled.withColumn("train", F.unix_seconds("ts") < F.lit(IMPRESSIONS_SPLIT_EPOCH_S)), f"{out}/impressions")
    rows = spark.read.parquet(f"{out}/impressions")
    train = rows.where("train")
    shared = np.zeros(IMPRESSIONS_SPEC.dimension)
    if not train.isEmpty():
        shared = fit_impressions(train, PREDICT_PARAMS).dense_weights(IMPRESSIONS_SPEC.dimension)
    return compare_site_models(rows, shared, out)
