"""Session-level helpers: checkpoint folder, output folders and table loading.

Iterative jobs cut their lineage by writing state into the checkpoint folder that
the cluster names in ``spark.checkpoint.dir``. A local session without that
setting gets a fresh scratch folder; a cluster session without it is refused,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Partitions of a raw log for each core of the cluster.
PARTS_PER_CORE = 3

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.hashlogit.outputDir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; iterative jobs need a shared folder for their state"
            )
        configured = tempfile.mkdtemp(prefix="hashlogit-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's written tables.

    The root is ``spark.hashlogit.outputDir`` when set, otherwise a folder next to
    the checkpoint data, so outputs land on shared storage too.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/outputs"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run has written itself and no longer needs."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table of raw log lines and deal its rows evenly over all cores.

    One task reads a whole row group of a Parquet file, up to a million lines. Parsing and hashing
    a line costs far more than moving it, so lines are moved before that work.
    """
    return read_table(spark, root, name).repartition(PARTS_PER_CORE * spark.sparkContext.defaultParallelism, "line_id")
