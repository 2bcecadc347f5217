"""Weight tables that are replaced as a whole while others read them.

Each version is a folder of its own. A version is served from the moment its mark exists, which is
set after all its files are there, so a reader sees the old weights or the new ones and never a mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _marks(spark: SparkSession, table: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/_published")
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def published_versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the versions that readers may use, in ascending order."""
    files, folder = _marks(spark, table)
    return sorted(int(f.getPath().getName()) for f in files.listStatus(folder)) if files.exists(folder) else []


def publish_weights(weights: DataFrame, table: str, version: int) -> None:
    """Serve ``weights`` as a new version; earlier versions stay for readers that began with them.

    A version that is already served stays as it is, so a repeated call does no harm. What a
    failed call left of an unserved version is replaced.
    """
    spark = weights.sparkSession
    if version in published_versions(spark, table):
        return
    weights.write.mode("overwrite").parquet(f"{table}/version={version}")
    files, folder = _marks(spark, table)
    files.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, str(version))).close()


def published_weights(spark: SparkSession, table: str) -> tuple[DataFrame, int]:
    """The newest served version of a weight table, and its number."""
    versions = published_versions(spark, table)
    if not versions:
        raise ValueError(f"no weights were published to {table}")
    return spark.read.parquet(f"{table}/version={versions[-1]}"), versions[-1]
