"""Written intermediate tables, which cut lineage and survive lost executors."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hashlogit.session import output_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and read it back."""
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def portions(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most ``rows`` at a time, so that a task that returns whole texts holds few of its results."""
    return (batch.slice(at, rows) for batch in batches for at in range(0, len(batch), rows))


def extended(df: DataFrame, columns: str) -> StructType:
    """Schema of ``df`` followed by ``columns``, given as DDL."""
    return StructType([*df.schema, *StructType.fromDDL(columns)])
