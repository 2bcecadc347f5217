"""SHA-256 of ordered groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashlogit.llm.tables import staged

#: Bytes joined in one row before the next one begins.
CHUNK = 1 << 20


def ordered_digests(rows: DataFrame, keys: list[str], order: list[str], piece: Column, separator: str) -> DataFrame:
    """``(keys, sha256)``: lowercase digest of each group's pieces, joined by ``separator`` in ``order``.

    ``piece`` is text; null counts as empty. The keys must not be null. Rows are ranged over
    tasks by keys and order. A group that lies within one task is digested there; one that
    reaches over several is first joined into large chunks, so that the last step, which has to
    read a group's bytes one after another, gets few rows and holds one of them at a time.
    """
    glue, names = separator.encode(), [f"k{i}" for i in range(len(keys))]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, seq, done, first = None, [], 0, [], True
        size = 0

        def row(digest: bool) -> dict:
            body = glue.join(held)
            return dict(zip(names, key)) | {"seq": seq, "chunk": None if digest else body, "sha256": hashlib.sha256(body).hexdigest() if digest else None}

        for batch in batches:
            for *now, text in zip(*(column.to_pylist() for column in batch.columns)):
                if now != key:
                    if key is not None:
                        done.append(row(digest=not first and seq == 0))
                        first = False
                    key, held, seq, size = now, [], 0, 0
                elif size >= CHUNK:
                    done.append(row(digest=False))
                    held, seq, size = [], seq + 1, 0
                held.append(text.encode())
                size += len(held[-1])
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if key is not None:
            yield pa.RecordBatch.from_pylist([row(digest=False)], schema)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            for *now, chunk in zip(*(column.to_pylist() for column in batch.columns)):
                if now != key:
                    if key is not None:
                        yield found(key, state)
                    key, state = now, hashlib.sha256(chunk)
                else:
                    state.update(glue)
                    state.update(chunk)
        if key is not None:
            yield found(key, state)

    def found(key: list, state) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(names, key)) | {"sha256": state.hexdigest()}], ends)

    keyed = rows.select(*(F.col(k).cast("long").alias(n) for k, n in zip(keys, names)), *(F.col(o).alias(f"o{i}") for i, o in enumerate(order)), F.coalesce(piece, F.lit("")).alias("piece"))
    by = [*names, *(f"o{i}" for i in range(len(order)))]
    ends = pa.schema([*((n, pa.int64()) for n in names), ("sha256", pa.string())])
    schema = pa.schema([*((n, pa.int64()) for n in names), ("seq", pa.int64()), ("chunk", pa.binary()), ("sha256", pa.string())])
    longs = ", ".join(f"{n} long" for n in names)
    packed = (
        keyed.repartitionByRange(*by).sortWithinPartitions(*by).select(*names, "piece")
        .mapInArrow(pack, f"{longs}, seq long, chunk binary, sha256 string").withColumn("part", F.spark_partition_id())
    )
    packed = staged(packed, "digests")
    open_groups = packed.where("sha256 is null").repartition(*names).sortWithinPartitions(*names, "part", "seq")
    last = open_groups.select(*names, "chunk").mapInArrow(finish, f"{longs}, sha256 string")
    return packed.where("sha256 is not null").select(*names, "sha256").union(last).toDF(*keys, "sha256")
