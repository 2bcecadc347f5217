"""Token ids on disk as wavelet matrices: one compressed, searchable row per shard.

A wavelet matrix stores the ids bit by bit, from the highest. After each bit the ids
are parted into those with a 0 and those with a 1, both in their former order. With
running counts of ones beside the bits, a single id, the number of times an id occurs
before a place and the place of its n-th occurrence are each found in one step per bit,
without unpacking the shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlogit.llm.bpe import read_tokenizer, worker_codec
from hashlogit.session import output_dir, read_table

END_ID = 0
#: A shard closes at the first document end after so many ids.
SHARD_TOKENS = 4_000_000
#: Bytes of bits between two running counts.
BLOCK = 64
SHARD_COLUMNS = (
    "part int, first_token long, doc_ids array<long>, sizes array<long>, n_tokens long, "
    "zeros array<long>, planes array<binary>, ranks array<binary>"
)


class WaveletMatrix:
    """A sequence of ids with access, rank and select on its packed bits."""

    def __init__(self, size: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        """``zeros``: ids with a 0 per bit; ``planes``: packed bits; ``ranks``: ones before each block, as uint32."""
        self.size, self.zeros = size, zeros
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, np.uint32) for r in ranks]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """Matrix of non-negative ids, with as many bits as the largest needs."""
        top = int(ids.max()) if len(ids) else 0
        ids = ids.astype(np.uint16 if top < 1 << 16 else np.uint32)
        zeros, planes, ranks = [], [], []
        for bit in range(top.bit_length() - 1, -1, -1):
            ones = (ids >> bit).astype(np.uint8) & 1
            packed = np.packbits(ones)
            starts = np.arange(0, len(packed), BLOCK)
            counts = np.add.reduceat(np.bitwise_count(packed), starts, dtype=np.uint32)
            ones = ones.view(bool)
            low = ids[~ones]
            zeros.append(len(low))
            planes.append(packed.tobytes())
            ranks.append((np.cumsum(counts, dtype=np.uint32) - counts).tobytes())
            ids = np.concatenate([low, ids[ones]])
        return cls(len(ids), zeros, planes, ranks)

    def _ones(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a bit plane."""
        if at >= self.size:
            return self.size - self.zeros[level]
        block, plane = at // 8 // BLOCK, self.planes[level]
        whole = int(np.bitwise_count(plane[block * BLOCK : at // 8]).sum())
        return int(self.ranks[level][block]) + whole + (int(plane[at // 8]) >> (8 - at % 8)).bit_count()

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at // 8]) >> (7 - at % 8) & 1

    def access(self, at: int) -> int:
        """The id at position ``at``."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, at), self._ones(level, at)
            at = zeros + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _span(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` stand below the last bit."""
        if token < 0 or token >> len(self.zeros):
            return 0, 0
        start = 0
        for level, zeros in enumerate(self.zeros):
            one = token >> (len(self.zeros) - 1 - level) & 1
            low, high = self._ones(level, start), self._ones(level, end)
            start, end = (zeros + low, zeros + high) if one else (start - low, end - high)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end`` (default: at all)."""
        start, stop = self._span(token, self.size if end is None else min(end, self.size))
        return stop - start

    def find(self, token: int, nth: int = 0) -> int:
        """Position of occurrence ``nth`` (from 0) of ``token``, or -1."""
        if not 0 <= nth < self.count(token):
            return -1
        low, high = 0, self.size
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(token, middle) > nth else (middle, high)
        return low

    def tokens(self) -> np.ndarray:
        """All ids in order, undoing the parting from the last bit up."""
        ids = np.zeros(self.size, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for shift, (zeros, plane) in enumerate(zip(self.zeros[::-1], self.planes[::-1])):
            ones = np.unpackbits(plane, count=self.size).view(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | ids.dtype.type(1 << shift)
            ids = above
        return ids


def write_token_shards(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``docs(doc_id, text)`` and write the ids in ascending ``doc_id`` order to ``path``.

    Every document, null and empty ones too, ends with ``end_id``. Documents are ranged
    over tasks by id; a task writes one file and cuts it into shards at document ends,
    so its memory does not grow with the corpus. Rows that share an id stand together,
    in the order of their text's hash; null ids come first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, part = worker_codec(tokenizer), TaskContext.get().partitionId()
        first, doc_ids, parts, total = 0, [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), codec.encode(batch["text"].to_pylist())):
                doc_ids.append(doc_id)
                parts.append(np.append(ids, np.int32(end_id)))
                total += len(ids) + 1
                if total >= SHARD_TOKENS:
                    yield shard(part, first, doc_ids, parts)
                    first, doc_ids, parts, total = first + total, [], [], 0
        if doc_ids:
            yield shard(part, first, doc_ids, parts)

    def shard(part: int, first: int, doc_ids: list, parts: list[np.ndarray]) -> pa.RecordBatch:
        matrix = WaveletMatrix.build(np.concatenate(parts))
        return pa.RecordBatch.from_pylist([{
            "part": part, "first_token": first, "doc_ids": doc_ids, "sizes": [len(p) for p in parts], "n_tokens": matrix.size,
            "zeros": matrix.zeros, "planes": [p.tobytes() for p in matrix.planes], "ranks": [r.tobytes() for r in matrix.ranks],
        }], schema)

    schema = pa.schema([
        ("part", pa.int32()), ("first_token", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
        ("n_tokens", pa.int64()), ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary())),
    ])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(run, SHARD_COLUMNS).write.option("compression", "zstd").parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents back: ``(doc_id, start, n_tokens, ids_crc32)``.

    ``start`` counts the ids of all documents before; the checksum is over the
    document's ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"]).tokens().astype("<u4")
                ends = np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                checks = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.record_batch({
                    "part": pa.array([row["part"]] * len(ends), pa.int32()), "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": starts + row["first_token"], "n_tokens": ends - starts, "ids_crc32": pa.array(checks, pa.int64()),
                })

    shards = spark.read.schema(SHARD_COLUMNS).parquet(path)
    sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()  # one row per written file
    before, offsets = 0, []
    for part, n in sizes:
        offsets.append((part, before))
        before += n
    found = shards.mapInArrow(run, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    base = spark.createDataFrame(offsets, "part int, before long")
    return found.join(F.broadcast(base), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def write_and_read_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to a token file and list the documents found in it."""
    path = output_dir(spark, "tokens")
    write_token_shards(read_table(spark, root, "documents"), read_tokenizer(), path)
    return read_token_shards(spark, path)
