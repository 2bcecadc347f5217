"""Polynomial hash over the UTF-8 bytes of a string.

``poly(text, M)`` starts at 0 and, for each byte ``b``, takes
``(acc * 179 + b) mod M``; the empty string hashes to 0. It places categorical
values into their column's buckets and gives training lines a content id.

The fold takes one byte of all texts of a batch at a time. It takes the remainder only as often as
a signed 64-bit integer needs, which gives the same hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column
from pyspark.sql import functions as F

from hashlogit.spec import HASH_BASE

_MAX_SAFE_MODULUS = (2**63 - 1 - 255) // HASH_BASE


def fold_bytes(texts: pa.Array, modulus: int, base: int) -> pa.Array:
    """The hash of each text; null for null."""
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    lengths = np.diff(ends)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    # longest first, so the texts that still have a byte are always the first ones
    order = np.argsort(-lengths, kind="stable")
    starts, left = ends[:-1][order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    # bytes that a remainder can take on before the next one is due
    room = 1
    while (modulus + 2) * base ** (room + 1) < 2**63:
        room += 1
    folded = np.zeros(len(texts), np.int64)
    for at, n in enumerate(left):
        part = folded[:n]
        if at and at % room == 0:
            part %= modulus
        part *= base
        part += data[starts[:n] + at]
    folded %= modulus
    out = np.empty_like(folded)
    out[order] = folded
    return pa.array(out, mask=texts.is_null().to_numpy(zero_copy_only=False))


def poly_hashes(texts: Column, modulus: int, base: int = HASH_BASE) -> Column:
    """Hash every text of an array column into ``[0, modulus)``; null stays null."""
    if not 0 < modulus <= _MAX_SAFE_MODULUS:
        raise ValueError(f"modulus must lie in (0, {_MAX_SAFE_MODULUS}]")

    def hashes(lists: pa.Array) -> pa.Array:
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        found = pa.ListArray.from_arrays(pa.array(ends), fold_bytes(lists.flatten(), modulus, base))
        return pa.compute.if_else(lists.is_valid(), found, pa.scalar(None, found.type)) if lists.null_count else found

    return F.arrow_udf(hashes, "array<bigint>")(texts)


def poly_hash(text: Column, modulus: int, base: int = HASH_BASE) -> Column:
    """Hash a string column into ``[0, modulus)``; null stays null."""
    return F.get(poly_hashes(F.array(text), modulus, base), 0)
