"""Hashed byte n-grams of whole texts."""

from __future__ import annotations

import numpy as np


def gram_buckets(text: str | None, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Bucket (below ``2 ** bits``) of each n-gram of the text's UTF-8 bytes, A-Z in lower case.

    The text stands between two spaces, so words at its ends look like all others.
    """
    data = np.frombuffer(b" " + (text or "").encode().lower() + b" ", np.uint8).astype(np.uint32)
    out, state = [], np.zeros(len(data) + 1, np.uint32)
    for size in range(1, max(sizes) + 1):
        if size > len(data):
            break
        state = state[: len(data) - size + 1] * np.uint32(0x01000193) + data[size - 1 :]
        if size in sizes:
            mixed = state ^ (state >> np.uint32(15))
            out.append((mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits))
    return np.concatenate([np.zeros(0, np.uint32), *out]).astype(np.int32)


class Distinct:
    """Keeps one of each bucket, without sorting and without clearing a table between texts."""

    def __init__(self, bits: int):
        self.last = np.zeros(1 << bits, np.int32)

    def __call__(self, buckets: np.ndarray) -> np.ndarray:
        order = np.arange(len(buckets), dtype=np.int32)
        self.last[buckets] = order
        return buckets[self.last[buckets] == order]
