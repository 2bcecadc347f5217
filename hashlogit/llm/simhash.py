"""SimHash near-duplicates: fingerprints joined with themselves over a binary trie."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlogit.llm.components import connected_components, merge_labels
from hashlogit.llm.tables import staged
from hashlogit.session import read_table

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
#: Node pairs that one step of the traversal expands together.
PAIRS_AT_ONCE = 1 << 20
#: Fingerprints that a task holds before it joins the tries it has read to the end.
TOGETHER = 1 << 20


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, repeats counted.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. Fewer words than a shingle needs form one shingle; no words give 0.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
    ends = np.cumsum(sizes) - 1
    starts = (ends - sizes + 1)[: max(1, len(tokens) - words + 1)].tolist()
    ends = ends[min(words, len(tokens)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, simhash)`` with the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "simhash": pa.array(marks.view(np.int64))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, simhash long")


def trie_pairs(keys: np.ndarray, roots: np.ndarray, depth: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``keys`` (uint64, sorted within each root) that differ in at most ``max_bits`` bits.

    ``roots`` bounds the ranges of keys that share their first ``depth`` bits. A
    trie node is a range of keys; two nodes descend together one bit at a time,
    each crossing costs one bit, and a pair over the budget is dropped with
    everything below it. Two single keys compare their remaining bits at once.
    """
    lo, hi = roots[:-1], roots[1:]
    wide = hi - lo > 1
    stack = [(depth, np.stack([lo, hi, lo, hi, np.zeros_like(lo)])[:, wide])]
    while stack:
        depth, nodes = stack.pop()
        if nodes.shape[1] > PAIRS_AT_ONCE:
            stack += [(depth, nodes[:, i : i + PAIRS_AT_ONCE]) for i in range(0, nodes.shape[1], PAIRS_AT_ONCE)]
            continue
        a, a_end, b, b_end, spent = nodes
        single = (a_end - a == 1) & (b_end - b == 1)
        left, right = a[single], b[single]
        near = np.bitwise_count(keys[left] ^ keys[right]) <= max_bits
        if near.any():
            yield left[near], right[near]
        nodes = nodes[:, ~single]
        if not nodes.shape[1] or depth == 64:
            continue
        a, a_end, b, b_end, spent = nodes
        zeros = _zeros_before(keys, 63 - depth, a, b_end)
        a_mid, b_mid = a + zeros(a_end) - zeros(a), b + zeros(b_end) - zeros(b)
        same = a == b
        below = np.concatenate([
            np.stack([a, a_mid, b, b_mid, spent]),
            np.stack([a_mid, a_end, b_mid, b_end, spent]),
            np.stack([a, a_mid, b_mid, b_end, spent + 1]),
            np.stack([a_mid, a_end, b, b_mid, spent + 1])[:, ~same],
        ], axis=1)
        a, a_end, b, b_end, spent = below
        alive = (a_end > a) & (b_end > b) & (spent <= max_bits) & ~((a == b) & (a_end - a == 1))
        stack.append((depth + 1, below[:, alive]))


def _zeros_before(keys: np.ndarray, bit: int, a: np.ndarray, b_end: np.ndarray):
    """Count of keys with a 0 at ``bit`` before a position, over the span in use."""
    first, last = int(a.min()), int(b_end.max())
    counts = np.zeros(last - first + 1, np.int64)
    np.cumsum((keys[first:last] >> np.uint64(bit)) & np.uint64(1) == 0, out=counts[1:])
    return lambda at: counts[at - first]


def whole_tries(batches: Iterator[pa.RecordBatch], together: int = TOGETHER) -> Iterator[pa.Table]:
    """The rows of ``batches(block, head, ...)``, sorted by these two, as tables of about ``together`` rows that cut no trie."""
    held, size, enough = [], 0, together
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size < enough:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        block, head = table["block"].to_numpy(), table["head"].to_numpy()
        last = int(np.argmax((block == block[-1]) & (head == head[-1])))
        if last:
            yield table.slice(0, last)
        held, size = table.slice(last).to_batches(), size - last
        enough = max(together, 2 * size)
    if size:
        yield pa.Table.from_batches(held)


def near_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all ``marks(id, simhash)`` within ``max_bits`` bits.

    ``simhash`` is unique. The 64 bits are cut into ``max_bits + 1`` blocks: two
    fingerprints within the budget agree on one of them, so each fingerprint goes
    to one trie per block, whose first bits must match. Tries are dealt out by that
    block and joined with themselves, a bounded number at a time; each task returns a
    spanning forest of the links it found, never the pairs of a group.
    """
    blocks = max_bits + 1
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    turned = []
    for start, end in zip(cuts, cuts[1:]):
        key = F.col("simhash")
        if start:
            key = F.shiftleft(key, start).bitwiseOR(F.shiftrightunsigned(key, 64 - start))
        head = F.shiftrightunsigned(key, 64 - (end - start))
        turned.append(F.struct(F.lit(len(turned)).alias("block"), key.alias("key"), head.alias("head")))
    widths = [cuts[k + 1] - cuts[k] for k in range(blocks)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tries(batches):
            ids, block, head = (table[c].to_numpy() for c in ("id", "block", "head"))
            keys = table["key"].to_numpy().view(np.uint64)
            label = np.arange(len(ids))
            for k in range(blocks):
                start, end = np.searchsorted(block, [k, k + 1])
                if start == end:
                    continue
                roots = np.concatenate([[0], np.flatnonzero(np.diff(head[start:end])) + 1, [end - start]])
                for a, b in trie_pairs(keys[start:end], roots, widths[k], max_bits):
                    merge_labels(label, a + start, b + start)
            linked = label != np.arange(len(ids))
            yield pa.record_batch({"a": ids[linked], "b": ids[label[linked]]})

    # keys of one trie share their first bit, so their signed order is that of their bits
    dealt = (
        marks.select("id", F.explode(F.array(*turned)).alias("t")).select("id", "t.*")
        .repartition("block", "head").sortWithinPartitions("block", "head", "key")
    )
    return dealt.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, simhash, component_id)``: documents whose fingerprints connect within ``max_bits`` bits.

    Copies share a fingerprint and are reduced to their smallest id before the
    join. Null and empty texts have fingerprint 0, which links like any other. A
    repeated row returns once per copy; rows without a ``doc_id`` are left out.
    """
    marks = staged(fingerprints(docs.where("doc_id is not null"), words), "simhash")
    first = marks.groupBy("simhash").agg(F.min("doc_id").alias("id"))
    found = connected_components(near_links(first, max_bits))
    groups = first.join(found, "id", "left").select("simhash", F.coalesce("component_id", "id").alias("component_id"))
    return marks.join(groups, "simhash").select("doc_id", "simhash", "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group every document with its near copies: fingerprint in hex and the group's smallest id."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
