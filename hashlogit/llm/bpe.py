"""Byte-level BPE encoding and decoding with a compiled lexicon of frequent words.

Frequent words of the corpus are encoded once and compiled into a minimal acyclic
transducer: words share prefixes and suffixes, and the numbers on a word's edges
add up to its position in the table of outputs. The file is shipped to every
executor and memory-mapped there. Any other word is merged pair by pair, so the
ids always equal those of the tokenizers library.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import uuid
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hashlogit.llm.tables import extended
from hashlogit.session import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Words in the lexicon: the most frequent of the corpus.
LEXICON_WORDS = 50_000
#: A word enters the count if it makes up this share of some task's words. A word
#: with this share of the whole corpus has it in at least one task, so none is missed.
MIN_SHARE = 2e-6
#: Characters and rows encoded together, and merged words that a worker remembers. They bound its memory.
CHARS_AT_ONCE, ROWS_AT_ONCE, REMEMBERED = 1_000_000, 500, 500_000

_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c != " "]
_ASCII_SPACES = [c for c in _SPACES if c.isascii()]
_CUT = re.compile(r"(?<=\S)(?= \S)")
#: How a byte-level tokenizer splits text before merging: contractions, letters, digits, other signs, white space.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words_of(text: str) -> list[str]:
    """Cut a text where a single space stands between two other characters.

    A byte-level tokenizer never joins text across such a place, so each piece (a
    word with the space before it) can be encoded on its own.
    """
    spaces = [c for c in (_ASCII_SPACES if text.isascii() else _SPACES) if c in text]
    if "\0" in text or "  " in text or text[:1] == " " or text[-1:] == " " or any(c + " " in text or " " + c in text for c in spaces):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").split("\0") if text else []


class Lexicon:
    """A minimal acyclic transducer from words (bytes) to sequences of token ids."""

    def __init__(self, data: np.ndarray):
        """``data``: the int32 contents of a compiled file, memory-mapped or not."""
        ends = 3 + np.cumsum([data[0], data[0], data[0], data[1], data[2]])
        self.edges, self.targets, self.skips, self.ends, self.ids = np.split(data[3 : ends[-1]], ends[:-1] - 3)

    @staticmethod
    def compile(outputs: dict[bytes, list[int]]) -> np.ndarray:
        """Build the automaton from sorted words, merging each finished state with an equal one.

        An edge is stored as ``state * 257 + symbol``; symbol 256 ends a word. Its
        skip number counts the words that leave the state before it: the word that
        ends there, then those by smaller symbols.
        """
        known: dict[tuple, int] = {}
        sizes: list[int] = []
        path: list[list[tuple[int, int]]] = [[]]

        def close(depth: int, word: bytes) -> None:
            while len(path) > depth + 1:
                state = tuple(path.pop())
                if state not in known:
                    known[state] = len(sizes)
                    sizes.append(sum(1 if symbol == 256 else sizes[to] for symbol, to in state))
                path[-1].append((word[len(path) - 1], known[state]))

        last = b""
        ordered = sorted(outputs)
        for word in ordered:
            shared = len(os.path.commonprefix([last, word]))
            close(shared, last)
            path.extend([] for _ in range(len(word) - shared))
            path[-1].append((256, -1))
            last = word
        close(0, last)
        root = tuple(path[0])
        known[root] = start = len(sizes)
        edges, targets, skips = [], [], []
        for state, number in known.items():
            skip = 0
            for symbol, to in state:
                edges.append((number - start) % (start + 1) * 257 + symbol)
                targets.append((to - start) % (start + 1))
                skips.append(skip)
                skip += 1 if symbol == 256 else sizes[to]
        order = np.argsort(np.array(edges, np.int64))
        ids = [outputs[w] for w in ordered]
        table = [np.array(x, np.int64)[order] for x in (edges, targets, skips)]
        table += [np.cumsum([0, *map(len, ids)]), np.array([*chain.from_iterable(ids)], np.int64)]
        return np.concatenate([[len(edges), len(ids) + 1, len(table[-1])], *table]).astype(np.int32)

    def find(self, words: list[bytes]) -> np.ndarray:
        """Position of each word in the table of outputs, or -1. All words walk together."""
        found = np.full(len(words), -1, np.int64)
        if not len(self.edges) or not words:
            return found
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words) + b"\0", np.uint8).astype(np.int32)
        starts = np.cumsum(sizes) - sizes
        who, state, rank = np.arange(len(words)), np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        step = 0
        while len(who):
            over = sizes[who] == step
            edge = state * 257 + np.where(over, 256, text[np.where(over, 0, starts[who] + step)])
            at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            hit = self.edges[at] == edge
            rank = rank + self.skips[at]
            found[who[hit & over]] = rank[hit & over]
            on = hit & ~over
            who, state, rank = who[on], self.targets[at[on]].astype(np.int64), rank[on]
            step += 1
        return found

    def output(self, position: int) -> np.ndarray:
        return self.ids[self.ends[position] : self.ends[position + 1]]


class _Merged(dict):
    """Ids of words as bytes; a word that is missing is merged when it is looked up."""

    def __init__(self, merge: Callable[[str], bytes]):
        super().__init__()
        self.merge = merge

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.merge(word)
        return ids


class Codec:
    """Encodes and decodes texts in a worker, the same as the tokenizers library.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer whose merges are
    listed in the order of their ids; others are refused.
    """

    def __init__(self, tokenizer: str, lexicon: Lexicon | None = None):
        self.whole = Tokenizer.from_str(tokenizer)
        self.added = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.pieces = _token_bytes(self.whole)
        vocabulary = self.whole.get_vocab(with_added_tokens=False)
        merges = [m.split(" ") if isinstance(m, str) else m for m in json.loads(tokenizer)["model"]["merges"]]
        order = [vocabulary[a + b] for a, b in merges]
        if order != sorted(order):
            raise ValueError("the tokenizer's ids do not follow the order of its merges")
        ranks = {self.pieces[i]: i for w, i in vocabulary.items() if w not in self.added}
        self.merged = tiktoken.Encoding("merges", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.lexicon = lexicon
        self.remembered = _Merged(self._merge)

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Token ids of each text, null as empty, without special tokens around it."""
        texts, out, at = list(texts), [], 0
        while at < len(texts):
            docs, size = [], 0
            while at < len(texts) and (not docs or size < CHARS_AT_ONCE):
                docs.append(words_of(texts[at] or ""))
                size += len(texts[at] or "")
                at += 1
            if len(self.remembered) > REMEMBERED:
                self.remembered.clear()
            if self.lexicon:
                self._look_up([w for w in {*chain.from_iterable(docs)} if w not in self.remembered])
            out += [np.frombuffer(b"".join(map(self.remembered.__getitem__, words)), np.int32) for words in docs]
        return out

    def _look_up(self, words: list[str]) -> None:
        places = self.lexicon.find([w.encode() for w in words]).tolist()
        self.remembered.update((w, self.lexicon.output(p).tobytes()) for w, p in zip(words, places) if p >= 0)

    def _merge(self, word: str) -> bytes:
        for token in self.added:
            if token in word:
                return array("i", self.whole.encode(word, add_special_tokens=False).ids).tobytes()
        return array("i", self.merged.encode_ordinary(word)).tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def worker_codec(tokenizer: str, lexicon: str | None = None) -> Codec:
    """One codec for all tasks of a worker process, so that merged words stay remembered."""
    return Codec(tokenizer, Lexicon(np.memmap(SparkFiles.get(lexicon), np.int32, "r")) if lexicon else None)


def _token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Bytes of every token. The vocabulary writes printable Latin-1 bytes as themselves, the rest from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    pieces = [b""] * (max(tokenizer.get_vocab().values(), default=-1) + 1)
    for token, number in tokenizer.get_vocab().items():
        pieces[number] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    return pieces


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS, min_share: float = MIN_SHARE) -> list[str]:
    """The most frequent words of all texts, most frequent first, ties in code point order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = Counter(), 0
        for batch in batches:
            for text in batch["text"]:
                words = words_of(text.as_py() or "")
                counts.update(words)
                total += len(words)
            if len(counts) > 2 * REMEMBERED:
                yield rows(counts, total)
                counts, total = Counter(), 0
        yield rows(counts, total)

    def rows(counts: Counter, total: int) -> pa.RecordBatch:
        kept = {w: n for w, n in counts.items() if n > 1 and n >= min_share * total}
        return pa.record_batch({"word": pa.array(kept.keys(), pa.string()), "n": pa.array(kept.values(), pa.int64())})

    found = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in found.orderBy(F.desc("n"), "word").limit(limit).collect()]


def ship_lexicon(spark: SparkSession, words: list[str], tokenizer: str) -> str:
    """Compile ``words`` and send the file to every executor, later ones included; returns its name."""
    codec = Codec(tokenizer)
    outputs = {w.encode(): ids.tolist() for w, ids in zip(words, codec.encode(words))}
    path = os.path.join(tempfile.mkdtemp(prefix="hashlogit-lexicon-"), f"lexicon-{uuid.uuid4().hex}.bin")
    Lexicon.compile(outputs).tofile(path)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(docs: DataFrame, tokenizer: str, lexicon: str | None = None, decoded: str | None = None) -> DataFrame:
    """Add ``token_ids`` (array of int) to ``docs``; a column of that name is replaced.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer, ``lexicon`` a name
    from :func:`ship_lexicon`. With ``decoded`` the ids are also decoded again, into
    a column of that name. Null and empty texts give no ids and an empty text.
    """
    names = ["token_ids", decoded] if decoded else ["token_ids"]
    kept = docs.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(tokenizer, lexicon)
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, len(b), ROWS_AT_ONCE)):
            ids = codec.encode(batch["text"].to_pylist())
            ends = np.cumsum([0, *map(len, ids)])
            flat = np.concatenate([np.zeros(0, np.int32), *ids])
            columns = [*batch.columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))]
            if decoded:
                columns.append(pa.array(map(codec.decode, ids), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *names])

    return kept.mapInArrow(run, extended(kept, "token_ids array<int>" + f", `{decoded}` string" * bool(decoded)))


def decode_documents(tokens: DataFrame, tokenizer: str, column: str = "text") -> DataFrame:
    """Add the text of ``token_ids`` as ``column``, replacing one of that name; null ids give an empty text."""
    kept = tokens.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(tokenizer)
        for batch in batches:
            texts = [codec.decode(np.array(ids.as_py() or [], np.int64)) for ids in batch["token_ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, column])

    return kept.mapInArrow(run, extended(kept, f"`{column}` string"))


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """JSON text of a tokenizer in ``folder`` (default: the TOKENIZER_DIR environment variable)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every text; count and digest the ids and digest the decoded text."""
    lexicon = ship_lexicon(docs.sparkSession, frequent_words(docs), tokenizer)
    both = encode_documents(docs.select("doc_id", "text"), tokenizer, lexicon, decoded="decoded")
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def encode_and_decode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return round_trip_digests(read_table(spark, root, "documents"), read_tokenizer())
