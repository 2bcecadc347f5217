"""Hidden Markov language model: log-probability of whole texts.

States emit symbols. Each frequent word is a symbol of its own; the others share the
symbol of their ending, and a word's share of its symbol follows its corpus count. So
every word of the corpus has its own probability.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlogit.llm.tables import extended, staged
from hashlogit.session import read_table

STATES, ROUNDS = 8, 5
#: Words with this share of all tokens have a symbol of their own, so there are never more than 50,000.
OWN_SHARE = 2e-5
#: Symbols for the endings of all other words.
ENDINGS = 256
#: Words whose counts travel with the tasks, besides those with a symbol. Counts of all others are joined.
FREQUENT = 100_000
#: Added to every count, and to one word that the corpus lacks.
ALPHA = 0.1
#: The mark that ends each text. It holds white space, so no word equals it.
END = b"\n"
#: Training takes longer texts in pieces of this length, which pass on what they know. Tokens handled together.
PIECE, TOGETHER = 1024, 150_000
#: Steps after which products of probabilities are scaled back to 1.
RESCALED = 16
#: Distinct words that a task counts before it passes them on, and texts it encodes at once.
COUNTED, TEXTS = 250_000, 500


def tokens_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text with A-Z in lower case, then the end mark. Only ASCII white space separates."""
    words = (text or b"").lower().split()
    words.append(END)
    return words


def count_tokens(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts; each task counts its own rows first, a bounded number of words at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                counts.update(tokens_of(text.as_py()))
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


@dataclass
class Vocabulary:
    """Counts of the training tokens, as far as every task needs them."""

    tokens: int
    distinct: int
    own: int
    frequent: dict[bytes, int]
    counts: np.ndarray
    ending_mass: np.ndarray

    @classmethod
    def of(cls, counted: DataFrame) -> Vocabulary:
        """From ``counted(word, n)``. The end mark always has a symbol; ties go to the smaller word."""
        tokens, distinct = counted.agg(F.sum("n"), F.count("*")).first()
        own = 1 + counted.where((F.col("n") >= OWN_SHARE * (tokens or 0)) & (F.col("word") != END)).count()
        rows = counted.orderBy((F.col("word") != END).cast("int"), F.desc("n"), "word").limit(max(FREQUENT, own)).collect()
        words = [bytes(r.word) for r in rows] or [END]
        counts = np.array([r.n for r in rows] or [0], float)
        ending = F.crc32(F.expr("substring(word, -2, 2)")) % ENDINGS
        mass = np.full(ENDINGS, ALPHA)
        for at, total in counted.groupBy(ending).agg(F.sum(F.col("n") + F.lit(ALPHA))).collect():
            mass[at] += total
        for word, n in zip(words[:own], counts[:own]):
            mass[_ending(word)] -= n + ALPHA
        return cls(tokens or 0, distinct, min(own, len(words)), {w: i for i, w in enumerate(words)}, counts, np.maximum(mass, ALPHA))


def encode_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a text's ``symbols``, the sums that need only frequent words, and its ``rare`` words; drops ``text``.

    ``known`` counts tokens seen in training, ``count_log`` sums the log10 of smoothed
    counts, ``share_log`` that of each word's share of its symbol, both without rare words' counts.
    """
    place, own = vocabulary.frequent, vocabulary.own
    logs = np.log10(vocabulary.counts + ALPHA)
    mass_logs = np.log10(vocabulary.ending_mass)
    symbol = np.arange(len(place))
    symbol[own:] = [own + _ending(w) for w in list(place)[own:]]
    share = np.where(symbol < own, 0, logs - mass_logs[np.maximum(symbol - own, 0)])
    seen = vocabulary.counts > 0
    kept = docs.drop("text")
    names = kept.columns
    made = {"symbols": pa.list_(pa.int32()), "known": pa.int64(), "count_log": pa.float64(), "share_log": pa.float64(), "rare": pa.list_(pa.binary())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, len(b), TEXTS)):
            out = []
            for text in batch["text"].cast(pa.binary()):
                words = tokens_of(text.as_py())
                codes = np.fromiter(map(place.get, words, repeat(-1)), int, len(words))
                strange = np.flatnonzero(codes < 0)
                rare = [words[i] for i in strange.tolist()]
                endings = np.array([_ending(w) for w in rare], int)
                symbols = symbol[codes]
                symbols[strange] = own + endings
                common = codes[codes >= 0]
                out.append((symbols.astype(np.int32), int(seen[common].sum()), logs[common].sum(), share[common].sum() - mass_logs[endings].sum(), rare))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out) if out else [[]] * 5, made.values())]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *columns], [*names, *made])

    schema = extended(kept, "symbols array<int>, known long, count_log double, share_log double, rare array<binary>")
    return docs.select(*names, "text").mapInArrow(run, schema)


@dataclass
class Model:
    """Start, transition (from, to) and emission (symbol, state) probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def initial(cls, symbols: int, seed: int = 11) -> Model:
        """States that tend to stay and that differ by a seeded factor for each symbol."""
        random = np.random.default_rng(seed)
        emit = random.uniform(0.5, 1.5, (symbols, STATES))
        move = np.full((STATES, STATES), 0.1 / (STATES - 1))
        np.fill_diagonal(move, 0.9)
        return cls(np.full(STATES, 1 / STATES), move, emit / emit.sum(0))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Model:
        """Rates of the expected counts: a row of starts, a row of moves from each state, then a row for each symbol."""
        start, move, emit = np.split(counts + 0.01, [1, 1 + STATES])
        return cls(start[0] / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    def log_probabilities(self, sequences: list[np.ndarray]) -> np.ndarray:
        """log10 probability of each whole sequence, by the scaled forward recursion.

        All sequences advance together, the longest first, so that those still running
        are always the first rows.
        """
        order = np.argsort([-len(s) for s in sequences], kind="stable")
        sizes = np.array([len(sequences[i]) for i in order])
        flat, starts = np.concatenate([sequences[i] for i in order]), np.cumsum(sizes) - sizes
        total, ones = np.zeros(len(sizes)), np.ones(STATES)
        ahead = np.broadcast_to(self.start, (len(sizes), STATES))
        running = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
        for step, n in enumerate(running.tolist()):
            alpha = ahead[:n] * self.emit.take(flat[starts[:n] + step], 0)
            scale = alpha @ ones
            total[:n] += np.log10(scale)
            ahead = (alpha / scale[:, None]) @ self.move
        out = np.zeros(len(sizes))
        out[order] = total
        return out

    def messages(self, chains: list[list[np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each piece of each chain: the states expected before its first symbol, and how well each last state explains the rest.

        A piece is first run from every state it may begin in, all pieces together. These
        results then connect the pieces of a chain from both sides, so nothing is lost between them.
        """
        pieces = [piece for chain in chains for piece in chain]
        order = np.argsort([-len(p) for p in pieces], kind="stable")
        sizes = np.array([len(pieces[i]) for i in order])
        live = np.arange(sizes[0])[:, None] < sizes
        symbols = np.zeros(live.shape, np.int32)
        symbols.T[live.T] = np.concatenate([pieces[i] for i in order])
        running = live.sum(1).tolist()
        through = np.eye(STATES) * self.emit[symbols[0]][:, None, :]
        for step in range(1, len(symbols)):
            n = running[step]
            moved = (through[:n].reshape(-1, STATES) @ self.move).reshape(n, STATES, STATES)
            np.multiply(moved, self.emit.take(symbols[step, :n], 0)[:, None, :], out=through[:n])
            if step % RESCALED == 0:
                through[:n] /= through[:n].max((1, 2), keepdims=True)
        placed = np.empty_like(through)
        placed[order] = through
        at = 0
        for chain in chains:
            passes, at = placed[at : at + len(chain)], at + len(chain)
            before, after = [self.start], [np.ones(STATES)]
            for passed in passes[:-1]:
                ahead = before[-1] @ passed @ self.move
                before.append(ahead / ahead.sum())
            for passed in passes[:0:-1]:
                back = self.move @ (passed @ after[-1])
                after.append(back / back.sum())
            yield from zip(before, after[::-1])

    def expected_counts(self, texts: list[np.ndarray]) -> np.ndarray:
        """Expected starts, moves and emissions over the texts, by the forward-backward recursion.

        Long texts are taken in pieces. All pieces advance together, the longest first. Rows of the
        same step lie together, without padding. The recursion runs in single precision, as every
        step is rescaled; counts are added up in double.
        """
        start, move, emit = (p.astype(np.float32) for p in (self.start, self.move, self.emit))
        chains = [[text[at : at + PIECE] for at in range(0, len(text), PIECE)] for text in texts]
        pieces = [piece for chain in chains for piece in chain]
        first = np.cumsum([0, *map(len, chains)])[:-1]
        entry, later = np.tile(start, (len(pieces), 1)), np.ones((len(pieces), STATES), np.float32)
        long = [i for i, chain in enumerate(chains) if len(chain) > 1]
        if long:
            cut = [at for i in long for at in range(first[i], first[i] + len(chains[i]))]
            entry[cut], later[cut] = map(np.array, zip(*self.messages([chains[i] for i in long])))
        order = np.argsort([-len(p) for p in pieces], kind="stable")
        place = np.argsort(order)
        sizes = np.array([len(pieces[i]) for i in order])
        width = len(pieces)
        padded = np.zeros((sizes[0], width), np.int32)
        live = np.arange(sizes[0])[:, None] < sizes
        padded.T[live.T] = np.concatenate([pieces[i] for i in order])
        symbols = padded[live].astype(np.int64)
        ends = np.cumsum(live.sum(1))
        begins = np.concatenate([[0], ends[:-1]])
        last = begins[sizes - 1] + np.arange(width)
        steps = [slice(*step) for step in zip(begins.tolist(), ends.tolist())]
        emitted = emit.take(symbols, 0)
        forward, inverse = np.empty_like(emitted), np.empty((len(symbols), 1), np.float32)
        ahead, ones = entry[order], np.ones((STATES, 1), np.float32)
        for step in steps:
            alpha = np.multiply(ahead[: step.stop - step.start], emitted[step], out=forward[step])
            alpha *= np.divide(1, alpha @ ones, out=inverse[step])
            ahead = alpha @ move
        emitted *= inverse
        # going back, ``emitted`` becomes the emission and all that follows it, and ``forward`` the posterior
        closing = forward[last]
        after = later[order] / (closing * later[order]).sum(1, keepdims=True)
        moves, back = np.zeros((STATES, STATES)), np.ascontiguousarray(move.T)
        for at in range(len(steps) - 1, -1, -1):
            step = steps[at]
            n = step.stop - step.start
            following = emitted[step]
            following *= after[:n]
            if at:
                before = steps[at - 1].start
                moves += forward[before : before + n].T @ following
            forward[step] *= after[:n]
            np.matmul(following, back, out=after[:n])
        begun = np.zeros(width, bool)
        begun[first] = True
        joined = np.flatnonzero(~begun)  # pieces that go on from the one before
        moves += closing[place[joined - 1]].T @ emitted[place[joined]]
        emissions = np.stack([np.bincount(symbols, forward[:, k], len(self.emit)) for k in range(STATES)], axis=1)
        return np.concatenate([forward[place[first]].sum(0, dtype=float)[None], moves * self.move, emissions])


def train(encoded: DataFrame, symbols: int, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over all ``encoded(symbols)``, numbers below ``symbols``: tasks add up expected counts, Spark sums them by position."""
    model, states = Model.initial(symbols), [f"s{k}" for k in range(STATES)]
    for _ in range(rounds):

        def run(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            counts, held, size = np.zeros((1 + STATES + len(model.emit), STATES)), [], 0
            for batch in batches:
                for symbols in batch["symbols"]:
                    held.append(symbols.values.to_numpy())
                    size += len(held[-1])
                    if size > TOGETHER:
                        counts += model.expected_counts(held)
                        held, size = [], 0
            if held:
                counts += model.expected_counts(held)
            at = np.flatnonzero(counts.any(1))
            yield pa.record_batch({"at": at} | dict(zip(states, counts[at].T.copy())))

        added = encoded.select("symbols").mapInArrow(run, "at long, " + ", ".join(f"{s} double" for s in states))
        summed = added.groupBy("at").agg(*(F.sum(s).alias(s) for s in states)).toArrow()
        counts = np.zeros((1 + STATES + symbols, STATES))
        counts[summed["at"].to_numpy()] = np.column_stack([summed[s].to_numpy() for s in states])
        model = Model.from_counts(counts)
    return model


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` under a model of those where ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``, all
    scores log10 probabilities of the whole text with its end: ``base_score`` under
    independent tokens, ``score`` under the hidden Markov model. Null texts count as
    empty. Without training rows both treat all words alike.
    """
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    counted = staged(count_tokens(docs.where("not held_out")), "counts")
    vocabulary = Vocabulary.of(counted)
    encoded = staged(encode_tokens(docs.withColumn("row", F.monotonically_increasing_id()), vocabulary), "symbols")
    model = train(encoded.where("not held_out"), vocabulary.own + ENDINGS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.log_probabilities([s.values.to_numpy() for s in batch["symbols"]])
            kept = [c for c in batch.schema.names if c != "symbols"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), batch["symbols"].value_lengths().cast(pa.int64()), pa.array(scores)], [*kept, "n_tokens", "state_log"]
            )

    schema = "row long, doc_id long, held_out boolean, known long, count_log double, share_log double, n_tokens long, state_log double"
    scored = encoded.select("row", "doc_id", "held_out", "known", "count_log", "share_log", "symbols").mapInArrow(run, schema)
    rare = encoded.select("row", F.explode("rare").alias("word")).join(counted, "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(ALPHA))).alias("rare_log"), F.count("n").alias("rare_known"))
    every = float(np.log10(vocabulary.tokens + ALPHA * (vocabulary.distinct + 1)))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("count_log") + rare_log - F.col("n_tokens") * every).alias("base_score"),
        (F.col("state_log") + F.col("share_log") + rare_log).alias("score"),
    )


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a tenth, by a checksum of the id, stays out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return score_texts(read_table(spark, root, "documents"), held_out)
