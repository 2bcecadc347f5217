"""Find secrets in whole texts: by their form, and by how hard a value named as a credential is to guess.

An attacker tries likely things first: common words, dates, repeats and walks over the keyboard. The cost
of a value is the log10 of the guesses for its cheapest split into such spans, with single characters
tried by brute force in between. ``password: summer2024`` is a placeholder or worthless; a value that takes
more than ``HARD`` is reported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlogit.llm.hidden_markov import count_tokens
from hashlogit.session import read_table

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Fewest characters of an assigned value.
ASSIGNED = 12
#: A value named as a credential, whatever characters it has.
NAMED = re.compile(
    r"""(?:passwords?|passwd|passphrase|passcode|pwd|secret|token|api[\x20_-]?key|credentials?)["']?\x20*[:=]\x20*["']?([^\x20\x09-\x0D"'<>]+)""", re.I | re.A
)
#: No text without one of these in lower case has a named value.
HINTS = ("pass", "pwd", "secret", "token", "api", "credential")

#: log10 of the guesses from which a value counts as a secret.
HARD = 10.0
#: Words of the corpus that guesses start from, the most frequent first, and their lengths.
WORDS, SHORTEST, LONGEST = 50_000, 3, 20
CAPITALS = math.log10(2)
#: Days of 200 years, and those years alone.
DATE, YEAR = math.log10(365 * 200), math.log10(200)
DATES = re.compile(r"(?:(?:19|20)\d\d([-/._]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12]\d|3[01])|(?:0?[1-9]|[12]\d|3[01])([-/._]?)(?:0?[1-9]|1[0-2])\2(?:19|20)\d\d)")
YEARS = re.compile(r"(?:19|20)\d\d")
#: Longest part that is repeated, and how often at most, besides as often as it is.
PART, TIMES = 8, 8
KEY_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
SHIFTED = str.maketrans('~!@#$%^&*()_+{}|:"<>?', "`1234567890-=[]\\;',./")
PLACES = {key: (x, y) for y, row in enumerate(KEY_ROWS) for x, key in enumerate(row) if key != " "}
#: Neighbours of a key; each row stands half a key further right.
STEPS = {(1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)}
WALK, LONGEST_WALK = 3, 32


def _by_force(char: str) -> float:
    """log10 of the characters tried for this one."""
    if char.isascii():
        return math.log10(10 if char.isdigit() else 26 if char.isalpha() else 33)
    return 3.0


class GuessCosts:
    """Prices values by the cheapest split into spans that an attacker tries first."""

    def __init__(self, words: list[str]):
        """``words`` in lower case, the most frequent first."""
        self.ranks = {word: rank for rank, word in enumerate(words, 1)}
        self.parts: dict[str, float] = {}

    def cost(self, value: str, enough: float = math.inf) -> float:
        """log10 of the guesses for ``value``; at ``enough`` or more, any lower bound that is enough too."""
        n = len(value)
        repeats = [[0] * (n + 1) for _ in range(PART + 1)]
        for size in range(1, PART + 1):
            for i in range(n - size - 1, -1, -1):
                repeats[size][i] = repeats[size][i + 1] + 1 if value[i] == value[i + size] else 0
        best, furthest = [0.0] + [math.inf] * n, 0
        for at in range(n):
            for end, cost in self.spans(value, at, [run[at] // size + 1 if size else 1 for size, run in enumerate(repeats)]):
                best[end] = min(best[end], best[at] + cost)
                furthest = max(furthest, end)
            if best[at + 1] >= enough and (least := min(best[at + 1 : furthest + 1])) >= enough:
                return least
        return best[n]

    def spans(self, value: str, at: int, times: list[int]) -> Iterator[tuple[int, float]]:
        """``(end, cost)`` of every span from ``at``; the part of each size stands there ``times`` over."""
        yield at + 1, _by_force(value[at])
        for end in range(at + SHORTEST, min(at + LONGEST, len(value)) + 1):
            word = value[at:end].lower()
            if rank := self.ranks.get(word):
                yield end, math.log10(rank) + (CAPITALS if word != value[at:end] else 0)
        if value[at].isdigit():
            if YEARS.match(value, at):
                yield at + 4, YEAR
            for end in range(at + 6, min(at + 10, len(value)) + 1):
                if DATES.fullmatch(value, at, end):
                    yield end, DATE
        for size in range(1, PART + 1):
            if times[size] > 1:
                part = value[at : at + size]
                if part not in self.parts:
                    self.parts[part] = self.cost(part)
                for n in {*range(2, min(times[size], TIMES) + 1), times[size]}:
                    yield at + n * size, self.parts[part] + math.log10(n)
        yield from _walks(value, at)


def _walks(value: str, at: int) -> Iterator[tuple[int, float]]:
    keys, turns, last = value[at : at + LONGEST_WALK].lower().translate(SHIFTED), 0, None
    for end in range(1, len(keys)):
        (x0, y0), (x, y) = PLACES.get(keys[end - 1], (-9, -9)), PLACES.get(keys[end], (99, 99))
        step = x - x0, y - y0
        if step not in STEPS:
            return
        turns, last = turns + (step != last), step
        if end + 1 >= WALK:
            yield at + end + 1, math.log10(len(PLACES) * (end + 1)) + turns * math.log10(len(STEPS))


def common_words(docs: DataFrame, limit: int = WORDS) -> list[str]:
    """The ``limit`` most frequent words of plain letters over all texts, without marks around them; ties in order."""
    word = F.regexp_extract(F.decode("word", "utf-8"), f"^[^a-z]*([a-z]{{{SHORTEST},{LONGEST}}})[^a-z]*$", 1).alias("word")
    counted = count_tokens(docs).select(word, "n").where("word <> ''").groupBy("word").agg(F.sum("n").alias("n"))
    return [row.word for row in counted.orderBy(F.desc("n"), "word").limit(limit).collect()]


def find_secrets(text: str, costs: GuessCosts) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` in code points, the end exclusive, by start and then in the order of ``KINDS``."""
    found = [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)] + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    lowered = text.lower()
    if any(hint in lowered for hint in HINTS):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED]
        covered = sorted((start, end) for start, end, _ in found)
        for m in NAMED.finditer(text):
            value = m[1].rstrip(".,;")
            start, end = m.start(1), m.start(1) + len(value)
            if not any(a < end and start < b for a, b in covered) and costs.cost(value, HARD) >= HARD:
                found.append((start, end, "guess"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def scan_documents(docs: DataFrame, words: list[str]) -> DataFrame:
    """``(doc_id, spans)`` for each row of ``docs(doc_id, text)``; null and empty texts have no spans.

    A span has ``kind, start, end`` in code points. Kinds: ``assign`` is a credential's name with a value of
    at least 12 plain characters, ``access`` an access key id, ``hex`` 16 or more hexadecimal digits, and
    ``guess`` any other named value that is hard to guess from ``words``.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = GuessCosts(words)
        for batch in batches:
            found = [
                [{"kind": kind, "start": start, "end": end} for start, end, kind in find_secrets(text.as_py() or "", costs)]
                for text in batch["text"]
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": pa.array(found, spans)})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by form, a digest of the spans found by form, and all spans."""
    docs = read_table(spark, root, "documents")
    found = scan_documents(docs, common_words(docs))
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    by_form = F.filter("spans", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_listed(by_form), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )
