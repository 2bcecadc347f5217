"""Text operators against brute-force versions on small tables. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hashlogit.llm import bpe, hidden_markov, language, mixing, simhash, toxicity, wavelet

SCHEMA = "doc_id long, text string, lang string, source string, component_id string"
WORDS = "sun rain cloud storm wind snow frost hail mist river lake hill".split()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    pick = random.Random(3)
    texts = [" ".join(pick.choices(WORDS, k=60)) for _ in range(30)]
    texts += [texts[0], texts[0] + " extra", texts[1].upper(), None, "", " ", "a", "é ß  x\n y", "<|endoftext|> z", "sun " * 30000]
    return [(i * 3, t, "en", ["b", "a", None][i % 3], "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def words(text: str | None) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in "".join("\n" if c in " \t\n\v\f\r" else c for c in lowered).split("\n") if w]


def test_simhash_groups_equal_all_pairs(docs, rows):
    marks = {}
    for doc_id, text, *_ in rows:
        w = words(text)
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
        marks[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in marks}
    for _ in marks:
        for a, b in itertools.combinations(marks, 2):
            if (marks[a] ^ marks[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.simhash % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (marks[i], group[i]) for i in marks}


@pytest.mark.parametrize("together", [1, 7, 40, 1000])
def test_tries_are_read_whole(together):
    pick = random.Random(8)
    rows = sorted((pick.choice([0, 2]), pick.choice([-1, 5, 6, 6, 6, 6]), key) for key in range(100))
    table = pa.table(dict(zip(("block", "head", "key"), zip(*rows))))
    parts = [p.to_pylist() for p in simhash.whole_tries(table.to_batches(max_chunksize=9), together)]
    assert [tuple(r.values()) for part in parts for r in part] == rows
    tries = [{(r["block"], r["head"]) for r in part} for part in parts]
    assert sum(map(len, tries)) == len(set().union(*tries)) == 6
    assert list(simhash.whole_tries(iter([]))) == []


def test_trie_finds_every_pair_in_budget():
    random_bits = np.random.default_rng(1)
    base = random_bits.integers(0, 2**64, 40, np.uint64)
    near = base[:, None] ^ (np.uint64(1) << random_bits.integers(0, 64, (40, 5)).astype(np.uint64))
    keys = np.unique(np.concatenate([base, near.ravel()]))
    found = {(int(a), int(b)) for x, y in simhash.trie_pairs(keys, np.array([0, len(keys)]), 0, 3) for a, b in zip(x, y)}
    assert found == {(i, j) for i in range(len(keys)) for j in range(i + 1, len(keys)) if int(keys[i] ^ keys[j]).bit_count() <= 3}


def test_encoding_equals_the_library(docs, rows):
    text = bpe.read_tokenizer()
    library = Tokenizer.from_str(text)
    found = {r.doc_id: r for r in bpe.round_trip_digests(docs, text).collect()}
    for doc_id, written, *_ in rows:
        ids = library.encode(written or "", add_special_tokens=False).ids
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        row = found[doc_id]
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), digest(",".join(map(str, ids))), digest(written or ""))


def test_random_white_space_encodes_alike():
    text, pick = bpe.read_tokenizer(), random.Random(1)
    library, codec = Tokenizer.from_str(text), bpe.Codec(text)
    pieces = [" ", " ", "\n", "a", "'s", "é", "1", "!", "\t", " ", " ", "\x1f", "\0", "<|endoftext|>"]
    texts = ["".join(pick.choices(pieces, k=25)) for _ in range(2000)]
    assert [i.tolist() for i in codec.encode(texts)] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_lexicon_shares_suffixes_and_finds_only_its_words():
    listed = {(a + b).encode(): [i, i + 1] for i, (a, b) in enumerate(itertools.product(["re", "un", "x"], ["", "do", "doing", "tie"]))}
    lexicon = bpe.Lexicon(bpe.Lexicon.compile(listed))
    assert [lexicon.output(p).tolist() for p in lexicon.find(list(listed))] == list(listed.values())
    assert (lexicon.find([b"", b"r", b"redoin", b"redoings", b"z"]) == -1).all()
    assert len(lexicon.edges) < sum(map(len, listed))
    assert (bpe.Lexicon(bpe.Lexicon.compile({})).find([b"a"]) == -1).all()


def test_token_file_reads_back(spark, docs, rows, scratch):
    text = bpe.read_tokenizer()
    wavelet.write_token_shards(docs, text, os.path.join(scratch, "tokens"))
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in wavelet.read_token_shards(spark, os.path.join(scratch, "tokens")).collect()}
    start, library = 0, Tokenizer.from_str(text)
    for doc_id, written, *_ in rows:
        ids = [*library.encode(written or "", add_special_tokens=False).ids, 0]
        assert found[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize(("size", "top"), [(0, 1), (1, 1), (5, 1), (3000, 7), (5000, 70000)])
def test_wavelet_matrix_access_count_find(size, top):
    ids = np.random.default_rng(size).integers(0, top, size)
    matrix = wavelet.WaveletMatrix.build(ids)
    assert (matrix.tokens() == ids).all()
    assert all(matrix.access(i) == ids[i] for i in range(0, size, 37))
    for token in [*ids[:5].tolist(), top + 9]:
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places)
        assert [matrix.find(token, k) for k in range(min(4, len(places)))] == places[:4].tolist()
        assert matrix.find(token, len(places)) == -1


def test_mix_comes_near_its_targets(docs, rows):
    found = mixing.mix_documents(docs).collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in rows]
    assert all(r.size == len(words(dict((x[0], x[1]) for x in rows)[r.doc_id])) for r in found)
    assert all(r.repeats * r.size <= 2 * r.size for r in found)
    for source in ("a", "b", None):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.size * r.repeats for r in own) - own[0].target) <= max(r.size for r in own)
    assert sorted(found, key=str) == sorted(mixing.mix_documents(docs).collect(), key=str)


def test_water_filling_by_hand(spark):
    sources = spark.createDataFrame([("a", 100, 3), ("b", 100, 1), ("c", 800, 2)], "source string, source_size long, weight int")
    # 1,500 words: a and b are clamped at 200 each, c takes the other 1,100
    assert {r.source: round(r.target) for r in mixing.source_targets(sources).collect()} == {"a": 200, "b": 200, "c": 1100}


def test_toxicity_learns_from_labels(spark):
    pick = random.Random(5)
    rude = ["blockhead", "nitwit"]  # stand-ins for insults
    make = lambda label: " ".join(pick.sample([*pick.choices(WORDS, k=40), *(rude * label)], 40 + 2 * label))
    labelled = spark.createDataFrame([(make(i % 4 == 0), int(i % 4 == 0)) for i in range(400)], "text string, label int")
    model = toxicity.fit_toxicity(labelled)
    unseen = spark.createDataFrame([(i, make(i % 2), 7) for i in range(60)] + [(98, None, 7), (100, "", 7)], "doc_id long, text string, score int")
    found = toxicity.score_toxicity(unseen, model).collect()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in found)
    assert all(r.predicted == r.doc_id % 2 for r in found)
    flat = toxicity.score_toxicity(unseen, toxicity.fit_toxicity(labelled.where("false"))).collect()
    assert {r.predicted for r in flat} == {0}


def test_base_score_and_known_tokens(docs, rows):
    held = F.col("doc_id") % 5 == 0
    found = {r.doc_id: r for r in hidden_markov.score_texts(docs, held).collect()}
    counts: dict[str, int] = {}
    for doc_id, text, *_ in rows:
        for w in [*words(text), "\n"] if doc_id % 5 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for doc_id, text, *_ in rows:
        tokens, row = [*words(text), "\n"], found[doc_id]
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_words_with_a_share_of_the_tokens_have_their_own_symbols(spark):
    names = [f"w{i}" for i in range(3000)]
    counted = spark.createDataFrame([(w.encode(), 600) for w in names] + [(b"\n", 1), (b"once", 1)], "word binary, n long")
    text = spark.createDataFrame([(" ".join(names),), ("once",)], "text string")
    vocabulary = hidden_markov.Vocabulary.of(counted)
    rows = hidden_markov.encode_tokens(text, vocabulary).collect()
    assert vocabulary.own == 3001 and len(set(rows[0].symbols)) == 3001 and rows[0].share_log == 0
    assert rows[1].symbols[0] >= vocabulary.own


def test_expected_counts_equal_sums_over_paths(monkeypatch):
    monkeypatch.setattr(hidden_markov, "STATES", 2)
    monkeypatch.setattr(hidden_markov, "PIECE", 3)
    chance = np.random.default_rng(4)
    norm = lambda x, axis: x / x.sum(axis, keepdims=True)
    model = hidden_markov.Model(norm(chance.random(2), 0), norm(chance.random((2, 2)), 1), norm(chance.random((4, 2)), 0))
    texts = [chance.integers(0, 4, n) for n in (8, 1, 3, 10, 4)]  # three of them are longer than a piece
    expected = np.zeros((1 + 2 + 4, 2))
    for text in texts:
        counts, total = np.zeros_like(expected), 0.0
        for path in itertools.product(range(2), repeat=len(text)):
            p = model.start[path[0]] * np.prod(model.emit[text, path]) * np.prod([model.move[a, b] for a, b in itertools.pairwise(path)])
            total += p
            counts[0, path[0]] += p
            for a, b in itertools.pairwise(path):
                counts[1 + a, b] += p
            for symbol, state in zip(text, path):
                counts[3 + symbol, state] += p
        expected += counts / total
    assert model.expected_counts(texts) == pytest.approx(expected, rel=1e-4)


def test_training_raises_the_likelihood(docs):
    vocabulary = hidden_markov.Vocabulary.of(hidden_markov.count_tokens(docs))
    encoded = hidden_markov.encode_tokens(docs.select("text"), vocabulary)
    texts = [np.array(r.symbols) for r in encoded.collect()]
    likelihoods = [hidden_markov.train(encoded, vocabulary.own + hidden_markov.ENDINGS, n).log_probabilities(texts).sum() for n in (1, 3)]
    assert likelihoods[0] < likelihoods[1]


def test_forward_recursion_equals_sum_over_paths(monkeypatch):
    monkeypatch.setattr(hidden_markov, "STATES", 2)
    chance = np.random.default_rng(2)
    norm = lambda x, axis: x / x.sum(axis, keepdims=True)
    model = hidden_markov.Model(norm(chance.random(2), 0), norm(chance.random((2, 2)), 1), norm(chance.random((3, 2)), 0))
    sequences = [np.array(s, np.int16) for s in ([0, 1, 2, 2], [1], [2, 0])]
    for sequence, score in zip(sequences, model.log_probabilities(sequences)):
        total = 0.0
        for path in itertools.product(range(2), repeat=len(sequence)):
            p = model.start[path[0]] * model.emit[sequence[0], path[0]]
            for (a, b), s in zip(itertools.pairwise(path), sequence[1:]):
                p *= model.move[a, b] * model.emit[s, b]
            total += p
        assert score == pytest.approx(np.log10(total))


def test_language_evidence_is_fused(spark):
    pick = random.Random(8)
    german = "regen wolke sturm wind schnee frost hagel nebel fluss see berg".split()
    text = lambda words: " ".join(pick.choices(words, k=30))
    model = language.fit_text_model(spark.createDataFrame([(text(WORDS), "en") for _ in range(40)] + [(text(german), "de") for _ in range(40)], "text string, lang string"))
    pages = [(i, f"https://a.example.{'de' if i % 2 else 'com'}/{i}", f"<html lang='{'de' if i % 2 else 'en'}'><p>{text(german if i % 2 else WORDS)}</p>") for i in range(20)]
    pages += [(21, "https://a.example.de/x", None), (22, None, None), (23, "no address", "<html lang=de>...</html>")]
    evidence = language.page_evidence(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r.page_id: r for r in language.identify_languages(evidence, model).collect()}
    assert all(found[i].language == ("de" if i % 2 else "en") and found[i].posterior > 0.9 for i in range(20))
    assert found[21].language == "de" and found[21].text_language is None and found[23].language == "de"
    assert len(found) == 23


def test_empty_tables(docs, scratch, spark):
    none = docs.where("false")
    assert simhash.near_duplicates(none).count() == 0
    assert mixing.mix_documents(none).count() == 0
    assert bpe.round_trip_digests(none, bpe.read_tokenizer()).count() == 0
    assert hidden_markov.score_texts(none, F.lit(False)).count() == 0
    assert language.identify_languages(language.page_evidence(spark.createDataFrame([], "url string, html string")), language.fit_text_model(none)).count() == 0
    wavelet.write_token_shards(none, bpe.read_tokenizer(), os.path.join(scratch, "none"))
    assert wavelet.read_token_shards(spark, os.path.join(scratch, "none")).count() == 0
