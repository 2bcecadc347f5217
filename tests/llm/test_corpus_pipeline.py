"""Pipeline stages and the whole run on small tables. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hashlogit.llm import bpe

WORDS = [a + b for a in "bdfgklmnprst" for b in ("ain", "oud", "ell", "ist", "ock")]


def test_rows_with_equal_or_null_ids_count_once_each(spark):
    pick = random.Random(2)
    texts = [" ".join(pick.choices(WORDS, k=60)) for _ in range(12)]
    ids = [1, 2, 3, 7, 7, 7, 7, None, None, None, 8, 9]
    rows = [*zip(ids, texts), (7, texts[3]), (None, texts[7]), (None, texts[0]), (0, texts[1])]  # the last four are copies
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in rows], "doc_id long, text string, lang string, source string")

    kept = corpus_pipeline.deduplicated(spark, docs, "")
    expected = {(0 if i == 2 else i, t) for i, t in zip(ids, texts)}
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(expected)

    # one source of twelve equal documents fills one and a half times its words
    mix = Counter((r.doc_id, r.text) for r in corpus_pipeline.mixed(spark, kept, "").collect())
    assert set(mix) == expected and sorted(mix.values()) == [1] * 6 + [2] * 6


def test_first_stage_keeps_rows_with_null_ids(spark):
    pick = random.Random(3)
    text = lambda words: " ".join(pick.choices(words, k=40))
    rows = [(i if i % 3 else None, text(WORDS[i % 2 :: 2]), ["en", "de"][i % 2], "a") for i in range(30)]
    found = corpus_pipeline.identified(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), "")
    assert len({r[corpus_pipeline.ROW] for r in found.collect()}) == 30


GERMAN = "regen wolke sturm wind schnee frost hagel nebel fluss see berg wald feld haus".split()
FINNISH = "kaikki ihmiset syntyvät vapaina tasavertaisina arvoltaan oikeuksiltaan heille annettu järki omatunto".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents in two languages, some toxic, foreign or repeated, with columns named like those the stages make."""
    pick = random.Random(5)
    say = lambda words, n=50: " ".join(pick.choices(words, k=n))
    rows = []
    for i in range(200):
        lang, toxic = ["en", "de"][i % 2], i % 10 == 3
        rows.append((i, say(GERMAN if i % 2 else WORDS) + " you stupid clown" * 4 * toxic, lang, "ab"[i % 3 == 0], int(toxic)))
    rows += [(200 + i, say(FINNISH), None, "a", 0) for i in range(5)]
    rows += [(300 + i, rows[i][1], rows[i][2], "a", rows[i][4]) for i in range(10)]
    rows += [(400, None, "en", "a", 0), (401, "", None, None, 0), (402, "12 34", "de", "b", 0)]
    root = tmp_path_factory.mktemp("corpus")
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic int")
    clashing = {name: F.col("doc_id") for name in ("repeats", "copy", "host", "declared", "_text", "n_chars", "page", "component_id")}
    table.drop("toxic").withColumns(clashing).write.parquet(f"{root}/documents.parquet")
    table.where("doc_id < 200").select("doc_id", F.lit(1).alias("quality"), "toxic").write.parquet(f"{root}/labels.parquet")
    return str(root), rows


def test_every_stage_takes_out_what_it_should(spark, folder):
    root, rows = folder
    docs = spark.read.parquet(f"{root}/documents.parquet")
    names = docs.columns
    expected = {i for i, *_ in rows if i < 200 or 300 <= i < 400}
    known = corpus_pipeline.identified(spark, docs, root)
    found = known.collect()
    assert {r.doc_id for r in found} == expected
    assert known.drop(corpus_pipeline.ROW).columns == names and all(r.host == r.copy == r.page == r.doc_id for r in found)
    expected -= {i for i, _, _, _, toxic in rows if toxic}
    civil = corpus_pipeline.civil(spark, known, root)
    assert {r.doc_id for r in civil.collect()} == expected
    single = corpus_pipeline.deduplicated(spark, civil, root)
    assert sorted(r.doc_id for r in single.collect()) == sorted(i for i in expected if i < 200)
    mix = corpus_pipeline.mixed(spark, single, root)
    assert mix.columns == names and {r.doc_id for r in mix.collect()} <= expected


def test_run_encodes_the_mix(spark, folder):
    root, rows = folder
    texts = {i: text for i, text, *_ in rows}
    found = corpus_pipeline.run(spark, root)
    decoded = bpe.decode_documents(found, bpe.read_tokenizer()).collect()
    assert len(decoded) > 100 and all(r.text == texts[r.doc_id] for r in decoded)
    assert corpus_pipeline.encoded(spark, spark.read.parquet(f"{root}/documents.parquet").where("false"), root).count() == 0
