"""Vector searches against brute force, and URL rules by hand. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hashlogit.llm import url_filter
from hashlogit.llm.blocks import usable_vectors
from hashlogit.llm.embedding_links import link_near_vectors
from hashlogit.llm.neighbours import nearest_neighbours

NAN = float("nan")


def table(spark, vectors, start=0):
    return spark.createDataFrame([(start + i, [float(x) for x in v] if v is not None else None) for i, v in enumerate(vectors)], "id long, vector array<double>")


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(60, 12))
    return np.concatenate([centres, centres[:20] + 0.1 * draw.normal(size=(20, 12)), centres[:1].repeat(30, 0), 3 * centres[5:9]])


def test_links_equal_all_pairs(spark, vectors, monkeypatch):
    monkeypatch.setattr("hashlogit.llm.embedding_links.RESIDENTS", 16)  # many cells and cut cells
    odd = [None, [0.0] * 12, [NAN] * 12, [float("inf")] + [0.0] * 11, []]
    found = {r.id: (r.n_links, r.component_id) for r in link_near_vectors(table(spark, [*vectors, *odd]), "id", "vector").collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(near))
    for _ in near:
        group = np.array([group[row].min() for row in near])
    assert found == {i: (near[i].sum() - 1, group[i]) for i in range(len(near))}


def test_neighbours_reach_high_recall(spark, vectors):
    rows = usable_vectors(table(spark, [*vectors, None]), "id", "vector")
    found = {}
    for r in nearest_neighbours(rows, rows.where("id % 5 = 0"), 10).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    for query, got in found.items():
        scores = vectors @ vectors[query]
        best = sorted((i for i in range(len(vectors)) if i != query), key=lambda i: (-round(scores[i], 9), i))[:10]
        assert [r for r, *_ in sorted(got)] == list(range(1, 11))
        assert all(s == pytest.approx(scores[i]) for _, i, s in got)
        hits += len({*best} & {i for _, i, _ in got})
    assert len(found) == 23 and hits >= 0.9 * 230


def recall(spark, vectors, queries, k=10):
    """Share of the true inner-product neighbours that are found, for each query; equal scores count alike."""
    rows = usable_vectors(table(spark, vectors), "id", "vector")
    least = {}
    for q in queries:
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        least[q] = np.sort(scores)[-k]
    found = dict.fromkeys(queries, 0)
    for r in nearest_neighbours(rows, rows.where(F.col("id").isin(queries)), k).collect():
        found[r.query_id] += r.score >= least[r.query_id] - 1e-9
    return np.array(list(found.values())) / k


def test_neighbours_among_vectors_of_varied_length(spark, monkeypatch):
    monkeypatch.setattr("hashlogit.llm.neighbours.BUCKET_ROWS", 100)  # several projections
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(6000, 32))
    vectors *= draw.lognormal(0, 0.3, (6000, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert recall(spark, vectors, list(range(0, 6000, 100))).mean() >= 0.95


@pytest.mark.parametrize("jitter", [0, 0.002])
def test_neighbours_of_single_vectors_among_copies(spark, monkeypatch, jitter):
    monkeypatch.setattr("hashlogit.llm.neighbours.BUCKET_ROWS", 100)  # several projections
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(6000, 32))
    vectors[2000:] = vectors[draw.integers(0, 20, 4000)] + jitter * draw.normal(size=(4000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    found = recall(spark, vectors, list(range(20, 2000, 33)))
    assert found.mean() >= 0.95 and np.sort(found)[:6].mean() >= 0.7


def test_neighbours_in_a_table_of_copies(spark):
    draw = np.random.default_rng(9)
    vectors = draw.integers(-2, 3, (12, 4)).astype(float)[draw.integers(0, 12, 700)] + [0.0, 0.0, 0.0, 9.0]  # whole numbers, so scores tie exactly
    rows = table(spark, vectors)
    found = {}
    for r in nearest_neighbours(rows, rows.where("id % 7 = 0"), 20).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    for query in range(0, 700, 7):
        scores = vectors @ vectors[query]
        best = sorted((i for i in range(700) if i != query), key=lambda i: (-scores[i], i))[:20]
        assert found[query] == {rank: (i, scores[i]) for rank, i in enumerate(best, 1)}


def test_few_and_no_vectors(spark):
    rows = usable_vectors(table(spark, [[1, 0], [0, 1], [-1, 0], [0.0, 0.0]]), "id", "vector")
    found = nearest_neighbours(rows, rows.where("id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 0.0), (2, -1.0)]
    assert nearest_neighbours(rows.where("false"), rows).count() == 0
    assert link_near_vectors(table(spark, [None]), "id", "vector").count() == 0


def test_rules_and_classifier(spark):
    cases = {
        "http://A.Example.ORG/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12?x": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2#t": ("example.org", "/en/2", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, None),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
    }
    labelled = spark.createDataFrame(
        [(f"h{i}.net", f"/{'casino' if i % 2 else 'garden'}/{i}", "block" if i % 2 else "allow") for i in range(80)] + [(None, "/", "block")],
        "host string, path string, verdict string",
    )
    pages = spark.createDataFrame([(u, 1) for u in [*cases, "http://q.net/casino/x", "http://q.net/garden/x"]], "url string, host int")
    found = {r.url: r for r in url_filter.filter_urls(pages, labelled).collect()}
    for url, (host, path, rule, verdict) in cases.items():
        row = found[url]
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict == (verdict or row.verdict)
    assert found["http://q.net/casino/x"].verdict == "block" and found["http://q.net/garden/x"].verdict == "allow"
    assert url_filter.filter_urls(pages.where("false"), labelled.where("false")).count() == 0


def test_repeated_urls_leave_room_for_others(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_LABELLED", 80)
    urls = [(f"h{i}.net", f"/{'casino' if i % 2 else 'garden'}/{i}", "block" if i % 2 else "allow") for i in range(80)]
    labelled = spark.createDataFrame(urls, "host string, path string, verdict string").crossJoin(spark.range(100))
    pages = spark.createDataFrame([("http://q.net/casino/x",), ("http://q.net/garden/x",)], "url string")
    found = {r.path: r.verdict for r in url_filter.filter_urls(pages, labelled).collect()}
    assert found == {"/casino/x": "block", "/garden/x": "allow"}
