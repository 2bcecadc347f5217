"""Secrets by form and by guess cost. All credentials here are made up for the tests."""

from __future__ import annotations

import random
from functools import lru_cache

import pytest

from hashlogit.llm.secret_scan import HARD, PART, GuessCosts, common_words, find_secrets, scan_documents

COSTS = GuessCosts(["the", "summer", "love", "dragon", "password"])


def cheapest_split(value: str) -> float:
    """The lowest sum of span costs over all splits, by recursion from the end."""

    @lru_cache(None)
    def ending_at(end: int) -> float:
        if end == 0:
            return 0.0
        times = lambda at: [1] + [next(n for n in range(1, 99) if value[at + n * k : at + n * k + k] != value[at : at + k]) if value[at + k - 1 : at + k] else 1 for k in range(1, PART + 1)]
        return min(ending_at(at) + cost for at in range(end) for stop, cost in COSTS.spans(value, at, times(at)) if stop == end)

    return ending_at(len(value))


def test_cost_is_that_of_the_cheapest_split():
    pick = random.Random(6)
    parts = ["Summer", "love", "1999", "2024-05-17", "17052024", "qwerty", "zxc", "aaaa", "abab", "x", "7", "$", "é", "dragon"]
    for _ in range(150):
        value = "".join(pick.choices(parts, k=pick.randrange(1, 5)))
        assert COSTS.cost(value) == pytest.approx(cheapest_split(value)), value
        assert (COSTS.cost(value, 6.0) >= 6.0) == (COSTS.cost(value) >= 6.0)


def test_easy_and_hard_values():
    easy = ["summer2024", "Password123", "qwertyuiop", "aaaaaaaaaaaaaaaaaaaa", "x" * 100_000, "lovelove1999", "2024-05-17"]
    hard = ["tR0ub4d&r3x!", "Zk9#vQ2$mL", "8fj2Lq0zPw", "kX7" * 2 + "pQ9vW2"]
    assert all(COSTS.cost(v) < HARD for v in easy) and all(COSTS.cost(v) >= HARD for v in hard)


def test_spans_by_form_and_by_cost(spark):
    texts = {
        1: 'é token = "0123456789abcdef0123"',  # its value is also a run of hexadecimal digits
        2: "PASSWD:short AKIAABCDEFGHIJKLMN2 secret=token=abcdefghijkl",
        3: "pwd: tR0ub4d&r3x! and password: summer2024.",
        4: "", 5: None, 6: "AKIASHORT deadbeef token:toKen",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id int, text string, spans string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in scan_documents(docs, ["summer"]).collect()}
    assert found == {
        1: [("assign", 2, 31), ("hex", 11, 31)],
        2: [("access", 13, 32), ("assign", 33, 58)],
        3: [("guess", 5, 17)],
        4: [], 5: [], 6: [],
    }


def test_long_and_odd_texts():
    assert find_secrets("token: " + "=" * 9 + " " * 1000 + "ſecret: abcdefghijklmnop", COSTS) == []
    assert find_secrets("password: " + "k9$" * 3 + "Vq" * 50_000, COSTS)[0][2] in ("guess", "assign")


def test_common_words(spark):
    docs = spark.createDataFrame([("The cat. the CAT!",), ("(the) dog x1y ab",), (None,)], "text string")
    assert common_words(docs) == ["the", "cat", "dog"]
    assert common_words(docs.limit(0)) == []
