"""Trees of shared openings against a plain count over all openings. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from hashlogit.llm.centroids import forest_totals
from hashlogit.llm.prefix_tree import shared_openings

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, turn long, role string, text string, tree string"


def plain_tree(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(convs.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    found = set()
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = sum(not any(m[:-1] == n for m in members if m) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in inside if len(convs[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        found.add((inside[0], len(node), parent, len(inside), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("task_weight", [5, 200_000])
def test_tree_equals_a_plain_count(spark, task_weight):
    pick = random.Random(3)
    turn = lambda: (pick.choice(["user", "", "assistant"]), pick.choice(["a", "é", ""]))
    convs = {c: [turn() for _ in range(pick.randrange(4))] for c in range(40)}
    convs |= {c: [("user", "hot")] * 2 for c in range(40, 60)}  # copies
    convs |= {60: [("user", str(i)) for i in range(70)], 61: [("user", str(i)) for i in range(50)], 62: []}  # long ones
    rows = [(c, None if i == 0 else i, role or None, text or None, "x") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in convs] + [(None,)], "conv_id long")
    found = shared_openings(spark.createDataFrame([*rows, (None, 1, "user", "a", "x")], SCHEMA), ids, task_weight)
    assert found.columns == COLUMNS
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_tree(convs)


def test_tree_of_no_conversations(spark):
    assert shared_openings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_forest_totals_of_random_deep_and_wide_trees():
    pick = random.Random(8)
    shapes = [[-1], list(range(-1, 300)), [-1] + [0] * 300, [pick.randrange(-1, i) if i else -1 for i in range(500)]]
    for parent in shapes:
        values = np.array([[pick.randrange(9) for _ in parent] for _ in range(2)])
        expected = values.copy()
        for i in range(len(parent) - 1, -1, -1):
            if parent[i] >= 0:
                expected[:, parent[i]] += expected[:, i]
        assert np.array_equal(forest_totals(np.array(parent), values), expected)
