"""Conversation repair against all edit sequences of short conversations. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest

from hashlogit.llm.repair import repair_report

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
FORMED = re.compile("(s?(ua)+)?")


def plain_report(turns: list[tuple]) -> tuple:
    """Faults, then the cheapest edits by plain recursion over rows and roles so far."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    numbers = [t for t, *_ in turns if t is not None]
    rows = [(role or "", text or "") for _, role, text in turns]
    faults = []
    for i, (role, text) in enumerate(rows):
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not shown else "duplicate" if (role, text) in rows[:i] else "" if shown[-1] in ".!?" else "truncated")

    @lru_cache(None)
    def best(i: int, roles: str, inserted: int) -> tuple:
        options = [(0, "", ())] if i == len(rows) and FORMED.fullmatch(roles) else []

        def go(cost, edit, added, turn, at, more):
            if re.fullmatch("s?(ua)*u?", added):
                rest = best(at, added, more)
                options.append((cost + rest[0], edit + rest[1], (turn, *rest[2]) if turn else rest[2]))

        if inserted < 2:
            go(5, "I", roles + "u", ("user", ""), i, inserted + 1)
            go(5, "I", roles + "a", ("assistant", ""), i, inserted + 1)
        if i < len(rows):
            (role, text), more = rows[i], 5 * (faults[i] == "truncated")
            go(2, "D", roles, None, i + 1, 0)
            if faults[i] not in ("blank", "duplicate"):
                go(more, "K", roles + (role[:1] or "?"), (role, text), i + 1, 0)
                go(more + 1, "R", roles + "u", ("user", text), i + 1, 0)
                go(more + 1, "R", roles + "a", ("assistant", text), i + 1, 0)
        return min(options, default=(10**9, "", ()))

    cost, audit, kept = best(0, "", 0)
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [role[:1] for role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


@pytest.mark.parametrize("block", [2, 10_000])
def test_repairs_equal_the_best_of_all_edits(spark, block):
    pick = random.Random(4)
    turn = lambda: (pick.choice([None, *range(9)]), pick.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
                    pick.choice(["Yes.", "No!", "Cut", "é?\n", " \t", "", None, "One. ", "Two.", "Three.", "Four."]))
    convs = {c: [turn() for _ in range(pick.randrange(1, 8))] for c in range(150)}
    rows = [(c, *t, "x") for c, turns in convs.items() for t in turns]
    ids = spark.createDataFrame([(c,) for c in [*convs, 999]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA), ids, block).collect()}
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {c: plain_report(turns) for c, turns in convs.items()}


def test_repair_of_no_turns(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
