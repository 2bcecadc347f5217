"""Cheapest edits that turn damaged conversations into well-formed ones.

A well-formed conversation is empty, or has pairs of user and assistant turns after at most one
system turn. Edits are shortest paths through a lattice: one column for each turn, and in it a node
for each kind of last turn kept so far. An auction finds them. Each node holds a price, a lower bound
of its cost to the end. A path grows along the cheapest arc while its last node's price pays for it;
otherwise that price rises and the path shrinks by a node. In the end the prices are exact, and an arc
lies on some cheapest path if and only if its cost is the difference of its ends' prices.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashlogit.llm.digests import ordered_digests
from hashlogit.llm.tables import staged
from hashlogit.operators.running import running_totals

#: Cost of each edit; a turn that was cut off and stays costs so much more.
DELETE, REROLE, INSERT, CUT_OFF = 2, 1, 5, 5
#: Turns whose edits are found together. Longer conversations are settled block by block.
BLOCK = 10_000
#: What was kept last: nothing, a system, a user or an assistant turn. Then, what a conversation in that state still costs at its end.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AT_END = (0, 2 * INSERT, INSERT, 0)
#: States that can follow from each state.
REACHED = ((0, 1, 2, 3), (1, 2, 3), (2, 3), (2, 3))
NEVER = 1 << 50
ROLES = (None, "system", "user", "assistant")
#: A turn as a number: its role's initial (0: none of s, u, a), plus these if it has to go or was cut off.
MUST_GO, WAS_CUT = 4, 8
SPACE = r"\x20\x09-\x0D"


def _arcs(turn: int, state: int) -> list[tuple[str, int, int]]:
    """``(edit, cost, next state)`` for a turn met in a state, in the order of the edits' initials."""
    wanted, role, more = ASSISTANT if state == USER else USER, turn & 3, CUT_OFF if turn & WAS_CUT else 0
    arcs = [("D", DELETE, state), ("I", INSERT, wanted)]
    if not turn & MUST_GO:
        if role == wanted or (role == SYSTEM and state == NOTHING):
            arcs.append(("K", more, role))
        arcs.append(("R", REROLE + more, wanted))
    return arcs


@lru_cache(maxsize=100_000)
def _settle(turn: int, ahead: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int, int] | None, ...]]:
    """Exact prices of a column's states and the first tight arc of each, from the exact prices one column ahead."""
    arcs = [_arcs(turn, state) for state in range(4)]
    prices = [min(ahead[s] for s in reached) for reached in REACHED]
    value = lambda arc: arc[1] + (prices if arc[0] == "I" else ahead)[arc[2]]
    for origin in range(4):
        path = [origin]
        while prices[path[-1]] < NEVER:
            last = path[-1]
            best = min(arcs[last], key=lambda arc: (value(arc), arc[0] == "I"))
            if prices[last] < value(best):
                prices[last] = min(value(best), NEVER)
                if len(path) > 1:
                    path.pop()
            elif best[0] == "I":
                path.append(best[2])
            else:
                break  # the next column is exact, so the way from there is known
    return tuple(prices), tuple(
        next((arc for arc in arcs[s] if value(arc) == prices[s]), None) if prices[s] < NEVER else None for s in range(4)
    )


def settle_turns(turns: list[int], at_end: tuple[int, ...] = AT_END) -> tuple[list[int], list[tuple]]:
    """Cost from each state before the first turn, and the first tight arc of every state before each turn."""
    ahead, paid, steps = tuple(at_end), 0, []
    for turn in reversed(turns):
        low = min(ahead)
        paid += low
        ahead, arcs = _settle(turn, tuple(min(a - low, NEVER) if a < NEVER else NEVER for a in ahead))
        steps.append(arcs)
    return [p + paid if p < NEVER else NEVER for p in ahead], steps[::-1]


def trace_edits(steps: list[tuple], state: int = NOTHING, ends: bool = True) -> tuple[list[tuple[str, int, int | None]], int]:
    """The cheapest edits whose initials come first in ASCII order, as ``(edit, role, turn)``, and the last state."""
    edits, at = [], 0
    while at < len(steps):
        edit, _, after = steps[at][state]
        edits.append((edit, after, None if edit == "I" else at))
        state, at = after, at + (edit != "I")
    while ends and state in (SYSTEM, USER):
        state = ASSISTANT if state == USER else USER
        edits.append(("I", state, None))
    return edits, state


def inspect_turns(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns and name the first fault of each.

    ``turns(conv_id, turn, role, text)`` are taken by ``turn``, nulls first, ties by role and text. Null
    roles and texts count as empty, and turns without a ``conv_id`` are left out. Adds ``place`` (from 0)
    and ``fault``: ``blank`` without any visible character, ``duplicate`` if role and text came
    earlier in the conversation, ``truncated`` if the last visible character ends no sentence, else null.
    """
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = running_totals(rows, ["conv_id"], ["turn", "role", "text"], {"place": (F.sum, F.lit(1))}).withColumn("place", F.col("place") - 1)
    content = [F.xxhash64(F.lit(seed), "role", "text") for seed in (1, 2)]
    first = rows.groupBy("conv_id", *content).agg(F.min("place").alias("place")).select("conv_id", "place", F.lit(True).alias("first"))
    blank, ended = ~F.col("text").rlike(f"[^{SPACE}]"), F.col("text").rlike(rf"[.!?][{SPACE}]*\z")
    fault = F.when(blank, "blank").when(F.col("first").isNull(), "duplicate").when(~ended, "truncated")
    return staged(rows.join(first, ["conv_id", "place"], "left").select(*rows.columns, fault.alias("fault")), "inspected")


def repair_blocks(inspected: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(conv_id, block, cost, illegal, audit, steps)``: cheapest edits for each block of a conversation's turns.

    Keeping a turn is free, a new role (user or assistant) costs 1, deleting 2, inserting an empty turn 5; a
    truncated turn that stays costs 5 more, and blank and duplicate ones have to go. ``audit`` holds the
    edits' initials (D, I, K, R), the ASCII-least of the cheapest. ``steps`` gives for each the edit, the new role and the turn's place.
    ``illegal`` counts turns whose role can't follow the one before, as the conversation stood.

    Turns go to Python as small numbers. A conversation longer than a block is settled in three rounds: costs
    between the states at both ends of each block, then, with the costs ahead known, where each block
    leads from every state, and last the edits. Only a few numbers a block are ever gathered for a conversation.
    """
    role = F.coalesce(F.try_element_at(F.create_map(*(F.lit(x) for x in ("s", SYSTEM, "u", USER, "a", ASSISTANT))), F.substring("role", 1, 1)), F.lit(0))
    number = role + F.when(F.col("fault") == "truncated", WAS_CUT).when(F.col("fault").isNotNull(), MUST_GO).otherwise(0)
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", number.alias("n")))), lambda x: x["n"])
    by_conv = Window.partitionBy("conv_id").orderBy("block")
    blocks = (
        inspected.groupBy("conv_id", F.floor(F.col("place") / block).alias("block")).agg(in_order.alias("turns"))
        .withColumn("before", F.lag(F.element_at("turns", -1)).over(by_conv)).withColumn("last", F.lead("block").over(by_conv).isNull())
    )
    blocks = staged(blocks, "blocks")

    long = blocks.where("block > 0 or not last").select("conv_id", "block", "turns")
    costs = long.mapInPandas(_block_costs, "conv_id long, block long, costs array<long>")
    ahead = costs.groupBy("conv_id").applyInPandas(_costs_ahead, "conv_id long, block long, ahead array<long>")
    ahead = staged(ahead, "ahead")
    leads = long.join(ahead, ["conv_id", "block"]).mapInPandas(_block_leads, "conv_id long, block long, leads array<long>")
    entered = leads.groupBy("conv_id").applyInPandas(_entry_states, "conv_id long, block long, state long")
    known = blocks.join(ahead, ["conv_id", "block"], "left").join(entered, ["conv_id", "block"], "left")
    known = known.withColumn("start", F.col("block") * block)
    steps = "steps array<struct<edit: string, role: string, place: long>>"
    return staged(known.mapInPandas(_block_edits, f"conv_id long, block long, cost long, illegal long, audit string, {steps}"), "edits")


def _block_costs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    exits = [tuple(0 if s == exit_state else NEVER for s in range(4)) for exit_state in range(4)]
    for frame in frames:
        costs = [[c for at_end in exits for c in settle_turns(turns.tolist(), at_end)[0]] for turns in frame["turns"]]
        yield frame[["conv_id", "block"]].assign(costs=costs)


def _costs_ahead(blocks: pd.DataFrame) -> pd.DataFrame:
    blocks, ahead, found = blocks.sort_values("block", ascending=False), list(AT_END), []
    for costs in blocks["costs"]:
        found.append(ahead)
        ahead = [min(min(costs[4 * to + state] + ahead[to], NEVER) for to in range(4)) for state in range(4)]
    return blocks[["conv_id", "block"]].assign(ahead=found)


def _block_leads(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        steps = [settle_turns(turns.tolist(), ahead)[1] for turns, ahead in zip(frame["turns"], frame["ahead"])]
        yield frame[["conv_id", "block"]].assign(leads=[[trace_edits(s, state, ends=False)[1] for state in range(4)] for s in steps])


def _entry_states(blocks: pd.DataFrame) -> pd.DataFrame:
    blocks, state, found = blocks.sort_values("block"), NOTHING, []
    for leads in blocks["leads"]:
        found.append(state)
        state = int(leads[state])
    return blocks[["conv_id", "block"]].assign(state=found)


def _block_edits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    follows = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
    for frame in frames:
        rows = []
        for row in frame.itertuples(index=False):
            turns = row.turns.tolist()
            at_end, state = (AT_END, NOTHING) if row.ahead is None else (row.ahead.tolist(), int(row.state))
            edits, _ = trace_edits(settle_turns(turns, at_end)[1], state, row.last)
            roles = [t & 3 for t in turns] if pd.isna(row.before) else [int(row.before) & 3, *(t & 3 for t in turns)]
            cost = sum({"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[e] + CUT_OFF * (e in "KR" and turns[at] & WAS_CUT > 0) for e, _, at in edits)
            steps = [{"edit": e, "role": ROLES[role], "place": None if at is None else row.start + at} for e, role, at in edits]
            illegal = sum(pair not in follows for pair in zip(roles, roles[1:]))
            rows.append((row.conv_id, row.block, cost, illegal, "".join(e for e, *_ in edits), steps))
        yield pd.DataFrame(rows, columns=["conv_id", "block", "cost", "illegal", "audit", "steps"])


def repaired_turns(inspected: DataFrame, blocks: DataFrame) -> DataFrame:
    """The repaired conversations, ``(conv_id, block, step, edit, role, text)``; block and step give the order."""
    steps = blocks.select("conv_id", "block", F.posexplode("steps").alias("step", "s")).select("conv_id", "block", "step", "s.*").where("edit <> 'D'")
    kept = steps.where("place is not null").withColumnRenamed("role", "new_role").join(inspected, ["conv_id", "place"])
    role = F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role"))
    kept = kept.select("conv_id", "block", "step", "edit", role.alias("role"), "text")
    return kept.union(steps.where("place is null").select("conv_id", "block", "step", "edit", "role", F.lit("")))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the result.

    ``gaps`` counts turn numbers missing between the smallest and the largest. ``repaired_sha256`` covers
    ``role:text`` of the repaired turns, joined by line feeds. ``conversations(conv_id)`` may
    name some without turns; they get zeros, an empty ``audit`` and the digest of the empty string.
    """
    inspected = inspect_turns(turns)
    blocks = repair_blocks(inspected, block)
    numbers = inspected.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
    )
    audits = F.transform(F.array_sort(F.collect_list(F.struct("block", "audit"))), lambda x: x["audit"])
    edits = blocks.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(audits, "").alias("audit"))
    digests = ordered_digests(repaired_turns(inspected, blocks), ["conv_id"], ["block", "step"], F.concat("role", F.lit(":"), "text"), "\n")
    everyone = (inspected if conversations is None else conversations).select("conv_id").where("conv_id is not null").distinct()
    found = everyone.join(numbers, "conv_id", "left").join(edits, "conv_id", "left").join(digests.withColumnRenamed("sha256", "repaired_sha256"), "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
