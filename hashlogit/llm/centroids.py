"""Totals of all subtrees of a forest, by centroid decomposition.

A component's centroid is its deepest node that still has more than half of the component's
weight at or below it. The total at and below the centroid is added to every node on the path
from the centroid up to the component's top. Without the centroid, the component falls into
pieces of at most half its weight, which are handled in the same way. So a node is visited once
for each halving, however deep or wide the tree is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashlogit.llm.tables import staged

#: Heavier components are split with joins, all others whole within one task.
TASK_WEIGHT = 200_000


def forest_totals(parent: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Subtree totals of each row of ``values``, where node ``i`` hangs below ``parent[i] < i`` or is a top (-1)."""
    n, above = len(parent), parent.tolist()
    size, place, free, begin = [1] * n, [0] * n, [0] * n, 0
    for i in range(n - 1, -1, -1):
        if above[i] >= 0:
            size[above[i]] += size[i]
    for i, up in enumerate(above):
        if up < 0:
            place[i], begin = begin, begin + size[i]
        else:
            place[i] = free[up]
            free[up] += size[i]
        free[i] = place[i] + 1

    # from here on nodes go by their place, where each subtree is one run
    place = np.array(place, np.int64)
    end, up, top = np.empty(n, np.int64), np.empty(n, np.int64), np.empty(n, np.int64)
    end[place] = place + size
    up[place] = np.where(parent < 0, -1, place[parent])
    top[np.arange(n)] = np.maximum.accumulate(np.where(up < 0, np.arange(n), 0))
    held = np.empty_like(values)
    held[:, place] = values
    sums = np.zeros_like(values)

    alive = np.arange(n)
    while len(alive):
        key = np.sort(top[alive] * n + alive)
        alive = key % n
        here, stop = np.arange(len(alive)), np.searchsorted(key, top[alive] * n + end[alive])
        first = np.append(True, np.diff(top[alive]) != 0)
        part = np.cumsum(first) - 1
        heavy = np.flatnonzero(2 * (stop - here) > np.bincount(part)[part])
        centre = heavy[np.append(np.diff(part[heavy]) != 0, True)]  # the deepest of each component comes last
        running = np.concatenate([np.zeros((len(values), 1), values.dtype), np.cumsum(held[:, alive], axis=1)], axis=1)
        total = running[:, stop[centre]] - running[:, centre]
        mine = centre[part]
        path = (here <= mine) & (mine < stop)
        sums[:, alive[path]] += total[:, part[path]]
        below = (here > mine) & (here < stop[mine])
        child = np.maximum.accumulate(np.where(up[alive] == alive[mine], here, 0))
        top[alive[below]] = alive[child[below]]
        alive = np.delete(alive, centre)
    return sums[:, place]


def subtree_totals(nodes: DataFrame, paths: Callable[[], DataFrame], values: list[str], task_weight: int = TASK_WEIGHT) -> DataFrame:
    """``(conv_id, depth, values)``: each value summed over the node and all nodes below it.

    A node is named by a conversation and a depth. ``nodes`` has ``conv_id, depth,
    parent_conv_id`` (null at a top; the parent stands one level higher), ``weight`` (at and
    below the node, at least the number of nodes there) and the values, whole numbers.
    ``paths`` gives ``(member, depth, conv_id, parent_conv_id)``: the node of every level, the top's
    too, on the path of the conversation ``member``; it is called only if a component is heavier than
    ``task_weight``. The nodes form one tree; an empty table gives an empty result.

    Components above that weight are split by joins, one halving at a time. There are at most as
    many of them as that weight goes into the whole, so their centroids can be broadcast.
    """
    named = ["conv_id", "depth", "parent_conv_id", "weight", *values]
    sums, top = [f"{v}_sum" for v in values], ["top_conv", "top_depth"]
    root = nodes.where("parent_conv_id is null").select("conv_id", "depth").first()
    left = nodes.select(*named, *(F.lit(0).cast("long").alias(s) for s in sums)).withColumns(
        {name: F.lit(at).cast("long") for name, at in zip(top, root or (None, None))}
    )
    light, done, walks = [], [], None
    while True:
        left = staged(left, "components")
        is_top = (F.col("conv_id") == F.col("top_conv")) & (F.col("depth") == F.col("top_depth"))
        large = staged(left.where(is_top & (F.col("weight") > task_weight)).select(*top, F.col("weight").alias("whole")), "large")
        if not large.count():
            light.append(left)
            break
        walks = walks if walks is not None else staged(paths(), "paths")
        light.append(left.join(F.broadcast(large), top, "left_anti"))
        heavy = left.join(F.broadcast(large), top)
        centre = heavy.where("2 * weight > whole").groupBy(*top).agg(F.max(F.struct("depth", "conv_id", "weight")).alias("c"))
        centre = staged(centre.select(*top, F.col("c.conv_id").alias("c_conv"), F.col("c.depth").alias("c_depth"), F.col("c.weight").alias("c_weight")), "centres")

        # a node lies below the centroid if its own path passes it; its next piece starts one level further down
        level = walks.select(F.col("member").alias("conv_id"), (F.col("depth") - 1).alias("c_depth"), F.col("conv_id").alias("child"), F.col("parent_conv_id").alias("passed"))
        placed = heavy.join(F.broadcast(centre), top).join(level, ["conv_id", "c_depth"], "left")
        is_centre = (F.col("conv_id") == F.col("c_conv")) & (F.col("depth") == F.col("c_depth"))
        below = F.coalesce((F.col("depth") > F.col("c_depth")) & (F.col("passed") == F.col("c_conv")), F.lit(False))
        placed = staged(placed.withColumns({"below": below, "centre": is_centre}), "placed")
        totals = placed.where("below or centre").groupBy(*top).agg(*(F.sum(F.col(v)).alias(f"{v}_add") for v in values))
        upward = walks.join(
            F.broadcast(centre), (F.col("member") == F.col("c_conv")) & F.col("depth").between(F.col("top_depth"), F.col("c_depth"))
        ).select("conv_id", "depth", F.lit(True).alias("above"))
        moved = placed.join(F.broadcast(totals), top).join(upward, ["conv_id", "depth"], "left").withColumns(
            {s: F.col(s) + F.when(F.col("above"), F.col(f"{v}_add")).otherwise(0) for s, v in zip(sums, values)}
            | {"weight": F.col("weight") - F.when(F.col("above"), F.col("c_weight")).otherwise(0)}
            | {"top_conv": F.when(F.col("below"), F.col("child")).otherwise(F.col("top_conv"))}
            | {"top_depth": F.when(F.col("below"), F.col("c_depth") + 1).otherwise(F.col("top_depth"))}
        )
        moved = staged(moved.select(*named, *sums, *top, "centre"), "moved")
        done.append(moved.where("centre").select("conv_id", "depth", *sums))
        left = moved.where("not centre").drop("centre")

    solved = reduce(DataFrame.unionByName, light).repartition(*top).sortWithinPartitions(*top, "depth")
    columns = "conv_id long, depth long, " + ", ".join(f"{s} long" for s in sums)
    solved = solved.select("top_conv", "top_depth", "conv_id", "depth", "parent_conv_id", *values, *sums).mapInArrow(
        lambda batches: _solve(batches, len(values), task_weight), columns
    )
    return reduce(DataFrame.union, [solved, *done]).toDF("conv_id", "depth", *values)


def _solve(batches: Iterator[pa.RecordBatch], n_values: int, together: int) -> Iterator[pa.RecordBatch]:
    """Subtree totals of whole components, which arrive one after another, each from its top down."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= together:
            table = pa.Table.from_batches(held).combine_chunks()
            tops = np.column_stack([table[0].to_numpy(), table[1].to_numpy()])
            cut = int(np.flatnonzero(np.append(True, (tops[1:] != tops[:-1]).any(axis=1)))[-1])  # the last may go on
            if cut:
                yield _solve_whole(table.slice(0, cut), n_values)
            held = table.slice(cut).to_batches()
    if sum(map(len, held)):
        yield _solve_whole(pa.Table.from_batches(held), n_values)


def _solve_whole(table: pa.Table, n_values: int) -> pa.RecordBatch:
    conv, depth = table["conv_id"].to_numpy(), table["depth"].to_numpy()
    known, above = table["parent_conv_id"].is_valid().to_numpy(), table["parent_conv_id"].fill_null(0).to_numpy()
    codes = np.unique(np.concatenate([conv, above]), return_inverse=True)[1]
    levels = int(depth.max()) + 2
    key, wanted = codes[: len(conv)] * levels + depth, codes[len(conv) :] * levels + depth - 1
    order = np.argsort(key)
    at = order[np.minimum(np.searchsorted(key, wanted, sorter=order), len(key) - 1)]
    parent = np.where(known & (key[at] == wanted), at, -1)  # a top's parent was split off before
    numbers = [column.to_numpy() for column in table.columns[5:]]
    sums = forest_totals(parent, np.array(numbers[:n_values])) + np.array(numbers[n_values:])
    return pa.RecordBatch.from_arrays([pa.array(a) for a in (conv, depth, *sums)], ["conv_id", "depth", *(f"s{i}" for i in range(n_values))])
