"""Tree of the openings that conversations share, with totals of every subtree.

Each different sequence of a conversation's first turns is a node. A node is named by the
smallest conversation that starts with it and the number of turns. Serving systems keep the
model's state of such openings, so the tree tells where a cache saves the most work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashlogit.llm.centroids import TASK_WEIGHT, subtree_totals
from hashlogit.llm.digests import ordered_digests
from hashlogit.llm.tables import staged
from hashlogit.operators.running import running_totals


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, depth, a, b, up_a, up_b, size, length)``: a row for every opening of every conversation.

    ``a`` and ``b`` tell different openings apart, 128 bits in all; ``up_a`` and ``up_b`` name the
    opening without its last turn, whose text takes ``size`` bytes of UTF-8. Depth 0 is the
    empty opening. Turns of ``turns(conv_id, turn, role, text)`` go by ``turn``, nulls first and ties by
    content; a null role or text counts as empty. ``conversations(conv_id)`` names those without turns too.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    own = [F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in ((1, "a"), (2, "b"))]
    turns = turns.where("conv_id is not null").select("conv_id", "turn", *own, F.octet_length(text).cast("long").alias("size"))
    placed = running_totals(turns, ["conv_id"], ["turn", "a", "b"], {"depth": (F.sum, F.lit(1))})
    placed = placed.select("conv_id", "depth", "size", *(F.xxhash64("depth", name).alias(f"own_{name}") for name in "ab"))
    rows = running_totals(placed, ["conv_id"], ["depth"], {name: (F.bit_xor, F.col(f"own_{name}")) for name in "ab"})
    lengths = rows.groupBy("conv_id").agg(F.max("depth").alias("length"))
    if conversations is not None:
        everyone = conversations.select("conv_id").where("conv_id is not null").distinct()
        lengths = everyone.join(lengths, "conv_id", "left").select("conv_id", F.coalesce("length", F.lit(0)).alias("length"))
    none = F.lit(0).cast("long")
    empty = lengths.select("conv_id", *(none.alias(c) for c in ("depth", "a", "b", "up_a", "up_b", "size")), "length")
    up = [F.col(name).bitwiseXOR(F.col(f"own_{name}")).alias(f"up_{name}") for name in "ab"]
    return staged(rows.join(lengths, "conv_id").select("conv_id", "depth", "a", "b", *up, "size", "length").union(empty), "prefixes")


def prefix_tree(prefixes: DataFrame, task_weight: int = TASK_WEIGHT) -> DataFrame:
    """One row per node of the tree that ``conversation_prefixes`` describes; empty if there are none.

    ``conv_id, depth`` name the node, ``parent_conv_id`` its parent one level up (null at the root).
    ``n_convs`` conversations start with it, and it has ``n_children``. Over the node and all below it,
    ``n_leaves`` counts nodes without children and ``saved_tokens`` adds up the bytes of each last turn
    once for every conversation but the first. ``a, b`` are the opening's mark.
    """
    mark = ["depth", "a", "b"]
    nodes = prefixes.groupBy(*mark).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size"), F.max("up_a").alias("up_a"),
        F.max("up_b").alias("up_b"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
    )
    nodes = staged(nodes, "nodes")
    above = F.col("depth") - 1
    children = nodes.where("depth > 0").groupBy(above.alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    saved = (F.col("n_convs") - 1) * F.col("size")
    tree = (
        nodes.join(children, mark, "left").join(parents, ["depth", "up_a", "up_b"], "left")
        .select("conv_id", *mark, "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "weight", saved.alias("saved_tokens"))
        .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
    )
    tree = staged(tree, "tree")

    def paths() -> DataFrame:
        steps = prefixes.select(F.col("conv_id").alias("member"), *mark)
        return steps.join(tree.select(*mark, "conv_id", "parent_conv_id"), mark).select("member", "depth", "conv_id", "parent_conv_id")

    totals = subtree_totals(tree, paths, ["n_leaves", "saved_tokens"], task_weight)
    return tree.drop("weight", "n_leaves", "saved_tokens").join(totals, ["conv_id", "depth"])


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None, task_weight: int = TASK_WEIGHT) -> DataFrame:
    """The nodes of ``prefix_tree`` with ``ends_sha256``, a digest of the conversations that end there.

    It covers their ids as decimals, ascending and joined by commas; without any it is that of
    the empty string. A null ``conv_id`` names no conversation, so its turns are left out.
    """
    prefixes = conversation_prefixes(turns, conversations)
    mark = ["depth", "a", "b"]
    ends = ordered_digests(prefixes.where("depth = length"), mark, ["conv_id"], F.col("conv_id").cast("string"), ",")
    ended: Column = F.coalesce("sha256", F.sha2(F.lit(""), 256))
    return prefix_tree(prefixes, task_weight).join(ends, mark, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ended.alias("ends_sha256")
    )
