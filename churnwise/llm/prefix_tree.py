"""The prefix tree of conversations: which turns they share, and how much each shared one saves.

A node stands for the first d turns (role and text) of at least one conversation.  Conversations
that are equal as a whole are collapsed into one weighted sequence first, so only different
sequences are followed turn by turn, however many copies one has.  Texts themselves are not moved:
a node is known by two 64-bit hashes of its turns and their places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.mixing import word_count
from churnwise.llm.storage import stored

_NODE = ["depth", "a", "b"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, words, is_last) of every non-empty prefix of every conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        "conv_id", "turn", F.xxhash64(role, text).alias("first_hash"), F.xxhash64(F.lit(1), text, role).alias("second_hash"), word_count(text).alias("words")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "first_hash", "second_hash")
    rows = rows.withColumns({"depth": F.row_number().over(order).cast("long"), "is_last": F.lead(F.lit(True)).over(order).isNull()})
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    chain = lambda turn: F.bit_xor(F.xxhash64("depth", turn)).over(so_far)
    return rows.select("conv_id", "depth", chain("first_hash").alias("a"), chain("second_hash").alias("b"), "words", "is_last")


def _collapse(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Different whole sequences: their node, first conversation, weight and list of ends."""
    whole = prefixes.filter("is_last").select("conv_id", *_NODE)
    without_turns = conversations.select("conv_id").distinct().join(whole, "conv_id", "left_anti")
    root = [F.lit(0).cast("long").alias(c) for c in _NODE]
    return whole.union(without_turns.select("conv_id", *root)).groupBy(*_NODE).agg(
        F.min("conv_id").alias("first"), F.count("*").alias("weight"), F.sort_array(F.collect_list("conv_id")).alias("ends")
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree over ``turns`` (conv_id, turn, role, text).

    conv_id: smallest conversation through the node; depth; parent_conv_id: the parent's conv_id;
    n_convs: conversations through it; n_children; n_leaves: childless nodes in its subtree;
    saved_tokens: words that its subtree saves when a shared turn is stored once; ends:
    conversations that end at it, ascending.

    Turns go by number, null first, and ties by a hash of role and text; repeated rows are turns of
    their own.  Null roles and texts are empty.  ``conversations`` (conv_id) can name ones without
    turns, which end at the root.  Without any conversation there is no node.
    """
    prefixes = stored(_prefixes(turns), "prefixes")
    sequences = stored(_collapse(prefixes, turns if conversations is None else conversations), "sequences")
    length = F.col("depth").alias("length")
    own = sequences.select("first", "weight", length)
    root = own.select("first", "weight", "length", *[F.lit(0).cast("long").alias(c) for c in (*_NODE, "words")])
    shared = prefixes.join(own.withColumnRenamed("first", "conv_id"), "conv_id")
    paths = root.union(shared.select(F.col("conv_id").alias("first"), "weight", "length", *_NODE, "words"))

    inner = paths.filter("depth < length").select(*_NODE)
    leaves = sequences.select("first", *_NODE).join(inner, _NODE, "left_anti").select("first", F.lit(1).alias("is_leaf"))
    nodes = paths.groupBy(*_NODE).agg(F.min("first").alias("conv_id"), F.sum("weight").alias("n_convs"))
    steps = paths.join(nodes, _NODE).join(leaves, "first", "left")

    # A node is counted on the path of its first conversation only.
    path = Window.partitionBy("first").orderBy("depth")
    owned = F.col("first") == F.col("conv_id")
    saved = F.when(owned, (F.col("n_convs") - 1) * F.col("words")).otherwise(0)
    steps = steps.select(
        *_NODE, "conv_id", "n_convs", "is_leaf",
        F.when(owned, F.lag("conv_id").over(path)).alias("parent_conv_id"),
        F.lead(owned.cast("int"), 1, 0).over(path).alias("new_children"),
        F.sum(saved).over(path.rowsBetween(0, Window.unboundedFollowing)).alias("saved"),
    )
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    tree = steps.groupBy(*_NODE).agg(
        F.first("conv_id").alias("conv_id"),
        F.max("parent_conv_id").alias("parent_conv_id"),
        F.first("n_convs").alias("n_convs"),
        total("new_children").alias("n_children"),
        total("is_leaf").alias("n_leaves"),
        total("saved").alias("saved_tokens"),
    )
    ends: Column = F.coalesce("ends", F.array().cast("array<bigint>")).alias("ends")
    return tree.join(sequences.select(*_NODE, "ends"), _NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ends
    )
