"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.sources.tables import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns ``a``, ``b``); the root is the
    component's smallest node.

    Alternates two steps until nothing changes: hang larger neighbours, then smaller ones,
    onto the smallest neighbour.  Each step is a minimum per node and a join, so a node with
    very many neighbours is pre-aggregated and its join can be split.  Rounds grow with the
    logarithm of the component's size; each is checkpointed.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def smallest(links: DataFrame) -> DataFrame:
        return links.groupBy("a").agg(F.min("b").alias("low"))

    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        larger = both.join(smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        larger = larger.distinct()
        low = smallest(larger)
        smaller = larger.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = smaller.union(low).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.toDF("node", "root").union(roots.select("node", "node"))
