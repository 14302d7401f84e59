"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import materialize


def _hang_from_smallest(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    root = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return both.join(root, "a").where("b > a").select("b", "root")


def _hang_below_smallest(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them.  Expects links from larger to smaller."""
    root = links.groupBy("a").agg(F.min("b").alias("root"))
    siblings = links.join(root, "a").where("b <> root").select("b", "root")
    return siblings.union(root)


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: ``node`` and ``component``, the smallest node reachable.

    ``links`` has two columns of one orderable type; direction, repeats and links
    of a node to itself don't matter, and links with a null are ignored.  Each round
    rewires links towards the smallest known node of the component, which takes a
    number of rounds that grows with the logarithm of the longest path.  No round
    gathers a node's neighbours in one place, so a node may have any number of them.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(f"`{a}` <> `{b}`").distinct()
    links, before = materialize(links), None
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    while (state := links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()) != before:
        before = state
        links = _hang_from_smallest(links).toDF("a", "b").distinct()
        links = materialize(_hang_below_smallest(links).toDF("a", "b").distinct())
    return nodes.join(links, nodes.node == links.a, "left").select("node", F.coalesce("b", "node").alias("component"))
