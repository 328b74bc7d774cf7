"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.sources.staging import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: ``node``, ``component`` (its smallest node).

    ``links`` has the columns ``a`` and ``b``; repeated links, links to oneself and
    both directions are allowed, NULL ends are ignored.

    In each round every node joins the neighbour that comes first in a random order
    (or stays, if it comes first itself), and the links are rewritten between the
    nodes that are left. A random order keeps chains of joins short, so a constant
    share of the nodes disappears per round, whatever the shape of the graph. Links
    never leave the executors; only the question whether any is left does.
    """
    links = stored(links.where("a <> b")
                   .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "links")
    members = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    members = stored(members.select("node", F.col("node").alias("root")), "members")
    turn = 0
    while not links.isEmpty():
        turn += 1
        order = lambda node: F.struct(F.xxhash64(F.lit(turn), node), node.alias("node"))
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"),
                                                                          F.col("a").alias("b")))).alias("l"))
        first = (ends.groupBy(F.col("l.a").alias("old"))
                 .agg(F.min(order(F.col("l.b"))).alias("best")))
        joins = stored(first.select("old", F.least("best", order(F.col("old")))["node"].alias("new")),
                       "joins")
        members = stored(members.join(joins, members.root == joins.old, "left")
                         .select("node", F.coalesce("new", "root").alias("root")), "members")
        left = joins.select(F.col("old").alias("a"), F.col("new").alias("new_a"))
        right = joins.select(F.col("old").alias("b"), F.col("new").alias("new_b"))
        links = stored(links.join(left, "a").join(right, "b").where("new_a <> new_b")
                       .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                       .distinct(), "links")
    smallest = stored(members.groupBy("root").agg(F.min("node").alias("component")), "smallest")
    return members.join(smallest, "root").select("node", "component")
