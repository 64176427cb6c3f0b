"""Connected components of a graph too large for one machine.

Alternating star contraction: a "large star" step links every node's larger neighbours
to the smallest node it knows, a "small star" step does the same with its smaller ones.
Both are a grouped minimum (combined before the shuffle, so a node with very many links
sends one row per task) joined back to the links. The links shrink to one star per
component within a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import staged


def _toward_smallest(links: DataFrame) -> DataFrame:
    """For each node, its neighbours paired with the smallest of them and itself."""
    smallest = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(smallest, "node").withColumn("least", F.least("least", "node"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, label`` of every linked node; the label is its component's smallest node.

    ``links`` has two columns ``node, other`` of one comparable type, in either
    direction; repeated and self links do no harm. Nodes without a link to another are
    absent from the result.
    """
    pairs = staged(links.filter("node <> other")
                   .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
                   .distinct(), "components")
    while True:
        both = pairs.union(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_toward_smallest(both).filter("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        small = _toward_smallest(large)
        after = staged(small.select(F.col("other").alias("node"), F.col("least").alias("other"))
                       .union(small.select("node", F.col("least").alias("other")))
                       .filter("node <> other").distinct(), "components")
        # Every node has one link, and no label is itself linked on: only stars are left.
        if (after.groupBy("node").count().filter("count > 1").isEmpty()
                and after.join(after.select(F.col("node").alias("other")), "other", "left_semi").isEmpty()):
            return after.select("node", F.col("other").alias("label"))
        pairs = after
