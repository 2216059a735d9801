"""Connected components of a graph given as links, by alternating star contraction.

Every round rewires each node's neighbours to the smallest node seen among
them, first those larger than the node and then those smaller.  The number of
links never grows, whatever the graph looks like, and chains shrink by halves.
When a round changes nothing, each component is a star around its smallest
node.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.session import checkpoint_root

log = logging.getLogger("marketpulse")


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Attach every neighbour larger than a node to the smallest node around it."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("root"))
    return both.where(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Attach every node, and its smaller neighbours, to the smallest of them; links run from large to small."""
    smallest = links.groupBy("a").agg(F.min("b").alias("root"))
    neighbours = links.join(smallest, "a").where(F.col("b") != F.col("root")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    return neighbours.unionByName(smallest.select("a", F.col("root").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable, for every node that has a link to another.

    ``links`` holds pairs ``a``, ``b`` of any ordered type, in either order.
    Links that are null on a side or join a node to itself are ignored.  Each
    round is checkpointed to the shared folder, so a lost executor repeats one
    round at most.
    """
    checkpoint_root(links.sparkSession)
    current = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = None
    rounds = 0
    while True:
        mark = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        log.info("connected components: round %d, %d links", rounds, mark[0])
        if tuple(mark) == state or mark[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = tuple(mark)
        current = _smaller_to_smallest(_larger_to_smallest(current)).checkpoint()
        rounds += 1
