"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeguard.session import checkpoint_root


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest node (``component``) that each ``node`` of the links (src, dst) can reach.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger ones, then to its smaller ones. Links turn into stars
    around the smallest nodes, in about log(path length) rounds. Neighbours are only
    aggregated and joined, so a node with very many links stays spread out. Each
    round is checkpointed; nothing but a count and a sum reaches the driver.
    """
    checkpoint_root(links.sparkSession)
    high, low = F.greatest("src", "dst"), F.least("src", "dst")
    edges = links.filter("src <> dst").select(high.alias("src"), low.alias("dst")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("dst", "src"))
        smallest = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("least"))
        large = both.join(smallest, "src").filter("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()
        smallest = large.groupBy("src").agg(F.min("dst").alias("least"))
        small = large.join(smallest, "src").select(F.explode(F.array(F.struct("src", F.col("least").alias("dst")),
                                                                     F.struct(F.col("dst").alias("src"), F.col("least").alias("dst")))).alias("e"))
        edges = small.select("e.*").filter("src <> dst").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.col("dst").cast("decimal(38,0)")), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        state = now
