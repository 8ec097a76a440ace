"""Connected components of a graph whose edges are a DataFrame.

Alternating star contraction: every node hands its larger neighbours to the
smallest node it sees, then its smaller neighbours likewise, until each
component is one star around its smallest node.  Both steps are an aggregate
(combined before the shuffle) and a join that adaptive execution can split, so
a node with very many neighbours is never gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has long columns ``a`` and ``b``; returns ``node``, ``component_id``.

    ``component_id`` is the smallest node reachable.  Nodes that are their own
    smallest node, and nodes without edges, are absent.
    """
    checkpoint_root(edges.sparkSession)
    stars = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .distinct().checkpoint()
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(smallest, "a")
        stars = joined.select("a", F.col("m").alias("b")) \
            .unionByName(joined.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))) \
            .distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
        seen = now
