"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiosklake.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """node and root (the smallest node reachable) for every node of ``edges`` (a, b); single nodes do not appear.

    Alternates large-star and small-star steps: every node's neighbours are hung under its smallest neighbour, until
    each component is one star.  The rounds grow with the logarithm of the longest path.
    """

    def star(links: DataFrame) -> DataFrame:
        """Hang the far ends ``v`` of each node ``u`` under the smallest of them and ``u``."""
        least = links.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("k"), F.least("u", "m").alias("m"))
        return links.join(least, links["u"] == least["k"])

    stars = cut_lineage(edges.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    before = None
    while True:
        both = stars.select(F.col("node").alias("u"), F.col("root").alias("v")).union(stars.select(F.col("root").alias("u"), F.col("node").alias("v")))
        large = star(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = star(large)
        stars = cut_lineage(
            small.filter("v <> m").select(F.col("v").alias("node"), F.col("m").alias("root"))
            .union(small.filter("u <> m").select(F.col("u").alias("node"), F.col("m").alias("root")))
            .distinct()
        )
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            return stars
        before = now
