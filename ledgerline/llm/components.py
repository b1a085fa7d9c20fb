"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: `node`, `root`, for links `a`, `b`.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest of them,
    until every component is a star. A node's links are never gathered: rounds only need their
    minimum, so a hub with most of the links is no burden. Rounds grow with the logarithm of a
    component's width. Roots themselves have no row.
    """
    def down(pairs: DataFrame) -> DataFrame:
        return (pairs.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())

    stars, before = stored(down(links), "stars"), None
    while True:
        now = stars.agg(F.count("*").alias("n"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")).alias("all")).first()
        if now == before:
            return stars
        before = now
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (both.join(least, "node").where("root > node")
                  .select(F.col("root").alias("a"), F.least("node", "least").alias("b")))
        larger = down(larger)
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node")
        stars = stored(down(smaller.select(F.col("root").alias("a"), F.col("least").alias("b"))
                            .unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))), "stars")
