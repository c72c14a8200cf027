"""Connected components of very large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlane.llm.storage import stored


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    Returns ``node, component`` for nodes with a link to another node; links
    that hold a null are left out.  The links are rewritten towards smaller
    nodes (alternating large and small stars) until they stop changing, so
    the number of rounds grows with the logarithm of the longest chain, and
    no node's neighbours are ever gathered in one place.
    """
    stars = stored(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("component"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .distinct(),
        "stars",
    )
    before = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if now == before or not now[0]:
            return stars
        before = now
        both = stars.select("node", "component").union(stars.select("component", "node")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("node"), F.col("m").alias("component"))
        least = large.groupBy("node").agg(F.min("component").alias("m"))
        small = large.join(least, "node").where("component != m").select(F.col("component").alias("node"), "m")
        stars = stored(small.union(least).distinct().toDF("node", "component"), "stars")
