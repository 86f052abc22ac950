"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagscope.llm.common import stored


def _contract(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of every node onto the smallest of them.

    Links run from the larger node `a` to the smaller `b`.  both_ways: move a
    node's larger neighbours; otherwise its smaller ones and itself.
    """
    pairs = links.select("a", "b")
    if both_ways:
        pairs = pairs.union(links.select("b", "a"))
    smallest = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    if both_ways:
        moved = pairs.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = pairs.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.union(smallest.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node it is connected to) of every linked node.

    `links` has integer columns a and b, in any order, repeats allowed; links
    with a null are ignored.  Roots are listed with themselves.  Each round
    stores its links; the number of rounds grows with the logarithm of the
    longest chain.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.where("a <> b").distinct()
    state = None
    while True:
        links = stored(_contract(_contract(links, True), False), "component-links")
        seen = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if seen == state:
            break
        state = seen
    leaves = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return leaves.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
