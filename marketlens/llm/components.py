"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b: long); the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its smallest
    one, then its smaller neighbours and itself. Both shrink each component towards a star around its
    smallest node, in a number of rounds that grows with the logarithm of the longest path.
    Links with a null end are ignored.
    """
    ordered = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    links = stored(links.where("a != b").select(*ordered).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        # A node's larger neighbours now link to its smallest one.
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = stored(small.union(lowest).distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct()
    )
