"""Connected components of a graph given as a table of links.

Every round rewires links towards smaller nodes: first each node's larger neighbours are
linked to its smallest neighbour, then each node's smaller ones. Components turn into stars
around their smallest node within a number of rounds that grows with the logarithm of the
graph. Links stay in Spark tables; only two totals a round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.batches import stored


def _rewire(links: DataFrame) -> DataFrame:
    """One round over links (a, b) with a > b."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("least"))
    smaller = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.unionAll(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links``, a table with two columns of integers: ``root``
    is the smallest node that can be reached. A link from a node to itself, or with a NULL,
    links nothing."""
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(f"`{a}` != `{b}`").distinct())
    totals = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if now == totals:
            break
        totals = now
        links = stored(_rewire(links))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
