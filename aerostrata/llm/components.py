"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.storage import stored


def _hung(links: DataFrame) -> DataFrame:
    """Every link (u, v) with the least of u and all that u is linked to."""
    least = links.groupBy("u").agg(F.min("v").alias("low"))
    return links.join(least, "u").withColumn("low", F.least("low", "u"))


def components(links: DataFrame) -> DataFrame:
    """The least node (``root``) of the component of every node in ``links``.

    ``links`` has integer columns u and v. Each round first hangs a node's larger
    neighbours, then its smaller ones, on its least neighbour, until every node
    has one link and that leads to a root. Long chains shrink by a constant share
    every round.
    """
    links = links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = stored(_hung(both).where("v > u").select(
            F.col("v").alias("u"), F.col("low").alias("v")).distinct(), "larger-neighbours")
        smaller = _hung(larger)
        links = stored(smaller.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            smaller.select("u", F.col("low").alias("v"))).where("u != v").distinct(), "links")
        ends = links.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            links.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
                "up > 1 OR up = 1 AND down = 1").isEmpty():
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
