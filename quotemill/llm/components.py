"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import stored


def components(links: DataFrame) -> DataFrame:
    """``vertex`` and ``component``, the smallest vertex that it reaches.

    ``links`` has two columns of non-null vertices. Vertices that are their own
    component aren't returned. Rounds of large-star and small-star steps link
    every vertex to the smallest one nearby until only stars are left; the number
    of rounds grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    current = stored(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    )
    while not only_stars(current):
        both = current.union(current.select("low", "high")).toDF("vertex", "other")
        least = both.groupBy("vertex").agg(F.min("other").alias("least")).withColumn("least", F.least("vertex", "least"))
        large = (
            both.where("other > vertex").join(least, "vertex").select(F.col("other").alias("vertex"), F.col("least").alias("other"))
        ).distinct()
        least = large.groupBy("vertex").agg(F.min("other").alias("least"))
        small = large.join(least, "vertex").where("other > least").select("other", "least").union(least)
        current = stored(small.toDF("high", "low").distinct())
    return current.select(F.col("high").alias("vertex"), F.col("low").alias("component"))


def only_stars(links: DataFrame) -> bool:
    """Whether each ``high`` of the distinct ``links`` has one ``low``, which has none itself."""
    ends = links.select(F.col("high").alias("vertex"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("low", F.lit(0), F.lit(1))
    )
    ends = ends.groupBy("vertex").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up > 1 OR up = 1 AND down = 1").isEmpty()
