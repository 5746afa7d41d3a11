"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.session import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    """Every node points its larger neighbours at the smallest node it knows."""
    both = links.union(links.select("low", "high"))
    least = both.groupBy("high").agg(F.least(F.min("low"), "high").alias("least"))
    return (both.join(least, "high").where(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.col("least").alias("low")))


def _small_star(links: DataFrame) -> DataFrame:
    """Every node points itself and its smaller neighbours at the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), "least")
    return moved.union(least).toDF("high", "low")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link.

    ``links`` has two columns of node ids; direction and repetition don't
    matter. Each step is two joins with a per-node minimum, and the number of
    steps grows with the logarithm of the longest chain. Links of a node to itself and
    NULL ids are ignored.
    """
    a, b = links.columns
    now = checkpointed(links.where(F.col(a) != F.col(b))
                       .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    state = None
    while True:
        then, state = state, now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if then == state:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                now.select("low", "low").distinct())
        now = checkpointed(_small_star(_large_star(now)).distinct())
