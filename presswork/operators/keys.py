"""Consecutive surrogate keys without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.session import checkpointed

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


# Rows that one task sorts and numbers.
ROWS_PER_RANGE = 1_000_000


def assign_keys(df: DataFrame, order: list[str | Column], seed: int = 0, name: str = "row_id",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``seed + n`` for the n-th row in ``order`` (n from 1), with no gaps.

    ``order`` must be a total order over the rows, which makes the ids
    independent of partitioning. The rows are dealt out by ranges of the order,
    as many as their number asks for and at least two, sorted within each range and
    checkpointed, which pins the ranges even if a task is retried. Each range
    is then counted and starts after those before it. Only the counts, one
    per range, pass the driver.
    """
    spark = df.sparkSession
    # Materialise the input once: it is counted, then dealt out, and its lineage
    # (a batch's lookups and anti joins) should not run twice.
    df = checkpointed(df)
    n = partitions or df.count() // ROWS_PER_RANGE + 2
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pos", F.monotonically_increasing_id()))
    ranged = checkpointed(ranged).withColumn("_part", F.shiftright("_pos", _PART_SHIFT))
    before, offsets = seed, []
    for part, rows in sorted(ranged.groupBy("_part").agg(F.count(F.lit(1))).collect()):
        offsets.append((part, before))
        before += rows
    place = F.col("_pos") - F.shiftleft(F.col("_part"), _PART_SHIFT)
    return (ranged.join(F.broadcast(spark.createDataFrame(offsets, "_part long, _off long")), "_part")
            .withColumn(name, (F.col("_off") + place + 1).cast("long"))
            .drop("_pos", "_part", "_off"))


def max_id(df: DataFrame, col: str) -> int:
    """The highest id in ``col``, or 0 for an empty table (seeds new keys)."""
    return int(df.agg(F.coalesce(F.max(col), F.lit(0))).first()[0])
