"""Join helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.session import checkpointed

BROADCAST_BYTES = 64 << 20


def join_null_safe(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where NULL matches NULL; the key columns appear once, from ``left``.

    Spark plans ``<=>`` keys as ordinary hash/sort keys, so this is still an
    equi-join (no nested loop).
    """
    renamed = right.select(*[right[c].alias(f"_r_{c}") if c in on else right[c] for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in on])
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return out
    return out.drop(*[f"_r_{c}" for c in on])


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` stored once, and marked for broadcast when its measured size is at most ``max_bytes``.

    Beyond that the planner joins it as any other table.
    """
    stored = checkpointed(df)
    size = stored.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(stored) if size <= max_bytes else stored


# A key that holds more than one row in this many is frequent, so fewer keys than this can be.
FREQUENT_ONE_IN = 1000


def join_by_frequency(rows: DataFrame, lookup: DataFrame, on: list[str], count: str) -> DataFrame:
    """``rows`` with the columns of ``lookup`` (NULL without a match), however unevenly keys are spread.

    ``lookup`` has one row per key and says in ``count`` how many rows hold it.
    The frequent keys, fewer than a thousand at any size, are broadcast; their rows
    are then spread over all tasks, while the other keys meet in an ordinary join.
    A lookup with at most as many keys in all is broadcast whole. NULL keys match nothing.
    """
    lookup = checkpointed(lookup)
    values = [c for c in lookup.columns if c not in (*on, count)]
    keys, total = lookup.agg(F.count(F.lit(1)), F.coalesce(F.sum(count), F.lit(0))).first()
    packed = F.struct(*values)
    if keys <= FREQUENT_ONE_IN:
        joined = rows.join(F.broadcast(lookup.select(*on, packed.alias("_found"))), on, "left")
    else:
        frequent = F.col(count) > total // FREQUENT_ONE_IN
        common = lookup.where(frequent).select(*on, packed.alias("_common"))
        rare = lookup.where(~frequent).select(*on, packed.alias("_rare"), F.lit(0).alias("_spread"))
        spread = F.when(F.col("_common").isNull(), 0).otherwise(F.pmod(F.hash(*rows.columns), F.lit(1000)) + 1)
        joined = (rows.join(F.broadcast(common), on, "left").withColumn("_spread", spread)
                  .join(rare, [*on, "_spread"], "left").withColumn("_found", F.coalesce("_common", "_rare")))
    return joined.select(*rows.columns, *[F.col(f"_found.{v}").alias(v) for v in values])
