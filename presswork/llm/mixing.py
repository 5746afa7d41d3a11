"""Mixing sources to target weights by Sainte-Laguë apportionment of equal word blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.llm.common import WORD, read_table
from presswork.operators.joins import broadcast_if_small, join_null_safe
from presswork.session import checkpointed

# Words in a block at most. Blocks are smaller where the smallest source would get less than eight.
BLOCK_WORDS = 32
MAX_REPEATS = 3
SHARD_DOCUMENTS = 10_000


def apportion(parties: DataFrame, votes: str, seats: Column, within: list[str], order: list[str]) -> DataFrame:
    """``parties`` with ``quota``: seats dealt to the highest quotients votes / (2s - 1).

    Seats are dealt separately in each group of ``within``; ``seats`` is the
    same for all rows of a group. Equal quotients go to the first party in
    ``order``. Only quotients near the last seat are ranked: those above the
    divisor total / (seats - parties / 2) surely win, and enough lie above
    total / (seats + parties / 2), so about two per party are compared,
    whatever the number of seats.
    """
    w = Window.partitionBy(*within)
    total, n = F.sum(votes).over(w), F.count(F.lit(1)).over(w)
    sized = parties.withColumns({"_seats": seats.cast("long"), "_total": total.cast("double"), "_n": n})
    share = F.col(votes) / F.col("_total")
    sized = sized.withColumns({
        "_sure": F.when((F.col("_total") > 0) & (F.col("_seats") > F.col("_n") / 2),
                        F.floor(share * (F.col("_seats") - F.col("_n") / 2) + 0.5)).otherwise(0),
        "_most": F.when(F.col("_total") > 0, F.floor(share * (F.col("_seats") + F.col("_n") / 2) + 0.5) + 1)
                 .otherwise(0)})
    open_seats = F.col("_seats") - F.sum("_sure").over(w)
    near = (sized.withColumn("_open", open_seats)
            .withColumn("_seat", F.explode_outer(F.when(F.col("_most") > F.col("_sure"),
                                                        F.sequence(F.col("_sure") + 1, F.col("_most")))))
            .withColumn("_rank", F.row_number().over(
                w.orderBy(F.desc_nulls_last(F.col(votes) / (2 * F.col("_seat") - 1)), *order, "_seat"))))
    won = F.sum(F.when((F.col("_rank") <= F.col("_open")) & F.col("_seat").isNotNull() & (F.col(votes) > 0), 1)
                .otherwise(0))
    return (near.groupBy(*parties.columns, "_sure").agg(won.alias("_won"))
            .withColumn("quota", F.col("_sure") + F.col("_won")).drop("_sure", "_won"))


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (source, words, weight) with ``target``: words to take from each.

    All words are shared by weight, but no source gives more than
    ``max_repeats`` times its words; what it can't give is shared among the
    others by weight. So a target is the smaller of that limit and level *
    weight, with one level for all. Sources reach their limit in the order of
    limit / weight, which lets running sums find the level at once.
    """
    limit = (F.col("words") * max_repeats).cast("double")
    filled = Window.orderBy("_fill", "_null", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = (sources.withColumns({"_limit": limit, "_fill": limit / F.col("weight"), "_null": F.col("source").isNull()})
              .withColumn("_level", (F.sum("words").over(everything) - F.coalesce(F.sum("_limit").over(filled), F.lit(0.0)))
                          / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0)))))
    first_open = F.min(F.when(F.col("_level") <= F.col("_fill"),
                              F.struct("_fill", "_null", "source", "_level"))).over(everything)
    level = first_open["_level"]
    return (levels.withColumn("target", F.least("_limit", F.coalesce(level * F.col("weight"), "_limit")))
            .drop("_limit", "_fill", "_null", "_level"))


def _taken_words(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS,
                 block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """``mix_sources`` with the ``source`` and ``shard`` of every row."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = checkpointed(docs.where(F.col("doc_id").isNotNull()).select("doc_id", "source", size.alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    targets = source_targets(sources.withColumn("weight", weight), max_repeats)
    everything = Window.partitionBy()
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything)
    block = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.coalesce(smallest, F.lit(0)) / 8)))
    targets = targets.withColumn("block", block).withColumn("_blocks", F.round(F.sum("target").over(everything) / F.col("block")))
    targets = apportion(targets, "target", F.col("_blocks"), [], ["source"])
    # By its own size: in shards made for a larger source, a few long documents would lie alone.
    counts = broadcast_if_small(sources.select("source", F.floor(F.col("documents") / SHARD_DOCUMENTS + 1).alias("shards")))
    placed = (join_null_safe(sized, counts, ["source"])
              .select("doc_id", "source", "size", F.pmod(F.xxhash64("doc_id"), "shards").alias("shard")))
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    shards = (placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_words")).alias("s")
              .join(targets.alias("t"), same_source)
              .select("s.*", "t.words", "t.target", "t.block", F.col("t.quota").alias("blocks")))
    shards = apportion(shards, "shard_words", F.col("blocks"), ["source"], ["shard"])
    take = F.least(F.col("quota") * F.col("block"), F.col("shard_words") * max_repeats)
    shards = shards.select("source", "shard", "words", "target", "shard_words", take.alias("take"))
    line = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    end = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0))
    rounds = F.when(F.col("shard_words") > 0, F.floor(F.col("take") / F.col("shard_words"))).otherwise(0)
    rest = F.col("take") - rounds * F.col("shard_words")
    partly = F.greatest(F.lit(0), F.least(F.col("end"), rest) - (F.col("end") - F.col("size")))
    return (placed.withColumn("end", end).alias("s")
            .join(shards.alias("t"), same_source & (F.col("s.shard") == F.col("t.shard")))
            .select("doc_id", "s.source", "s.shard", "size", F.col("words").alias("source_size"), "target",
                    (rounds * F.col("size") + partly).cast("long").alias("taken")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS,
                block_words: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """How many words a weighted mix takes from every document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Sources in code-point
    order, NULL last, take the ``weights`` in turn. Targets are dealt out as equal
    blocks of ``block_words``, or fewer if a source is too small for that: first to sources, then to the shards of each
    source, both by highest quotients. In a shard the documents lie in a seeded
    order and the quota is taken from the front, starting over when it exceeds
    the shard. So a document is taken whole, several times or in part, at most
    ``max_repeats`` times, and a rerun gives the same mix.

    A NULL or blank text has size 0 and nothing taken. Rows without a doc_id
    are left out. Repeated rows count each.

    Returns doc_id, size, source_size, target (both of the source), taken.
    """
    return (_taken_words(docs, weights, max_repeats, block_words, seed)
            .select("doc_id", "size", "source_size", "target", "taken"))


def mixed_documents(docs: DataFrame, **mix) -> DataFrame:
    """The rows of ``docs`` that a mix takes, each as often as it is taken; columns unchanged.

    Each shard ends with at most one document taken in part. Of these, a source
    keeps the first ones whole, until they make up the words taken from all of
    them. So what is kept of a source differs from what is taken by at most
    half a document.
    """
    taken = checkpointed(_taken_words(docs, **mix).where("taken > 0").select(
        "doc_id", "source", "shard", "size", F.expr("taken div size").alias("_copies"), F.expr("taken % size").alias("part")))
    source = Window.partitionBy("source")
    end = F.sum("size").over(source.orderBy("shard", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    completed = (taken.where("part > 0").withColumns({"end": end, "parts": F.sum("part").over(source)})
                 .where("end - size / 2 <= parts").select("doc_id", F.col("_copies") + 1))
    times = (taken.select("doc_id", "_copies").where("_copies > 0").union(completed)
             .groupBy("doc_id").agg(F.max("_copies").cast("int").alias("_copies")))
    counted = docs.alias("d").join(times.alias("t"), F.col("d.doc_id") == F.col("t.doc_id"))
    return counted.select("d.*", F.explode(F.sequence(F.lit(1), F.col("t._copies"))).alias("_copy")).drop("_copy")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all ``documents`` with source weights 1, 2, 3 repeating."""
    return mix_sources(read_table(spark, data_dir, "documents"))
