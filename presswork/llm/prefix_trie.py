"""The trie of shared conversation beginnings, with totals rolled up band by band."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswork.operators.joins import join_by_frequency
from presswork.session import checkpointed
from presswork.workers import map_arrow

# Depths per band: no node is repeated for more ancestors than this at once.
BAND = 16
# Turns of one conversation that a task numbers together.
TURN_BLOCK = 1024
SUMS = ["n_leaves", "saved_tokens"]


def _numbered(turns: DataFrame) -> DataFrame:
    """Short rows conv_id, depth (from 1), content (digest of role and text), size (bytes of the text).

    Turns are numbered in blocks of their ``turn`` value, and each block goes on
    from those before it, so a conversation of any length is spread over tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    block = F.coalesce(F.floor(F.col("turn") / TURN_BLOCK), F.lit(-2**62))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", block.alias("block"), F.octet_length(text).cast("long").alias("size"),
        F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)).alias("content"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("n"))
              .select("conv_id", "block", F.sum("n").over(earlier).alias("before")).where("before > 0"))
    place = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy("turn", "content"))
    return (rows.withColumn("place", place).join(before, ["conv_id", "block"], "left")
            .select("conv_id", (F.col("place") + F.coalesce("before", F.lit(0))).alias("depth"), "content", "size"))


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation's nodes from the root down: conv_id, depth, node, parent, size.

    A node is named by the exclusive or of two 64-bit hashes of each of its turns
    with their depths. Such names can be put together from parts of a
    conversation, and leaving out the last turn gives the parent.
    """
    rows = _numbered(turns).select(
        "conv_id", "depth", "size", F.floor(F.col("depth") / TURN_BLOCK).alias("block"),
        F.xxhash64("content", "depth").alias("x"), F.xxhash64("depth", "content").alias("y"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("conv_id", "block").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
              .select("conv_id", "block", F.bit_xor("x").over(earlier).alias("x0"), F.bit_xor("y").over(earlier).alias("y0"))
              .where("block > 0"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)

    def name(x, y):
        return F.struct(x.alias("x"), y.alias("y"))

    def total(c):
        return F.bit_xor(c).over(so_far).bitwiseXOR(F.coalesce(f"{c}0", F.lit(0)))

    below = (rows.join(before, ["conv_id", "block"], "left")
             .select("conv_id", "depth", "size", "x", "y", total("x").alias("tx"), total("y").alias("ty"))
             .select("conv_id", F.col("depth").cast("long"), name(F.col("tx"), F.col("ty")).alias("node"),
                     name(F.col("tx").bitwiseXOR(F.col("x")), F.col("ty").bitwiseXOR(F.col("y"))).alias("parent"), "size"))
    everyone = turns.select("conv_id").unionByName(conversations.select("conv_id"))
    root = (everyone.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")).distinct()
            .select("conv_id", F.lit(0).cast("long").alias("depth"),
                    name(F.lit(0).cast("long"), F.lit(0).cast("long")).alias("node"),
                    F.lit(None).cast("struct<x:bigint,y:bigint>").alias("parent"), F.lit(0).cast("long").alias("size")))
    return root.unionByName(below)


def _nodes(paths: DataFrame) -> DataFrame:
    """One row per node, with ``line``: itself and its ancestors within its band."""
    band = Window.partitionBy("conv_id", F.floor(F.col("depth") / BAND)).orderBy("depth")
    return (paths.withColumn("line", F.collect_list("node").over(band)).groupBy("node")
            .agg(F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("line").alias("line"),
                 F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("size").alias("size")))


def _subtree_sums(nodes: DataFrame, paths: DataFrame, deepest: int) -> DataFrame:
    """SUMS over every node's subtree, from the values that the nodes have themselves.

    Each node counts for its ancestors within its band only. The tops of the
    bands then hold the totals of their bands and form a trie of their own, a
    ``BAND``-th as deep, which is summed in the same way. Last, the whole total
    of each top counts for the ancestors in the band above it. Rounds therefore
    grow with the logarithm of the depth, and rows by ``BAND`` at most.
    """
    def summed(rows: DataFrame, by: str) -> DataFrame:
        return rows.groupBy(by).agg(*[F.sum(c).alias(c) for c in SUMS])

    within = summed(nodes.select(F.explode("line").alias("node"), *SUMS), "node")
    if deepest < BAND:
        return within
    within = checkpointed(within)
    above = Window.partitionBy("conv_id").orderBy("depth")
    top_paths = (paths.where(F.col("depth") % BAND == 0)
                 .withColumns({"depth": F.floor(F.col("depth") / BAND), "parent": F.lag("node").over(above)}))
    tops = checkpointed(_nodes(top_paths).join(within, "node"))
    finished = _subtree_sums(tops, top_paths, deepest // BAND)
    exits = nodes.where((F.col("depth") % BAND == 0) & (F.col("depth") > 0)).select("node", "parent")
    passed_on = (summed(finished.join(exits, "node"), "parent").withColumnRenamed("parent", "node")
                 .join(nodes.select("node", "line"), "node").select(F.explode("line").alias("node"), *SUMS))
    return summed(within.unionByName(passed_on), "node")


def _ends(paths: DataFrame) -> DataFrame:
    """node, ends_sha256: the ids of the conversations that end there, ascending and joined by commas.

    The ids stream through the hash in order, so their number doesn't matter.
    """
    last = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(done: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], t) for i, t in
                                               enumerate((pa.int64(), pa.int64(), pa.string()))], ["x", "y", "ends_sha256"])
        node, digest = None, None
        for batch in batches:
            done = []
            for x, y, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if (x, y) == node:
                    digest.update(b",%d" % conv_id)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (x, y), hashlib.sha256(b"%d" % conv_id)
            yield rows(done)
        if node:
            yield rows([(*node, digest.hexdigest())])

    ordered = last.select("node.x", "node.y", "conv_id").repartition("x", "y").sortWithinPartitions("x", "y", "conv_id")
    return map_arrow(ordered, work, "x long, y long, ends_sha256 string").select(F.struct("x", "y").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all beginnings that conversations have, one row per node.

    ``turns`` needs ``conv_id``, ``turn`` (a number), ``role`` and ``text``;
    other columns are ignored. Turns are taken in order of turn, a NULL turn
    first; equal ones in an order that depends on their content only. NULL roles
    and texts count as empty, repeated rows as further turns. Rows without a
    conv_id are left out. ``conversations`` may name more conv_ids, which then
    count as conversations without turns. Without any conversation there is no node.

    A node stands for a sequence of turns, the root for the empty one, and its
    members are the conversations that start with it. Returns conv_id (the
    smallest member), depth, parent_conv_id (NULL for the root), n_convs
    (members), n_children, n_leaves (nodes without children in its subtree, itself
    included), saved_tokens (bytes of text in its subtree that sharing saves: per
    node the last text for each member but one) and ends_sha256 (digest of the
    conv_ids that end at the node).
    """
    paths = checkpointed(_paths(turns, turns if conversations is None else conversations))
    nodes = checkpointed(_nodes(paths))
    children = nodes.where("depth > 0").groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    nodes = checkpointed(
        nodes.join(children.withColumnRenamed("parent", "node"), "node", "left").fillna(0, "n_children")
        .withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"),
                      "saved_tokens": (F.col("n_convs") - 1) * F.col("size")}))
    deepest = nodes.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]
    sums = _subtree_sums(nodes, paths, deepest)
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                   "n_children")
    described = join_by_frequency(nodes.select("node", "parent", "conv_id", "depth", "n_convs", "n_children"), parents,
                                  ["parent"], "n_children")
    return (described.join(sums, "node").join(_ends(paths), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *SUMS,
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
