"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

A signature is a set of (coordinate, value) elements. Two documents are worth
comparing if they share enough of the COORDINATES elements (see matches_for). With the
elements in one global order, rarest first, such a pair shares one of the first
COORDINATES - matches + 1 elements of either. So documents are posted under
these only, and elements that no other document has are skipped.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.llm.common import read_table
from presswork.llm.components import connected_components
from presswork.session import checkpointed
from presswork.workers import map_arrow

COORDINATES = 64
# The share of pairs at the lowest similarity asked for that may have too few coordinates in common.
MISSED = 1e-5
# Documents that one comparison step takes from each of two blocks.
BLOCK_DOCUMENTS = 1000
# Shingles in such a block, which bounds its memory when texts are very long.
BLOCK_SHINGLES = 4_000_000

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_DRAW = np.random.default_rng(64)
_FLIP = _DRAW.integers(0, _MASK, COORDINATES, np.uint64, endpoint=True)
_FACTOR = _DRAW.integers(0, _MASK, COORDINATES, np.uint64, endpoint=True) | np.uint64(1)


def matches_for(percent: float) -> int:
    """How many coordinates all but MISSED of the pairs with a similarity of ``percent`` share, at least 1.

    At 80 a pair shares 51 on average, and almost never fewer than 36. Under 17 even
    one in common is not as sure.
    """
    p, below = percent / 100, 0.0
    for matches in range(COORDINATES):
        below += math.comb(COORDINATES, matches) * p ** matches * (1 - p) ** (COORDINATES - matches)
        if below > MISSED:
            return max(1, matches)
    return COORDINATES


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, words: int) -> np.ndarray:
    """Distinct 64-bit hashes of the runs of ``words`` words, in ascending order.

    A-Z count as lower case. A text with fewer words has its whole sequence as
    the only shingle, and one without words has none.
    """
    raw = _LOWER[np.frombuffer(text.encode(), np.uint8)]
    inside = np.concatenate([[False], ~_SPACE[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    powers = np.full(len(raw) + 1, _BASE, np.uint64)
    powers[0] = 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum((raw + np.uint64(1)) * np.cumprod(powers)[:-1])])
    back = np.full(len(raw) + 1, _INVERSE, np.uint64)
    back[0] = 1
    word = _mix((sums[ends] - sums[starts]) * np.cumprod(back)[starts] + (ends - starts).astype(np.uint64))
    size = min(words, len(word))
    total = np.full(len(word) - size + 1, size, np.uint64)
    for i in range(size):
        total = _mix(total * np.uint64(_BASE) + word[i:len(word) - size + 1 + i])
    return np.unique(total)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each of COORDINATES random orders."""
    least = np.full(COORDINATES, _MASK, np.uint64)
    for i in range(0, len(hashes), 4096):
        least = np.minimum(least, ((hashes[i:i + 4096, None] ^ _FLIP) * _FACTOR).min(0))
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the whole shingle set, and the signature."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, found = [], [], []
            for text in batch.column(1):
                own = shingles(text.as_py(), words)
                sizes.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                found.append(signature(own))
            flat = np.concatenate(found) if found else np.empty(0, np.int32)
            ends = np.arange(0, len(flat) + 1, COORDINATES, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(ends, pa.array(flat))], ["doc_id", "n_shingles", "digest", "signature"])

    return map_arrow(docs, work, "doc_id long, n_shingles long, digest binary, signature array<int>")


def _groups(signed: DataFrame, matches: int) -> DataFrame:
    """Groups of documents to compare: ``hub`` and ``doc_id``, hub included.

    All documents posted under one element are in the group of its hub, the first
    of them in a hashed order. So are those under other elements with this hub,
    which spares copies from being compared again for every element they share.
    """
    element = ["coordinate", "value"]
    posted = signed.select("doc_id", F.posexplode("signature").alias(*element))
    shared = (posted.join(posted.groupBy(*element).agg(F.count(F.lit(1)).alias("documents")).where("documents > 1"),
                          element))
    own = Window.partitionBy("doc_id")
    unshared = COORDINATES - F.count(F.lit(1)).over(own)
    prefix = (shared.withColumns({"rank": F.row_number().over(own.orderBy("documents", *element)), "skipped": unshared})
              .where(F.col("rank") + F.col("skipped") <= COORDINATES - matches + 1).select("doc_id", *element))
    prefix = checkpointed(prefix)
    hubs = prefix.groupBy(*element).agg(
        F.min(F.struct(F.xxhash64("doc_id"), "doc_id"))["doc_id"].alias("hub"), F.count(F.lit(1)).alias("n"))
    return prefix.join(hubs.where("n > 1").drop("n"), element).select("hub", "doc_id").distinct()


def _blocks(documents: Column, shingle_count: Column) -> Column:
    """How many blocks hold so many documents and shingles."""
    return F.ceil(F.greatest(documents / BLOCK_DOCUMENTS, shingle_count / BLOCK_SHINGLES)).cast("int")


def _own_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(3)), blocks).cast("int")


def _in_blocks(groups: DataFrame) -> DataFrame:
    """``groups`` cut into blocks. The hub is in each of them, so the rows grow with the documents."""
    sizes = groups.groupBy("hub").agg(_blocks(F.count(F.lit(1)), F.sum("n_shingles")).alias("blocks"))
    places = F.when(F.col("doc_id") == F.col("hub"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(_own_block(F.col("blocks"))))
    return (groups.join(sizes, "hub").withColumn("first", F.explode(places))
            .select("hub", "first", F.col("first").alias("second"), "doc_id", F.col("first").alias("own"),
                    F.col("doc_id").alias("component")))


def _between_blocks(groups: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs of blocks for documents of large groups that nothing connects so far.

    The documents of a group's largest component, most of a group of copies, need
    no comparison with each other. They are dealt to blocks that meet only those of
    the others.
    """
    placed = (groups.join(found, F.col("doc_id") == F.col("node"), "left")
              .withColumn("component", F.coalesce("component", "doc_id")).drop("node"))
    parts = placed.groupBy("hub", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"))
    largest = F.max(F.struct("n", "size", "component"))
    sizes = (parts.groupBy("hub").agg(largest.alias("most"), F.sum("n").alias("n"), F.sum("size").alias("size"))
             .where((_blocks(F.col("n"), F.col("size")) > 1) & (F.col("most.n") < F.col("n")))
             .select("hub", F.col("most.component").alias("main"),
                     _blocks(F.col("most.n"), F.col("most.size")).alias("main_blocks"),
                     _blocks(F.col("n") - F.col("most.n"), F.col("size") - F.col("most.size")).alias("other_blocks")))
    # Blocks of the others come first by number, then those of the largest component.
    others, inside = F.col("other_blocks"), F.col("component") == F.col("main")
    own = F.when(inside, others + _own_block(F.col("main_blocks"))).otherwise(_own_block(others))
    met = F.when(inside, others).otherwise(others + F.col("main_blocks"))
    return (placed.join(sizes, "hub").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
            .select("hub", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
                    "doc_id", "own", "component"))


def _collisions(signatures: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each document the earlier ones that share ``least`` coordinates or more, those that share most first.

    The documents with one value of a coordinate are its posting list. Lists are
    merged from the shortest on. A document in none of the first COORDINATES - least + 1
    can't reach ``least``, so the longest lists are looked up only for those found.
    """
    at = np.arange(len(signatures))[:, None]
    order = np.argsort(signatures, axis=0, kind="stable")
    ranked = np.take_along_axis(signatures, order, 0)
    starts = np.maximum.accumulate(np.where(np.vstack([ranked[:1] != ranked[:1], ranked[1:] != ranked[:-1]]), at, 0))
    start, place = np.empty_like(order), np.empty_like(order)
    np.put_along_axis(start, order, starts, 0)
    np.put_along_axis(place, order, np.broadcast_to(at, order.shape), 0)
    merged = np.argsort(place - start, axis=1)[:, :COORDINATES - least + 1]
    for i in range(1, len(signatures)):
        lists = [order[start[i, c]:place[i, c], c] for c in merged[i].tolist() if start[i, c] < place[i, c]]
        if not lists:
            continue
        posted = np.zeros(i, bool)
        posted[np.concatenate(lists)] = True
        candidates = np.flatnonzero(posted)
        shared = (signatures[candidates] == signatures[i]).sum(1)
        near = np.flatnonzero(shared >= least)
        if len(near):
            yield i, candidates[near[np.argsort(-shared[near], kind="stable")]]


def _open_pairs(blocks: tuple, components: tuple, signatures: tuple, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Collisions between documents that nothing connects so far; of two blocks, only those across."""
    apart, known = np.array(blocks), np.array(components)
    crossing = len(set(blocks)) > 1
    for i, near in _collisions(np.array(signatures, np.int32), least):
        near = near[(known[near] != known[i]) & ((apart[near] != apart[i]) | (not crossing))]
        if len(near):
            yield i, near


def _links(ids: tuple, blocks: tuple, components: tuple, signatures: tuple, texts: tuple, words: int,
           percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all similar documents of a step; those already connected aren't compared again."""
    label, sets = np.unique(components, return_inverse=True)[1], {}

    def whole(i: int) -> np.ndarray:
        if i not in sets:
            sets[i] = shingles(texts[i], words)
        return sets[i]

    for i, near in _open_pairs(blocks, components, signatures, matches_for(percent)):
        for j in near.tolist():
            if label[i] == label[j]:
                continue
            a, b = whole(i), whole(j)
            common = len(np.intersect1d(a, b, assume_unique=True))
            if 100 * common >= percent * (len(a) + len(b) - common):
                yield ids[i], ids[j]
                label[label == label[i]] = label[j]


STEP = ["hub", "first", "second"]


def _by_step(rows: DataFrame, work, schema: str) -> DataFrame:
    """Apply ``work`` to the rows of every step with at least two documents: keys, then columns as tuples."""
    columns = [c for c in rows.columns if c not in STEP]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, own = None, []
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                for *step, row in zip(*(c.to_pylist() for c in batch.slice(i, 256).columns[:len(STEP)]),
                                      zip(*(c.to_pylist() for c in batch.slice(i, 256).columns[len(STEP):]))):
                    if step != key:
                        if len(own) > 1:
                            yield work(key, *zip(*own))
                        key, own = step, []
                    own.append(row)
        if len(own) > 1:
            yield work(key, *zip(*own))

    # With their number given, partitions aren't merged by size: a step's time grows faster than its bytes.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_arrow(rows.select(*STEP, *columns).repartition(parts, *STEP).sortWithinPartitions(*STEP), run, schema)


def _promising(members: DataFrame, least: int) -> DataFrame:
    """The members that share ``least`` coordinates with another in their step; only their texts are needed."""
    def work(step, ids, blocks, components, signatures) -> pa.RecordBatch:
        near = np.zeros(len(ids), bool)
        for i, others in _open_pairs(blocks, components, signatures, least):
            near[i] = near[others] = True
        chosen = np.flatnonzero(near)
        return pa.RecordBatch.from_arrays(
            [*(pa.array([k] * len(chosen), t) for k, t in zip(step, (pa.int64(), pa.int32(), pa.int32()))),
             *(pa.array(np.array(x)[chosen], t) for x, t in
               zip((ids, blocks, components), (pa.int64(), pa.int32(), pa.int64())))],
            [*STEP, "doc_id", "own", "component"])

    return _by_step(members.select(*STEP, "doc_id", "own", "component", "signature"), work,
                    "hub long, first int, second int, doc_id long, own int, component long")


def _compare(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links among the documents of every step, confirmed on their whole texts."""
    def work(step, *columns) -> pa.RecordBatch:
        found = list(_links(*columns, words, percent))
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return _by_step(members.select(*STEP, "doc_id", "own", "component", "signature", "text"), work, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Every document with its group of near-duplicates.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two
    documents are linked when their sets of word shingles overlap by at least
    ``percent`` of their union, counted on the full sets. A group is everything
    that links reach. A NULL or blank text has no shingles and no links. Rows
    without a doc_id are left out; a doc_id stored twice should have one text.

    Equal shingle sets are joined first and compared as one. Groups larger than
    BLOCK_DOCUMENTS are compared in blocks, each with the group's hub, which connects
    near copies of one text across blocks. What is still apart then is compared
    between blocks. Only links leave a task.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group)
    and kept (whether it is this document).
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    signed = checkpointed(_signatures(texts, shingle_words))
    sets = (signed.where("n_shingles > 0").groupBy("digest")
            .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
                 F.first("signature").alias("signature")))
    single = checkpointed(sets.select(F.col("first_id").alias("doc_id"), "n_shingles", "signature"))
    signatures, least = single.select("doc_id", "signature"), matches_for(percent)
    groups = checkpointed(_groups(single, least).join(single.select("doc_id", "n_shingles"), "doc_id"))

    def linked(members: DataFrame) -> DataFrame:
        return _compare(members.join(signatures, "doc_id").join(texts, "doc_id"), shingle_words, percent)

    found = connected_components(linked(_promising(_in_blocks(groups).join(signatures, "doc_id"), least)))
    apart = checkpointed(_promising(_between_blocks(groups, found).join(signatures, "doc_id"), least))
    if not apart.isEmpty():
        found = connected_components(linked(apart).union(found))
    placed = (signed.select("doc_id", "n_shingles", "digest")
              .join(sets.select("digest", "first_id"), "digest", "left")
              .join(found, F.col("first_id") == F.col("node"), "left"))
    component = F.coalesce("component", "first_id", "doc_id")
    return placed.select("doc_id", "n_shingles", component.alias("component_id"),
                         (F.col("doc_id") == component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates; columns unchanged."""
    kept = near_duplicates(docs, shingle_words, percent).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all ``documents``, on shingles of two words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)
