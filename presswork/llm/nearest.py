"""Approximate nearest neighbours: one navigable small-world graph per shard, results merged."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.llm.common import read_table
from presswork.session import scratch_path
from presswork.workers import map_arrow, ship_package

SHARD_VECTORS = 16_384
QUERY_BLOCK = 4096
# Links that a vector chooses on each layer, links it may have there in all, and the breadth of a search.
CHOSEN, LINKS, BREADTH = 24, 64, 192
LAYER_SHRINK = 24


def _nearest_in(vectors: np.ndarray, k: int) -> np.ndarray:
    """For every vector its ``k`` nearest others, nearest first, in blocks."""
    out = np.empty((len(vectors), k), np.int32)
    for i in range(0, len(vectors), 512):
        near = vectors[i:i + 512] @ vectors.T
        near[np.arange(len(near)), np.arange(i, i + len(near))] = -np.inf
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        out[i:i + 512] = np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1), 1)
    return out


def _spread(vectors: np.ndarray, near: np.ndarray, chosen: int) -> np.ndarray:
    """``chosen`` of the nearest, first those that no nearer chosen one is closer to, which keeps links spread out."""
    order = np.empty((len(near), chosen), np.int32)
    for i in range(0, len(near), 512):
        some = near[i:i + 512]
        points = vectors[some]
        to_own = np.einsum("nkd,nd->nk", points, vectors[i:i + len(some)])
        between = points @ points.transpose(0, 2, 1)
        kept = np.zeros(some.shape, bool)
        for c in range(some.shape[1]):
            kept[:, c] = ~((between[:, c, :c] > to_own[:, c, None]) & kept[:, :c]).any(1)
        first = np.argsort(~kept, axis=1, kind="stable")[:, :chosen]
        order[i:i + len(some)] = np.take_along_axis(some, first, 1)
    return order


def _link(vectors: np.ndarray) -> np.ndarray:
    """The neighbour array of one layer: a row of LINKS per vector, filled up with -1."""
    n = len(vectors)
    table = np.full((n, LINKS), -1, np.int32)
    if n < 2:
        return table
    chosen = _spread(vectors, _nearest_in(vectors, min(n - 1, 2 * CHOSEN)), min(n - 1, CHOSEN))
    width = chosen.shape[1]
    table[:, :width] = chosen
    # The way back: those that choose a vector fill its free places, the first choices first.
    source, target = np.repeat(np.arange(n), width), chosen.ravel()
    choice = np.tile(np.arange(width), n)
    mutual = (chosen[target] == source[:, None]).any(1)
    source, target, choice = source[~mutual], target[~mutual], choice[~mutual]
    order = np.lexsort((choice, target))
    source, target = source[order], target[order]
    place = width + np.arange(len(target)) - np.searchsorted(target, target)
    fits = place < LINKS
    table[target[fits], place[fits]] = source[fits]
    return table


@dataclass
class Graph:
    """A hierarchy of layers over unit vectors, each a flat neighbour array; the first layer holds all of them."""

    vectors: np.ndarray
    members: list[np.ndarray]
    links: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 0) -> Graph:
        order = np.random.default_rng(seed).permutation(len(vectors)).astype(np.int32)
        members, links = [np.arange(len(vectors), dtype=np.int32)], [_link(vectors)]
        while len(members[-1]) > LAYER_SHRINK:
            members.append(np.sort(order[:len(members[-1]) // LAYER_SHRINK]))
            links.append(_link(vectors[members[-1]]))
        return cls(vectors, members, links)

    def _search_layer(self, queries: np.ndarray, layer: int, entry: np.ndarray, breadth: int):
        """Best-first search from ``entry`` for all queries at once; places in the layer and nearness, best first."""
        vectors, links = self.vectors[self.members[layer]], self.links[layer]
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), len(vectors)), bool)
        seen[rows, entry] = True
        found = np.full((len(queries), breadth), -1, np.int32)
        near = np.full((len(queries), breadth), -np.inf, np.float32)
        done = np.ones((len(queries), breadth), bool)
        found[:, 0], near[:, 0], done[:, 0] = entry, np.einsum("nd,nd->n", queries, vectors[entry]), False
        while len(rows):
            at = done[rows].argmin(1)
            here = found[rows, at]
            done[rows, at] = True
            more = links[here]
            new = (more >= 0) & ~seen[rows[:, None], more]
            r, c = np.nonzero(new)
            seen[rows[r], more[r, c]] = True
            score = np.full(more.shape, -np.inf, np.float32)
            score[r, c] = np.einsum("nd,nd->n", queries[rows[r]], vectors[more[r, c]])
            joined = np.concatenate([near[rows], score], 1)
            best = np.argsort(-joined, axis=1, kind="stable")[:, :breadth]
            near[rows] = np.take_along_axis(joined, best, 1)
            found[rows] = np.take_along_axis(np.concatenate([found[rows], np.where(new, more, -1)], 1), best, 1)
            done[rows] = np.take_along_axis(np.concatenate([done[rows], ~new], 1), best, 1)
            rows = rows[~done[rows].all(1)]
        return found, near

    def search(self, queries: np.ndarray, breadth: int = BREADTH) -> np.ndarray:
        """For every query the places of the nearest vectors found, nearest first, -1 where there are no more."""
        entry = np.zeros(len(queries), np.int64)
        for layer in range(len(self.members) - 1, 0, -1):
            top = self.members[layer][self._search_layer(queries, layer, entry, 8)[0][:, 0]]
            entry = np.searchsorted(self.members[layer - 1], top)
        return self._search_layer(queries, 0, entry, breadth)[0]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.sqrt(np.einsum("nd,nd->n", vectors, vectors))[:, None]).astype(np.float32)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(float)


def _usable(vectors: DataFrame, vector: str) -> DataFrame:
    """vec_id, vector as doubles, and its length, without vectors that have no direction."""
    x = F.col(vector).cast("array<double>")
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, c: total + c * c)
    return (vectors.where(F.col("vec_id").isNotNull() & F.col(vector).isNotNull())
            .select(F.col("vec_id").cast("long"), x.alias("vector")).where(F.when(finite, norm > 0).otherwise(False))
            .withColumn("dimensions", F.size("vector")))


def build_index(vectors: DataFrame, path: str, vector: str = "embedding", shard_vectors: int = SHARD_VECTORS) -> int:
    """Write an index of all usable vectors to ``path`` (which must not exist); returns the number of shards.

    Vectors that are NULL, zero, or hold a NULL or non-finite component take no
    part. Vectors are dealt to shards by a hash of vec_id; of a repeated vec_id
    one row counts. Equal vectors share a place in the graph, so copies don't
    crowd out other neighbours. One row per shard holds the flat arrays.
    """
    usable = _usable(vectors, vector)
    shards = max(1, -(-usable.count() // shard_vectors))
    ship_package(vectors.sparkSession)

    def build(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
        unique, place = np.unique(_matrix(table["vector"])[first], axis=0, return_inverse=True)
        graph = Graph.build(_unit(unique))
        order = np.lexsort((ids, place.ravel()))
        return pa.table({
            "shard": table["shard"][:1], "dimensions": table["dimensions"][:1],
            "vectors": [unique.tobytes()], "ids": [ids[order].tobytes()],
            "ends": [np.searchsorted(place.ravel()[order], np.arange(1, len(unique) + 1)).tobytes()],
            "members": [[m.tobytes() for m in graph.members]], "links": [[x.tobytes() for x in graph.links]]})

    (usable.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
     .groupBy("shard", "dimensions").applyInArrow(
         build, "shard int, dimensions int, vectors binary, ids binary, ends binary, members array<binary>, "
                "links array<binary>")
     .write.parquet(path))
    return shards


def search_index(queries: DataFrame, path: str, k: int, vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest indexed vectors of each query, by largest cosine in double precision.

    ``queries`` needs ``vec_id`` and the vector; a vector isn't its own
    neighbour. Every shard is searched for every block of queries, then the
    shards' results are merged. Equal cosines go to the smaller vec_id.

    Returns query_id, rank (from 1), vec_id, score.
    """
    spark = queries.sparkSession
    ship_package(spark)
    index = spark.read.parquet(path)
    usable = _usable(queries, vector)
    blocks = max(1, -(-usable.count() // QUERY_BLOCK))

    def pack(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
        return pa.table({"dimensions": table["dimensions"][:1], "query_ids": [ids.tobytes()],
                         "queries": [_matrix(table["vector"])[first].tobytes()]})

    packed = (usable.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
              .groupBy("block", "dimensions").applyInArrow(pack, "dimensions int, query_ids binary, queries binary"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                vectors, queries = (np.frombuffer(row[c]).reshape(-1, row["dimensions"]) for c in ("vectors", "queries"))
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                ends = np.concatenate([[0], np.frombuffer(row["ends"], np.int64)])
                members = [np.frombuffer(m, np.int32) for m in row["members"]]
                links = [np.frombuffer(x, np.int32).reshape(-1, LINKS) for x in row["links"]]
                graph = Graph(_unit(vectors), members, links)
                for first in range(0, len(queries), 512):
                    yield _best(graph, vectors, ids, ends, queries[first:first + 512], query_ids[first:first + 512], k)

    # Each block is sent to every shard by number, so that no task meets more than one shard at a time.
    # The lists of numbers are broadcast: four bytes a shard, one list per length of vectors.
    shards = index.groupBy("dimensions").agg(F.collect_list("shard").alias("shards"))
    sent = packed.join(F.broadcast(shards), "dimensions").withColumn("shard", F.explode("shards")).drop("shards")
    pairs = sent.join(index, ["shard", "dimensions"])
    found = map_arrow(pairs.repartition(F.xxhash64("query_ids"), "shard"), search,
                      "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _best(graph: Graph, vectors, ids, ends, queries, query_ids, k: int) -> pa.RecordBatch:
    """The best ``k`` of one shard for some queries, scored on the original vectors."""
    out = []
    norms, lengths = np.sqrt(np.einsum("nd,nd->n", vectors, vectors)), np.sqrt(np.einsum("nd,nd->n", queries, queries))
    for query, length, query_id, places in zip(queries, lengths, query_ids, graph.search(_unit(queries))):
        # Some more than k, as single precision may order close ones wrongly.
        places = places[places >= 0][:k + 16]
        scores = np.einsum("nd,d->n", vectors[places], query) / (norms[places] * length)
        own = [(-s, i) for p, s in zip(places, scores) for i in ids[ends[p]:min(ends[p + 1], ends[p] + k + 1)].tolist()
               if i != query_id]
        out += [(query_id, i, -s) for s, i in sorted(own)[:k]]
    columns = list(zip(*out)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest of all ``embeddings`` for every fiftieth of them."""
    vectors = read_table(spark, data_dir, "embeddings")
    path = scratch_path(spark, "neighbours")
    build_index(vectors, path)
    return search_index(vectors.where(F.col("vec_id") % 50 == 0), path, k=5)
