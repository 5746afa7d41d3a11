"""Byte-level BPE with a segment tree per piece, for many pieces at a time."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.common import read_table
from presswork.llm.vocabularies import tokenizer_file
from presswork.workers import map_arrow

#: How a text is cut into pieces; no merge crosses the end of a piece.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int64(2**62)
# Limits on memory, not on what is encoded: remembered pieces, and tree nodes worked on at once.
REMEMBERED_PIECES = 600_000
TREE_NODES = 400_000


class ByteBpe:
    """Encodes with the ranks of a ``.tiktoken`` file, where a token's id is its rank."""

    def __init__(self, ranks_file: bytes, pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in ranks_file.splitlines() if line.strip())
        self.rank = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.token = {rank: token for token, rank in self.rank.items()}
        self.split = regex.compile(pattern).findall
        self.shift = max(self.token).bit_length()
        merged = {}
        for token, rank in self.rank.items():
            for i in range(1, len(token)):
                left, right = self.rank.get(token[:i]), self.rank.get(token[i:])
                if left is not None and right is not None:
                    merged[left << self.shift | right] = rank
        self.pair_keys = np.array(sorted(merged), dtype=np.int64)
        self.pair_ranks = np.array([merged[k] for k in self.pair_keys.tolist()], dtype=np.int64)
        self.byte_ids = np.array([self.rank[bytes([b])] for b in range(256)], dtype=np.int64)
        self.seen: dict[str, bytes] = {}

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair; NO_PAIR where the two don't merge or one is missing (-1)."""
        key = left << self.shift | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_PAIR)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Ids of ``pieces``, none longer than ``width`` (a power of two), as little-endian unsigned 32-bit.

        Leaf ``p`` of a piece's tree holds the rank of the pair that starts at
        byte ``p``, with ``p`` in the low bits, so the root is the leftmost pair of
        the lowest rank. A merge changes three leaves and the nodes above them.
        """
        n = len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        ids = np.full((n, width + 2), -1, dtype=np.int64)  # a column of -1 at either end
        inside = np.arange(width) < sizes[:, None]
        ids[:, 1:-1][inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 3), (n, 1))
        before = np.tile(np.arange(-1, width + 1), (n, 1))
        tree = np.full((n, 2 * width), NO_PAIR, dtype=np.int64)
        bits = width.bit_length()

        def leaf(rank, place):
            return np.where(rank == NO_PAIR, NO_PAIR, rank << bits | place)

        tree[:, width:] = leaf(self._pair_rank(ids[:, 1:-1], ids[:, 2:]), np.arange(width))
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        rows = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(rows):
            root = tree[rows, 1]
            here = (root & ((1 << bits) - 1)) + 1
            gone = after[rows, here]
            following, previous = after[rows, gone], before[rows, here]
            merged = root >> bits
            ids[rows, here], ids[rows, gone] = merged, -2
            after[rows, here], before[rows, following] = following, here
            nodes = np.stack([here, gone, np.maximum(previous, 1)]) - 1 + width
            tree[rows, nodes[1]] = NO_PAIR
            tree[rows, nodes[0]] = leaf(self._pair_rank(merged, ids[rows, following]), here - 1)
            left = np.flatnonzero(previous > 0)
            tree[rows[left], nodes[2][left]] = leaf(
                self._pair_rank(ids[rows[left], previous[left]], merged[left]), previous[left] - 1)
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
            rows = rows[tree[rows, 1] < NO_PAIR]
        live = ids[:, 1:-1] >= 0
        flat = ids[:, 1:-1][live].astype("<u4").tobytes()
        ends = np.cumsum(live.sum(1)) * 4
        return [flat[a:b] for a, b in zip(np.concatenate([[0], ends[:-1]]).tolist(), ends.tolist())]

    def encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of every piece; a piece that is itself a token gets that token."""
        found, by_width = {}, {}
        for piece in pieces:
            raw = piece.encode()
            if (rank := self.rank.get(raw)) is not None:
                found[piece] = rank.to_bytes(4, "little")
            else:
                by_width.setdefault(1 << (len(raw) - 1).bit_length(), []).append((piece, raw))
        for width, group in by_width.items():
            step = max(1, TREE_NODES // (2 * width))
            for i in range(0, len(group), step):
                some = group[i:i + step]
                found.update(zip((p for p, _ in some), self._merge([raw for _, raw in some], width)))
        return found

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        pieces = self.split(text)
        if new := set(pieces).difference(self.seen):
            if len(self.seen) > REMEMBERED_PIECES:
                self.seen.clear()
                new = set(pieces)
            self.seen.update(self.encode_pieces(list(new)))
        return b"".join(map(self.seen.__getitem__, pieces))

    def encode_many(self, texts: list[str]) -> list[bytes]:
        """As ``encode`` for each text; new pieces of all texts are merged together."""
        cut = [self.split(text) for text in texts]
        new = set().union(*cut).difference(self.seen)
        if len(self.seen) + len(new) > REMEMBERED_PIECES:
            self.seen.clear()
            new = set().union(*cut)
        self.seen.update(self.encode_pieces(list(new)))
        return [b"".join(map(self.seen.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def byte_bpe(ranks_file: bytes, pattern: str) -> ByteBpe:
    """One encoder per worker process and vocabulary."""
    return ByteBpe(ranks_file, pattern)


def in_runs(texts: list[str], chars: int = 1_000_000) -> Iterator[list[str]]:
    """Runs of whole texts with about ``chars`` characters each, which bounds the memory of a step."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run


def encode_documents(docs: DataFrame, ranks_file: bytes, pattern: str = SPLIT_PATTERN,
                     with_ids: bool = True) -> DataFrame:
    """Encode every whole text, decode the ids again, and give digests of both.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A NULL
    text counts as empty and has no tokens. Rows are kept as they come, repeated
    ones and ones without a doc_id too. No shuffle takes place.

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256, and with
    ``with_ids`` also ids (array of int).
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks_file, pattern)
        for batch in batches:
            done = 0
            for texts in in_runs(batch.column(1).to_pylist()):
                ids = bpe.encode_many(texts)
                columns = [batch.column(0).slice(done, len(texts)), pa.array([len(x) // 4 for x in ids], pa.int64()),
                           pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                           pa.array([hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids])]
                if with_ids:
                    ends = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<i4"))))
                done += len(texts)
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"][:len(columns)]
                yield pa.RecordBatch.from_arrays(columns, names)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return map_arrow(texts, work, schema)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all ``documents`` under the 50k byte-level vocabulary."""
    return encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"),
                            with_ids=False)
