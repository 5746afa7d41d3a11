"""Token ids of a corpus as compressed blocks that decode in parallel.

A token folder holds three Parquet tables:

``frequencies``  id, frequency: the one table that all blocks are coded with.
``offsets``      part, tokens_before: tokens in the parts before this one.
``blocks``       one row per block, in ascending doc_id order: its part, the
                 tokens before it in that part, the doc_ids and lengths of its
                 documents, and the coded stream with checkpoints and checksums.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.llm.byte_bpe import in_runs
from presswork.llm.common import read_table
from presswork.llm.rans import Block, Coder, scaled_frequencies
from presswork.llm.vocabularies import tokenizer_file
from presswork.llm.word_tokens import word_tokenizer
from presswork.session import checkpointed, scratch_path
from presswork.workers import map_arrow

# A block ends with the document that brings it to this many tokens.
BLOCK_TOKENS = 1 << 18
# Characters tokenized at a time: the more, the fewer times a common word is looked up.
RUN_CHARS = 8_000_000

_PLACE = "part int, before long, doc_ids array<long>, lengths array<long>"
_CODED = "n long, words binary, offsets array<long>, states binary, checksums array<long>"


def _tokenize(tokenizer_json: bytes, end_id: int):
    """Batches of ordered documents to rows of one block each, the ids packed for the way to the next step."""
    schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("n", pa.int64()), ("packed", pa.binary())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(tokenizer_json), end_id.to_bytes(4, "little")
        narrow = "<u2" if max(tokenizer.vocabulary_size, end_id + 1) <= 1 << 16 else "<u4"
        part, before, doc_ids, ids, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            flat = np.frombuffer(b"".join(ids), "<u4").astype(narrow)
            row = {"part": part, "before": before, "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in ids],
                   "n": len(flat), "packed": pa.compress(flat.tobytes(), "zstd", asbytes=True)}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            names = iter(batch.column(0).to_pylist())
            for texts in in_runs(batch.column(1).to_pylist(), RUN_CHARS):
                for doc_id, own in zip((next(names) for _ in texts), tokenizer.encode_many(texts)):
                    doc_ids.append(doc_id)
                    ids.append(own + end)
                    size += len(ids[-1]) // 4
                    if size >= BLOCK_TOKENS:
                        yield block()
                        before, doc_ids, ids, size = before + size, [], [], 0
        if ids:
            yield block()

    return work


def _unpack(n: int, packed: bytes) -> np.ndarray:
    """The ids of a packed block; their width follows from the size."""
    for kind in ("<u2", "<u4"):
        try:
            return np.frombuffer(pa.decompress(packed, n * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)
        except OSError:
            continue
    raise ValueError("a packed block can't be read")


def write_tokens(docs: DataFrame, path: str, tokenizer_json: bytes, end_id: int) -> None:
    """Encode every whole text and write a token folder at ``path``, which must not exist.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each
    document's ids are followed by ``end_id``. A NULL text counts as empty.
    Documents are laid out by ascending doc_id, rows without one are left out,
    and repeated rows follow one another.

    The texts are dealt out by ranges of doc_id, tokenized and kept in the
    checkpoint folder while token frequencies are counted over all of them;
    then every block is coded on its own. The driver sees the frequency table,
    which is as long as the vocabulary.
    """
    spark = docs.sparkSession
    ordered = (docs.where(F.col("doc_id").isNotNull())
               .select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    blocks = checkpointed(map_arrow(ordered, _tokenize(tokenizer_json, end_id), f"{_PLACE}, n long, packed binary"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for n, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = np.bincount(_unpack(n, packed), minlength=len(total))
                own[:len(total)] += total
                total = own
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "count"])

    counted = (map_arrow(blocks.select("n", "packed"), count, "id long, count long")
               .groupBy("id").agg(F.sum("count").alias("count")).toPandas())
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"]] = counted["count"]
    frequencies = scaled_frequencies(counts)
    spark.createDataFrame([(i, int(f)) for i, f in enumerate(frequencies) if f], "id long, frequency long") \
        .coalesce(1).write.parquet(f"{path}/frequencies")
    parts = blocks.groupBy("part").agg(F.sum("n").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("tokens_before")) \
        .write.parquet(f"{path}/offsets")

    schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("n", pa.int64()), ("words", pa.binary()),
                        ("offsets", pa.list_(pa.int64())), ("states", pa.binary()), ("checksums", pa.list_(pa.int64()))])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                yield pa.RecordBatch.from_pylist([row | vars(coder.encode(_unpack(row["n"], row.pop("packed"))))], schema)

    map_arrow(blocks, code, f"{_PLACE}, {_CODED}").write.option("compression", "none").parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a token folder: doc_id, start, n_tokens, ids_crc32 and, if wanted, ids.

    ``start`` counts the ids of all documents before; ids_crc32 is the checksum
    of the ids as little-endian unsigned 32-bit integers. Blocks are decoded
    independently of one another.
    """
    table = spark.read.parquet(f"{path}/frequencies").toPandas()
    frequencies = np.zeros(int(table["id"].max()) + 1 if len(table) else 1, np.int64)
    frequencies[table["id"]] = table["frequency"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = coder.decode(Block(*(row[k] for k in ("n", "words", "offsets", "states", "checksums"))))
                raw, ends = ids.astype("<u4").tobytes(), np.cumsum([0] + row["lengths"])
                columns = [pa.array([row["part"]] * len(row["doc_ids"]), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                           pa.array(row["before"] + ends[:-1]), pa.array(row["lengths"], pa.int64()),
                           pa.array([crc32(raw[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())],
                                    pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(
                    columns, ["part", "doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    schema = "part int, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    decoded = map_arrow(spark.read.parquet(f"{path}/blocks"), work, schema)
    # One short row per part.
    offsets = F.broadcast(spark.read.parquet(f"{path}/offsets"))
    return (decoded.join(offsets, "part").withColumn("start", F.col("start") + F.col("tokens_before"))
            .drop("part", "tokens_before"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all ``documents``, each with end id 2, and read them back."""
    path = scratch_path(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_tokens(spark, path, with_ids=False)
