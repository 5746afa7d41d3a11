"""Fill-in-the-middle texts, cut through a learned index from code points to bytes.

A text is stored in UTF-8, where the n-th code point can start at any later
byte. The index learns that relation as a few straight lines and keeps what
they miss, so a cut at any code point is one multiplication and one correction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.byte_bpe import in_runs
from presswork.llm.common import read_table
from presswork.workers import map_arrow

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# A line may miss a boundary by this many bytes, so that what it misses fits into one byte.
ERROR_BOUND = 120
# Bytes whose boundaries are fitted at a time, which bounds the memory for very long texts.
FIT_BYTES = 1 << 20


def _fit_line(offsets: np.ndarray) -> tuple[int, float]:
    """How many of ``offsets`` one line from the first can cover within the error bound, and its slope."""
    reach = min(4096, len(offsets))
    while reach > 1:
        steps = np.arange(1, reach)
        rise = offsets[1:reach] - offsets[0]
        lowest = np.maximum.accumulate((rise - ERROR_BOUND) / steps)
        highest = np.minimum.accumulate((rise + ERROR_BOUND) / steps)
        missed = np.flatnonzero(lowest > highest)
        if len(missed) or reach == len(offsets):
            last = missed[0] - 1 if len(missed) else reach - 2
            return int(last) + 2, float((lowest[last] + highest[last]) / 2)
        reach = min(2 * reach, len(offsets))
    return 1, 0.0


class BoundaryIndex:
    """The byte offset of every code point of a UTF-8 text, and of its end."""

    def __init__(self, text: bytes):
        raw = np.frombuffer(text, np.uint8)
        ranks, starts, slopes, residuals, rank = [], [], [], [], 0
        for begin in range(0, len(raw) + 1, FIT_BYTES):
            part = raw[begin:begin + FIT_BYTES]
            offsets = np.flatnonzero((part & 0xC0) != 0x80) + begin
            if begin + FIT_BYTES > len(raw):
                offsets = np.append(offsets, len(raw))
            while len(offsets):
                covered, slope = _fit_line(offsets)
                ranks.append(rank)
                starts.append(int(offsets[0]))
                slopes.append(slope)
                line = offsets[0] + np.rint(slope * np.arange(covered))
                residuals.append((offsets[:covered] - line).astype(np.int8))
                rank, offsets = rank + covered, offsets[covered:]
        self.ranks, self.starts, self.slopes = np.array(ranks), starts, slopes
        self.residuals = np.concatenate(residuals)

    def __len__(self) -> int:
        """The number of code points."""
        return len(self.residuals) - 1

    def offset(self, rank: int) -> int:
        """The byte at which code point ``rank`` (from 0) starts."""
        line = int(np.searchsorted(self.ranks, rank, side="right")) - 1
        predicted = self.starts[line] + int(np.rint(self.slopes[line] * (rank - int(self.ranks[line]))))
        return predicted + int(self.residuals[rank])


def _rearranged(text: bytes, form: str, first: int, second: int) -> bytes:
    """``text`` in its form, cut before code points ``first`` and ``second``."""
    if form == "plain":
        return text
    index = BoundaryIndex(text)
    a, b = index.offset(first), index.offset(second)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    if form == "psm":
        return b"".join([p, prefix, s, suffix, m, middle])
    return b"".join([s, suffix, p, prefix, m, middle])


def fill_in_middle(docs: DataFrame, seed: int = 1, share: int = 90, suffix_first: int = 20) -> DataFrame:
    """Cut every text at two places and move its middle to the end.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Where
    a text is cut and which form it takes follow from ``seed`` and its doc_id
    alone, so every run agrees. ``share`` percent of the texts are rearranged,
    ``suffix_first`` percent of them with the suffix first (``spm``, otherwise
    ``psm``). A text that is empty, NULL or holds one of the marks stays
    ``plain``. Rows are kept as they come: repeated ones give equal results, and
    those without a doc_id are all cut by the same draw. No shuffle takes place.

    Returns doc_id, n (code points), form, prefix_chars and middle_chars
    (NULL for plain texts) and output.
    """
    draw = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), draw.alias("draw"))

    def number(i: int) -> Column:
        return F.conv(F.substring("draw", 8 * i + 1, 8), 16, 10).cast("long")

    n = F.char_length("text").cast("long")
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    rows = rows.select(
        "doc_id", "text", n.alias("n"),
        F.when((n == 0) | marked | (number(2) % 100 >= share), "plain")
        .when(number(3) % 100 < suffix_first, "spm").otherwise("psm").alias("form"),
        F.least(number(0) % (n + 1), number(1) % (n + 1)).alias("first"),
        F.greatest(number(0) % (n + 1), number(1) % (n + 1)).alias("second"))
    cut = F.col("form") != "plain"
    rows = rows.select("doc_id", "n", "form", F.when(cut, F.col("first")).alias("prefix_chars"),
                       F.when(cut, F.col("second") - F.col("first")).alias("middle_chars"),
                       F.col("text").cast("binary").alias("text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in in_runs(batch.column(5).to_pylist()):
                part = batch.slice(done, len(texts))
                cuts = zip(texts, *(part.column(i).to_pylist() for i in (2, 3, 4)))
                output = [_rearranged(t, form, first, first + middle if form != "plain" else None)
                          for t, form, first, middle in cuts]
                yield pa.RecordBatch.from_arrays([*part.columns[:5], pa.array(output, pa.binary()).cast(pa.string())],
                                                 ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
                done += len(texts)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(rows, work, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, "
                                 "output string")


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``.

    The first mark of each kind after the opening one is the right one, as a
    rearranged text holds none of its own.
    """
    def parts(second: str) -> tuple[Column, Column, Column]:
        inner = F.substr(output, F.lit(len(PREFIX) + 1))
        head = F.substring_index(inner, second, 1)
        rest = F.substr(inner, F.char_length(head) + len(second) + 1)
        tail = F.substring_index(rest, MIDDLE, 1)
        return head, F.substr(rest, F.char_length(tail) + len(MIDDLE) + 1), tail

    suffix, middle, prefix = parts(PREFIX)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(*parts(SUFFIX)))
            .otherwise(F.concat(prefix, middle, suffix)))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all ``documents`` and restore them; digests of both."""
    rows = fill_in_middle(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
