"""Exact duplicate texts: a 128-bit hash brings candidates together, their bytes decide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.common import ascii_lower, read_table


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per document with the document that stands for its text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts
    are equal when identical after lower-casing A-Z, and a NULL text counts as
    empty. Of equal texts the ``smallest`` or ``largest`` doc_id stays. Rows
    without a doc_id are left out; a row stored twice is reported twice.

    Texts are grouped by hash and content together, so two texts that merely
    share a hash stay apart. The grouping reduces each text to one row per task
    before the shuffle, however often it is repeated. The way back to the
    documents then carries digests only.

    Returns doc_id, keep_id, group_size (rows with this text), kept, text_sha256.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    pick = F.min if keep == "smallest" else F.max
    rows = (docs.where(F.col("doc_id").isNotNull())
            .select("doc_id", ascii_lower(F.coalesce("text", F.lit(""))).alias("content"))
            .withColumn("hash", F.unhex(F.md5("content"))))
    groups = (rows.groupBy("hash", "content")
              .agg(pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("hash", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size"))
    return (rows.select("doc_id", "hash", F.sha2("content", 256).alias("text_sha256"))
            .join(groups, ["hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` without the rows whose text another document stands for; columns unchanged."""
    kept = exact_duplicates(docs, keep).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all ``documents``; the largest doc_id of a text stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")
