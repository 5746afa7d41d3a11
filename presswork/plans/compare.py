"""Comparing two warehouses table by table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.schemas import LOAD_ORDER
from presswork.sources.warehouse import Warehouse


def natural_rows(wh: Warehouse, name: str) -> DataFrame:
    """A table with generated ids replaced by the natural keys they stand for.

    Numeric ids depend on the order in which batches arrived; natural keys
    do not, so two warehouses loaded in different batches compare equal
    when they hold the same facts.
    """
    df = wh.table(name)
    if name == "section":
        return df.select("section_name", "subsection_name", "news_desk")
    if name == "keyword":
        return df.select("keyword_name", "keyword_value", "keyword_rank", "major", "article_id")
    if name == "highlights":
        return df.drop("highlight_id", "timestamp")
    if name == "fact_article":
        sec = wh.table("section").select("section_id", "section_name", "subsection_name", "news_desk")
        head = wh.table("highlights").select("highlight_id", F.col("article_id").alias("headline_article"))
        return (df.join(sec, "section_id", "left").join(head, "highlight_id", "left")
                .drop("section_id", "highlight_id"))
    if name == "article_keyword":
        kw = wh.table("keyword").select("keyword_id", "keyword_name", "keyword_value", "keyword_rank", "major")
        return df.join(kw, "keyword_id", "left").drop("keyword_id", "timestamp")
    return df.drop("timestamp")


def _text_digest(columns: list[str]) -> Column:
    """128 bits that stand for the texts in ``columns``; NULL differs from ''."""
    # With its length before it, no text can run into the next one.
    marked = [F.concat(F.coalesce(F.octet_length(c), F.lit(-1)).cast("string"), F.lit(":"), F.coalesce(c, F.lit("")))
              for c in columns]
    return F.substring(F.unhex(F.sha2(F.concat(*marked), 256)), 1, 16)


def compare_tables(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: rows on each side and rows on one side only, comparing the two as multisets.

    Both sides are tagged and grouped by every column in one aggregation,
    so each distinct row is counted once per side in a single shuffle. A digest
    stands for a row's texts there, so that whole articles are read but not moved.
    """
    texts = [c for c, kind in left.dtypes if kind == "string"]
    others = [c for c in left.columns if c not in texts]

    def rows(df: DataFrame, side: int) -> DataFrame:
        return df.select(*others, _text_digest(texts).alias("_texts"), F.lit(side).alias("_side"))
    per_row = rows(left, 1).unionByName(rows(right, 2)).groupBy(*others, "_texts").agg(
        F.sum(F.when(F.col("_side") == 1, 1).otherwise(0)).alias("_l"),
        F.sum(F.when(F.col("_side") == 2, 1).otherwise(0)).alias("_r"))
    return per_row.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_l"), F.lit(0)).cast("long").alias("left_rows"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("right_rows"),
        F.coalesce(F.sum(F.greatest(F.col("_l") - F.col("_r"), F.lit(0))), F.lit(0)).cast("long").alias("only_left"),
        F.coalesce(F.sum(F.greatest(F.col("_r") - F.col("_l"), F.lit(0))), F.lit(0)).cast("long").alias("only_right"))


def compare_warehouses(left: Warehouse, right: Warehouse, natural: bool = True) -> DataFrame:
    """Per table: rows on each side and rows found on one side only (as multisets)."""
    parts = []
    for name in LOAD_ORDER:
        a = natural_rows(left, name) if natural else left.table(name)
        b = natural_rows(right, name) if natural else right.table(name)
        parts.append(compare_tables(name, a, b))
    return reduce(lambda x, y: x.unionByName(y), parts)
