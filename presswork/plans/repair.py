"""Repair of bulk-loaded tables: junk rows out, swapped columns back, types fixed, articles keyed on _id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions import drop_last_char, int_or_null, pub_day
from presswork.operators import archive
from presswork.operators.clean import drop_blank_rows, drop_header_rows
from presswork.operators.integrity import enforce_keys
from presswork.plans.load import finish_open_loads
from presswork.sources.warehouse import Warehouse

REPAIRED_COLUMNS = ["article_id", "_id", "section_id", "snippet", "word_count", "pub_date", "web_url",
                    "print_section", "uri", "source", "document_type", "type_of_material", "lead_paragraph",
                    "abstract", "print_page"]


def repaired_articles(import_article: DataFrame) -> DataFrame:
    """Bulk articles without blank and header rows, swapped columns fixed and fields typed."""
    rows = drop_header_rows(import_article.filter(~F.coalesce(F.col("_id") == "", F.lit(False))))
    fixed = archive.unswap_article_columns(rows)
    return fixed.select(
        F.col("article_id").try_cast("long").alias("article_id"), "_id",
        F.col("section_id").try_cast("long").alias("section_id"), "snippet", "word_count",
        pub_day("pub_date").alias("pub_date"),
        *[c for c in REPAIRED_COLUMNS[6:]])


def repair_bulk_import(import_article: DataFrame, import_keyword: DataFrame, section: DataFrame,
                       wh: Warehouse) -> DataFrame:
    """Clean the bulk-loaded tables and replace ``article``, ``section``, ``keyword`` and ``article_keyword``.

    Articles with a repeated ``_id`` (after the first by ``article_id``) or
    an unknown ``section_id`` are written to ``repair_rejects`` with a
    reason. Returns every repaired article row.
    """
    finish_open_loads(wh)
    articles = repaired_articles(import_article)
    sections = drop_blank_rows(section, ["section_name", "subsection_name", "news_desk"])
    ok, bad = enforce_keys(articles, ["_id"], fks=[(["section_id"], sections, ["section_id"])],
                           order=["article_id"])
    keywords = archive.without_header_lines(import_keyword).select(
        F.col("keyword_id").try_cast("long").alias("keyword_id"), "keyword_name", "keyword_value",
        int_or_null("keyword_rank").alias("keyword_rank"), "major",
        drop_last_char("article_id").alias("article_id"))
    links = (keywords.select("keyword_id", "article_id")
             .join(ok.select(F.col("_id").alias("article_id")), "article_id", "left_semi").distinct())
    wh.replace_all({
        "section": sections,
        "keyword": keywords,
        "article": ok.withColumn("pub_date", F.col("pub_date").cast("timestamp")),
        "article_keyword": links,
        "repair_rejects": bad,
    })
    return articles
