"""Report refresh: rebuild the nine result tables from the current warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from presswork.operators import reports
from presswork.sources.warehouse import Warehouse


def _builders(wh: Warehouse, min_row: int):
    t = wh.table
    return {
        "articles_by_month": lambda: reports.articles_by_month(t("article")),
        "author_stats": lambda: reports.author_stats(t("author"), t("article_author"), t("article")),
        "articles_by_type": lambda: reports.articles_by_type(t("article")),
        "articles_by_section": lambda: reports.articles_by_section(t("section"), t("fact_article")),
        "section_keywords": lambda: reports.section_keywords(t("section"), t("fact_article"),
                                                             t("article_keyword"), t("keyword")),
        "region_mentions": lambda: reports.region_mentions(t("article")),
        "top_keywords": lambda: reports.top_keywords(t("keyword")),
        "top_author_per_desk": lambda: reports.top_author_per_desk(t("section"), t("fact_article"),
                                                                   t("article_author"), t("author")),
        "classification_input": lambda: reports.classification_input(t("section"), t("fact_article"),
                                                                     t("article"), min_row),
    }


REPORT_TABLES = [
    "articles_by_month", "author_stats", "articles_by_type", "articles_by_section", "section_keywords",
    "region_mentions", "top_keywords", "top_author_per_desk", "classification_input",
]


def refresh_reports(wh: Warehouse, min_row: int = 500) -> DataFrame:
    """Replace each result table with a fresh build; one row per table with its row count."""
    wh.replace_all({name: build() for name, build in _builders(wh, min_row).items()})
    counts = [(name, wh.table(name).count()) for name in REPORT_TABLES]
    return wh.spark.createDataFrame(counts, "table_name string, rows long")
