"""Nested documents for a site or a search index, built from the warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


ARTICLE = ["_id", "abstract", "web_url", "pub_date", "word_count"]
NAME = ["firstname", "middlename", "lastname"]


def _sorted_list(*fields: str) -> Column:
    """The group's distinct rows as a list of structs, ascending by ``fields``, NULL last."""
    keys = [c for f in fields for c in (F.col(f).isNull().alias(f"{f}_missing"), F.col(f))]
    return F.transform(F.array_sort(F.collect_set(F.struct(*keys))),
                       lambda x: F.struct(*[x.getField(f).alias(f) for f in fields]))


def article_documents(tables: dict[str, DataFrame]) -> DataFrame:
    """One nested document per distinct stored article: its sections, headlines, authors and keywords.

    Links without a target are skipped; an article without links has empty
    lists. The headlines NULL, '' and 'None' are left out. An author's
    ranking is the smallest one of all links to that name.
    """
    fact = tables["fact_article"]
    sections = (fact.join(tables["section"].select("section_id", "section_name", "news_desk"), "section_id")
                .groupBy("article_id").agg(_sorted_list("section_name", "news_desk").alias("sections")))
    heads = tables["highlights"].select("highlight_id", "main").filter(~F.col("main").isin("", "None"))
    headlines = (fact.join(heads, "highlight_id").groupBy("article_id")
                 .agg(F.array_sort(F.collect_set("main")).alias("headlines")))
    authors = (tables["article_author"].select(F.col("articleid").alias("article_id"), "authorid", "ranking")
               .join(tables["author"].select("authorid", *NAME), "authorid")
               .groupBy("article_id", *NAME).agg(F.min("ranking").alias("ranking"))
               .groupBy("article_id")
               .agg(_sorted_list("ranking", "lastname", "firstname", "middlename").alias("authors")))
    keywords = (tables["article_keyword"].select("article_id", "keyword_id")
                .join(tables["keyword"].select("keyword_id", "keyword_name", "keyword_value"), "keyword_id")
                .groupBy("article_id").agg(_sorted_list("keyword_name", "keyword_value").alias("keywords")))
    out = tables["article"].select(*ARTICLE).distinct().withColumnRenamed("_id", "article_id")
    for lists in (sections, headlines, authors, keywords):
        out = out.join(lists, "article_id", "left")
    names = ["sections", "headlines", "authors", "keywords"]
    return out.select("article_id", *ARTICLE[1:], *[F.coalesce(c, F.array()).alias(c) for c in names])
