"""Recover the links of stored articles from the saved responses."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.operators import resolve
from presswork.operators.clean import first_seen
from presswork.plans.load import finish_open_loads, increments_from, stage_and_commit
from presswork.schemas import WAREHOUSE
from presswork.session import checkpointed
from presswork.sources.warehouse import Warehouse


def restore_lost_links(docs: DataFrame, wh: Warehouse) -> DataFrame:
    """Add the section, author and keyword links that stored articles lack though a saved document has them.

    The first-seen document of an article supplies them. A part of which the
    article has any row stays as it is, and so do the article rows. Keys resolve
    as in a monthly load. Running it again restores nothing.

    Returns article_id, part (``fact``, ``authors`` or ``keywords``) and links,
    the number of links restored.
    """
    finish_open_loads(wh)
    linked = {part: wh.table(table).select(F.col(article).alias("_id"))
              for part, table, article in (("fact", "fact_article", "article_id"), ("authors", "article_author", "articleid"),
                                           ("keywords", "article_keyword", "article_id"))}
    saved = (first_seen(resolve.with_arrival_order(docs.where(F.col("_id").isNotNull())), "_id", [resolve.SEQ])
             .join(wh.table("article").select("_id"), "_id", "left_semi"))
    for part, ids in linked.items():
        saved = saved.join(ids.distinct().withColumn(f"_{part}", F.lit(True)), "_id", "left")
    saved = checkpointed(saved.where("_fact is null or _authors is null and size(byline.person) > 0 "
                                     "or _keywords is null and size(keywords) > 0"))
    without_fact = saved.where("_fact is null")
    people = resolve.people(saved.where("_authors is null"))
    words = resolve.keyword_occurrences(saved.where("_keywords is null"))
    restored = (without_fact.select(F.col("_id").alias("article_id"), F.lit("fact").alias("part"), F.lit(1).alias("links"))
                .unionByName(people.groupBy(F.col("_id").alias("article_id"), F.lit("authors").alias("part"))
                             .agg(F.countDistinct(F.struct(*resolve.NAME)).alias("links")))
                .unionByName(words.groupBy(F.col("_id").alias("article_id"), F.lit("keywords").alias("part"))
                             .agg(F.countDistinct(F.struct("keyword_name", "keyword_value")).alias("links"))))
    if not saved.isEmpty():
        tables = increments_from(without_fact, without_fact, people, words, wh.table, "monthly")
        tables["article"] = wh.spark.createDataFrame([], WAREHOUSE["article"])
        stage_and_commit(tables, wh, f"restore-{uuid.uuid4().hex}")
    return restored
