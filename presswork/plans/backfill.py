"""Archive backfill: authors, author links, keyword occurrences and headlines from the archive CSV."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions import author_key
from presswork.operators import archive
from presswork.operators.clean import require_author_name
from presswork.operators.integrity import enforce_keys
from presswork.operators.joins import join_null_safe
from presswork.operators.keys import assign_keys
from presswork.operators.resolve import NAME
from presswork.plans.load import finish_open_loads
from presswork.schemas import HEADLINE_FIELDS
from presswork.sources.warehouse import Warehouse

# Declared text lengths of the archive tables.
AUTHOR_LENGTHS = {"authorid": 255, "firstname": 255, "middlename": 255, "lastname": 255}
BRIDGE_LENGTHS = {"articleid": 255, "authorid": 255}
KEYWORD_LENGTHS = {"keyword_name": 300, "keyword_value": 300, "major": 100, "article_id": 300}
HEADLINE_LENGTHS = {"kicker": 255, "content_kicker": 255, "name": 255, "seo": 255, "sub": 255, "article_id": 255}


def _key_rejects(table: str, rejects: DataFrame) -> DataFrame:
    return rejects.select(F.lit(table).alias("source"), F.lit(None).cast("long").alias("source_line"),
                          F.lit(None).cast("string").alias("field"), F.col("row").alias("cell"), "reason")


def _parse_rejects(rejects: DataFrame) -> DataFrame:
    return rejects.select(F.lit("archive").alias("source"), "source_line", "field", "cell", "reason")


def backfill_archive(archive_rows: DataFrame, wh: Warehouse) -> DataFrame:
    """Rebuild ``author``, ``article_author``, ``keyword`` and ``highlights`` from the archive.

    Rows are deduplicated on ``_id`` (earliest line wins). Unparsable literal
    cells and rows that break declared keys or lengths go to
    ``backfill_rejects`` with a reason; the job carries on without them.
    Returns the author bridge by name: one row per (article, name triple)
    with the smallest byline rank of that person.
    """
    finish_open_loads(wh)
    kept = archive.kept_archive_rows(archive_rows)
    persons, byline_rejects = archive.parse_bylines(kept)
    named = require_author_name(persons)
    authors = named.select(*NAME).distinct().withColumn("authorid", author_key(*NAME))
    bridge = named.groupBy(F.col("_id").alias("articleid"), *NAME).agg(F.min("rank").alias("ranking"))
    links = join_null_safe(bridge, authors, NAME).select("articleid", "authorid", "ranking")

    keyword_rows, keyword_rejects = archive.parse_keywords(kept)
    keywords = assign_keys(
        keyword_rows.select("source_line", "pos", F.col("name").alias("keyword_name"),
                            F.col("value").alias("keyword_value"), F.col("rank").alias("keyword_rank"),
                            "major", F.col("_id").alias("article_id")),
        ["source_line", "pos"], 0, "keyword_id").drop("source_line", "pos")
    headline_rows, headline_rejects = archive.parse_headlines(kept)
    # An article whose headline cell is empty or can't be parsed has a headline row without text.
    headed = kept.select("source_line", F.col("_id").alias("article_id")).join(
        headline_rows.drop("article_id"), "source_line", "left")
    heads = assign_keys(headed, ["source_line"], 0, "highlight_id").select("highlight_id", *HEADLINE_FIELDS, "article_id")

    authors_ok, authors_bad = enforce_keys(authors, ["authorid"], max_len=AUTHOR_LENGTHS)
    links_ok, links_bad = enforce_keys(links, ["articleid", "authorid"],
                                       fks=[(["authorid"], authors_ok, ["authorid"])], max_len=BRIDGE_LENGTHS)
    keywords_ok, keywords_bad = enforce_keys(keywords, ["keyword_id"], max_len=KEYWORD_LENGTHS)
    heads_ok, heads_bad = enforce_keys(heads, ["highlight_id"], max_len=HEADLINE_LENGTHS)

    rejects = reduce(lambda a, b: a.unionByName(b), [
        _parse_rejects(byline_rejects), _parse_rejects(keyword_rejects), _parse_rejects(headline_rejects),
        _key_rejects("author", authors_bad), _key_rejects("article_author", links_bad),
        _key_rejects("keyword", keywords_bad), _key_rejects("highlights", heads_bad)])
    wh.replace_all({"author": authors_ok, "article_author": links_ok, "keyword": keywords_ok,
                    "highlights": heads_ok, "backfill_rejects": rejects})
    return bridge.select("articleid", *NAME, "ranking")
