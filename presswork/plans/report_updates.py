"""Reports kept up to date from what a load added.

Beside each report the warehouse holds its sums (``<report>_sums``), such as
articles and words per author. After a load, only the rows of the articles it
touched are summed again, as they stood before and as they are now; the difference
goes to the stored sums, and the reports follow from these. The classifier
input, which has no sums, keeps each section's first rows apart
(``classification_first``) and passes on those that new rows push out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork.functions import month_label
from presswork.operators import reports
from presswork.session import checkpointed
from presswork.sources.warehouse import Warehouse

Tables = Callable[[str], DataFrame]
# The column that names an article, where a table has rows of articles.
ARTICLE_KEY = {"article": "_id", "fact_article": "article_id", "article_author": "articleid", "article_keyword": "article_id"}
FIRST = "classification_first"
INPUT_COLUMNS = ["abstract", "section_name", "lead_paragraph", "news_desk"]


def _sums(t: Tables, new_keywords: DataFrame) -> dict[str, tuple[list[str], DataFrame]]:
    """For each report what it is grouped by, and its sums over the rows of ``t``; ``rows`` counts them."""
    def by(df: DataFrame, *keys: str | Column, **sums: Column) -> tuple[list[str], DataFrame]:
        df = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *[c.alias(n) for n, c in sums.items()])
        return [c for c in df.columns if c not in ("rows", *sums)], df

    facts = t("fact_article").select("article_id", "section_id").join(
        t("section").select("section_id", "section_name", "news_desk"), "section_id")
    links = t("article_author").select(F.col("articleid").alias("article_id"), "authorid").join(
        t("author").select("authorid", "firstname", "lastname"), "authorid")
    words = t("article").select(F.col("_id").alias("article_id"), "word_count")
    values = t("article_keyword").select("article_id", "keyword_id").join(t("keyword").select("keyword_id", "keyword_value"), "keyword_id")
    keys, regions = by(t("article").withColumn("_all", F.lit(1)), "_all")
    mentions = reports.region_mentions(t("article")).select(F.lit(1).alias("_all"), "*")
    return {
        "articles_by_month": by(t("article"), month_label("pub_date").alias("publication_month")),
        "articles_by_type": by(t("article"), "type_of_material"),
        "articles_by_section": by(facts, "section_name", articles=F.count("article_id")),
        "region_mentions": (keys, regions.join(mentions, "_all").fillna(0)),
        "author_stats": by(links.join(words, "article_id"), "authorid", "firstname", "lastname",
                           words=F.coalesce(F.sum("word_count"), F.lit(0)), counted=F.count("word_count")),
        "section_keywords": by(facts.join(values, "article_id"), "section_name", "keyword_value"),
        "top_author_per_desk": by(links.join(facts.where("news_desk is not null"), "article_id"), "news_desk", "firstname", "lastname"),
        "top_keywords": by(new_keywords, "keyword_name", "keyword_value"),
    }


def _report(name: str, sums: DataFrame) -> DataFrame:
    """The report that its sums stand for."""
    n = F.col("rows").alias("num_articles")
    if name == "articles_by_month":
        return sums.select("publication_month", n).orderBy(F.asc_nulls_last("publication_month"))
    if name == "articles_by_type":
        return sums.select("type_of_material", n)
    if name == "articles_by_section":
        return sums.select("section_name", F.col("articles").alias("article_count"))
    if name == "region_mentions":
        return sums.agg(*[F.sum(c).alias(c) for c in ("America_count", "Other_Continents_count")])
    if name == "author_stats":
        return sums.select("firstname", "lastname", n, F.try_divide(F.col("words").cast("double"), F.col("counted")).alias("avg_word_count"))
    if name == "section_keywords":
        return sums.groupBy("section_name").agg(F.array_sort(F.collect_list("keyword_value")).alias("keyword_names"))
    if name == "top_author_per_desk":
        return reports.leading_authors(sums.select("news_desk", "firstname", "lastname", n))
    return reports.top_values(sums)


def _input_rows(t: Tables) -> DataFrame:
    """The joined rows under the classifier input, with their article id."""
    return (t("fact_article").select("article_id", "section_id")
            .join(t("section").select("section_id", "section_name", "news_desk"), "section_id")
            .join(t("article").select(F.col("_id").alias("article_id"), "abstract", "lead_paragraph"), "article_id")
            .select("article_id", *INPUT_COLUMNS))


def _first_and_rest(rows: DataFrame, min_row: int) -> tuple[DataFrame, DataFrame]:
    """Each section's first ``min_row`` - 1 rows by abstract and article, and the others.

    The first rows are cut in every task before they meet; all others are then
    told by comparing them with the last one of their section.
    """
    place = F.struct(F.col("abstract").isNull(), F.coalesce("abstract", F.lit("")), "article_id", "_row")
    rows = checkpointed(rows.withColumn("_row", F.monotonically_increasing_id())).withColumn("_place", place)
    rank = F.row_number().over(Window.partitionBy("section_name").orderBy("_place"))
    first = checkpointed(rows.withColumn("_rank", rank).where(F.col("_rank") < min_row))
    last = first.groupBy(F.col("section_name").alias("_name")).agg(F.max("_place").alias("_last"))
    rest = rows.join(last, F.col("section_name").eqNullSafe(F.col("_name")), "left").where(
        F.col("_last").isNull() | (F.col("_place") > F.col("_last")))
    return first.select("article_id", *INPUT_COLUMNS), rest.select(*INPUT_COLUMNS)


def start_reports(wh: Warehouse, min_row: int = 500) -> None:
    """Build all nine reports with their sums from the whole warehouse."""
    sums = {name: checkpointed(df) for name, (_, df) in _sums(wh.table, wh.table("keyword")).items()}
    first, rest = _first_and_rest(_input_rows(wh.table), min_row)
    wh.replace_all({**{f"{name}_sums": df for name, df in sums.items()}, **{name: _report(name, df) for name, df in sums.items()},
                    FIRST: first, "classification_input": rest})


def update_reports(wh: Warehouse, before: dict[str, DataFrame], articles: DataFrame, min_row: int = 500) -> None:
    """Bring all nine reports up to date after a load.

    ``before`` holds the tables as they were ahead of it, and ``articles`` the
    ids (``_id``) of the articles that it added. The reports end as
    ``start_reports`` would build them now.
    """
    ids = checkpointed(articles.select("_id").distinct())

    def touched(tables: Tables) -> Tables:
        def table(name: str) -> DataFrame:
            key = ARTICLE_KEY.get(name)
            return tables(name).join(ids.withColumnRenamed("_id", key), key, "left_semi") if key else tables(name)
        return table

    new_keywords = wh.table("keyword").join(before["keyword"].select("keyword_id"), "keyword_id", "left_anti")
    was, now = _sums(touched(before.__getitem__), new_keywords.limit(0)), _sums(touched(wh.table), new_keywords)
    out = {}
    for name, (keys, added) in now.items():
        sums = [c for c in added.columns if c not in keys]
        removed = was[name][1].select(*keys, *[(-F.col(c)).alias(c) for c in sums])
        total = (wh.table(f"{name}_sums").unionByName(added).unionByName(removed)
                 .groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]).where("rows > 0"))
        out[f"{name}_sums"] = checkpointed(total)
        out[name] = _report(name, out[f"{name}_sums"])
    # The classifier input joins articles, so one that was not stored had no row there.
    out[FIRST], pushed_out = _first_and_rest(wh.table(FIRST).unionByName(_input_rows(touched(wh.table))), min_row)
    pushed_out = checkpointed(pushed_out)
    wh.replace_all(out)
    wh.append("classification_input", pushed_out)


def report_values(wh: Warehouse) -> DataFrame:
    """One number per group of the reports that count something: report, group_name, value."""
    groups = [("articles_by_month", "publication_month", F.col("num_articles")), ("articles_by_type", "type_of_material", F.col("num_articles")),
              ("articles_by_section", "section_name", F.col("article_count")), ("section_keywords", "section_name", F.size("keyword_names"))]
    parts = [wh.table(r).select(F.lit(r).alias("report"), F.col(g).alias("group_name"), v.cast("long").alias("value")) for r, g, v in groups]
    mentions = wh.table("region_mentions")
    parts += [mentions.select(F.lit("region_mentions").alias("report"), F.lit(c).alias("group_name"), F.col(c).alias("value"))
              for c in mentions.columns]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
