"""One id per section, author and keyword, after loads that spelled or matched them differently."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.functions import fold_name
from presswork.operators.keys import assign_keys, max_id
from presswork.plans.load import finish_open_loads
from presswork.session import checkpointed
from presswork.sources.warehouse import Warehouse

# Every id that a merge has replaced: kind, old_id, kept_id.
ID_MAP = "merged_ids"


@dataclass(frozen=True)
class Dimension:
    """A dimension table and the table that links articles to it."""

    kind: str
    key: str
    names: tuple[str, ...]
    links: str
    article: str


DIMENSIONS = (
    Dimension("section", "section_id", ("section_name", "subsection_name", "news_desk"), "fact_article", "article_id"),
    Dimension("author", "authorid", ("firstname", "middlename", "lastname"), "article_author", "articleid"),
    Dimension("keyword", "keyword_id", ("keyword_name", "keyword_value"), "article_keyword", "article_id"),
)


def _names(d: Dimension) -> Column:
    return F.array(*[fold_name(F.coalesce(c, F.lit(""))) for c in d.names])


def _kept_ids(stored: DataFrame, d: Dimension) -> DataFrame:
    """names, old_id and kept_id for every id that a name holds.

    An id that several names hold stays with the first of them. A name keeps
    the smallest id that is its own, and gets a new one if it has none.
    """
    held = checkpointed(stored.select("names", F.col(d.key).alias("old_id")).distinct())
    own = (held.groupBy("old_id").agg(F.min("names").alias("names"))
           .groupBy("names").agg(F.min("old_id").alias("kept_id")))
    without = held.select("names").distinct().join(own, "names", "left_anti")
    if dict(held.dtypes)["old_id"] == "string":
        new = without.withColumn("kept_id", F.sha2(F.concat(F.lit("merged "), F.to_json("names")), 256))
    else:
        new = assign_keys(without, ["names"], max_id(held, "old_id"), "kept_id")
    return checkpointed(held.join(own.unionByName(new), "names"))


def _moved_links(links: DataFrame, d: Dimension, ids: DataFrame) -> DataFrame:
    """``links`` with kept ids; an id unknown to the dimension stays, and bridges keep one row per pair."""
    moved = (links.join(ids.select(F.col("old_id").alias(d.key), "kept_id"), d.key, "left")
             .withColumn(d.key, F.coalesce("kept_id", d.key)).drop("kept_id"))
    if d.kind == "section":
        return moved
    rest = [c for c in links.columns if c not in (d.article, d.key)]
    # A bridge row with a rank goes before one without.
    first = F.min(F.struct(*[x for c in rest for x in (F.col(c).isNull().alias(f"_{c}"), F.col(c))]))
    return moved.groupBy(d.article, d.key).agg(first.alias("_row")).select(
        d.article, d.key, *[F.col(f"_row.{c}").alias(c) for c in rest])


def merge_dimensions(wh: Warehouse) -> DataFrame:
    """Give each section, author and keyword of ``wh`` one id and move all links to it.

    Names are the same when equal without case, accents and trailing spaces,
    NULL counting as empty. All six tables change in one commit, along with the
    map of replaced ids (``merged_ids``), so readers never meet a link to an id
    that is gone. Running it again changes nothing.

    Returns one row per stored name: kind, names (as compared), old_ids,
    spellings, and articles linked to it.
    """
    finish_open_loads(wh)
    tables, found, replaced = {}, [], []
    for d in DIMENSIONS:
        stored = wh.table(d.kind).withColumn("names", _names(d))
        ids = _kept_ids(stored, d)
        columns = [c for c in stored.columns if c not in (d.key, "names")]
        first = stored.groupBy("names").agg(F.min(F.struct(d.key, *columns)).alias("_row"))
        tables[d.kind] = (first.join(ids.select("names", "kept_id").distinct(), "names")
                          .select(F.col("kept_id").alias(d.key), *[F.col(f"_row.{c}").alias(c) for c in columns]))
        tables[d.links] = _moved_links(wh.table(d.links), d, ids)
        replaced.append(ids.where("old_id != kept_id").select(
            F.lit(d.kind).alias("kind"), F.col("old_id").cast("string"), F.col("kept_id").cast("string")))
        spelled = stored.groupBy("names").agg(F.countDistinct(d.key).alias("old_ids"),
                                              F.countDistinct(F.struct(*d.names)).alias("spellings"))
        found.append((d, spelled, ids.select("names", "kept_id").distinct()))
    known = [wh.table(ID_MAP)] if wh.exists(ID_MAP) else []
    merged = known + replaced
    tables[ID_MAP] = merged[0]
    for part in merged[1:]:
        tables[ID_MAP] = tables[ID_MAP].unionByName(part)
    wh.replace_all(tables)
    report = None
    for d, spelled, kept in found:
        linked = wh.table(d.links).groupBy(F.col(d.key).alias("kept_id")).agg(
            F.countDistinct(d.article).alias("articles"))
        rows = (spelled.join(kept, "names").join(linked, "kept_id", "left")
                .select(F.lit(d.kind).alias("kind"), "names", "old_ids", "spellings",
                        F.coalesce("articles", F.lit(0)).cast("long").alias("articles")))
        report = rows if report is None else report.unionByName(rows)
    return report
