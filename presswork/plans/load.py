"""Incremental loads: saved documents become increments of the eight warehouse tables.

A load (monthly or daily profile) runs in three phases:

1. **Compute.** Select the batch, keep the first-seen document of every
   article id that is not stored yet (checkpointed, so every later step sees
   the same batch), and resolve section, author and keyword keys against the
   tables as they are now.
2. **Stage.** Write all eight increments under ``<warehouse>/_staging/<load>/``
   before anything is committed, so that computing them never reads a table
   this load has already changed. A journal row marks the stage complete;
   the load is finished once its ``article`` folder is committed.
3. **Commit.** Add the staged folders to the tables in dependency order --
   dimensions, headlines, fact and bridges, and ``article`` last -- one
   manifest row each. What a stopped run has staged is committed before any
   other load reads ids, and a rerun finds it done, so the warehouse ends as
   one uninterrupted run leaves it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.functions import parse_iso_utc, previous_month_range
from presswork.operators import resolve
from presswork.operators.keys import assign_keys
from presswork.schemas import HEADLINE_FIELDS, WAREHOUSE, conform
from presswork.session import checkpointed
from presswork.sources.warehouse import Warehouse, path_exists

PROFILES = ("monthly", "daily")
ARTICLE_TEXT = ["abstract", "web_url", "snippet", "lead_paragraph", "source", "document_type",
                "type_of_material", "uri", "print_section", "print_page"]
MONTHLY_ARTICLE_COLUMNS = ["_id", "abstract", "web_url", "snippet", "lead_paragraph", "source", "document_type",
                           "type_of_material", "uri", "pub_date", "word_count", "timestamp"]
DAILY_ARTICLE_COLUMNS = MONTHLY_ARTICLE_COLUMNS + ["print_section", "print_page"]

# Commit groups, in order: dimensions and headlines, then the fact and the bridges that
# point at them, and the articles last, so a stopped load still finds its articles new.
COMMIT_GROUPS = [["section", "author", "keyword", "highlights"],
                 ["fact_article", "article_author", "article_keyword"],
                 ["article"]]

JOURNAL = T.StructType([
    T.StructField("load_key", T.StringType()), T.StructField("stage", T.StringType()),
    T.StructField("step", T.StringType()), T.StructField("at", T.TimestampType()),
])


class LoadInterrupted(RuntimeError):
    """Raised by ``stop_after`` to simulate a load that dies between two table commits."""


# -- batches --------------------------------------------------------------------

def monthly_batch(docs: DataFrame, as_of: dt.date) -> DataFrame:
    """Saved monthly responses whose UTC publication time is in the month before ``as_of``."""
    start, end = previous_month_range(as_of)
    ts = parse_iso_utc("pub_date")
    return docs.filter(F.col("payload_id").startswith("monthly/") & F.col("_id").isNotNull()
                       & (ts >= start) & (ts < end))


def daily_batch(docs: DataFrame, day: dt.date) -> DataFrame:
    """Saved daily polls fetched on ``day`` (UTC).

    Written as a half-open range on ``fetched_at`` so the Parquet scan can
    skip row groups (and partitions, if the polls are stored by day).
    """
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return docs.filter(F.col("payload_id").startswith("daily/") & F.col("_id").isNotNull()
                       & (F.col("fetched_at") >= F.lit(start)) & (F.col("fetched_at") < F.lit(end)))


# -- increments -----------------------------------------------------------------

def article_rows(new_docs: DataFrame, profile: str) -> DataFrame:
    """Stored article rows: monthly keeps text as is and drops print fields; daily writes '' for NULL."""
    if profile == "daily":
        text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ARTICLE_TEXT]
    else:
        text = [F.col(c) if c not in ("print_section", "print_page") else F.lit(None).cast("string").alias(c)
                for c in ARTICLE_TEXT]
    return new_docs.select("_id", *text, parse_iso_utc("pub_date").alias("pub_date"), "word_count")


def compute_increments(new_docs: DataFrame, wh: Warehouse, profile: str) -> dict[str, DataFrame]:
    """The eight table increments for a batch of new article documents (``_seq`` carried)."""
    return increments_from(new_docs, new_docs, resolve.people(new_docs, profile), resolve.keyword_occurrences(new_docs),
                           wh.table, profile)


def increments_from(new_docs: DataFrame, in_sections: DataFrame, persons: DataFrame, occurrences: DataFrame,
                    stored: Callable[[str], DataFrame], profile: str) -> dict[str, DataFrame]:
    """The increments for documents whose section names, people and keywords are given apart.

    ``stored`` gives the dimension and headline tables to match with, by name.

    Each resolution feeds two increments (dimension rows and a bridge or the
    fact). The keyword resolution is checkpointed once (batch-sized), because
    the keyword table grows with every occurrence and should be scanned once
    per load; sections and authors are small dimensions and are simply read
    again.
    """
    # The four resolutions are independent; their eager steps (key counts and
    # checkpoints) run as concurrent Spark jobs.
    steps = {
        "sections": lambda: resolve.resolve_sections(in_sections, stored("section"), profile),
        "authors": lambda: resolve.resolve_authors(persons, stored("author"), profile),
        "keywords": lambda: checkpointed(resolve.resolve_keywords(occurrences, stored("keyword"), profile)),
        "heads": lambda: resolve.build_highlights(new_docs, stored("highlights"), profile),
    }
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        done = {name: f.result() for name, f in futures.items()}
    sections, authors, keywords, heads = done["sections"], done["authors"], done["keywords"], done["heads"]
    keyword_cols = ["keyword_id", "keyword_name", "keyword_value", "major"] + (
        ["keyword_rank"] if profile == "daily" else [])
    return {
        "section": resolve.new_section_rows(sections, profile),
        "author": authors.filter("is_new").select("authorid", *resolve.NAME),
        "keyword": keywords.filter("is_new").select(*keyword_cols),
        "highlights": heads.select("highlight_id", *HEADLINE_FIELDS, "article_id"),
        "fact_article": resolve.build_fact(sections, heads),
        "article_author": resolve.link_authors(persons, authors).select("articleid", "authorid", "ranking"),
        "article_keyword": resolve.link_keywords(occurrences, keywords, profile),
        "article": article_rows(new_docs, profile),
    }


def stamp(tables: dict[str, DataFrame], load_ts) -> dict[str, DataFrame]:
    """``tables`` with the time of the load, which the fact doesn't keep."""
    return {t: (df if t == "fact_article" else df.withColumn("timestamp", F.lit(load_ts).cast("timestamp")))
            for t, df in tables.items()}


def _stage_all(tables: dict[str, DataFrame], stage: str) -> None:
    """Write the increments side by side: independent Spark jobs submitted from parallel threads."""
    def write(name):
        conform(tables[name], WAREHOUSE[name]).write.mode("errorifexists").parquet(f"{stage}/{name}")
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(write, list(tables)))


# -- journal --------------------------------------------------------------------

def _journal_path(wh: Warehouse) -> str:
    return f"{wh.root}/_loads"


def _journal(wh: Warehouse) -> list:
    try:
        rows = wh.spark.read.schema(JOURNAL).parquet(_journal_path(wh)).collect()
    except AnalysisException:
        return []
    return sorted(rows, key=lambda r: r.at)


def note_staged(wh: Warehouse, stages: dict[str, str]) -> None:
    """Note loads whose increments are complete, in the order in which they are to be committed."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = [{"load_key": key, "stage": stage, "step": "staged", "at": now + dt.timedelta(microseconds=i)}
            for i, (key, stage) in enumerate(stages.items())]
    wh.spark.createDataFrame(pa.Table.from_pylist(rows), JOURNAL).coalesce(1).write.mode("append").parquet(_journal_path(wh))


def staged_folder(stage: str, name: str) -> str:
    """Where ``stage`` holds a table's rows; ``{table}`` in it stands for the table's name."""
    return stage.replace("{table}", name) if "{table}" in stage else f"{stage}/{name}"


def _open_stages(wh: Warehouse) -> dict[str, str]:
    """Per load its latest staged increments, where the articles are not committed yet; oldest first."""
    staged = {r.load_key: r.stage for r in _journal(wh) if r.step == "staged"}
    return {key: stage for key, stage in staged.items() if not wh.published(staged_folder(stage, "article"))}


def commit_part(wh: Warehouse, stage: str, tables: list[str] | None = None) -> None:
    """Commit one part of partitioned increments at once: ``tables``, or those that have rows in it."""
    folders = [(name, staged_folder(stage, name)) for group in COMMIT_GROUPS for name in group]
    wh.commit_many([(name, f) for name, f in folders
                    if (name in tables if tables else path_exists(wh.spark, f, WAREHOUSE[name]))])


def _commit(wh: Warehouse, stage: str, stop_after: str | None = None) -> None:
    if "{table}" in stage:
        return commit_part(wh, stage)
    for group in COMMIT_GROUPS:
        pending = [(name, f"{stage}/{name}") for name in group if not wh.published(f"{stage}/{name}")]
        if pending:
            wh.commit_many(pending)
        if stop_after in group:
            raise LoadInterrupted(f"stopped after committing {', '.join(group)}")


def finish_open_loads(wh: Warehouse) -> dict[str, str]:
    """Commit what interrupted loads have staged; returns the stage of each by load key.

    Staged rows carry ids that follow the highest stored ones. So this comes
    before anything that reads ids from the warehouse or replaces its tables.
    """
    stages = _open_stages(wh)
    for stage in stages.values():
        _commit(wh, stage)
    return stages


def stage_and_commit(tables: dict[str, DataFrame], wh: Warehouse, load_key: str, stop_after: str | None = None) -> str:
    """Write all increments, note them in the journal, then commit them; returns their folder."""
    stage = f"{wh.root}/_staging/{load_key}/{uuid.uuid4().hex[:12]}"
    _stage_all(tables, stage)
    note_staged(wh, {load_key: stage})
    _commit(wh, stage, stop_after)
    return stage


# -- the load -------------------------------------------------------------------

def load_batch(batch: DataFrame, wh: Warehouse, profile: str = "monthly", load_ts: dt.datetime | None = None,
               load_key: str | None = None, order_prefix: list[str] = (),
               stamp_fetched_at: bool = False, stop_after: str | None = None,
               one_fact: bool = False) -> DataFrame:
    """Load one batch of saved documents into ``wh``; returns the article increment.

    ``profile`` chooses key identity and defaults (see ``resolve``). The
    daily profile stamps ``load_ts`` on every table but the fact, or, with
    ``stamp_fetched_at``, each article with the fetch time of its document.
    ``load_key`` names the load for resuming after an interruption;
    ``order_prefix`` puts columns (such as a load month) before arrival
    order when numbering new keys. With ``one_fact``, an article that was never
    stored but has a fact row keeps that one. Nothing is written when nothing is new.
    """
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}")
    spark = wh.spark
    load_key = load_key or f"{profile}-{uuid.uuid4().hex}"
    stage = finish_open_loads(wh).get(load_key)
    if stage is None:
        docs = resolve.with_arrival_order(batch, list(order_prefix))
        new_docs = checkpointed(resolve.new_articles(docs, wh.table("article")))
        if new_docs.isEmpty():
            return spark.createDataFrame([], WAREHOUSE["article"])
        tables = compute_increments(new_docs, wh, profile)
        if one_fact:
            tables["fact_article"] = tables["fact_article"].join(wh.table("fact_article").select("article_id"), "article_id", "left_anti")
        if profile == "daily":
            if stamp_fetched_at:
                last = new_docs.agg(F.max("fetched_at")).first()[0]
                tables = stamp(tables, last)
                first_fetch = new_docs.select("_id", F.col("fetched_at").alias("_ts"))
                tables["article"] = (tables["article"].drop("timestamp").join(first_fetch, "_id")
                                     .withColumnRenamed("_ts", "timestamp"))
            else:
                tables = stamp(tables, load_ts or dt.datetime.now(dt.timezone.utc))
        stage = stage_and_commit(tables, wh, load_key, stop_after)
    return spark.read.schema(WAREHOUSE["article"]).parquet(f"{stage}/article")


def load_month(docs: DataFrame, wh: Warehouse, as_of: dt.date, **kw) -> DataFrame:
    """The monthly load for the month before ``as_of``; returns the article increment."""
    out = load_batch(monthly_batch(docs, as_of), wh, "monthly", load_key=f"monthly-{as_of:%Y-%m}", **kw)
    return out.select(*MONTHLY_ARTICLE_COLUMNS)


def load_day(docs: DataFrame, wh: Warehouse, day: dt.date, load_ts: dt.datetime, **kw) -> DataFrame:
    """The daily load of the polls saved on ``day``; returns the article increment."""
    out = load_batch(daily_batch(docs, day), wh, "daily", load_ts=load_ts, load_key=f"daily-{day:%Y-%m-%d}", **kw)
    return out.select(*DAILY_ARTICLE_COLUMNS)


def load_everything(docs: DataFrame, wh: Warehouse, **kw) -> DataFrame:
    """First load: every saved document of any publication month under the monthly profile; the article increment."""
    return load_batch(docs.filter(F.col("_id").isNotNull()), wh, "monthly", **kw).select(*MONTHLY_ARTICLE_COLUMNS)


def stored_articles(wh: Warehouse) -> DataFrame:
    """Every article with a fact row as the tables hold it: section, headline, authors and keywords counted."""
    def links(table, article, other, name):
        return (wh.table(table).select(F.col(article).alias("article_id"), other).distinct()
                .groupBy("article_id").agg(F.count(F.lit(1)).alias(name)))
    return (wh.table("article").select(F.col("_id").alias("article_id"), "pub_date", "word_count")
            .join(wh.table("fact_article"), "article_id")
            .join(wh.table("section").select("section_id", "section_name", "subsection_name", "news_desk"),
                  "section_id")
            .join(wh.table("highlights").select("highlight_id", "main"), "highlight_id")
            .join(links("article_author", "articleid", "authorid", "author_count"), "article_id", "left")
            .join(links("article_keyword", "article_id", "keyword_id", "keyword_count"), "article_id", "left")
            .fillna(0, ["author_count", "keyword_count"])
            .select("article_id", "section_name", "subsection_name", "news_desk", "pub_date", "word_count", "main",
                    "author_count", "keyword_count"))
