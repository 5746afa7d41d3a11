"""Runnable jobs over a folder of exported tables.

Every job takes ``(spark, data_dir, ...)``: ``data_dir`` holds one Parquet
file per table (``article_docs.parquet``, ``archive_rows.parquet``,
``import_article.parquet``, ``import_keyword.parquet`` and the warehouse
tables ``wh_<table>.parquet``). Jobs that load data write into a new
warehouse folder under the session's ``spark.checkpoint.dir`` (or the
``warehouse_dir`` given) that starts from the exported warehouse as its seed,
so the exported tables are never modified.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions import author_key, parse_iso_utc, previous_month_range
from presswork.operators import archive, clean, integrity, keys, publish, reports, resolve, revisions, shred
from presswork.operators import model as section_model
from presswork.plans import (archive_load, backfill, catch_up, classify, insensitive_load, load, merge, refresh, repair,
                             report_updates, restore, update)
from presswork.plans.compare import compare_warehouses
from presswork.schemas import ARCHIVE_ROW, DOC_TEXT_FIELDS, IMPORT_ARTICLE, IMPORT_KEYWORD, SAVED_DOCUMENT, WAREHOUSE
from presswork.session import checkpointed, scratch_path, use_utc
from presswork.sources.csv_files import read_archive_csv as read_csv_archive
from presswork.sources.exports import read_export
from presswork.sources.payloads import read_payload_files
from presswork.sources.warehouse import Warehouse
from presswork.streaming import daily_feed

# Exported warehouse tables are named ``wh_<table>``.
WAREHOUSE_EXPORT_PREFIX = "wh_"
SECTION_FIELDS = ["section_name", "subsection_name", "news_desk"]


def wh(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An exported warehouse table, read with its fixed schema."""
    use_utc(spark)
    return read_export(spark, data_dir, WAREHOUSE_EXPORT_PREFIX + name, WAREHOUSE[name])


# -- reports ------------------------------------------------------------------

def articles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored article rows per publication month, ascending."""
    return reports.articles_by_month(wh(spark, data_dir, "article"))


def articles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored article rows per type of material."""
    return reports.articles_by_type(wh(spark, data_dir, "article"))


def articles_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per section name."""
    return reports.articles_by_section(wh(spark, data_dir, "section"), wh(spark, data_dir, "fact_article"))


def author_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles and mean word count per stored author id."""
    return reports.author_stats(wh(spark, data_dir, "author"), wh(spark, data_dir, "article_author"),
                                wh(spark, data_dir, "article"))


def _section_keyword_inputs(spark, data_dir):
    return (wh(spark, data_dir, "section"), wh(spark, data_dir, "fact_article"),
            wh(spark, data_dir, "article_keyword"), wh(spark, data_dir, "keyword"))


def section_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keyword values per section name."""
    return reports.section_keywords(*_section_keyword_inputs(spark, data_dir))


def section_sample_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest keyword value per section name."""
    return reports.section_sample_keyword(*_section_keyword_inputs(spark, data_dir))


def approx_section_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keyword values per section name."""
    return reports.approx_section_keyword_counts(*_section_keyword_inputs(spark, data_dir))


def region_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article rows mentioning America / other regions, case-sensitive."""
    return reports.region_mentions(wh(spark, data_dir, "article"))


def region_mentions_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article rows mentioning America / other regions, case-insensitive."""
    return reports.region_mentions(wh(spark, data_dir, "article"), case_sensitive=False)


def top_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top keyword values per name by keyword rows."""
    return reports.top_keywords(wh(spark, data_dir, "keyword"), k)


def top_keywords_by_use(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top keyword values per name by article links."""
    return reports.top_keywords_by_use(wh(spark, data_dir, "keyword"), wh(spark, data_dir, "article_keyword"), k)


def top_author_per_desk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most prolific author per news desk."""
    return reports.top_author_per_desk(wh(spark, data_dir, "section"), wh(spark, data_dir, "fact_article"),
                                       wh(spark, data_dir, "article_author"), wh(spark, data_dir, "author"))


def article_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with their article and section."""
    return reports.article_star(wh(spark, data_dir, "fact_article"), wh(spark, data_dir, "article"),
                                wh(spark, data_dir, "section"))


def classification_input(spark: SparkSession, data_dir: str, min_row: int = 500) -> DataFrame:
    """Classifier training rows."""
    return reports.classification_input(wh(spark, data_dir, "section"), wh(spark, data_dir, "fact_article"),
                                        wh(spark, data_dir, "article"), min_row)


def articles_by_desk_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article rows per news desk and publication month."""
    return reports.articles_by_desk_month(wh(spark, data_dir, "fact_article"), wh(spark, data_dir, "article"),
                                          wh(spark, data_dir, "section"))


def section_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each section's share of a month's articles."""
    return reports.section_monthly_share(wh(spark, data_dir, "section"), wh(spark, data_dir, "fact_article"),
                                         wh(spark, data_dir, "article"))


def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles shared by each pair of keywords, and their lift over chance."""
    return reports.keyword_pairs(wh(spark, data_dir, "keyword"), wh(spark, data_dir, "article_keyword"))


def export_article_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One nested document per stored article, also written as JSON to ``out_dir`` (default: a new scratch folder)."""
    docs = checkpointed(publish.article_documents({t: wh(spark, data_dir, t) for t in WAREHOUSE}))
    docs.write.option("ignoreNullFields", False).json(out_dir or scratch_path(spark, "article-documents"))
    return docs


def feed_latency(spark: SparkSession, data_dir: str, late_after_days: int = 30) -> DataFrame:
    """Fetch delay after publication per route and fetch month."""
    return reports.feed_latency(saved_documents(spark, data_dir), late_after_days)


def keyword_monthly_trend(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Monthly uses of each keyword name's top values."""
    return reports.keyword_monthly_trend(wh(spark, data_dir, "keyword"), wh(spark, data_dir, "article_keyword"),
                                         wh(spark, data_dir, "article"), k)


def archive_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparsable archive literal cells per field and reason."""
    return archive.archive_rejects_by_reason(archive_rows(spark, data_dir))


def key_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and highest id of the numerically keyed tables."""
    return reports.key_seeds(wh(spark, data_dir, "section"), wh(spark, data_dir, "highlights"),
                             wh(spark, data_dir, "keyword"))


# -- documents ----------------------------------------------------------------

def saved_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved API documents (``article_docs``), one row per element of a saved response."""
    use_utc(spark)
    return read_export(spark, data_dir, "article_docs", SAVED_DOCUMENT)


def archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive CSV as read: every field text, with its starting line."""
    use_utc(spark)
    return read_export(spark, data_dir, "archive_rows", ARCHIVE_ROW)


def _documents_with_id(spark, data_dir, columns: list[str] | None = None):
    docs = saved_documents(spark, data_dir).filter(F.col("_id").isNotNull())
    return clean.distinct_documents(docs, columns)


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved documents with UTC publication time and keyword/person counts."""
    # List sizes and the parsed time are computed first, so only narrow rows are deduplicated.
    return clean.distinct_documents(shred.read_documents(saved_documents(spark, data_dir)))


def flatten_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved documents with every struct flattened to ``parent_field`` columns; lists kept."""
    flat = shred.flatten_structs(saved_documents(spark, data_dir))
    lists = ["byline_person", "keywords"]
    return flat.select(*[c for c in flat.columns if c not in lists], *lists)


def flatten_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One headline row per saved document, missing fields NULL (monthly profile)."""
    return shred.headlines(_documents_with_id(spark, data_dir, ["_id", "headline"]), "monthly")


def explode_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per keyword element of every saved document."""
    return shred.explode_keywords(_documents_with_id(spark, data_dir, ["_id", "keywords"]))


def explode_byline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per byline person of every saved document."""
    return shred.explode_byline(_documents_with_id(spark, data_dir, ["_id", "byline"]))


def require_author_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byline people with both a first and a last name."""
    people = clean.require_author_name(shred.explode_byline(_documents_with_id(spark, data_dir, ["_id", "byline"])))
    return people.select("payload_id", "doc_index", "pos", "_id", "firstname", "middlename", "lastname", "rank")


def fill_daily_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved documents with the daily profile's '' defaults for missing text."""
    fields = ["_id", "word_count", "pub_date", "headline", *DOC_TEXT_FIELDS]
    return clean.fill_daily_defaults(_documents_with_id(spark, data_dir, fields))


def normalize_pub_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication time as UTC ``Z`` text and as the local day."""
    return clean.distinct_documents(shred.pub_dates(saved_documents(spark, data_dir)))


def latest_monthly_as_of(docs: DataFrame) -> dt.date:
    """The run date that loads the latest month with saved monthly responses."""
    month = (docs.filter(F.col("payload_id").startswith("monthly/"))
             .agg(F.max(F.substring("payload_id", 9, 7))).first()[0])
    if month is None:
        return dt.date.today()
    y, m = int(month[:4]), int(month[5:7])
    return dt.date(y + m // 12, m % 12 + 1, 1)


def select_previous_month(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Saved documents published (UTC) in the calendar month before ``as_of``."""
    docs = saved_documents(spark, data_dir)
    as_of = as_of or latest_monthly_as_of(docs)
    start, end = previous_month_range(as_of)
    ts = parse_iso_utc("pub_date")
    return (docs.select("payload_id", "doc_index", "_id", ts.alias("pub_date"))
            .filter((F.col("pub_date") >= start) & (F.col("pub_date") < end)))


def dedupe_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen document and version count of every article id."""
    return clean.dedupe_first_seen(saved_documents(spark, data_dir))


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every polled article, with what changed and how long it stood."""
    return revisions.article_revisions(saved_documents(spark, data_dir))


def new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen document of every article id not stored yet."""
    docs = saved_documents(spark, data_dir).select("_id", *clean.FIRST_SEEN)
    return (resolve.new_articles(docs, wh(spark, data_dir, "article"))
            .select("_id", "payload_id", "doc_index", "fetched_at"))


def assign_consecutive_keys(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Consecutive ids for the saved documents in arrival order."""
    docs = saved_documents(spark, data_dir).select("payload_id", "doc_index", "fetched_at").distinct()
    return (keys.assign_keys(docs, list(clean.FIRST_SEEN), seed)
            .select("payload_id", "doc_index", "row_id"))


def combine_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """API and archive article records concatenated by column name, duplicates kept."""
    return archive.combine_routes(saved_documents(spark, data_dir), archive_rows(spark, data_dir))


# -- key resolution for the documents not stored yet --------------------------

def _new_docs(spark, data_dir, *columns):
    # Checkpointed, with the needed columns alone: every resolution reads the batch of new documents several times.
    docs = saved_documents(spark, data_dir).select("_id", *clean.FIRST_SEEN, *columns)
    return checkpointed(resolve.new_articles(docs, wh(spark, data_dir, "article")))


def resolve_sections(spark: SparkSession, data_dir: str, profile: str = "monthly",
                     warehouse_dir: str | None = None) -> DataFrame:
    """Section key of every new article (get or create); new sections are appended once per key."""
    resolved = checkpointed(resolve.resolve_sections(_new_docs(spark, data_dir, *SECTION_FIELDS), wh(spark, data_dir, "section"),
                                                     profile))
    warehouse(spark, data_dir, warehouse_dir).append("section", resolve.new_section_rows(resolved, profile))
    return resolved


def resolve_authors(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Author id per distinct name triple among the people of new articles; new authors appended once."""
    resolved = checkpointed(resolve.resolve_authors(resolve.people(_new_docs(spark, data_dir, "byline")),
                                                    wh(spark, data_dir, "author")))
    warehouse(spark, data_dir, warehouse_dir).append(
        "author", resolved.filter("is_new").select("authorid", *resolve.NAME))
    return resolved


def resolve_authors_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author ids with case-, accent- and trailing-space-insensitive name matching."""
    return resolve.resolve_authors_folded(resolve.people(_new_docs(spark, data_dir, "byline")),
                                          wh(spark, data_dir, "author"))


def resolve_keywords(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Keyword ids per (value, name) for the keywords of new articles; new keywords appended without rank."""
    occ = resolve.keyword_occurrences(_new_docs(spark, data_dir, "keywords"))
    resolved = checkpointed(resolve.resolve_keywords(occ, wh(spark, data_dir, "keyword"), "monthly"))
    warehouse(spark, data_dir, warehouse_dir).append(
        "keyword", resolved.filter("is_new").select("keyword_id", "keyword_name", "keyword_value", "major"))
    return resolved


def resolve_keywords_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword ids per (name, value, rank, major) for the keywords of new articles."""
    occ = resolve.keyword_occurrences(_new_docs(spark, data_dir, "keywords"))
    return resolve.resolve_keywords(occ, wh(spark, data_dir, "keyword"), "daily")


def build_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """A headline row with a fresh consecutive id for every new article."""
    return resolve.build_highlights(_new_docs(spark, data_dir, "headline"), wh(spark, data_dir, "highlights"))


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact row of every new article."""
    new_docs = _new_docs(spark, data_dir, "headline", *SECTION_FIELDS)
    sections = resolve.resolve_sections(new_docs, wh(spark, data_dir, "section"), "monthly")
    heads = resolve.build_highlights(new_docs, wh(spark, data_dir, "highlights"))
    return resolve.build_fact(sections, heads)


def link_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge rows from each new article to its distinct authors."""
    persons = resolve.people(_new_docs(spark, data_dir, "byline"))
    authors = resolve.resolve_authors(persons, wh(spark, data_dir, "author"))
    return resolve.link_authors(persons, authors)


def link_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge rows from each new article to its distinct keyword ids."""
    occ = resolve.keyword_occurrences(_new_docs(spark, data_dir, "keywords"))
    resolved = resolve.resolve_keywords(occ, wh(spark, data_dir, "keyword"), "monthly")
    return resolve.link_keywords(occ, resolved, "monthly")


# -- archive CSV and bulk-load exports ----------------------------------------

def import_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positional article bulk-load export (all text)."""
    return read_export(spark, data_dir, "import_article", IMPORT_ARTICLE)


def import_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positional keyword bulk-load export (all text)."""
    return read_export(spark, data_dir, "import_keyword", IMPORT_KEYWORD)


def read_archive_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows with missing-value markers as NULL."""
    return archive.read_archive(archive_rows(spark, data_dir))


def archive_first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` archive records in file order."""
    return archive.first_rows(archive_rows(spark, data_dir), n)


def clean_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """One archive row per article id, earliest line winning."""
    return archive.clean_archive(archive_rows(spark, data_dir))


def _parse_with_rejects(spark, data_dir, parse, rejects_table, warehouse_dir):
    rows, rejects = parse(archive.read_archive(archive_rows(spark, data_dir)))
    warehouse(spark, data_dir, warehouse_dir).replace(rejects_table, rejects)
    return rows


def parse_archive_keywords(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Archive keyword cells parsed into one row per keyword; bad cells written to ``keyword_rejects``."""
    return _parse_with_rejects(spark, data_dir, archive.parse_keywords, "keyword_rejects", warehouse_dir)


def parse_archive_headlines(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Archive headline cells parsed into seven fields; bad cells written to ``headline_rejects``."""
    return _parse_with_rejects(spark, data_dir, archive.parse_headlines, "headline_rejects", warehouse_dir)


def parse_archive_bylines(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Archive byline cells parsed into one row per person; bad cells written to ``byline_rejects``."""
    return _parse_with_rejects(spark, data_dir, archive.parse_bylines, "byline_rejects", warehouse_dir)


def build_author_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The author dimension built from the archive bylines, one author per name triple."""
    persons, _ = archive.parse_bylines(archive.kept_archive_rows(archive_rows(spark, data_dir)))
    persons = clean.require_author_name(persons)
    name = resolve.NAME
    return (persons.groupBy(*name).agg(F.countDistinct("_id").alias("num_articles"))
            .select(*name, "num_articles", author_key(*name).alias("authorid")))


def read_bulk_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk keyword rows without header lines, numeric fields typed."""
    return archive.bulk_keywords(import_keyword(spark, data_dir))


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk article rows without header lines stored as data."""
    return clean.drop_header_rows(import_article(spark, data_dir)).select("article_id", "_id")


def fix_swapped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk articles with snippet and word count swapped back."""
    return archive.unswap_article_columns(import_article(spark, data_dir)).select(
        "article_id", "snippet", "word_count")


def drop_blank_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Section rows except those whose three names are all ''."""
    return clean.drop_blank_rows(wh(spark, data_dir, "section"), ["section_name", "subsection_name", "news_desk"])


def backfill_keyword_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (keyword, article) pairs of bulk keyword rows whose article exists."""
    return archive.keyword_links(import_keyword(spark, data_dir), import_article(spark, data_dir))


def check_warehouse_keys(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Duplicate primary keys and orphan foreign keys across the warehouse.

    The rows of each table are written as ``<table>_ok`` and ``<table>_rejects``; the tables stay as they are.
    """
    tables = {t: wh(spark, data_dir, t) for t in WAREHOUSE}
    warehouse(spark, data_dir, warehouse_dir).replace_all(integrity.split_by_keys(tables))
    return integrity.check_warehouse_keys(tables)


def author_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """A deterministic opaque key per stored author name triple, with its number of stored ids."""
    name = resolve.NAME
    return (wh(spark, data_dir, "author").groupBy(*name)
            .agg(F.countDistinct("authorid").alias("stored_ids"))
            .select(*name, author_key(*name).alias("author_key"), "stored_ids"))


# -- loads ----------------------------------------------------------------------

def warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> Warehouse:
    """A writable warehouse seeded from the exported tables in ``data_dir``.

    Without ``warehouse_dir`` a new folder under the session's shared
    scratch folder is used, so every run starts from the export.
    """
    use_utc(spark)
    return Warehouse(spark, warehouse_dir or scratch_path(spark, "warehouse"), seed=data_dir,
                     seed_prefix=WAREHOUSE_EXPORT_PREFIX)


def latest_daily_day(docs: DataFrame) -> dt.date:
    """The latest UTC day with saved daily polls."""
    day = docs.filter(F.col("payload_id").startswith("daily/")).agg(F.max(F.to_date("fetched_at"))).first()[0]
    return day or dt.date.today()


def load_monthly_batch(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                       warehouse_dir: str | None = None) -> DataFrame:
    """Monthly load of the month before ``as_of`` (default: the latest saved month); the article increment."""
    docs = saved_documents(spark, data_dir)
    as_of = as_of or latest_monthly_as_of(docs)
    return load.load_month(docs, warehouse(spark, data_dir, warehouse_dir), as_of)


def load_daily_batch(spark: SparkSession, data_dir: str, day: dt.date | None = None,
                     load_ts: dt.datetime | None = None, warehouse_dir: str | None = None) -> DataFrame:
    """Daily load of one day's polls (default: the latest day), stamped ``load_ts``; the article increment.

    ``load_ts`` defaults to midnight UTC after ``day``, when the day's polls are complete.
    """
    docs = saved_documents(spark, data_dir)
    day = day or latest_daily_day(docs)
    load_ts = load_ts or dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    return load.load_day(docs, warehouse(spark, data_dir, warehouse_dir), day, load_ts)


def load_daily_insensitive(spark: SparkSession, data_dir: str, load_ts: dt.datetime | None = None,
                           warehouse_dir: str | None = None) -> DataFrame:
    """Daily load of all polls that matches names without case and accents; the names that new articles use.

    ``load_ts`` defaults to the midnight (UTC) after the latest poll.
    """
    docs = saved_documents(spark, data_dir)
    load_ts = load_ts or dt.datetime.combine(latest_daily_day(docs) + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    return insensitive_load.load_insensitive(docs, warehouse(spark, data_dir, warehouse_dir), load_ts)


def restore_lost_links(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Links of stored articles that an interrupted load left out, restored from the saved responses."""
    return restore.restore_lost_links(saved_documents(spark, data_dir), warehouse(spark, data_dir, warehouse_dir))


def merge_duplicate_dimensions(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """One id for each section, author and keyword; what was merged and how many articles use it."""
    return merge.merge_dimensions(warehouse(spark, data_dir, warehouse_dir))


def load_response_files(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None,
                        lines: bool = False) -> DataFrame:
    """Load the saved API responses under ``data_dir`` into a warehouse that starts empty; its stored articles.

    With ``lines`` the files hold one response a line. Loading the same
    folder into the same warehouse again adds nothing.
    """
    use_utc(spark)
    store = Warehouse(spark, warehouse_dir or scratch_path(spark, "warehouse"))
    load.load_everything(read_payload_files(spark, data_dir, lines), store)
    return load.stored_articles(store).select("article_id", "section_name", "news_desk", "main", "pub_date",
                                              "author_count", "keyword_count")


def update_reports_after_load(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load all new articles, update the nine reports from what the load added, and compare them with before.

    One row per group of the counting reports: value_before and value_after.
    """
    store = warehouse(spark, data_dir, warehouse_dir)
    if not store.exists("articles_by_month_sums"):
        report_updates.start_reports(store)
    before, values = {t: store.table(t) for t in WAREHOUSE}, report_updates.report_values(store)
    loaded = load.load_everything(saved_documents(spark, data_dir), store, one_fact=True)
    report_updates.update_reports(store, before, loaded)
    both = (values.withColumn("value_after", F.lit(0).cast("long")).withColumnRenamed("value", "value_before")
            .withColumn("after", F.lit(0))
            .unionByName(report_updates.report_values(store).withColumnRenamed("value", "value_after")
                         .withColumns({"value_before": F.lit(0).cast("long"), "after": F.lit(1)})))
    return (both.groupBy("report", "group_name").agg(F.sum("value_before").alias("value_before"),
                                                    F.sum("value_after").alias("value_after"), F.max("after").alias("after"))
            .where("after = 1").drop("after"))


def keep_articles_current(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Follow the saved documents as a stream and bring every article to its newest one; these articles as stored."""
    store = warehouse(spark, data_dir, warehouse_dir)
    stored = wh(spark, data_dir, "article").select(F.col("_id").alias("article_id")).distinct().withColumn("was_stored", F.lit(True))
    # Only as a pattern may a stream's path name a single file.
    daily_feed.keep_articles_current(spark, f"{data_dir}/article_docs.parquet*", store,
                                     checkpoint or scratch_path(spark, "stream-checkpoint"))
    followed = store.table(update.VERSIONS).select(F.col("_id").alias("article_id"), F.col("fetched_at").alias("updated_at"))
    texts = store.table("article").select(F.col("_id").alias("article_id"), "abstract", "lead_paragraph")
    return (load.stored_articles(store).join(followed, "article_id").join(texts, "article_id").join(stored, "article_id", "left")
            .select("article_id", "abstract", "lead_paragraph", "word_count", "section_name", "news_desk", "main", "pub_date",
                    "author_count", "keyword_count", "updated_at", F.coalesce("was_stored", F.lit(False)).alias("was_stored")))


def load_archive_file(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None,
                      seed_dir: str | None = None) -> DataFrame:
    """Load the unseen articles of the archive CSV ``data_dir`` into all warehouse tables; these articles as stored.

    A new warehouse starts empty, or from the exported tables in ``seed_dir``.
    """
    use_utc(spark)
    # Stored once, so that every step sees the same line numbers.
    rows = checkpointed(read_csv_archive(spark, data_dir))
    store = Warehouse(spark, warehouse_dir or scratch_path(spark, "warehouse"), seed_dir, WAREHOUSE_EXPORT_PREFIX)
    return archive_load.load_archive(rows, store)


def backfill_archive_file(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Archive backfill from the CSV file or folder ``data_dir``; returns the author bridge by name."""
    use_utc(spark)
    # Stored once, so that every step sees the same line numbers.
    rows = checkpointed(read_csv_archive(spark, data_dir))
    return backfill.backfill_archive(rows, Warehouse(spark, warehouse_dir or scratch_path(spark, "warehouse")))


def catch_up_monthly_loads(spark: SparkSession, data_dir: str, first_month: str | None = None,
                           last_month: str | None = None, one_pass: bool = True,
                           warehouse_dir: str | None = None) -> DataFrame:
    """Monthly loads for every month from ``first_month`` to ``last_month`` ('yyyy-MM', default all saved)."""
    return catch_up.catch_up(saved_documents(spark, data_dir), warehouse(spark, data_dir, warehouse_dir),
                             first_month, last_month, one_pass)


def resume_interrupted_load(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                            stop_after: str = "keyword") -> DataFrame:
    """A monthly and a daily load, each stopped after committing ``stop_after`` and rerun, against uninterrupted ones."""
    docs = saved_documents(spark, data_dir)
    as_of, day = as_of or latest_monthly_as_of(docs), latest_daily_day(docs)
    load_ts = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    interrupted, clean_run = warehouse(spark, data_dir), warehouse(spark, data_dir)
    for run in (partial(load.load_month, docs, as_of=as_of), partial(load.load_day, docs, day=day, load_ts=load_ts)):
        try:
            run(wh=interrupted, stop_after=stop_after)
        except load.LoadInterrupted:
            pass
        run(wh=interrupted)
        run(wh=clean_run)
    return compare_warehouses(interrupted, clean_run, natural=False)


# -- section classifier -----------------------------------------------------------

def train_section_model(spark: SparkSession, data_dir: str, min_row: int = 500,
                        model_path: str | None = None) -> DataFrame:
    """Fit and save the section classifier; one summary row (path, classes, training rows)."""
    rows = checkpointed(classification_input(spark, data_dir, min_row))
    fitted, path = classify.train(warehouse(spark, data_dir), min_row, model_path, rows)
    classes = section_model.model_classes(fitted) if fitted is not None else []
    return spark.createDataFrame([(path if fitted is not None else None, classes, rows.count())],
                                 "model_path string, classes array<string>, training_rows long")


def predict_sections(spark: SparkSession, data_dir: str, min_row: int = 500,
                     model_path: str | None = None) -> DataFrame:
    """Every classifier input row scored by the model at ``model_path``, or by one trained on the same rows."""
    rows = checkpointed(classification_input(spark, data_dir, min_row))
    model = PipelineModel.load(model_path) if model_path else section_model.train_section_model(rows)
    return section_model.predict_sections(model, rows)


def score_new_articles(spark: SparkSession, data_dir: str, model_path: str | None = None,
                       min_row: int = 500, warehouse_dir: str | None = None) -> DataFrame:
    """A suggested section for every new article, from the saved model at ``model_path``.

    Without ``model_path`` a model is trained on the stored articles and
    saved first. Where no section has enough articles to train on, all
    suggestions are NULL.
    """
    store = warehouse(spark, data_dir, warehouse_dir)
    if model_path is None:
        fitted, saved = classify.train(store, min_row)
        model_path = saved if fitted is not None else None
    docs = _new_docs(spark, data_dir, "section_name", "abstract", "lead_paragraph", "news_desk")
    return classify.score(docs, store, model_path).select(
        "_id", "section_name", "predicted_section_name", "probability")


def classify_sections(spark: SparkSession, data_dir: str, min_row: int = 500) -> DataFrame:
    """Train, score and store; the per-class metrics."""
    return classify.classify_sections(warehouse(spark, data_dir), min_row)


def section_model_holdout(spark: SparkSession, data_dir: str, min_row: int = 500) -> DataFrame:
    """Held-out accuracy of the section classifier against the majority-class share."""
    rows = checkpointed(classification_input(spark, data_dir, min_row))
    return section_model.holdout_check(rows)


# -- archive backfill, bulk-import repair, report refresh, month-end cycle --------

def backfill_archive(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Archive backfill; returns the author bridge by name."""
    return backfill.backfill_archive(archive_rows(spark, data_dir), warehouse(spark, data_dir, warehouse_dir))


def repair_bulk_import(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Bulk-import repair; returns the repaired article rows."""
    return repair.repair_bulk_import(import_article(spark, data_dir), import_keyword(spark, data_dir),
                                     wh(spark, data_dir, "section"), warehouse(spark, data_dir, warehouse_dir))


def refresh_reports(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rebuild the nine result tables; their row counts."""
    return refresh.refresh_reports(warehouse(spark, data_dir, warehouse_dir))


def month_end_cycle(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                    warehouse_dir: str | None = None) -> DataFrame:
    """Monthly load, then the nine reports, then the section classifier; one row per step and table."""
    docs = saved_documents(spark, data_dir)
    as_of = as_of or latest_monthly_as_of(docs)
    store = warehouse(spark, data_dir, warehouse_dir)
    loaded = load.load_month(docs, store, as_of).count()
    reports_done = refresh.refresh_reports(store).collect()
    metrics = classify.classify_sections(store).count()
    rows = [("load", "article", loaded)] + [("reports", r.table_name, r.rows) for r in reports_done] + [
        ("classify", "section_metrics", metrics)]
    return spark.createDataFrame(rows, "step string, table_name string, rows long")
