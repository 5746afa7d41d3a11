"""Daily load that matches names as a case- and accent-insensitive database does."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.operators import resolve
from presswork.plans.load import finish_open_loads, increments_from, stage_and_commit, stamp
from presswork.session import checkpointed
from presswork.sources.warehouse import Warehouse

KEYWORD_TEXT = ["keyword_name", "keyword_value", "major"]


def _no_null(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: F.coalesce(c, F.lit("")) for c in columns})


def load_insensitive(docs: DataFrame, wh: Warehouse, load_ts: dt.datetime) -> DataFrame:
    """Load all daily polls; sections, authors and keywords match without case, accents and trailing spaces.

    Names that equal a stored one are linked to its id. Of new names that
    equal one another, one is stored, as first seen. Missing text counts as
    empty in authors and keywords; in sections NULL equals only NULL.

    Returns one row per section, author and keyword that new articles use:
    kind, names (as first seen), is_new, articles.
    """
    finish_open_loads(wh)
    polls = docs.where(F.col("payload_id").startswith("daily/") & F.col("_id").isNotNull())
    new_docs = checkpointed(resolve.new_articles(polls, wh.table("article")))
    stored = {"section": wh.table("section"), "author": _no_null(wh.table("author"), resolve.NAME),
              "keyword": _no_null(wh.table("keyword"), KEYWORD_TEXT), "highlights": wh.table("highlights")}
    section, keyword = resolve.SECTION_KEYS["daily"], resolve.KEYWORD_KEYS["daily"]
    seen = {
        "section": (new_docs.select("_id", resolve.SEQ, *section), section, "section_id", [resolve.SEQ]),
        "author": (resolve.people(new_docs, "daily"), resolve.NAME, "authorid", [resolve.SEQ, "pos"]),
        "keyword": (_no_null(resolve.keyword_occurrences(new_docs), KEYWORD_TEXT), keyword, "keyword_id",
                    [resolve.SEQ, "pos"]),
    }
    used = {kind: checkpointed(resolve.as_stored(rows, stored[kind], names, key, order))
            for kind, (rows, names, key, order) in seen.items()}
    report = None
    for kind, (_, names, _, _) in seen.items():
        rows = (used[kind].groupBy("first_seen", "is_new").agg(F.countDistinct("_id").alias("articles"))
                .select(F.lit(kind).alias("kind"),
                        F.array(*[F.col(f"first_seen.{c}").cast("string") for c in names]).alias("names"),
                        "is_new", "articles"))
        report = rows if report is None else report.unionByName(rows)
    if not new_docs.isEmpty():
        spelled = {kind: rows.drop("first_seen", "is_new") for kind, rows in used.items()}
        tables = increments_from(new_docs, spelled["section"], spelled["author"], spelled["keyword"], stored.get, "daily")
        stage_and_commit(stamp(tables, load_ts), wh, f"daily-insensitive-{uuid.uuid4().hex}")
    return report
