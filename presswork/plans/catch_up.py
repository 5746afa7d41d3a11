"""Backlog catch-up: the monthly load for a range of months."""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions import month_label, parse_iso_utc
from presswork.operators.resolve import new_articles, with_arrival_order
from presswork.plans.load import (MONTHLY_ARTICLE_COLUMNS, LoadInterrupted, commit_part, compute_increments, finish_open_loads,
                                  load_month, note_staged, staged_folder)
from presswork.schemas import WAREHOUSE, conform
from presswork.session import checkpointed
from presswork.sources.warehouse import Warehouse, path_exists

LOAD_KEY = "catch-up-"


def _months(first: str, last: str) -> list[str]:
    y, m = int(first[:4]), int(first[5:7])
    out = []
    while f"{y:04d}-{m:02d}" <= last:
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def catch_up(docs: DataFrame, wh: Warehouse, first_month: str | None = None, last_month: str | None = None,
             one_pass: bool = True, stop_after: str | None = None) -> DataFrame:
    """Everything the monthly loads from ``first_month`` to ``last_month`` append, with ``load_month``.

    The result equals running the monthly load once per month in ascending
    order, each run seeing the tables the previous one left: an article is
    loaded by the earliest month holding one of its documents, from its
    first-seen document there, and new keys continue month after month.

    With ``one_pass`` (the default) the increments of all months are computed
    together, in the order of (load month, fetch time, response, position), which
    scans the backlog once. They are staged by month and committed month after
    month, so a run that stops keeps the months before, and the next load of any
    kind commits the others first. ``one_pass=False`` also computes the months one
    by one. ``stop_after`` simulates a run that dies after committing that month.
    """
    monthly = (docs.filter(F.col("payload_id").startswith("monthly/") & F.col("_id").isNotNull())
               .withColumn("load_month", month_label(parse_iso_utc("pub_date")))
               .filter(F.col("load_month").isNotNull()))
    if first_month is None or last_month is None:
        lo, hi = monthly.agg(F.min("load_month"), F.max("load_month")).first()
        first_month, last_month = first_month or lo, last_month or hi
    if first_month is None:
        return docs.sparkSession.createDataFrame([], _schema(docs))
    in_range = monthly.filter(F.col("load_month").between(first_month, last_month))
    if one_pass:
        return _load_by_month(in_range, wh, stop_after)
    out = None
    for month in _months(first_month, last_month):
        y, m = int(month[:4]), int(month[5:7])
        as_of = dt.date(y + m // 12, m % 12 + 1, 1)
        inc = load_month(docs, wh, as_of).withColumn("load_month", F.lit(month))
        out = inc if out is None else out.unionByName(inc)
    return out


def _load_by_month(docs: DataFrame, wh: Warehouse, stop_after: str | None) -> DataFrame:
    """Load ``docs`` (with ``load_month``), one commit per month; the article rows of this and of stopped runs."""
    stages = {key: stage for key, stage in finish_open_loads(wh).items() if key.startswith(LOAD_KEY)}
    new_docs = checkpointed(new_articles(with_arrival_order(docs, ["load_month"]), wh.table("article")))
    months = [r.load_month for r in new_docs.select("load_month").distinct().orderBy("load_month").collect()]
    if months:
        run = uuid.uuid4().hex[:12]
        stage = f"{wh.root}/_staging/{LOAD_KEY}{run}"
        tables = compute_increments(new_docs, wh, "monthly")
        month_of = new_docs.select("_id", "load_month")
        by_month = {"article": "_id", "fact_article": "article_id", "article_author": "articleid",
                    "article_keyword": "article_id", "highlights": "article_id"}

        def write(name: str) -> None:
            rows, path = conform(tables[name], WAREHOUSE[name]), f"{stage}/{name}"
            if name in by_month:
                rows = rows.join(month_of.withColumnRenamed("_id", by_month[name]), by_month[name])
                # Few files a month, while a month that dominates the backlog is split.
                rows.hint("rebalance", "load_month").write.partitionBy("load_month").parquet(path)
            else:
                rows.write.parquet(path)

        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            list(pool.map(write, tables))
        # Sections, authors and keywords of all months: without articles they change nothing.
        wh.commit_many([(name, f"{stage}/{name}") for name in tables if name not in by_month])
        parts = {f"{LOAD_KEY}{run}-{m}": f"{stage}/{{table}}/load_month={m}" for m in months}
        note_staged(wh, parts)
        filled = {name: {str(r.load_month) for r in wh.spark.read.parquet(f"{stage}/{name}")
                        .select("load_month").distinct().collect()} for name in by_month
                  if path_exists(wh.spark, f"{stage}/{name}")}
        for month, part in zip(months, parts.values()):
            commit_part(wh, part, [name for name in filled if month in filled[name]])
            if month == stop_after:
                raise LoadInterrupted(f"stopped after committing {month}")
        stages |= parts
    if not stages:
        return docs.sparkSession.createDataFrame([], _schema(docs))
    rows = wh.spark.read.schema(WAREHOUSE["article"]).parquet(*[staged_folder(s, "article") for s in stages.values()])
    # The stored publication time is that of the document the month loaded, so it tells the month.
    return rows.select(*MONTHLY_ARTICLE_COLUMNS, month_label("pub_date").alias("load_month"))


def _schema(docs):
    from pyspark.sql import types as T
    from presswork.schemas import WAREHOUSE
    fields = [f for f in WAREHOUSE["article"].fields if f.name in MONTHLY_ARTICLE_COLUMNS]
    return T.StructType(fields + [T.StructField("load_month", T.StringType())])
