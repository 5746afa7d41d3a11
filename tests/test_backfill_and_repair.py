"""Archive backfill against a brute-force reading of the same cells, and bulk-import repair."""

import ast

from pyspark.sql import functions as F

from presswork import jobs
from presswork.functions.text import MISSING_MARKERS
from presswork.session import scratch_path


def _clean(v):
    return None if v is None or v in MISSING_MARKERS else v


def expected_bridge(rows):
    first = {}
    for r in sorted(rows, key=lambda r: r.source_line):
        _id = _clean(r._id)
        if _id is not None and _id not in first:
            first[_id] = r
    out = {}
    for _id, r in first.items():
        cell = _clean(r.byline)
        if cell is None:
            continue
        try:
            v = ast.literal_eval(cell)
        except (ValueError, SyntaxError):
            continue
        b = v if isinstance(v, dict) else (v[0] if isinstance(v, list) and v else None)
        if not isinstance(b, dict):
            continue
        for p in b.get("person") or []:
            if p.get("firstname") and p.get("lastname"):
                k = (_id, p["firstname"], p.get("middlename"), p["lastname"])
                rank = p.get("rank")
                out[k] = rank if k not in out else min(x for x in (out[k], rank) if x is not None)
    return sorted((k + (v,) for k, v in out.items()), key=str)


def test_backfill_bridge_and_tables(spark, odd):
    wh_dir = scratch_path(spark, "warehouse")
    bridge = jobs.backfill_archive(spark, odd, warehouse_dir=wh_dir)
    got = sorted(map(tuple, bridge.collect()), key=str)
    assert got == expected_bridge(jobs.archive_rows(spark, odd).collect())
    store = jobs.warehouse(spark, odd, wh_dir)
    names = bridge.select("firstname", "middlename", "lastname").distinct().count()
    assert store.table("author").count() == names
    assert store.table("author").select("authorid").distinct().count() == names
    assert store.table("article_author").count() == bridge.count()
    rejects = store.table("backfill_rejects")
    junk = jobs.archive_rows(spark, odd).filter(F.col("keywords") == " Ph.D.").count()
    assert rejects.filter((F.col("field") == "keywords") & (F.col("cell") == " Ph.D.")).count() == junk
    heads = store.table("highlights")
    assert heads.filter(F.col("main") == "None").count() == 0
    kept = {_clean(r._id) for r in jobs.archive_rows(spark, odd).collect()} - {None}
    assert sorted(r.article_id for r in heads.collect()) == sorted(kept)


def test_repair_writes_clean_tables(spark, sf001):
    wh_dir = scratch_path(spark, "warehouse")
    repaired = jobs.repair_bulk_import(spark, sf001, warehouse_dir=wh_dir)
    store = jobs.warehouse(spark, sf001, wh_dir)
    assert repaired.filter("_id = ''").count() == 0
    assert store.table("article").groupBy("_id").count().filter("count > 1").count() == 0
    assert store.table("section").filter("section_name = '' AND subsection_name = '' AND news_desk = ''").count() == 0
    links = store.table("article_keyword")
    assert links.join(store.table("article").select(F.col("_id").alias("article_id")), "article_id",
                       "left_anti").count() == 0
    assert links.count() == links.distinct().count()


def test_build_author_tables_counts_articles_per_name(spark, odd):
    got = {(r.firstname, r.middlename, r.lastname): (r.num_articles, r.authorid)
           for r in jobs.build_author_tables(spark, odd).collect()}
    want = {}
    for articleid, first, middle, last, _ in expected_bridge(jobs.archive_rows(spark, odd).collect()):
        want.setdefault((first, middle, last), set()).add(articleid)
    assert {k: v[0] for k, v in got.items()} == {k: len(v) for k, v in want.items()}
    assert len({v[1] for v in got.values()}) == len(got)


def test_approximate_distinct_keywords_within_five_percent(spark, sf01):
    exact = {r.section_name: len(r.keyword_names) for r in jobs.section_keywords(spark, sf01).collect()}
    approx = jobs.approx_section_keyword_counts(spark, sf01).collect()
    assert {r.section_name for r in approx} == set(exact)
    for r in approx:
        n = exact[r.section_name]
        assert (r.distinct_keywords_est == 0) if n == 0 else abs(r.distinct_keywords_est - n) <= 0.05 * n
    rows = {r.section_name: r.rows for r in approx}
    star = jobs.article_star(spark, sf01)
    assert sum(rows.values()) > 0 and star.count() > 0
