"""Loads on hand-built documents: the edge cases of key resolution, reruns, resume and batch splits."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from presswork.plans import catch_up, load
from presswork.plans.compare import compare_warehouses
from presswork.session import scratch_path
from presswork.sources.warehouse import Warehouse
from tests.builders import UTC, doc, docs_frame, keyword, person

AS_OF = dt.date(2024, 5, 1)


def fresh(spark, seed=None):
    return Warehouse(spark, scratch_path(spark, "warehouse"), seed=seed)


def test_empty_warehouse_starts_ids_at_one(spark):
    wh = fresh(spark)
    docs = docs_frame(spark, [doc("a1", keywords=[keyword("Ports")], people=[person("Ada", "Vale")]),
                              doc("a2", index=1, section="Arts", desk="Culture")])
    out = load.load_month(docs, wh, AS_OF)
    assert sorted(r._id for r in out.collect()) == ["a1", "a2"]
    assert sorted(r.section_id for r in wh.table("section").collect()) == [1, 2]
    assert sorted(r.highlight_id for r in wh.table("highlights").collect()) == [1, 2]
    assert [r.keyword_id for r in wh.table("keyword").collect()] == [1]


def test_repeated_new_id_loads_once_and_stored_id_is_skipped(spark):
    wh = fresh(spark)
    load.load_month(docs_frame(spark, [doc("old")]), wh, AS_OF)
    later = dt.datetime(2024, 5, 2, tzinfo=UTC)
    batch = [doc("old", payload="monthly/2024-04/r2.json", fetched=later),
             doc("new", payload="monthly/2024-04/r2.json", index=1, fetched=later, keywords=[keyword("K")],
                 people=[person("Ada", "Vale")]),
             doc("new", payload="monthly/2024-04/r2.json", index=2, fetched=later, keywords=[keyword("K")],
                 people=[person("Ada", "Vale")])]
    out = load.load_month(docs_frame(spark, batch), wh, AS_OF)
    assert [r._id for r in out.collect()] == ["new"]
    assert wh.table("fact_article").filter("article_id = 'new'").count() == 1
    assert wh.table("article_author").filter("articleid = 'new'").count() == 1
    assert wh.table("article_keyword").filter("article_id = 'new'").count() == 1
    assert wh.table("highlights").filter("article_id = 'new'").count() == 1


def test_empty_lists_give_article_and_fact_but_no_bridges(spark):
    wh = fresh(spark)
    load.load_month(docs_frame(spark, [doc("e1", keywords=None, people=None), doc("e2", index=1)]), wh, AS_OF)
    assert wh.table("article").count() == 2 and wh.table("fact_article").count() == 2
    assert wh.table("article_author").count() == 0 and wh.table("article_keyword").count() == 0


def test_author_identity(spark):
    wh = fresh(spark)
    rows = [doc("p1", people=[person("Ada", "Vale"), person("Ada", "Vale", rank=2)]),
            doc("p2", index=1, people=[person("Ada", "Vale", rank=3), person("Ada", "Vale", middle="B", rank=1)])]
    load.load_month(docs_frame(spark, rows), wh, AS_OF)
    authors = wh.table("author").collect()
    assert len(authors) == 2
    links = {(r.articleid, r.ranking) for r in wh.table("article_author").collect()}
    assert links == {("p1", 1), ("p2", 3), ("p2", 1)}
    ada = [a.authorid for a in authors if a.middlename is None][0]
    assert {r.articleid for r in wh.table("article_author").filter(F.col("authorid") == ada).collect()} == {"p1", "p2"}


def test_keyword_identity_by_profile(spark):
    rows = [doc("k1", payload="daily/2024-04-10/r.json", fetched=dt.datetime(2024, 4, 10, 6, tzinfo=UTC),
                keywords=[keyword("Ports", rank=1, major="Y"), keyword("Ports", rank=2)])]
    monthly = fresh(spark)
    load.load_batch(docs_frame(spark, rows), monthly, "monthly")
    kw = monthly.table("keyword").collect()
    assert len(kw) == 1 and kw[0].major == "Y" and kw[0].keyword_rank is None
    daily = fresh(spark)
    load.load_batch(docs_frame(spark, rows), daily, "daily", load_ts=dt.datetime(2024, 4, 11, tzinfo=UTC))
    assert daily.table("keyword").count() == 2
    assert daily.table("article").first().timestamp is not None
    assert daily.table("fact_article").count() == 1


def test_null_subsection_is_one_section(spark):
    wh = fresh(spark)
    load.load_month(docs_frame(spark, [doc("s1"), doc("s2", index=1)]), wh, AS_OF)
    assert wh.table("section").count() == 1
    assert {r.section_id for r in wh.table("fact_article").collect()} == {1}


def test_rerun_adds_nothing(spark):
    wh = fresh(spark)
    docs = docs_frame(spark, [doc("r1", keywords=[keyword("K")], people=[person("Ada", "Vale")])])
    load.load_month(docs, wh, AS_OF)
    before = {t: wh.table(t).count() for t in ["article", "keyword", "author", "highlights", "fact_article"]}
    assert load.load_month(docs, wh, AS_OF).count() == 0
    assert before == {t: wh.table(t).count() for t in before}


@pytest.mark.parametrize("stop_after", ["keyword", "article_keyword"])
def test_resumed_load_equals_uninterrupted(spark, stop_after):
    rows = [doc(f"x{i}", index=i, keywords=[keyword(f"K{i % 3}")], people=[person("Ada", f"V{i % 2}")],
                section=["World", "Arts"][i % 2]) for i in range(6)]
    docs = docs_frame(spark, rows)
    broken = fresh(spark)
    with pytest.raises(load.LoadInterrupted):
        load.load_month(docs, broken, AS_OF, stop_after=stop_after)
    assert broken.table("article").count() == 0
    load.load_month(docs, broken, AS_OF)
    clean = fresh(spark)
    load.load_month(docs, clean, AS_OF)
    diff = compare_warehouses(broken, clean, natural=False).collect()
    assert all(r.only_left == 0 and r.only_right == 0 for r in diff)


def test_catch_up_one_pass_equals_month_by_month(spark, sf0001):
    from presswork import jobs
    docs = jobs.saved_documents(spark, sf0001)
    a = jobs.warehouse(spark, sf0001)
    b = jobs.warehouse(spark, sf0001)
    one = catch_up.catch_up(docs, a, "2025-01", "2025-06", one_pass=True)
    seq = catch_up.catch_up(docs, b, "2025-01", "2025-06", one_pass=False)
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, seq.collect()), key=str)
    diff = compare_warehouses(a, b, natural=False).collect()
    assert all(r.only_left == 0 and r.only_right == 0 for r in diff), diff


def test_loaded_increments_have_no_orphan_keys(spark, sf001):
    from presswork import jobs
    from presswork.operators.integrity import FOREIGN_KEYS, missing_parents
    wh_dir = scratch_path(spark, "warehouse")
    jobs.load_monthly_batch(spark, sf001, warehouse_dir=wh_dir)
    wh = jobs.warehouse(spark, sf001, wh_dir)
    for child, cols, parent, pcols in FOREIGN_KEYS:
        orphans = missing_parents(wh.written(child), child, cols, wh.table(parent), pcols)
        assert orphans.count() == 0, (child, cols)


def test_overlapping_batches_equal_their_union(spark):
    from presswork.plans.equivalence import load_equivalence

    def poll(day, _id, index, value, person_last):
        return doc(_id, payload=f"daily/2024-04-{day:02d}/r.json", index=index,
                   fetched=dt.datetime(2024, 4, day, 6, tzinfo=UTC), keywords=[keyword(value)],
                   people=[person("Ada", person_last)], section=["World", "Arts"][index % 2])

    first = docs_frame(spark, [poll(1, "a", 0, "K1", "V1"), poll(2, "b", 1, "K2", "V2"), poll(3, "c", 0, "K1", "V3")])
    second = docs_frame(spark, [poll(3, "c", 0, "K1", "V3"), poll(4, "c", 1, "K3", "V3"), poll(4, "d", 0, "K3", "V4")])
    diff = load_equivalence(spark, first, second).collect()
    assert len(diff) == 8
    assert all(r.only_left == 0 and r.only_right == 0 and r.left_rows == r.right_rows for r in diff), diff


def test_resolve_jobs_append_new_dimension_rows(spark, sf001):
    from presswork import jobs
    wh_dir = scratch_path(spark, "warehouse")
    sections = jobs.resolve_sections(spark, sf001, warehouse_dir=wh_dir)
    authors = jobs.resolve_authors(spark, sf001, warehouse_dir=wh_dir)
    keywords = jobs.resolve_keywords(spark, sf001, warehouse_dir=wh_dir)
    store = jobs.warehouse(spark, sf001, wh_dir)
    assert store.written("section").count() == sections.filter("is_new").select("section_id").distinct().count()
    assert store.written("author").count() == authors.filter("is_new").count()
    written = store.written("keyword")
    assert written.count() == keywords.filter("is_new").count()
    assert written.filter(F.col("keyword_rank").isNotNull()).count() == 0
    parsed = jobs.parse_archive_keywords(spark, sf001, warehouse_dir=wh_dir)
    reopened = jobs.warehouse(spark, sf001, wh_dir)
    assert parsed.count() > 0
    assert reopened.table("keyword_rejects").columns == ["source_line", "field", "cell", "reason"]


def test_other_load_between_stop_and_rerun_keeps_ids_unique(spark):
    wh = fresh(spark)
    monthly = docs_frame(spark, [doc("m1", keywords=[keyword("Ports")], people=[person("Ada", "Vale")])])
    day = dt.datetime(2024, 5, 3, 12, tzinfo=UTC)
    daily = docs_frame(spark, [doc("d1", payload="daily/2024-05-03/r1.json", fetched=day, section="Arts",
                                   keywords=[keyword("Rails")], people=[person("Bo", "Zed")])])
    with pytest.raises(load.LoadInterrupted):
        load.load_month(monthly, wh, AS_OF, stop_after="section")
    wh = Warehouse(spark, wh.root)
    load.load_day(daily, wh, day.date(), day)
    assert [r._id for r in load.load_month(monthly, wh, AS_OF).collect()] == []
    assert sorted(r._id for r in wh.table("article").collect()) == ["d1", "m1"]
    for table, key in (("section", "section_id"), ("keyword", "keyword_id"), ("highlights", "highlight_id")):
        assert sorted(r[key] for r in wh.table(table).collect()) == [1, 2]


def test_stopped_catch_up_keeps_the_months_before(spark):
    """Three made-up months; the run dies after the second, and another load finishes the third first."""
    docs = docs_frame(spark, [doc(f"m{m}{i}", pub=f"2024-0{m}-10T10:00:00+0000", index=3 * m + i, section=f"S{m}",
                                  keywords=[keyword(f"K{m}")] if i else []) for m in (1, 2, 3) for i in range(2)])
    root = scratch_path(spark, "warehouse")
    with pytest.raises(load.LoadInterrupted):
        catch_up.catch_up(docs, Warehouse(spark, root), stop_after="2024-02")
    wh = Warehouse(spark, root)
    for table, key in (("article", "_id"), ("fact_article", "article_id")):
        assert sorted(r[0] for r in wh.table(table).select(key).collect()) == ["m10", "m11", "m20", "m21"]
    load.load_everything(docs_frame(spark, [doc("other")]), wh)
    assert wh.table("article").count() == 7
    assert catch_up.catch_up(docs, wh).count() == 0
    whole = Warehouse(spark, scratch_path(spark, "warehouse"))
    assert catch_up.catch_up(docs, whole).count() == 6
    load.load_everything(docs_frame(spark, [doc("other")]), whole)
    assert all(r.only_left == r.only_right == 0 for r in compare_warehouses(wh, whole).collect())
