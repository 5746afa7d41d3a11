"""Merged dimensions, restored links and insensitive loads on hand-built warehouses. All names are made up."""

import datetime as dt

from presswork.operators.integrity import check_warehouse_keys
from presswork.plans import load
from presswork.plans.insensitive_load import load_insensitive
from presswork.plans.merge import ID_MAP, merge_dimensions
from presswork.plans.restore import restore_lost_links
from presswork.schemas import WAREHOUSE
from presswork.session import scratch_path
from presswork.sources.warehouse import Warehouse
from tests.builders import UTC, doc, docs_frame, keyword, person

AS_OF = dt.date(2024, 5, 1)
TS = dt.datetime(2024, 5, 3, tzinfo=UTC)


def fresh(spark):
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def contents(wh):
    return {t: sorted(map(str, wh.table(t).collect())) for t in WAREHOUSE}


def test_merge_gives_every_name_one_id_and_keeps_all_links(spark):
    wh = fresh(spark)
    for table, rows in {
        "section": [(1, "World", None, "Foreign", None), (2, "WORLD ", "", "foreign", None), (3, "Arts", None, None, None)],
        # Id "s" stands for two people, and Bo has no other.
        "author": [("s", "Ada", None, "Vale", None), ("t", "ÁDA", "", "Vale", None), ("s", "Bo", None, "Ek", None)],
        "keyword": [(7, "subject", "Ports", "N", None, 1, None), (9, "Subject", "ports", "Y", None, 2, None)],
        "fact_article": [("a", 1, 1), ("b", 2, 2), ("c", 99, 3)],
        "article_author": [("a", "s", None, None), ("a", "t", 2, None), ("b", "t", 1, None), ("b", "gone", 1, None)],
        "article_keyword": [("a", 7, None), ("a", 9, None), ("b", 9, None)],
    }.items():
        wh.append(table, spark.createDataFrame(rows, WAREHOUSE[table]))
    rows = {(r.kind, *r.names): (r.old_ids, r.spellings, r.articles) for r in merge_dimensions(wh).collect()}
    assert rows == {
        ("section", "world", "", "foreign"): (2, 2, 2), ("section", "arts", "", ""): (1, 1, 0),
        ("author", "ada", "", "vale"): (2, 2, 2), ("author", "bo", "", "ek"): (1, 1, 1),
        ("keyword", "subject", "ports"): (2, 2, 2)}
    authors = {r.lastname: r.authorid for r in wh.table("author").collect()}
    assert len(set(authors.values())) == wh.table("author").count() == 2
    links = {(r.articleid, r.authorid, r.ranking) for r in wh.table("article_author").collect()}
    assert links == {("a", authors["Vale"], 2), ("a", authors["Ek"], None), ("b", authors["Vale"], 1), ("b", "gone", 1)}
    assert sorted((r.article_id, r.section_id) for r in wh.table("fact_article").collect()) == [("a", 1), ("b", 1), ("c", 99)]
    assert sorted((r.article_id, r.keyword_id) for r in wh.table("article_keyword").collect()) == [("a", 7), ("b", 7)]
    before, moved = contents(wh), sorted(wh.table(ID_MAP).collect())
    assert ("keyword", "9", "7") in [tuple(r) for r in moved]
    merge_dimensions(wh)
    assert contents(wh) == before and sorted(wh.table(ID_MAP).collect()) == moved


def test_restored_links_equal_those_of_an_undamaged_load(spark):
    docs = docs_frame(spark, [
        doc("a", people=[person("Ada", "Vale"), person("Ada", "Vale", rank=2)], keywords=[keyword("Ports"), keyword("Ships")]),
        doc("b", index=1, section="Arts", keywords=[keyword("Ports", rank=3)]), doc("c", index=2, people=None, keywords=None)])
    whole, damaged = fresh(spark), fresh(spark)
    load.load_month(docs, whole, AS_OF)
    damaged.append("article", whole.table("article"))
    found = sorted(map(tuple, restore_lost_links(docs, damaged).collect()))
    assert found == [("a", "authors", 1), ("a", "fact", 1), ("a", "keywords", 2), ("b", "fact", 1), ("b", "keywords", 1),
                     ("c", "fact", 1)]
    assert contents(damaged) == contents(whole)
    assert restore_lost_links(docs, damaged).count() == 0 and contents(damaged) == contents(whole)


def test_insensitive_load_links_to_stored_names(spark):
    wh = fresh(spark)
    load.load_month(docs_frame(spark, [doc("old", people=[person("José", "Vale")], keywords=[keyword("Ports")])]), wh, AS_OF)
    polls = docs_frame(spark, [
        doc("n1", payload="daily/1.json", section="WORLD", desk="foreign ", people=[person("JOSE", "vale"), person("Bo", "Ek")],
            keywords=[keyword("ports"), keyword("New")]),
        doc("n2", payload="daily/1.json", index=1, section=None, people=[person("BO ", "EK", middle="")],
            keywords=[keyword("NEW"), keyword("new", rank=None)])])
    rows = {(r.kind, *r.names): (r.is_new, r.articles) for r in load_insensitive(polls, wh, TS).collect()}
    assert rows == {
        ("section", "WORLD", None, "foreign "): (False, 1), ("section", None, None, "Foreign"): (True, 1),
        ("author", "JOSE", "", "vale"): (False, 1), ("author", "Bo", "", "Ek"): (True, 2),
        ("keyword", "subject", "ports", "1", "N"): (True, 1), ("keyword", "subject", "New", "1", "N"): (True, 2),
        ("keyword", "subject", "new", None, "N"): (True, 1)}
    assert {t: wh.table(t).count() for t in ("article", "section", "author", "keyword")} == {
        "article": 3, "section": 2, "author": 2, "keyword": 4}
    assert wh.table("article_author").count() == 4
    assert check_warehouse_keys({t: wh.table(t) for t in WAREHOUSE}).count() == 0
    before = contents(wh)
    assert load_insensitive(polls, wh, TS).count() == 0 and contents(wh) == before
