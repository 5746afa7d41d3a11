"""Loads that start from files. Names, ids and texts are made up for the tests."""

import csv
import json

from presswork import jobs
from presswork.schemas import ARCHIVE_FIELDS
from presswork.session import scratch_path
from presswork.sources.warehouse import Warehouse
from tests.builders import doc, keyword, person


def test_response_files_fill_an_empty_warehouse_once(spark, tmp_path):
    docs = [doc("a1", headline='Ports "reopen"\nat last', people=[person("Ada", "Vale"), person("Ada", "Vale")],
                keywords=[keyword("Ports"), keyword("Ports", rank=2), keyword("Ships", rank=3)]),
            doc("a2", section="", desk=None, pub="someday", people=None, keywords=None)]
    for d in docs:
        del d["payload_id"], d["doc_index"], d["fetched_at"]
    (tmp_path / "saved" / "monthly").mkdir(parents=True)
    (tmp_path / "saved" / "monthly" / "r1.json").write_text(json.dumps({"response": {"docs": docs}}, indent=1))
    store = scratch_path(spark, "warehouse")
    for _ in range(2):
        rows = sorted(jobs.load_response_files(spark, str(tmp_path / "saved"), store).collect())
        assert [(r.article_id, r.section_name, r.news_desk, r.main, r.author_count, r.keyword_count) for r in rows] == [
            ("a1", "World", "Foreign", 'Ports "reopen"\nat last', 1, 2), ("a2", "", None, "Made-up headline", 0, 0)]
        assert rows[1].pub_date is None


def test_archive_file_loads_unseen_articles_and_keeps_bad_cells_apart(spark, tmp_path):
    def row(**cells):
        return {**dict.fromkeys(ARCHIVE_FIELDS, ""), **cells}
    rows = [row(_id="x1", section_name="World", abstract="Two\nlines", headline=r"{'main': 'First,\nsecond'}",
                word_count="12.0", pub_date="2021-03-18T23:30:00-0400",
                keywords=str([{"name": "subject", "value": "K", "rank": 1, "major": "N"}] * 2),
                byline="{'original': 'By Ada', 'person': [{'firstname': 'Ada', 'lastname': 'Vale', 'rank': 1}]}"),
            row(_id="x1", section_name="Arts"), row(section_name="No id"),
            row(_id="x2", headline="{'main': 'cut", keywords="nan", byline="By hand", word_count="many")]
    with open(tmp_path / "archive.csv", "w", newline="") as f:
        out = csv.DictWriter(f, ARCHIVE_FIELDS, lineterminator="\n")
        out.writeheader()
        out.writerows(rows)
    folder = scratch_path(spark, "warehouse")
    got = sorted(jobs.load_archive_file(spark, str(tmp_path / "archive.csv"), folder).collect())
    assert [(r.article_id, r.section_name, str(r.pub_date), r.word_count, r.main, r.author_count, r.keyword_count)
            for r in got] == [("x1", "World", "2021-03-18", 12, "First,\nsecond", 1, 2), ("x2", None, "None", None, None, 0, 0)]
    store = Warehouse(spark, folder)
    assert sorted((r.source_line, r.field) for r in store.table("archive_rejects").collect()) == [
        (4, "byline"), (4, "headline")]
    assert jobs.load_archive_file(spark, str(tmp_path / "archive.csv"), folder).count() == 0
    store = Warehouse(spark, folder)
    assert store.table("article").count() == store.table("fact_article").count() == 2
    assert store.table("keyword").filter("article_id = 'x1'").count() == 2


def test_backfill_starts_from_the_archive_file(spark, tmp_path):
    byline = "{'original': 'By Ada', 'person': [{'firstname': 'Ada', 'lastname': 'Vale', 'rank': 1}]}"
    (tmp_path / "archive.csv").write_text(f'_id,byline\nx1,"{byline}"\n')
    got = jobs.backfill_archive_file(spark, str(tmp_path / "archive.csv")).collect()
    assert [(r.articleid, r.firstname, r.lastname) for r in got] == [("x1", "Ada", "Vale")]
