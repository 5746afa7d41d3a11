"""WARC archives: round trips and damaged segments. All pages are made up."""

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from presswork.llm.warc import archived_pages, read_archive, read_records, reassemble, write_archive

LONG = "".join(f"<p>{i} é🤖</p>\r\n" for i in range(6000))
HTML = ["<p>a</p>", "<p>a</p>", None, "", "WARC/1.1\r\nWARC-Type: response\r\n\r\n", "x" * 4092 + "WARC/1.1", LONG, LONG,
        "WARC/1.1" * 3000, "0\r\n\r\nafter", "\r\n\r\n", "é", "unique"]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def archive(spark, path, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string, rows int")
    write_archive(pages, path, **options)
    return read_archive(spark, path)


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_pages_come_back_whole(spark, tmp_path, compression):
    rows = [(100 - i, [f"http://x.example/{i}", None, "a\r\nb WARC/1.1"][i % 3], h, "x", 1) for i, h in enumerate(HTML)]
    got = {r.page_id: r for r in archive(spark, str(tmp_path / "a"), rows, compression=compression).collect()}
    assert len(got) == len(rows)
    for page_id, url, html, *_ in rows:
        r, original = got[page_id], min(i for i, _, h, *_ in rows if (h or "") == (html or ""))
        assert r.intact and r.payload_digest == digest(html) and r.payload_bytes == len((html or "").encode())
        assert (r.record_type, r.refers_to) == (("response", None) if original == page_id else ("revisit", original))
        assert r.payload is None if r.refers_to else bytes(r.payload) == (html or "").encode()
        assert (r.url is None) == (url is None)


def test_repeated_rows_ids_and_empty_tables(spark, tmp_path):
    rows = [(1, "u", LONG, "x", 1)] * 3 + [(1, "v", LONG, "x", 1), (1, "u", LONG + "!", "x", 1), (None, "u", "lost", "x", 1)]
    got = archive(spark, str(tmp_path / "a"), rows)
    assert got.count() == 5 and got.where("intact").count() == 5
    assert sorted(r.record_type for r in got.collect()) == ["response"] * 2 + ["revisit"] * 3
    records = read_records(spark, str(tmp_path / "a"))
    assert records.select("record_id").distinct().count() == records.count()
    assert archive(spark, str(tmp_path / "b"), []).count() == 0


def test_missing_repeated_and_damaged_segments_are_noticed(spark, tmp_path):
    archive(spark, str(tmp_path / "a"), [(1, "u", LONG, "x", 1), (2, "u", "short", "x", 1)])
    records = read_records(spark, str(tmp_path / "a"))
    last = records.agg(F.max("segment")).first()[0]
    assert last > 3

    def whole(changed):
        return {r.record_id.split(":")[2]: r.whole for r in reassemble(changed).collect()}

    assert whole(records.orderBy(F.desc("segment"))) == {"1": True, "2": True}
    for n in (1, 2, last):
        assert whole(records.where(f"segment is null or segment <> {n}"))["1"] is False
    assert whole(records.unionByName(records.where("segment = 2")))["1"] is False
    cut = F.when(F.col("segment") == 2, F.expr("substr(block, 1, 9)")).otherwise(F.col("block"))
    assert whole(records.withColumn("block", cut)) == {"1": False, "2": True}


def test_all_pages_match_their_payloads(spark, odd):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    first = {}
    for page_id, html in sorted(pages.items()):
        first.setdefault(html or "", page_id)
    got = archived_pages(spark, odd).collect()
    assert len(got) == len(pages)
    for r in got:
        html = pages[r.page_id] or ""
        assert r.intact and (r.payload_bytes, r.payload_digest) == (len(html.encode()), digest(html))
        assert r.refers_to == (None if first[html] == r.page_id else first[html])
        assert r.record_type == ("response" if first[html] == r.page_id else "revisit")
