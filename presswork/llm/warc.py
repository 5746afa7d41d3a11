"""WARC archives of web pages: written as segmented records, read back in parallel.

Spark's text files serve as the container, with the version line as the mark
between records, so a task reads record by record and never holds a whole file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.byte_bpe import in_runs
from presswork.llm.common import read_table
from presswork.operators.joins import join_by_frequency
from presswork.session import checkpointed, scratch_path
from presswork.workers import map_arrow

VERSION = "WARC/1.1"
END = "\r\n"
# A record's block holds at most this many bytes; longer ones go on in continuation records.
SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once even if ``use`` needs it for every element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of ``data`` in upper-case base 32, as WARC headers give it."""
    digits = _with(F.sha1(data), lambda h: F.array_join(F.transform(
        F.sequence(F.lit(1), F.lit(36), F.lit(5)),
        lambda i: F.lpad(F.conv(F.substr(h, i, F.lit(5)), 16, 32), 4, "0")), ""))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _cut(data: Column, size: int) -> Column:
    """``data`` (binary) in pieces of ``size`` bytes; none for empty data."""
    def pieces(whole: Column) -> Column:
        last = F.floor((F.octet_length(whole) - 1) / size).cast("int")
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                                             lambda i: F.substr(whole, i * size + 1, F.lit(size))))

    return F.coalesce(_with(data, pieces), F.array().cast("array<binary>"))


def _chunked(text: Column) -> Column:
    """``text`` in chunked transfer framing.

    A chunk ends inside any version line of the text, so none is left whole.
    """
    half = len(VERSION) // 2
    whole = F.when(F.contains(text, F.lit(VERSION)), F.split(text, f"(?<={VERSION[:half]})(?={VERSION[half:]})"))
    chunks = F.flatten(F.transform(F.coalesce(whole, F.array(text)), lambda t: _cut(t.cast("binary"), CHUNK_BYTES)))
    framed = F.transform(chunks, lambda c: F.concat(F.hex(F.octet_length(c).cast("long")), F.lit(END), c.cast("string"),
                                                    F.lit(END)))
    return F.concat(F.array_join(framed, ""), F.lit("0" + 2 * END))


def _record(fields: dict[str, Column], block: Column) -> Column:
    """A record without the two line ends after it; fields that are NULL are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in fields.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(END, F.lit(VERSION), *lines, length), F.lit(2 * END), block.cast("string"))


def _name(*parts: str | Column) -> Column:
    """A record's name, which starts with the page_id and tells rows with equal ids apart."""
    return F.concat(F.lit("<urn:page:"), F.concat_ws(":", *parts), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z",
                  compression: str = "gzip") -> None:
    """Write a WARC record per row of ``pages`` to text files below ``path``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    NULL html counts as empty. Of equal payloads the one with the smallest page_id
    is stored as a response, in chunked framing; all others refer to it. A row stored
    twice gets two records, of which at most one is a response. Rows without a
    page_id have no name to be found under and are left out. ``date`` stands in every record.
    One task reads a compressed file; with ``compression="none"`` several can share one.

    Payloads move once, reduced to one per text and task beforehand; everything
    else works on digests.
    """
    payload = F.coalesce("html", F.lit(""))
    # A line end or a version line in an address would break the record's head.
    url = F.replace(F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.lit(VERSION), F.lit(VERSION.replace("/", "%2F")))
    rows = pages.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"), url.alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("content"))
    known = checkpointed(rows.groupBy("content", "page_id", "url").agg(
        F.count(F.lit(1)).alias("rows"), F.first(base32_sha1(F.col("payload"))).alias("digest"),
        F.first(F.octet_length("payload")).alias("bytes")))
    groups = (known.groupBy("content").agg(F.min(F.struct("page_id", "url")).alias("original"),
                                           F.sum("rows").alias("members")).where("members > 1"))
    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("url"),
              "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest"))}

    again = (join_by_frequency(known, groups, ["content"], "members").where(F.col("original").isNotNull())
             .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("rows").cast("int") - 1)))
             .where(~((F.col("copy") == 0) & F.struct("page_id", "url").eqNullSafe(F.col("original")))))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(2 * END))
    revisits = again.select(_record({
        "WARC-Type": F.lit("revisit"), "WARC-Record-ID": _name("page_id", "digest", F.crc32("url"), "copy"),
        **common, "WARC-Refers-To": _name("original.page_id", "digest"), "WARC-Profile": F.lit(SAME_PAYLOAD),
        "Content-Type": F.lit("application/http; msgtype=response")}, http).alias("value"))

    originals = rows.groupBy("content").agg(F.min(F.struct("page_id", "url", "payload")).alias("page")).select("page.*")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"
                          f"Transfer-Encoding: chunked{2 * END}"), _chunked(F.col("payload")))
    segments = originals.select(
        "page_id", "url", base32_sha1(F.col("payload")).alias("digest"), F.octet_length(http).alias("total"),
        F.posexplode(_cut(http.cast("binary"), SEGMENT_BYTES)).alias("place", "block"))
    first, name = F.col("place") == 0, _name("page_id", "digest")
    split = F.col("total") > SEGMENT_BYTES
    last = (F.col("place") + 1) * SEGMENT_BYTES >= F.col("total")
    responses = segments.select(_record({
        "WARC-Type": F.when(first, "response").otherwise("continuation"),
        "WARC-Record-ID": F.when(first, name).otherwise(
            _name("page_id", "digest", F.lit("segment"), F.col("place") + 1)),
        **common,
        "WARC-Segment-Number": F.when(split, F.col("place") + 1),
        "WARC-Segment-Origin-ID": F.when(~first, name),
        "WARC-Segment-Total-Length": F.when(split & last, F.col("total")),
        "Content-Type": F.when(first, "application/http; msgtype=response")}, F.col("block")).alias("value"))
    responses.unionByName(revisits).write.option("lineSep", 2 * END).text(path, compression=compression)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The single records of an archive, as stored: head fields, block, and whether the block is whole."""
    value = F.col("value")
    head = F.substring_index(value, 2 * END, 1)

    def field(name: str) -> Column:
        found = F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
        return F.when(found != "", found)

    start = F.octet_length("head") + len(2 * END)
    return (spark.read.option("lineSep", VERSION + END).text(path).where(value != "")
            .select(head.alias("head"), value.cast("binary").alias("raw"))
            .select(field("WARC-Record-ID").alias("record_id"), field("WARC-Type").alias("type"),
                    field("WARC-Refers-To").alias("refers_to"), field("WARC-Target-URI").alias("url"),
                    F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("digest"),
                    field("WARC-Segment-Number").cast("int").alias("segment"),
                    field("WARC-Segment-Origin-ID").alias("origin_id"),
                    field("WARC-Segment-Total-Length").cast("long").alias("total"),
                    F.substr("raw", start + 1, field("Content-Length").cast("int")).alias("block"),
                    (F.octet_length("raw") == start + field("Content-Length").cast("int") + len(2 * END)).alias("whole")))


def reassemble(records: DataFrame) -> DataFrame:
    """Records with their continuation records put back together; the others pass as they are.

    Segments are grouped by the record they continue and ordered by number.
    ``whole`` says that none is missing, repeated or damaged and that the
    lengths add up to the total given in the last. Only segmented records are shuffled.
    """
    keep = ["record_id", "type", "refers_to", "url", "digest"]
    parts = F.array_sort(F.collect_list(F.struct("segment", "type", "refers_to", "url", "digest", "total", "block", "whole")))
    joined = (records.where(F.col("segment").isNotNull())
              .groupBy(F.coalesce("origin_id", "record_id").alias("record_id")).agg(parts.alias("parts"))
              .withColumn("block", F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")))
    numbers = F.transform("parts", lambda p: p["segment"])
    whole = (F.forall("parts", lambda p: p["whole"]) & (numbers == F.sequence(F.lit(1), F.size("parts")))
             & (F.element_at("parts", -1)["total"] == F.octet_length("block")))
    first = F.element_at("parts", 1)
    joined = joined.select("record_id", *[first[c].alias(c) for c in keep[1:]], "block",
                           F.coalesce(whole, F.lit(False)).alias("whole"))
    return records.where(F.col("segment").isNull()).select(*keep, "block", "whole").unionByName(joined)


def _payload(block: bytes) -> tuple[bytes | None, int | None]:
    """Body and stated length of an HTTP response; no body when its framing is damaged."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
    stated = int(fields[b"content-length"]) if fields.get(b"content-length", b"").isdigit() else None
    if fields.get(b"transfer-encoding", b"").lower() != b"chunked":
        return body, stated
    chunks, at = [], 0
    try:
        while size := int(body[at:(line := body.index(b"\r\n", at))].split(b";")[0], 16):
            chunks.append(body[line + 2:line + 2 + size])
            at = line + 4 + size
            if len(chunks[-1]) < size or body[at - 2:at] != b"\r\n":
                return None, stated
    except ValueError:
        return None, stated
    return b"".join(chunks), stated


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The pages of an archive written by ``write_archive``, a row per response and revisit.

    Returns page_id, url, record_type, refers_to (page_id of the response that
    a revisit repeats), payload_bytes, payload_digest, payload (NULL for revisits)
    and intact: all segments are there, the framing is right, and the payload has
    the digest that its record gives.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for blocks in in_runs(batch.column(6).to_pylist()):
                bodies, stated = zip(*map(_payload, blocks))
                part = batch.slice(done, len(blocks))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:6], pa.array(bodies, pa.binary()), pa.array(stated, pa.int64())],
                    ["record_id", "type", "refers_to", "url", "digest", "whole", "payload", "stated"])
                done += len(blocks)

    records = reassemble(read_records(spark, path)).select("record_id", "type", "refers_to", "url", "digest", "whole", "block")
    decoded = map_arrow(records, work, "record_id string, type string, refers_to string, url string, digest string, "
                                       "whole boolean, payload binary, stated long")
    response = F.col("type") == "response"

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+)", 1)

    found = F.when(response, base32_sha1(F.col("payload"))).otherwise(F.col("digest"))
    return decoded.select(
        page("record_id").cast("long").alias("page_id"), "url", F.col("type").alias("record_type"),
        F.when(~response, page("refers_to").cast("long")).alias("refers_to"),
        F.when(response, F.octet_length("payload").cast("long")).otherwise(F.col("stated")).alias("payload_bytes"),
        found.alias("payload_digest"), F.when(response, F.col("payload")).alias("payload"),
        F.coalesce(F.col("whole") & (found == F.col("digest")), F.lit(False)).alias("intact"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages`` and describe the records that are read back."""
    path = scratch_path(spark, "warc")
    write_archive(read_table(spark, data_dir, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
