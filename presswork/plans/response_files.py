"""Loading a folder of saved responses of which some are damaged.

The warehouse table ``response_files`` notes every response that a run has read,
with an outcome: ``ok`` (loaded), ``truncated`` (not complete JSON) or
``failed`` (JSON without documents, such as an error message). Later runs read
new and damaged responses only, so one that was fetched again loads then.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.operators import resolve
from presswork.plans.load import load_batch
from presswork.schemas import DOCUMENT, PAYLOAD, SAVED_DOCUMENT, conform
from presswork.session import checkpointed
from presswork.sources.payloads import relative_path
from presswork.sources.warehouse import Warehouse

TABLE = "response_files"
OUTCOMES = T.StructType([T.StructField("response", T.StringType()), T.StructField("outcome", T.StringType()),
                         T.StructField("detail", T.StringType()), T.StructField("documents", T.LongType()),
                         T.StructField("new_articles", T.LongType()), T.StructField("read_at", T.TimestampType())])
# Characters of a damaged response that are kept to tell what happened.
DETAIL_CHARS = 200


def _name(uri: Column | str, root: str) -> Column:
    """A response's name: its path below ``root``; one that Spark saved is a folder with a single part file."""
    return F.regexp_replace(relative_path(F.url_decode(uri), root), "/part-[^/]*$", "")


def response_files(wh: Warehouse) -> DataFrame:
    """The latest outcome of every response read so far."""
    if not wh.exists(TABLE):
        return wh.spark.createDataFrame([], OUTCOMES)
    rest = [c for c in OUTCOMES.names if c != "response"]
    return (wh.table(TABLE).groupBy("response").agg(F.max_by(F.struct(*rest), "read_at").alias("last"))
            .select("response", "last.*"))


def read_responses(wh: Warehouse, path: str) -> DataFrame:
    """The responses under ``path`` that are not loaded yet: response, saved_at, parsed content, outcome and detail."""
    spark = wh.spark
    # Names only, which Spark itself lists on the driver before it reads files.
    uris = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).inputFiles()
    pending = checkpointed(spark.createDataFrame([(u,) for u in uris], "uri string").select("uri", _name("uri", path).alias("response"))
                           .join(response_files(wh).where("outcome = 'ok'"), "response", "left_anti"))
    schema = T.StructType([*PAYLOAD.fields, T.StructField("_damage", T.StringType())])
    nothing = pending.select("response", F.lit(None).cast("timestamp").alias("saved_at"), F.lit(None).cast(schema).alias("content"),
                             F.lit("truncated").alias("outcome"), F.lit("").alias("detail"))
    paths = [unquote(r.uri) for r in pending.select("uri").collect()]
    if not paths:
        return nothing
    content = F.from_json("value", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_damage"})
    outcome = (F.when(F.col("content").isNull() | F.col("content._damage").isNotNull(), "truncated")
               .when(F.col("content.response.docs").isNull(), "failed").otherwise("ok"))
    read = (spark.read.text(paths, wholetext=True)
            .select("value", _name("_metadata.file_path", path).alias("response"), F.col("_metadata.file_modification_time").alias("saved_at"),
                    content.alias("content"))
            .withColumn("outcome", outcome)
            .select("response", "saved_at", "content", "outcome",
                    F.when(F.col("outcome") != "ok", F.substring("value", 1, DETAIL_CHARS)).alias("detail")))
    read = checkpointed(read)
    return read.unionByName(nothing.join(read.select("response"), "response", "left_anti"))  # empty files have no rows


def load_responses(wh: Warehouse, path: str, profile: str = "monthly") -> DataFrame:
    """Load the whole responses under ``path`` and note the others; the outcomes of this run.

    An article is new when ``wh`` doesn't hold it; its first-seen document counts,
    and ``new_articles`` says how many articles a response gave. Documents keep
    their own payload_id, position and fetch time if they were saved with them.
    """
    responses = read_responses(wh, path)
    docs = (responses.where("outcome = 'ok'")
            .select("response", "saved_at", "content.payload_id", "content.fetched_at", F.posexplode("content.response.docs")
                    .alias("pos", "doc")))
    saved = conform(docs.select(
        F.coalesce("payload_id", "response").alias("payload_id"), F.coalesce("fetched_at", "saved_at").alias("fetched_at"),
        F.coalesce("doc.doc_index", "pos").alias("doc_index"), *[F.col(f"doc.{f.name}").alias(f.name) for f in DOCUMENT.fields]),
        SAVED_DOCUMENT).where(F.col("_id").isNotNull())
    new = resolve.new_articles(resolve.with_arrival_order(saved.select("payload_id", "fetched_at", "doc_index", "_id")),
                               wh.table("article"))
    given = checkpointed(new.groupBy("payload_id").agg(F.count(F.lit(1)).alias("new_articles")))
    load_batch(saved, wh, profile, load_ts=dt.datetime.now(dt.timezone.utc))

    sizes = docs.groupBy("response").agg(F.countDistinct(F.coalesce("doc.doc_index", "pos")).alias("documents"))
    outcomes = (responses.select("response", "outcome", "detail", F.coalesce("content.payload_id", "response").alias("payload_id"))
                .join(sizes, "response", "left").join(given, "payload_id", "left").fillna(0, ["documents", "new_articles"])
                .withColumn("read_at", F.lit(dt.datetime.now(dt.timezone.utc))))
    outcomes = checkpointed(conform(outcomes, OUTCOMES))
    if not outcomes.isEmpty():
        wh.append(TABLE, outcomes)
    return outcomes
