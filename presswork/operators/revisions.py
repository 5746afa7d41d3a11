"""Revision history of polled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswork.operators.clean import FIRST_SEEN


def article_revisions(docs: DataFrame) -> DataFrame:
    """One row per version of every article: when it stood, in how many documents, and what changed.

    Documents of an article are taken in arrival order; one that differs from
    the document just before it starts a version. Fields are compared by a
    64-bit hash of their JSON, which tells NULL from '' and from an empty
    list, so full texts are never shuffled. A page that is polled all the
    time may hold a large share of the documents: each fetch day is ordered
    on its own, and only one row a day is ordered across days.
    """
    fields = sorted(c for c in docs.columns if c not in FIRST_SEEN)
    prints = F.array(*[F.xxhash64(F.to_json(F.struct(F.col(c)), {"ignoreNullFields": "false"})) for c in fields])
    rows = (docs.filter(F.col("_id").isNotNull()).select("_id", *FIRST_SEEN, prints.alias("_now")).distinct()
            .withColumn("_day", F.to_date("fetched_at")))

    in_day = Window.partitionBy("_id", "_day").orderBy(*FIRST_SEEN)
    by_day = Window.partitionBy("_id").orderBy("_day")
    last = (rows.groupBy("_id", "_day").agg(F.max_by("_now", F.struct(*FIRST_SEEN)).alias("_last"))
            .select("_id", "_day", F.lag("_last").over(by_day).alias("_carried")))
    names = F.array(*[F.lit(c) for c in fields])
    compared = (rows.withColumn("_before", F.lag("_now").over(in_day)).join(last, ["_id", "_day"])
                .withColumn("_before", F.coalesce("_before", "_carried"))
                .select("_id", "_day", *FIRST_SEEN, F.col("_before").isNull().alias("_first"),
                        F.filter(names, lambda _, i: F.get("_now", i) != F.get("_before", i)).alias("_changed"))
                .withColumn("_starts", (F.col("_first") | (F.size("_changed") > 0)).cast("long")))

    earlier = (compared.groupBy("_id", "_day").agg(F.sum("_starts").alias("_n"))
               .select("_id", "_day", F.coalesce(F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
                                                 F.lit(0)).alias("_earlier")))
    running = F.sum("_starts").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = (compared.withColumn("_running", running).join(earlier, ["_id", "_day"])
                .withColumn("revision", F.col("_running") + F.col("_earlier")))

    # The document that starts a version also ends the one before.
    starts = F.col("_starts") == 1
    own = F.struct(F.col("revision").alias("revision"), F.when(starts, F.col("fetched_at")).alias("valid_from"),
                   F.lit(None).cast("timestamp").alias("valid_to"), F.lit(1).alias("documents"),
                   F.when(starts & F.col("_first"), F.array().cast("array<string>"))
                   .when(starts, F.col("_changed")).alias("changed_fields"))
    ends = F.struct((F.col("revision") - 1).alias("revision"), F.lit(None).cast("timestamp").alias("valid_from"),
                    F.col("fetched_at").alias("valid_to"), F.lit(0).alias("documents"),
                    F.lit(None).cast("array<string>").alias("changed_fields"))
    entries = F.when(starts & (F.col("revision") > 1), F.array(own, ends)).otherwise(F.array(own))
    return (numbered.select("_id", F.inline(entries)).groupBy("_id", "revision")
            .agg(F.max("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"),
                 F.sum("documents").alias("documents"), F.max("changed_fields").alias("changed_fields")))
