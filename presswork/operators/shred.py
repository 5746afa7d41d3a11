"""Shredding nested documents: flattening, headlines, keywords and byline people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.functions import parse_iso_utc
from presswork.schemas import HEADLINE_FIELDS, PERSON_FIELDS

PROFILES = ("monthly", "daily")


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Struct columns become one column per field, named ``parent<sep>field``; lists stay lists.

    A NULL struct gives NULL in all of its columns.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType):
            cols += [F.col(f"`{f.name}`.`{c.name}`").alias(f"{f.name}{sep}{c.name}") for c in f.dataType.fields]
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def read_documents(docs: DataFrame) -> DataFrame:
    """Per saved document: identity, section fields, UTC publication time and list sizes."""
    return docs.select(
        "payload_id", "doc_index", "fetched_at", "_id", "section_name", "news_desk",
        parse_iso_utc("pub_date").alias("pub_date"),
        F.coalesce(F.size("keywords"), F.lit(0)).alias("keyword_count"),
        F.coalesce(F.size("byline.person"), F.lit(0)).alias("person_count"),
    )


def headlines(docs: DataFrame, profile: str = "monthly") -> DataFrame:
    """One row per document: ``_id`` and the seven headline fields.

    Monthly keeps missing fields NULL; daily writes ''.
    """
    def field(h):
        c = F.col(f"headline.{h}")
        return (F.coalesce(c, F.lit("")) if profile == "daily" else c).alias(h)
    return docs.select("payload_id", "doc_index", "_id", *[field(h) for h in HEADLINE_FIELDS])


def explode_keywords(docs: DataFrame, keep: list[str] = ()) -> DataFrame:
    """One row per keyword element with its 0-based position; empty or NULL lists give none.

    ``keep`` names document columns to carry onto every element row.
    """
    return (docs.select("payload_id", "doc_index", "_id", *keep, F.posexplode("keywords").alias("pos", "k"))
            .select("payload_id", "doc_index", "pos", "_id", "k.name", "k.value", "k.rank", "k.major", *keep))


def explode_byline(docs: DataFrame, keep: list[str] = ()) -> DataFrame:
    """One row per byline person with its position, plus the byline's text and organisation."""
    return (docs.select("payload_id", "doc_index", "_id", *keep,
                        F.col("byline.original").alias("original"),
                        F.col("byline.organization").alias("organization_byline"),
                        F.posexplode("byline.person").alias("pos", "p"))
            .select("payload_id", "doc_index", "pos", "_id", *[F.col(f"p.{f}").alias(f) for f in PERSON_FIELDS],
                    "original", "organization_byline", *keep))


def pub_dates(docs: DataFrame) -> DataFrame:
    """ISO publication text as UTC ``...Z`` text and as the local calendar day."""
    from presswork.functions import iso_z_text, pub_day
    return docs.select("payload_id", "doc_index", "pub_date",
                       iso_z_text(parse_iso_utc("pub_date")).alias("pub_utc"),
                       pub_day("pub_date").alias("pub_day"))
