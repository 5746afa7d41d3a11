"""Cleaning: copies, first-seen selection, NULL and blank handling, junk rows, swapped columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork.functions import null_if_marker
from presswork.schemas import DOC_TEXT_FIELDS, HEADLINE_FIELDS

FIRST_SEEN = ("fetched_at", "payload_id", "doc_index")


def distinct_documents(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per saved document: a response saved twice holds identical rows.

    Only ``columns`` (always with ``payload_id`` and ``doc_index``, which
    identify a document) are kept, before the copies are removed, so the
    shuffle carries just what the caller uses. ``distinct`` is a plain hash
    aggregation with a map-side pre-aggregation.
    """
    if columns is not None:
        keep = ["payload_id", "doc_index"] + [c for c in columns if c not in ("payload_id", "doc_index")]
        docs = docs.select(*keep)
    return docs.distinct()


def first_seen(df: DataFrame, key: str | list[str] = "_id", order=FIRST_SEEN, keep_null_keys: bool = False) -> DataFrame:
    """The first row of every key in ``order``; rows with a NULL key are dropped, or all kept.

    ``row_number() = 1`` is planned with a partial group limit before the
    shuffle, so a key holding a large share of all rows (a re-polled live
    page) is cut to one row per map task first.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    firsts = (df.filter(cond).withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))
    return firsts.unionByName(df.filter(~cond)) if keep_null_keys else firsts


def dedupe_first_seen(docs: DataFrame) -> DataFrame:
    """Per article id: its first-seen document and the number of distinct saved versions."""
    ids = docs.filter(F.col("_id").isNotNull())
    firsts = first_seen(ids.select("_id", *FIRST_SEEN))
    versions = (ids.select("_id", "payload_id", "doc_index").distinct()
                .groupBy("_id").agg(F.count(F.lit(1)).alias("versions")))
    return firsts.join(versions, "_id").select("_id", "payload_id", "doc_index", "fetched_at", "versions")


def dedupe(df: DataFrame, keys: list[str] | None = None, order: list[str | Column] | None = None) -> DataFrame:
    """Whole-row duplicates removed, or the first row per key in ``order``; rows with a NULL key all stay."""
    if not keys:
        return df.distinct()
    return first_seen(df, keys, order or keys, keep_null_keys=True)


def drop_null_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drops rows with a NULL in any of ``cols`` (all columns by default)."""
    return df.dropna(how="any", subset=cols)


def clean_articles(df: DataFrame, keys: list[str] = ("_id",), order: list[str | Column] | None = None) -> DataFrame:
    """Deduplicate on ``keys`` (first row in ``order`` wins), then drop rows with a NULL key."""
    return drop_null_rows(dedupe(df, list(keys), order), list(keys))


def normalize_missing(df: DataFrame, defaults: dict[str, object] | None = None) -> DataFrame:
    """Floating-point NaN becomes NULL; then NULLs take the per-column ``defaults``."""
    from pyspark.sql import types as T
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        if defaults and f.name in defaults:
            c = F.coalesce(c, F.lit(defaults[f.name]).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def null_markers(df: DataFrame, cols: list[str]) -> DataFrame:
    """Whole-cell missing-value markers ('NA', 'nan', '' ...) become NULL in ``cols``."""
    return df.select(*[null_if_marker(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def all_equal_blank(cols: list[str]) -> Column:
    """True when every column equals '' (NULL is not '')."""
    cond = None
    for c in cols:
        t = F.coalesce(F.col(c) == F.lit(""), F.lit(False))
        cond = t if cond is None else cond & t
    return cond


def drop_blank_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Removes rows whose listed columns are all ''."""
    return df.filter(~all_equal_blank(cols))


def is_header_row(cols: list[str]) -> Column:
    """True when each listed column holds its own name (a header line loaded as data)."""
    cond = None
    for c in cols:
        t = F.col(c).eqNullSafe(F.lit(c))
        cond = t if cond is None else cond & t
    return cond


def drop_header_rows(df: DataFrame, cols: list[str] = ("lead_paragraph", "web_url")) -> DataFrame:
    """Removes header lines stored as data (every listed column equal to its own name)."""
    return df.filter(~is_header_row(list(cols)))


def swap_columns(df: DataFrame, a: str, b: str) -> DataFrame:
    """Exchanges the values of two columns, keeping column positions."""
    return df.select(*[F.col(b).alias(a) if c == a else F.col(a).alias(b) if c == b else F.col(c)
                       for c in df.columns])


def require_author_name(people: DataFrame) -> DataFrame:
    """Keeps people whose first and last names are both non-NULL and non-empty."""
    return people.filter((F.length("firstname") > 0) & (F.length("lastname") > 0))


def stamp_load_time(df: DataFrame, ts) -> DataFrame:
    """Adds the ``timestamp`` audit column: one load time for the whole batch."""
    return df.withColumn("timestamp", F.lit(ts).cast("timestamp"))


def fill_daily_defaults(docs: DataFrame) -> DataFrame:
    """The daily profile's defaults: NULL text fields and headline fields become ''.

    ``word_count`` stays as it is; a NULL headline gives seven ''.
    """
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in DOC_TEXT_FIELDS + ["pub_date"]]
    heads = [F.coalesce(F.col(f"headline.{h}"), F.lit("")).alias(h) for h in HEADLINE_FIELDS]
    return docs.select("payload_id", "doc_index", "_id", "word_count", *text, *heads)
