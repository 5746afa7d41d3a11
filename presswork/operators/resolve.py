"""Key resolution for a load: find new articles, then get-or-create every dimension key.

Each resolver returns one row per natural key with its id and ``is_new``;
new ids come from ``assign_keys`` (consecutive, above the stored maximum, in
first-seen order) or, for authors, from a hash of the name. Stored ids
always win, and the smallest stored id wins when a key is stored twice.
Dimension lookups first reduce the batch to its distinct keys, so a key
shared by a large share of the batch (a staff author, a common keyword)
reaches the join as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions import author_key, fold_name
from presswork.operators.clean import FIRST_SEEN, first_seen
from presswork.operators.joins import join_null_safe
from presswork.operators.keys import assign_keys, max_id
from presswork.operators.shred import explode_byline, explode_keywords
from presswork.schemas import HEADLINE_FIELDS

NAME = ["firstname", "middlename", "lastname"]
SECTION_KEYS = {"monthly": ["section_name", "news_desk"],
                "daily": ["section_name", "subsection_name", "news_desk"]}
KEYWORD_KEYS = {"monthly": ["keyword_value", "keyword_name"],
                "daily": ["keyword_name", "keyword_value", "keyword_rank", "major"]}


# Arrival order of a document within a load: (fetched_at, payload_id, doc_index) by
# default; a multi-month catch-up puts the load month in front.
SEQ = "_seq"


def with_arrival_order(docs: DataFrame, prefix: list[str] = ()) -> DataFrame:
    """Adds ``_seq``, the struct that orders documents by arrival (optionally after ``prefix``)."""
    if SEQ in docs.columns:
        return docs
    return docs.withColumn(SEQ, F.struct(*[F.col(c) for c in list(prefix) + list(FIRST_SEEN)]))


def _order(extra: list[str] = ()) -> F.Column:
    return F.struct(F.col(SEQ).alias("s"), *[F.col(c) for c in extra])


def new_articles(docs: DataFrame, article: DataFrame) -> DataFrame:
    """The first-seen document of every article id that is not stored yet.

    Deduplicating first leaves one row per id, so the anti join meets no
    hot key however often a page was re-polled. The result carries ``_seq``.
    """
    return first_seen(with_arrival_order(docs), "_id", [SEQ]).join(article.select("_id"), "_id", "left_anti")


def _stored_matching(stored: DataFrame, batch: DataFrame, key_cols: list[str]) -> DataFrame:
    """The stored rows whose key occurs in the batch.

    A semi join against the batch's (small, filtered) keys lets the
    optimizer put a runtime Bloom filter on the stored table's scan, so only
    colliding keys of a table-sized dimension reach the shuffle.
    """
    return join_null_safe(stored, batch.select(*key_cols).distinct(), key_cols, "left_semi")


def _split_found(keys_seen: DataFrame, stored: DataFrame, key_cols: list[str]):
    found = join_null_safe(keys_seen, stored, key_cols)
    missing = join_null_safe(keys_seen, stored, key_cols, "left_anti")
    return found, missing


def resolve_sections(new_docs: DataFrame, section: DataFrame, profile: str = "monthly") -> DataFrame:
    """Section key of every new article; new keys get ``max(section_id) + n`` in first-seen order.

    Monthly matches (name, desk); daily matches (name, subsection, desk).
    NULL equals NULL. Returns one row per article with ``is_new``.
    """
    key_cols = SECTION_KEYS[profile]
    keys_seen = new_docs.groupBy(*key_cols).agg(F.min(_order()).alias("_first"))
    stored = _stored_matching(section, keys_seen, key_cols).groupBy(*key_cols).agg(
        F.min("section_id").alias("section_id"))
    found, missing = _split_found(keys_seen, stored, key_cols)
    created = assign_keys(missing, ["_first"], max_id(section, "section_id"), "section_id")
    resolved = (found.select(*key_cols, "section_id", F.lit(False).alias("is_new"))
                .unionByName(created.select(*key_cols, "section_id", F.lit(True).alias("is_new"))))
    return (join_null_safe(new_docs.select("_id", "section_name", "subsection_name", "news_desk"),
                           resolved, key_cols)
            .select("_id", "section_name", "subsection_name", "news_desk", "section_id", "is_new"))


def new_section_rows(resolved: DataFrame, profile: str = "monthly") -> DataFrame:
    """Rows to append to the section table: one per created key."""
    created = resolved.filter("is_new").select("section_id", *SECTION_KEYS[profile]).distinct()
    if profile == "monthly":
        created = created.withColumn("subsection_name", F.lit(None).cast("string"))
    return created.select("section_id", "section_name", "subsection_name", "news_desk")


def people(new_docs: DataFrame, profile: str = "monthly") -> DataFrame:
    """Byline people of the new articles with their first-seen order; daily reads NULL names as ''."""
    p = explode_byline(new_docs, [SEQ])
    if profile == "daily":
        p = p.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in NAME else F.col(c) for c in p.columns])
    return p


def resolve_authors(persons: DataFrame, author: DataFrame, profile: str = "monthly") -> DataFrame:
    """One author id per distinct exact name triple; stored ids win, new ids hash the triple."""
    triples = persons.select(*NAME).distinct()
    stored = author.select("authorid", *NAME)
    if profile == "daily":
        stored = stored.select("authorid", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in NAME])
    stored = _stored_matching(stored, triples, NAME).groupBy(*NAME).agg(F.min("authorid").alias("authorid"))
    found, missing = _split_found(triples, stored, NAME)
    return (found.select(*NAME, "authorid", F.lit(False).alias("is_new"))
            .unionByName(missing.select(*NAME, author_key(*NAME).alias("authorid"), F.lit(True).alias("is_new"))))


def resolve_authors_folded(persons: DataFrame, author: DataFrame) -> DataFrame:
    """Author resolution where names compare lower-cased, without accents and trailing spaces.

    Returns one row per group of equal names: the names as first seen, the
    smallest stored id of any equal stored name (else a new hashed id),
    ``is_new`` and ``variants`` (distinct exact triples in the group).
    """
    folded = [f"_f_{c}" for c in NAME]
    exact = persons.groupBy(*NAME).agg(F.min(_order(["pos"])).alias("_first"))
    exact = exact.select("*", *[fold_name(c).alias(f) for c, f in zip(NAME, folded)])
    groups = (exact.groupBy(*folded)
              .agg(F.count(F.lit(1)).alias("variants"),
                   F.min(F.struct("_first", *NAME)).alias("_m")))
    stored = (author.select("authorid", *NAME).groupBy(*NAME).agg(F.min("authorid").alias("authorid"))
              .select("authorid", *[fold_name(c).alias(f) for c, f in zip(NAME, folded)])
              .groupBy(*folded).agg(F.min("authorid").alias("authorid")))
    joined = join_null_safe(groups, stored, folded, "left")
    return joined.select(
        *[F.col(f"_m.{c}").alias(c) for c in NAME],
        F.coalesce("authorid", author_key(*folded)).alias("authorid"),
        F.col("authorid").isNull().alias("is_new"),
        F.col("variants").cast("long").alias("variants"))


def as_stored(rows: DataFrame, stored: DataFrame, names: list[str], key: str, order: list[str]) -> DataFrame:
    """``rows`` with ``names`` spelled as in the equal row of ``stored`` with the smallest ``key``.

    Text compares lower-cased, without accents and trailing spaces; NULL
    equals NULL. Names that aren't stored are spelled as first seen in ``order``.
    Adds ``first_seen``, the names as first seen, and ``is_new``. Only one row
    per exact spelling takes part in the matching.
    """
    types = dict(rows.dtypes)
    folded = {f"_f_{c}": fold_name(c) if types[c] == "string" else F.col(c) for c in names}
    spelled = F.struct(*names).alias("names")
    seen = rows.groupBy(*names).agg(F.min(F.struct(*order)).alias("_first")).withColumns(folded)
    first = seen.groupBy(*folded).agg(F.min(F.struct("_first", spelled))["names"].alias("first_seen"))
    known = (stored.select(key, *names).withColumns(folded).groupBy(*folded)
             .agg(F.min(F.struct(key, spelled))["names"].alias("_stored")))
    matched = join_null_safe(join_null_safe(seen, first, [*folded]), known, [*folded], "left")
    out = join_null_safe(rows, matched.select(*names, "first_seen", "_stored"), names)
    name = F.coalesce("_stored", "first_seen")
    return out.select(*[name[c].alias(c) if c in names else F.col(c) for c in rows.columns], "first_seen",
                      F.col("_stored").isNull().alias("is_new"))


def link_authors(persons: DataFrame, resolved: DataFrame) -> DataFrame:
    """Article-author bridge: one row per (article, name triple), ranked by its first byline entry."""
    firsts = (persons.groupBy(F.col("_id").alias("articleid"), *NAME)
              .agg(F.min(F.struct("pos", "rank")).alias("_p")))
    return (join_null_safe(firsts, resolved.select(*NAME, "authorid"), NAME)
            .select("articleid", *NAME, "authorid", F.col("_p.rank").alias("ranking")))


def keyword_occurrences(new_docs: DataFrame) -> DataFrame:
    """Keyword elements of the new articles with their first-seen order."""
    k = explode_keywords(new_docs, [SEQ])
    return k.select("payload_id", "doc_index", SEQ, "pos", "_id",
                    F.col("name").alias("keyword_name"), F.col("value").alias("keyword_value"),
                    F.col("rank").alias("keyword_rank"), "major")


def resolve_keywords(occurrences: DataFrame, keyword: DataFrame, profile: str = "monthly") -> DataFrame:
    """Keyword ids: monthly per (value, name) with first-seen ``major``; daily per (name, value, rank, major).

    New keys get ``max(keyword_id) + n`` in first-occurrence order.
    """
    key_cols = KEYWORD_KEYS[profile]
    seen = occurrences.groupBy(*key_cols).agg(F.min(_order(["pos", "major"] if profile == "monthly" else ["pos"]))
                                              .alias("_first"))
    matching = _stored_matching(keyword, seen, key_cols)
    if profile == "monthly":
        stored = (matching.groupBy(*key_cols).agg(F.min(F.struct("keyword_id", "major")).alias("_s"))
                  .select(*key_cols, F.col("_s.keyword_id").alias("keyword_id"), F.col("_s.major").alias("major")))
        seen = seen.withColumn("major", F.col("_first.major"))
        found = join_null_safe(seen.drop("major"), stored, key_cols)
    else:
        stored = matching.groupBy(*key_cols).agg(F.min("keyword_id").alias("keyword_id"))
        found = join_null_safe(seen, stored, key_cols)
    missing = join_null_safe(seen, stored, key_cols, "left_anti")
    created = assign_keys(missing, ["_first"], max_id(keyword, "keyword_id"), "keyword_id")
    cols = ["keyword_name", "keyword_value"] + (["major"] if profile == "monthly" else ["keyword_rank", "major"])
    return (found.select(*cols, "keyword_id", F.lit(False).alias("is_new"))
            .unionByName(created.select(*cols, "keyword_id", F.lit(True).alias("is_new"))))


def link_keywords(occurrences: DataFrame, resolved: DataFrame, profile: str = "monthly") -> DataFrame:
    """Article-keyword bridge: distinct (article_id, keyword_id) pairs."""
    key_cols = KEYWORD_KEYS[profile]
    pairs = occurrences.select(F.col("_id").alias("article_id"), *key_cols).distinct()
    return join_null_safe(pairs, resolved.select(*key_cols, "keyword_id"), key_cols) \
        .select("article_id", "keyword_id").distinct()


def build_highlights(new_docs: DataFrame, highlights: DataFrame, profile: str = "monthly") -> DataFrame:
    """One headline row per new article, ids ``max(highlight_id) + n`` in first-seen order.

    Equal headlines are not merged. Monthly keeps missing fields NULL; daily writes ''.
    """
    def field(h):
        c = F.col(f"headline.{h}")
        return (F.coalesce(c, F.lit("")) if profile == "daily" else c).alias(h)
    rows = new_docs.select(SEQ, F.col("_id").alias("article_id"), *[field(h) for h in HEADLINE_FIELDS])
    keyed = assign_keys(rows, [SEQ], max_id(highlights, "highlight_id"), "highlight_id")
    return keyed.select("highlight_id", "article_id", *HEADLINE_FIELDS)


def build_fact(sections: DataFrame, highlights: DataFrame) -> DataFrame:
    """The fact row of each new article: its section and headline keys."""
    return (sections.select(F.col("_id").alias("article_id"), "section_id")
            .join(highlights.select("article_id", "highlight_id"), "article_id")
            .select("article_id", "section_id", "highlight_id"))
