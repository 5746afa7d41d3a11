"""Fixed schemas for every input and warehouse table.

Documents are always read with an explicit schema: schema inference over
nested JSON is both slow (an extra pass over the data) and unstable (a field
that is NULL in one file and a struct in another changes type).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


HEADLINE_FIELDS = ["main", "kicker", "content_kicker", "print_headline", "name", "seo", "sub"]
HEADLINE = _struct(*[(f, S) for f in HEADLINE_FIELDS])

KEYWORD = _struct(("name", S), ("value", S), ("rank", I), ("major", S))
KEYWORDS = T.ArrayType(KEYWORD, True)

PERSON_FIELDS = ["firstname", "middlename", "lastname", "qualifier", "title", "role", "organization", "rank"]
PERSON = _struct(*[(f, I if f == "rank" else S) for f in PERSON_FIELDS])
PERSONS = T.ArrayType(PERSON, True)
BYLINE = _struct(("original", S), ("organization", S), ("person", PERSONS))

# Scalar text fields of an article document, in document order.
DOC_TEXT_FIELDS = [
    "abstract", "web_url", "snippet", "lead_paragraph", "source", "uri", "document_type",
    "type_of_material", "print_section", "print_page", "section_name", "subsection_name",
    "news_desk",
]

# One element of response.docs.
DOCUMENT = _struct(
    ("_id", S),
    *[(f, S) for f in DOC_TEXT_FIELDS],
    ("pub_date", S),
    ("word_count", I),
    ("headline", HEADLINE),
    ("keywords", KEYWORDS),
    ("byline", BYLINE),
)

# A saved API response: {"response": {"docs": [...]}}. Whoever saved it may have noted
# its name and fetch time beside the response, and a document's position in the document.
PAYLOAD = _struct(
    ("payload_id", S), ("fetched_at", TS),
    ("response", _struct(("docs", T.ArrayType(T.StructType([*DOCUMENT.fields, T.StructField("doc_index", I)]), True)))))

# A document together with where and when it was saved.
SAVED_DOCUMENT = T.StructType(
    [T.StructField("payload_id", S, True), T.StructField("doc_index", I, True),
     T.StructField("fetched_at", TS, True)] + list(DOCUMENT.fields)
)

# Archive CSV: every field is text; headline, keywords and byline hold Python literals.
ARCHIVE_FIELDS = [
    "_id", "abstract", "web_url", "snippet", "lead_paragraph", "print_page", "print_section",
    "source", "headline", "keywords", "pub_date", "document_type", "news_desk", "section_name",
    "subsection_name", "byline", "type_of_material", "word_count", "uri",
]
ARCHIVE_ROW = _struct(("source_line", L), *[(f, S) for f in ARCHIVE_FIELDS])

# Positional bulk-load exports (all text).
IMPORT_ARTICLE_FIELDS = [
    "word_count", "snippet", "web_url", "print_section", "uri", "section_id", "article_id",
    "source", "document_type", "type_of_material", "lead_paragraph", "pub_date", "abstract",
    "_id", "print_page",
]
IMPORT_KEYWORD_FIELDS = ["keyword_id", "keyword_name", "keyword_value", "keyword_rank", "major", "article_id"]
IMPORT_SECTION_FIELDS = ["section_name", "subsection_name", "news_desk", "section_id"]
IMPORT_ARTICLE = _struct(*[(f, S) for f in IMPORT_ARTICLE_FIELDS])
IMPORT_KEYWORD = _struct(*[(f, S) for f in IMPORT_KEYWORD_FIELDS])
IMPORT_SECTION = _struct(*[(f, S) for f in IMPORT_SECTION_FIELDS])

# Stored article columns (scalar fields kept by a load).
ARTICLE_FIELDS = [
    "_id", "abstract", "web_url", "snippet", "lead_paragraph", "source", "document_type",
    "type_of_material", "uri", "print_section", "print_page", "pub_date", "word_count", "timestamp",
]

WAREHOUSE: dict[str, T.StructType] = {
    "article": _struct(
        ("_id", S), ("abstract", S), ("web_url", S), ("snippet", S), ("lead_paragraph", S),
        ("source", S), ("document_type", S), ("type_of_material", S), ("uri", S),
        ("print_section", S), ("print_page", S), ("pub_date", TS), ("word_count", I), ("timestamp", TS),
    ),
    "section": _struct(("section_id", L), ("section_name", S), ("subsection_name", S),
                       ("news_desk", S), ("timestamp", TS)),
    "highlights": _struct(("highlight_id", L), *[(f, S) for f in HEADLINE_FIELDS],
                          ("article_id", S), ("timestamp", TS)),
    "fact_article": _struct(("article_id", S), ("section_id", L), ("highlight_id", L)),
    "author": _struct(("authorid", S), ("firstname", S), ("middlename", S), ("lastname", S), ("timestamp", TS)),
    "article_author": _struct(("articleid", S), ("authorid", S), ("ranking", I), ("timestamp", TS)),
    "keyword": _struct(("keyword_id", L), ("keyword_name", S), ("keyword_value", S), ("major", S),
                       ("article_id", S), ("keyword_rank", I), ("timestamp", TS)),
    "article_keyword": _struct(("article_id", S), ("keyword_id", L), ("timestamp", TS)),
}

# Dimensions first, bridges and fact next, articles last: an interrupted load
# still sees its articles as new and is reloaded in full.
LOAD_ORDER = ["section", "author", "keyword", "highlights", "fact_article", "article_author",
              "article_keyword", "article"]


def conform(df, schema: T.StructType):
    """Select and cast ``df`` to ``schema``; missing columns become typed NULLs."""
    from pyspark.sql import functions as F

    cols = []
    have = set(df.columns)
    for f in schema.fields:
        c = F.col(f.name) if f.name in have else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)
