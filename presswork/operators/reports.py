"""Editorial reports over the warehouse star schema.

Joins that meet a hot key (one staff author on a tenth of all articles, one
subject keyword on an eighth) are preceded by a partial aggregation on that
key, so the hot key is collapsed map-side before any shuffle reaches it.
Small dimensions (sections) are left to the planner: adaptive execution
broadcasts them when their measured size is under the broadcast threshold
and otherwise splits skewed partitions of a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswork.functions import contains_any, month_label
from presswork.operators.joins import broadcast_if_small, join_null_safe

# Substrings that put an abstract in each region bucket. Plain substrings:
# 'India' also matches 'Indiana', and 'London ' carries a trailing space.
AMERICA_TERMS = ["New York", "America"]
OTHER_CONTINENT_TERMS = [
    "Asia", "China", "Europe", "Africa", "Australia", "Russia", "India", "London ", "Ukraine", "Israel",
]


def articles_by_month(article: DataFrame) -> DataFrame:
    """Stored article rows per publication month (UTC ``yyyy-MM``), ascending, NULL month last."""
    return (article.groupBy(month_label("pub_date").alias("publication_month"))
            .agg(F.count(F.lit(1)).alias("num_articles"))
            .orderBy(F.asc_nulls_last("publication_month")))


def articles_by_type(article: DataFrame) -> DataFrame:
    """Stored article rows per exact ``type_of_material``; NULL is its own group."""
    return article.groupBy("type_of_material").agg(F.count(F.lit(1)).alias("num_articles"))


def articles_by_section(section: DataFrame, fact: DataFrame) -> DataFrame:
    """Fact rows with an article id per section name, desks and subsections merged."""
    per_id = fact.groupBy("section_id").agg(F.count("article_id").alias("n"))
    return (per_id.join(section.select("section_id", "section_name"), "section_id")
            .groupBy("section_name").agg(F.sum("n").cast("long").alias("article_count")))


def author_stats(author: DataFrame, article_author: DataFrame, article: DataFrame) -> DataFrame:
    """Articles and mean word count per stored author id, shown by first and last name.

    Namesakes with different ids stay separate rows; the mean skips NULL counts.
    """
    per_author = (article_author.select("articleid", "authorid")
                  .join(article.select(F.col("_id").alias("articleid"), "word_count"), "articleid")
                  .groupBy("authorid")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("word_count").alias("s"),
                       F.count("word_count").alias("c")))
    return (per_author.join(author.select("authorid", "firstname", "lastname"), "authorid")
            .groupBy("authorid", "firstname", "lastname")
            .agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("c").alias("c"))
            .select("firstname", "lastname", F.col("n").cast("long").alias("num_articles"),
                    F.try_divide(F.col("s").cast("double"), F.col("c")).alias("avg_word_count")))


def _section_keyword_ids(section: DataFrame, fact: DataFrame, article_keyword: DataFrame,
                         keyword: DataFrame) -> DataFrame:
    """``(section_name, keyword_value, n)`` per (section name, keyword id): joined-row counts.

    Links are first counted per (section name, keyword id), which collapses a
    keyword used by a large share of articles before it meets the keyword table.
    """
    fact_sections = (fact.select("article_id", "section_id")
                     .join(section.select("section_id", "section_name"), "section_id")
                     .select("article_id", "section_name"))
    per_id = (article_keyword.select("article_id", "keyword_id")
              .join(fact_sections, "article_id")
              .groupBy("section_name", "keyword_id").agg(F.count(F.lit(1)).alias("n")))
    return per_id.join(keyword.select("keyword_id", "keyword_value"), "keyword_id").drop("keyword_id")


def section_keyword_rows(section: DataFrame, fact: DataFrame, article_keyword: DataFrame,
                         keyword: DataFrame) -> DataFrame:
    """``(section_name, keyword_value, n)``: joined rows of section, fact, links and keywords per value."""
    return (_section_keyword_ids(section, fact, article_keyword, keyword)
            .groupBy("section_name", "keyword_value").agg(F.sum("n").alias("n")))


def section_keywords(section, fact, article_keyword, keyword) -> DataFrame:
    """Distinct keyword values per section name, sorted by code point; ``[]`` when all are NULL."""
    rows = section_keyword_rows(section, fact, article_keyword, keyword)
    return (rows.groupBy("section_name")
            .agg(F.array_sort(F.collect_list("keyword_value")).alias("keyword_names")))


def section_sample_keyword(section, fact, article_keyword, keyword) -> DataFrame:
    """The smallest keyword value per section name (NULL when it has none)."""
    rows = section_keyword_rows(section, fact, article_keyword, keyword)
    return rows.groupBy("section_name").agg(F.min("keyword_value").alias("keyword_names"))


def approx_section_keyword_counts(section, fact, article_keyword, keyword, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keyword values per section name (HyperLogLog++), with exact joined-row counts.

    The sketch has a fixed size per group, so a section with billions of
    distinct values needs no more memory than a small one, and the values
    feed the sketches straight from the per-keyword-id counts, without a
    shuffle of distinct (section, value) pairs.
    """
    rows = _section_keyword_ids(section, fact, article_keyword, keyword)
    return (rows.groupBy("section_name")
            .agg(F.approx_count_distinct("keyword_value", rsd).cast("double").alias("distinct_keywords_est"),
                 F.sum("n").cast("long").alias("rows")))


def region_mentions(article: DataFrame, case_sensitive: bool = True) -> DataFrame:
    """Rows whose abstract mentions America, and rows mentioning other regions (one row)."""
    def bucket(terms):
        return F.sum(F.when(contains_any("abstract", terms, case_sensitive), 1).otherwise(0)).cast("long")
    return article.agg(bucket(AMERICA_TERMS).alias("America_count"),
                       bucket(OTHER_CONTINENT_TERMS).alias("Other_Continents_count"))


def _top_per_name(counts: DataFrame, count_col: str, k: int) -> DataFrame:
    """Rows whose count ranks in the top ``k`` of their keyword name, ties kept.

    Each name's cut-off comes from how many values share each count, a table
    that stays short however many values tie, so no task ranks all values of
    a name.
    """
    shared = counts.groupBy("keyword_name", count_col).agg(F.count(F.lit(1)).alias("_values"))
    higher = (Window.partitionBy("keyword_name").orderBy(F.desc(count_col))
              .rowsBetween(Window.unboundedPreceding, -1))
    cut = (shared.withColumn("_above", F.coalesce(F.sum("_values").over(higher), F.lit(0)))
           .filter(F.col("_above") < k).groupBy("keyword_name").agg(F.min(count_col).alias("_cut")))
    return (join_null_safe(counts, cut, ["keyword_name"])
            .filter(F.col(count_col) >= F.col("_cut")).drop("_cut"))


def top_keywords(keyword: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` values per keyword name by keyword rows; ties kept, so more than ``k`` may return."""
    return top_values(keyword.groupBy("keyword_name", "keyword_value").agg(F.count(F.lit(1)).alias("rows")), k)


def top_values(counts: DataFrame, k: int = 5) -> DataFrame:
    """The values whose ``rows`` rank in the top ``k`` of their keyword name, ties kept."""
    return _top_per_name(counts, "rows", k).select("keyword_name", "keyword_value")


def top_keywords_by_use(keyword: DataFrame, article_keyword: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` values per keyword name by article links; a value under several ids adds them up."""
    per_id = article_keyword.groupBy("keyword_id").agg(F.count(F.lit(1)).alias("n"))
    uses = (per_id.join(keyword.select("keyword_id", "keyword_name", "keyword_value"), "keyword_id")
            .groupBy("keyword_name", "keyword_value").agg(F.sum("n").cast("long").alias("uses")))
    return _top_per_name(uses, "uses", k).select("keyword_name", "keyword_value", "uses")


def keyword_monthly_trend(keyword: DataFrame, article_keyword: DataFrame, article: DataFrame,
                          k: int = 5) -> DataFrame:
    """Uses per UTC publication month of each keyword name's top ``k`` values by uses (ties kept).

    A use is a link row joined to a stored article row; links are first
    counted per (keyword id, month), so a keyword on a large share of
    articles is collapsed map-side before it meets the keyword table.
    """
    months = (article_keyword.select("article_id", "keyword_id")
              .join(article.select(F.col("_id").alias("article_id"),
                                   month_label("pub_date").alias("publication_month")), "article_id")
              .groupBy("keyword_id", "publication_month").agg(F.count(F.lit(1)).alias("n")))
    uses = (months.join(keyword.select("keyword_id", "keyword_name", "keyword_value"), "keyword_id")
            .groupBy("keyword_name", "keyword_value", "publication_month").agg(F.sum("n").cast("long").alias("uses")))
    totals = uses.groupBy("keyword_name", "keyword_value").agg(F.sum("uses").alias("total"))
    top = _top_per_name(totals, "total", k).select("keyword_name", "keyword_value")
    return join_null_safe(uses, top, ["keyword_name", "keyword_value"], "left_semi")


def top_author_per_desk(section, fact, article_author, author) -> DataFrame:
    """The author with most article rows on each non-NULL desk; namesakes merge by first and last name.

    Ties go to the smallest last name, then first name (NULL last).
    """
    desk_articles = (fact.select("article_id", "section_id")
                     .join(section.filter(F.col("news_desk").isNotNull()).select("section_id", "news_desk"),
                           "section_id")
                     .select("article_id", "news_desk"))
    per_id = (article_author.select(F.col("articleid").alias("article_id"), "authorid")
              .join(desk_articles, "article_id")
              .groupBy("news_desk", "authorid").agg(F.count(F.lit(1)).alias("n")))
    groups = (per_id.join(author.select("authorid", "firstname", "lastname"), "authorid")
              .groupBy("news_desk", "firstname", "lastname")
              .agg(F.sum("n").cast("long").alias("num_articles")))
    return leading_authors(groups)


def leading_authors(groups: DataFrame) -> DataFrame:
    """The row of each desk with most articles, from one row per desk and name."""
    w = Window.partitionBy("news_desk").orderBy(
        F.desc("num_articles"), F.asc_nulls_last("lastname"), F.asc_nulls_last("firstname"))
    return (groups.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select("news_desk", "firstname", "lastname", "num_articles")
            .orderBy(F.desc("num_articles")))


def article_star(fact: DataFrame, article: DataFrame, section: DataFrame) -> DataFrame:
    """Fact rows joined to their article and section: the rows under the section reports."""
    return (fact.select("article_id", "section_id")
            .join(article.select(F.col("_id").alias("article_id"), "pub_date", "word_count",
                                 "type_of_material", "abstract"), "article_id")
            .join(section.select("section_id", "section_name", "subsection_name", "news_desk"), "section_id")
            .select("article_id", "section_id", "section_name", "subsection_name", "news_desk",
                    "pub_date", "word_count", "type_of_material", "abstract"))


def articles_by_desk_month(fact: DataFrame, article: DataFrame, section: DataFrame) -> DataFrame:
    """Joined fact/article/section rows per news desk and UTC publication month."""
    per_section = (fact.select("article_id", "section_id")
                   .join(article.select(F.col("_id").alias("article_id"),
                                        month_label("pub_date").alias("publication_month")), "article_id")
                   .groupBy("section_id", "publication_month").agg(F.count(F.lit(1)).alias("n")))
    return (per_section.join(section.select("section_id", "news_desk"), "section_id")
            .groupBy("news_desk", "publication_month").agg(F.sum("n").cast("long").alias("num_articles")))


def feed_latency(docs: DataFrame, late_after_days: int = 30) -> DataFrame:
    """How long after publication saved documents were fetched, per route and UTC fetch month.

    ``route`` is the first part of the response path ('daily', 'monthly').
    Lags use the documents whose publication time parses; a document is
    late when fetched more than ``late_after_days`` days after publication.
    """
    from presswork.functions import parse_iso_utc
    copies_removed = docs.select("payload_id", "doc_index", "fetched_at", "_id", "pub_date").distinct()
    lag_us = F.unix_micros("fetched_at") - F.unix_micros(parse_iso_utc("pub_date"))
    rows = copies_removed.select(
        F.split("payload_id", "/").getItem(0).alias("route"), month_label("fetched_at").alias("fetch_month"),
        "_id", lag_us.alias("_lag"))
    return rows.groupBy("route", "fetch_month").agg(
        F.count(F.lit(1)).alias("documents"),
        F.countDistinct("_id").alias("articles"),
        F.count(F.when(F.col("_lag") > F.lit(late_after_days * 86_400_000_000), 1)).alias("late_documents"),
        F.floor(F.max("_lag") / F.lit(86_400_000_000)).cast("long").alias("max_lag_days"),
        F.round(F.avg(F.col("_lag") / F.lit(3_600_000_000.0)), 2).alias("avg_lag_hours"))


# A section's first rows are looked for in this many parts before they are merged.
SECTION_PARTS = 64


def classification_input(section: DataFrame, fact: DataFrame, article: DataFrame,
                         min_row: int = 500) -> DataFrame:
    """Classifier training rows: per section name, the joined rows numbered ``min_row`` or later.

    Rows are numbered by abstract (NULL last), then article id. The row
    numbered ``min_row - 1`` of each section is found first, from abstracts
    and ids alone and in parts, so a dominant section never sorts in one
    task. These boundaries, one a section, are then compared with every row,
    so the texts move once, to meet their facts. Rows tied exactly on the
    boundary are interchangeable; they are read by their article id and just
    enough of them are dropped.
    """
    def joined(facts, articles, *columns):
        rows = (facts.select("article_id", "section_id")
                .join(section.select("section_id", "section_name", "news_desk"), "section_id")
                .join(articles.select(F.col("_id").alias("article_id"), "abstract", *columns), "article_id"))
        return rows.withColumn("_k", F.struct(F.col("abstract").isNull().alias("n"),
                                              F.coalesce("abstract", F.lit("")).alias("a"),
                                              F.col("article_id").alias("i")))

    out_cols = ["abstract", "section_name", "lead_paragraph", "news_desk"]
    rows = joined(fact, article, "lead_paragraph")
    if min_row <= 1:
        return rows.select(*out_cols)
    skip = min_row - 1
    head = joined(fact, article).select("section_name", "_k",
                                        F.pmod(F.xxhash64("article_id"), F.lit(SECTION_PARTS)).alias("_part"))
    for keys in (["section_name", "_part"], ["section_name"]):
        head = (head.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys).orderBy("_k")))
                .filter(F.col("_rn") <= skip))
    # The boundary is the largest key of the first ``skip`` rows; ``_tied`` of them carry it.
    limits = broadcast_if_small(
        head.groupBy("section_name", "_k").agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("section_name").agg(F.sum("_c").alias("_head"), F.max(F.struct("_k", "_c")).alias("_m"))
        .filter(F.col("_head") == skip)
        .select("section_name", F.col("_m._k").alias("_t"), F.col("_m._c").alias("_tied")))
    after = join_null_safe(rows, limits, ["section_name"]).filter(F.col("_k") > F.col("_t"))
    ids = limits.select(F.col("_t.i").alias("_id"))
    tied = joined(fact.join(ids.withColumnRenamed("_id", "article_id"), "article_id", "left_semi"),
                  article.join(ids, "_id", "left_semi"), "lead_paragraph")
    order = Window.partitionBy("section_name", "_k").orderBy("lead_paragraph", "news_desk")
    at = (join_null_safe(tied, limits, ["section_name"]).filter(F.col("_k") == F.col("_t"))
          .withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") > F.col("_tied")))
    return after.select(*out_cols).unionByName(at.select(*out_cols))


def section_monthly_share(section: DataFrame, fact: DataFrame, article: DataFrame) -> DataFrame:
    """Each section name's share of the articles of a UTC publication month.

    An article counts once per month and section name, however often it is
    stored or filed there; one under two names counts in both, so the shares
    of a month sum to 1 or more. Articles without a publication time are left out.
    """
    months = (article.filter(F.col("pub_date").isNotNull())
              .select(F.col("_id").alias("article_id"), month_label("pub_date").alias("publication_month")).distinct())
    names = (fact.select("article_id", "section_id").join(section.select("section_id", "section_name"), "section_id")
             .select("article_id", "section_name").distinct())
    # An article adds to its month's total under the first of its section names only.
    first = F.row_number().over(Window.partitionBy("article_id").orderBy("section_name")) == 1
    counts = (names.withColumn("_first", first.cast("long")).join(months, "article_id")
              .groupBy("publication_month", "section_name")
              .agg(F.count(F.lit(1)).alias("num_articles"), F.sum("_first").alias("_firsts")))
    total = F.sum("_firsts").over(Window.partitionBy("publication_month"))
    return (counts.withColumn("month_articles", total)
            .select("publication_month", "section_name", "num_articles", "month_articles",
                    (F.col("num_articles") / F.col("month_articles")).alias("share")))


def keyword_pairs(keyword: DataFrame, article_keyword: DataFrame) -> DataFrame:
    """Articles shared by each pair of keywords, and their lift over chance.

    A keyword is a (name, value) pair, whatever ids it is stored under. The
    pairs are formed and counted on ids; names join the counted pairs.
    """
    known = keyword.filter(F.col("keyword_name").isNotNull() & F.col("keyword_value").isNotNull())
    pair = ["keyword_name", "keyword_value"]
    subjects = known.groupBy(*pair).agg(F.min("keyword_id").alias("subject"))
    ids = known.select("keyword_id", *pair).distinct().join(subjects, pair).select("keyword_id", "subject")
    uses = article_keyword.select("article_id", "keyword_id").join(ids, "keyword_id").select(
        "article_id", "subject").distinct()
    total = uses.select(F.count_distinct("article_id")).scalar()
    named = (uses.groupBy("subject").agg(F.count(F.lit(1)).alias("n")).join(subjects, "subject")
             .select("subject", F.struct(*pair, "n").alias("k")))
    both = (uses.withColumnRenamed("subject", "s").join(uses.withColumnRenamed("subject", "t"), "article_id")
            .filter(F.col("s") < F.col("t")).groupBy("s", "t").agg(F.count(F.lit(1)).alias("articles")))
    rows = (both.join(named.select(F.col("subject").alias("s"), F.col("k").alias("k1")), "s")
            .join(named.select(F.col("subject").alias("t"), F.col("k").alias("k2")), "t")
            .select("articles", F.least("k1", "k2").alias("a"), F.greatest("k1", "k2").alias("b")))
    return rows.select(
        F.col("a.keyword_name").alias("name_a"), F.col("a.keyword_value").alias("value_a"),
        F.col("b.keyword_name").alias("name_b"), F.col("b.keyword_value").alias("value_b"), "articles",
        (F.col("articles").cast("double") * total / (F.col("a.n").cast("double") * F.col("b.n"))).alias("lift"))


def key_seeds(section: DataFrame, highlights: DataFrame, keyword: DataFrame) -> DataFrame:
    """Row count and highest id (0 when empty) of each numerically keyed table."""
    def seed(df, name, col):
        return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                      F.coalesce(F.max(col), F.lit(0)).cast("long").alias("max_id"))
    return (seed(section, "wh_section", "section_id")
            .unionByName(seed(highlights, "wh_highlights", "highlight_id"))
            .unionByName(seed(keyword, "wh_keyword", "keyword_id")))
