"""Report semantics on hand-built warehouse rows (made-up names)."""

from pyspark.sql import functions as F

from presswork.operators import reports


def _tables(spark, per_section):
    section = spark.createDataFrame([(i, name, None, "Desk") for i, name in enumerate(per_section, 1)],
                                    "section_id long, section_name string, subsection_name string, news_desk string")
    facts, articles = [], []
    for sid, (name, n) in enumerate(per_section.items(), 1):
        for j in range(n):
            aid = f"{name}-{j:04d}"
            facts.append((aid, sid, None))
            articles.append((aid, f"abstract {j % 7:02d}" if j % 11 else None, "lead"))
    fact = spark.createDataFrame(facts, "article_id string, section_id long, highlight_id long")
    article = spark.createDataFrame(articles, "_id string, abstract string, lead_paragraph string")
    return section, fact, article


def test_classification_input_skips_first_rows_per_section(spark):
    section, fact, article = _tables(spark, {"A": 499, "B": 500, "C": 501})
    rows = reports.classification_input(section, fact, article, 500).groupBy("section_name").count().collect()
    assert {r.section_name: r["count"] for r in rows} == {"B": 1, "C": 2}


def test_classification_input_keeps_the_rows_after_the_boundary(spark):
    section, fact, article = _tables(spark, {"A": 40})
    got = sorted((r.abstract or "~") for r in reports.classification_input(section, fact, article, 31).collect())
    ordered = sorted(((a or "￿"), i) for i, a, _ in [tuple(r) for r in article.collect()])
    want = sorted(a if a != "￿" else "~" for a, _ in ordered[30:])
    assert got == want


def test_top_keywords_keeps_ties(spark):
    rows = [(i, "subject", f"v{i % 6}", None, None, None, None) for i in range(12)]
    kw = spark.createDataFrame(rows, "keyword_id long, keyword_name string, keyword_value string, major string, "
                                     "article_id string, keyword_rank int, timestamp timestamp")
    assert reports.top_keywords(kw, 5).count() == 6


def test_no_python_udf_or_cartesian_product_in_report_plans(spark, sf001):
    from presswork import jobs
    for name in ["author_stats", "section_keywords", "top_author_per_desk", "classification_input",
                 "check_warehouse_keys", "resolve_authors_ci", "explode_keywords", "dedupe_first_seen",
                 "new_articles", "top_keywords_by_use", "approx_section_keyword_counts", "feed_latency"]:
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                    "SinglePartition"):
            assert bad not in plan, (name, bad)


def test_namesakes_split_in_author_stats_and_merge_per_desk(spark):
    # Made-up people: "Ada Vale" and "Ada B Vale" are different authors with equal first and last names.
    author = spark.createDataFrame([("u1", "Ada", None, "Vale"), ("u2", "Ada", "B", "Vale"), ("u3", "Bo", None, "Zed")],
                                   "authorid string, firstname string, middlename string, lastname string")
    links = spark.createDataFrame([("x1", "u1", 1), ("x2", "u2", 1), ("x3", "u3", 1), ("x4", "u3", 1)],
                                  "articleid string, authorid string, ranking int")
    article = spark.createDataFrame([("x1", 100), ("x2", None), ("x3", 300), ("x4", 500)], "_id string, word_count int")
    stats = sorted(map(tuple, reports.author_stats(author, links, article).collect()), key=str)
    assert stats == sorted([("Ada", "Vale", 1, 100.0), ("Ada", "Vale", 1, None), ("Bo", "Zed", 2, 400.0)], key=str)
    section = spark.createDataFrame([(1, "World", None, "Foreign"), (2, "Arts", None, None)],
                                    "section_id long, section_name string, subsection_name string, news_desk string")
    fact = spark.createDataFrame([("x1", 1, None), ("x2", 1, None), ("x3", 1, None), ("x4", 2, None)],
                                 "article_id string, section_id long, highlight_id long")
    top = [tuple(r) for r in reports.top_author_per_desk(section, fact, links, author).collect()]
    assert top == [("Foreign", "Ada", "Vale", 2)]


def test_all_values_of_a_keyword_name_may_tie(spark):
    kw = spark.range(3000).select(F.col("id").alias("keyword_id"), F.lit("subject").alias("keyword_name"),
                                  F.concat(F.lit("v"), "id").alias("keyword_value"))
    assert reports.top_keywords(kw, 5).count() == 3000


def test_classification_input_with_a_boundary_beyond_a_thousand_rows(spark):
    section, fact, article = _tables(spark, {"A": 1500, "B": 1100})
    rows = reports.classification_input(section, fact, article, 1200).groupBy("section_name").count().collect()
    assert [(r.section_name, r["count"]) for r in rows] == [("A", 301)]


def test_new_articles_read_only_the_columns_that_tell_them(spark, sf001):
    from presswork import jobs
    plan = jobs.new_articles(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "abstract" not in plan and "keywords" not in plan and plan.count("Window ") == 1
