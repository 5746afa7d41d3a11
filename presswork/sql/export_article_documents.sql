-- One nested document per distinct stored article.
WITH s AS (
  SELECT article_id, list(struct_pack(section_name, news_desk) ORDER BY section_name NULLS LAST, news_desk NULLS LAST) AS x
  FROM (SELECT DISTINCT f.article_id, section_name, news_desk FROM wh_fact_article f JOIN wh_section USING (section_id))
  GROUP BY article_id),
h AS (
  SELECT article_id, list(main ORDER BY main) AS x
  FROM (SELECT DISTINCT f.article_id, main FROM wh_fact_article f JOIN wh_highlights h USING (highlight_id)
        WHERE main NOT IN ('', 'None')) GROUP BY article_id),
a AS (
  SELECT articleid AS article_id, list(struct_pack(ranking, lastname, firstname, middlename)
    ORDER BY ranking NULLS LAST, lastname NULLS LAST, firstname NULLS LAST, middlename NULLS LAST) AS x
  FROM (SELECT l.articleid, firstname, middlename, lastname, min(ranking) AS ranking
        FROM wh_article_author l JOIN wh_author USING (authorid) GROUP BY ALL) GROUP BY articleid),
k AS (
  SELECT article_id, list(struct_pack(keyword_name, keyword_value)
    ORDER BY keyword_name NULLS LAST, keyword_value NULLS LAST) AS x
  FROM (SELECT DISTINCT l.article_id, keyword_name, keyword_value
        FROM wh_article_keyword l JOIN wh_keyword USING (keyword_id)) GROUP BY article_id)
SELECT r._id AS article_id, abstract, web_url, pub_date, word_count, coalesce(s.x, []) AS sections,
       coalesce(h.x, []) AS headlines, coalesce(a.x, []) AS authors, coalesce(k.x, []) AS keywords
FROM (SELECT DISTINCT _id, abstract, web_url, pub_date, word_count FROM wh_article) r
LEFT JOIN s ON s.article_id = r._id LEFT JOIN h ON h.article_id = r._id
LEFT JOIN a ON a.article_id = r._id LEFT JOIN k ON k.article_id = r._id
