-- Joined fact/article/section rows per news desk and UTC publication month.
SELECT s.news_desk, strftime(a.pub_date AT TIME ZONE 'UTC', '%Y-%m') AS publication_month, count(*)::BIGINT AS num_articles
FROM wh_fact_article f JOIN wh_article a ON f.article_id = a._id JOIN wh_section s ON f.section_id = s.section_id
GROUP BY 1, 2
